"""Validation of JSON of any depth and length. Functions take and return SQL expressions.

This is the fallback for the few lines that Spark's parser rejects. It scans the tokens in a single
pass, tracking open brackets on a stack to avoid recursion. Events only use top-level members, so
nested objects and arrays are returned empty.
"""

from pulselake.functions.json_values import NUMBER, is_number, is_string, string_value

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# If no token matches, the last alternative consumes the remaining input and yields an empty token.
_NEXT_TOKEN = (
    rf"(?s)\G[ \t\r\n]*+(?:({_STRING}|{NUMBER}|true|false|null|[\[\]{{}}:,])|.++)"
)

# Spark's parser accepts any top-level number or string up to this length.
_PARSER_MAX_DIGITS = 1000


def scan_json(text: str) -> str:
    """Return a struct with the `members` tokens of `text`, or null unless it is one JSON value.

    `members` is null if the value is not an object. Duplicate keys resolve to the last value.
    """
    stack_top = "string(substr(at.closers, 1, 1))"
    next_expected = f"""CASE
        WHEN at.expected IN ('more', 'member', 'item') AND t = {stack_top} AND t <> '' THEN 'more'
        WHEN at.expected IN ('value', 'item') THEN CASE
            WHEN t = '{{' THEN 'member'
            WHEN t = '[' THEN 'item'
            WHEN t NOT IN ('', '}}', ']', ':', ',') THEN 'more'
        END
        WHEN at.expected IN ('member', 'key') AND {is_string("t")} THEN 'colon'
        WHEN at.expected = 'colon' AND t = ':' THEN 'value'
        WHEN at.expected = 'more' AND t = ',' THEN decode({stack_top}, '}}', 'key', ']', 'value')
    END"""
    next_stack = """CASE
        WHEN t IN ('{', '[') THEN concat(binary(translate(t, '{[', '}]')), at.closers)
        WHEN t IN ('}', ']') THEN substr(at.closers, 2)
        ELSE at.closers
    END"""
    is_top_level = "at.closers = binary('}')"
    member = r"binary(concat(at.key, '\t', t, '\n'))"
    next_state = f"""struct(
        {next_expected} AS expected,
        {next_stack} AS closers,
        if(at.expected IN ('member', 'key'), t, at.key) AS key,
        if({is_top_level} AND at.expected = 'value', concat(at.seen, {member}), at.seen) AS seen)"""
    initial_state = "struct('value' AS expected, binary('') AS closers, '' AS key, binary('') AS seen)"
    members = (
        rf"if({text} RLIKE r'\A\s*+\{{', {_build_member_map('string(at.seen)')}, NULL)"
    )
    is_complete = "at.expected = 'more' AND length(at.closers) = 0"
    result = f"if({is_complete}, struct({members} AS members), NULL)"
    tokens = f"regexp_extract_all({text}, r'{_NEXT_TOKEN}', 1)"
    step_if_valid = f"nvl2(at.expected, {next_state}, at)"
    scanned = f"aggregate({tokens}, {initial_state}, (at, t) -> {step_if_valid}, at -> {result})"
    should_scan = (
        rf"octet_length({text}) > {_PARSER_MAX_DIGITS} OR {text} RLIKE r'[\]}}]\s*+\z'"
    )
    return f"if({should_scan}, {scanned}, NULL)"


def members_to_variants(members: str) -> str:
    """Convert `members` from `scan_json` to the map of variants Spark's parser would produce."""
    value = f"""CASE
        WHEN {is_string("t")} THEN CAST({string_value("t")} AS variant)
        WHEN {is_number("t")} THEN coalesce(try_parse_json(t), CAST(double(t) AS variant))
        ELSE parse_json(t)
    END"""
    return f"transform_values({members}, (name, t) -> {value})"


def _build_member_map(member_lines: str) -> str:
    """Build a map from tab-separated lines, each holding a key and the first token of its value."""
    key = r"split_part(line, '\t', 1)"
    first_token = r"split_part(line, '\t', 2)"
    member = (
        f"struct({_unescape_string(key)} AS key, -n AS age, {first_token} AS first)"
    )
    lines = rf"regexp_extract_all({member_lines}, r'[^\n]++', 0)"
    deduplicated = (
        "filter(ordered, (one, n) -> n = 0 OR one.key <> get(ordered, n - 1).key)"
    )
    entries = f"transform({deduplicated}, one -> struct(one.key, {_to_member_token('one.first')}))"
    sorted_members = f"sort_array(transform({lines}, (line, n) -> {member}))"
    return (
        f"transform(array({sorted_members}), ordered -> map_from_entries({entries}))[0]"
    )


def _to_member_token(token: str) -> str:
    """Build a value's token from its first token, unescaping strings and emptying containers."""
    return f"""CASE
        WHEN {is_string(token)} THEN concat('"', {_unescape_string(token)}, '"')
        ELSE decode({token}, '{{', '{{}}', '[', '[]', {token})
    END"""


def _unescape_string(token: str) -> str:
    return f"coalesce(string(try_parse_json({token})), {string_value(token)})"
