"""Strict JSON parsing. Functions take and return SQL expressions.

Values are represented as *tokens*: their JSON text, with string escapes decoded. A token's first
character identifies its type, numbers keep full precision, and a missing key yields an empty token.

There are three parsers. They agree on every line they accept, and each falls back to the next:

1. `extract_flat_tokens`, a single regex for the flat objects that make up most of a feed;
2. Spark's variant parser, which preserves JSON types, unlike `from_json`. This module works around
   its limitations: it ignores text after the first value, converts numbers with an exponent to
   doubles, and fails on lone surrogates;
3. `json_walk`, which is slower but has no limit on depth, length or duplicate keys.
"""

from collections.abc import Sequence

NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Printable ASCII excluding quotes and backslashes, so no unescaping is needed.
_PLAIN_STRING = r'"[\]-~#-\[ !]*"'
_PLAIN_VALUE = f"{_PLAIN_STRING}|{NUMBER}|null|true|false"
_TOKEN_END = r"'\n'"

# Group 1 skips strings and punctuation from the end of the last match; group 2 is the next number.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({NUMBER})(?=[\s,\]}}]|\z)'

# Group 1 skips all other text and escapes since the last match, including valid surrogate pairs.
_NEXT_LONE_SURROGATE = r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+)\\ud[89a-f]\p{XDigit}{2}"

_PARSER_MAX_DEPTH = 1000
# Spark copies variants recursively, which crashes the executor near the parser's depth limit.
_SAFE_DEPTH = 512


def extract_flat_tokens(text: str, keys: Sequence[str]) -> str:
    """Return an array of `{` and each key's token if `text` is a flat object of simple scalars.

    For any other text the array does not start with `{`, though the text may still be valid JSON.
    A repeated capture group keeps its last match, so duplicate keys resolve to the last value.
    """
    key_patterns = "|".join(f'"{key}": *({_PLAIN_VALUE})' for key in keys)
    member_pattern = f" *(?:{key_patterns}|{_PLAIN_STRING}: *(?:{_PLAIN_VALUE}))"
    object_pattern = (
        rf"(?s)\A(?:(\{{)(?>{member_pattern}(?:,|(?=\}})))++(?<!,)\}}\z|.*+)"
    )
    groups = ", ".join(f"'${index}'" for index in range(1, len(keys) + 2))
    joined = f"regexp_replace({text}, r'{object_pattern}', concat_ws({_TOKEN_END}, {groups}))"
    return f"split({joined}, {_TOKEN_END})"


def replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate escape in JSON text with the escape for U+FFFD.

    Keys with lone surrogates are distinct when parsed but collide once stored, failing the task.
    """
    replaced = rf"regexp_replace({text}, r'{_NEXT_LONE_SURROGATE}', r'$1\\ufffd')"
    return rf"if(contains({text}, r'\u'), {replaced}, {text})"


def parse_with_sentinel(text: str) -> str:
    """Parse `[<text>,<hash of text>]`, returning null on failure. See `is_single_json_value`."""
    parsed = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    return f"if({_is_within_safe_depth(text)}, {parsed}, NULL)"


def is_single_json_value(parsed: str, text: str) -> str:
    """Check that `text` is exactly one JSON value, i.e. its sentinel hash is at `parsed[1]`."""
    return f"(try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({text}))"


def variant_token(record: str, key: str, text: str) -> str:
    """Return the token for `key` in `record`, the map of variants parsed from `text`."""
    value = f"{record}[{key}]"
    numbers_quoted = (
        f"""try_parse_json(regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"$2"'))"""
    )
    return f"""CASE {variant_kind(value)}
        WHEN 'STRING' THEN concat('"', CAST({value} AS string), '"')
        WHEN 'DOUBLE' THEN CAST({numbers_quoted} AS map<string, string>)[{key}]
        ELSE coalesce(to_json({value}), '')
    END"""


def variant_kind(value: str) -> str:
    """Return `OBJECT`, `ARRAY`, or the `schema_of_variant` of a scalar, such as `DECIMAL(4,1)`.

    Objects and arrays bypass `schema_of_variant` to avoid inferring their full nested schema.
    """
    return f"""CASE
        WHEN try_cast({value} AS map<string, variant>) IS NOT NULL THEN 'OBJECT'
        WHEN try_cast({value} AS array<variant>) IS NOT NULL THEN 'ARRAY'
        ELSE schema_of_variant({value})
    END"""


def token_type(token: str) -> str:
    """Return a token's JSON type (string, number, boolean, null, array, object); NULL if absent."""
    return f"""CASE left({token}, 1)
        WHEN '' THEN NULL WHEN '"' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number'
    END"""


def variant_type(kind: str) -> str:
    """Map a `variant_kind` result to its JSON type."""
    return f"""CASE
        WHEN {kind} = 'VOID' THEN 'null'
        WHEN {kind} IN ('BIGINT', 'DOUBLE') OR startswith({kind}, 'DECIMAL') THEN 'number'
        ELSE lower({kind})
    END"""


def is_missing(token: str) -> str:
    """Check whether a token's key is absent or its value is null."""
    return f"{token} IN ('', 'null')"


def is_string(token: str) -> str:
    """Check whether a token is a JSON string."""
    return f"""startswith({token}, '"')"""


def is_number(token: str) -> str:
    """Check whether a token is a JSON number. Only numbers sort between `-` and `:`."""
    return f"({token} >= '-' AND {token} < ':')"


def string_value(token: str) -> str:
    """Return the unquoted text of a string token, or null for any other token."""
    return f"if({is_string(token)}, substr({token}, 2, length({token}) - 2), NULL)"


def decimal_parts(token: str) -> str:
    """Split a number into [sign, integer digits, fractional digits, exponent].

    Returns null unless the token is a number with a fraction or an exponent.
    """
    pattern = r"\A(-?)(\d+)\.?(\d*)[eE]?([+-]?)(\d*)"
    replacement = r"$1,$2,$3,$4\0$5"
    parts = f"split(regexp_replace({token}, r'{pattern}', r'{replacement}'), ',')"
    return rf"if({token} RLIKE r'\A-?\d++[.eE]', {parts}, NULL)"


def integer_part_digits(parts: str) -> str:
    """Return the integer digits of `decimal_parts`, with a trailing `.` if a fraction remains.

    Ignoring leading zeros, `2.5e2` becomes `250` and `1e-400` becomes `0.`. The decimal point shifts
    at most 20 places past the digits, so `1e999999` stays short but still overflows 64 bits.
    """
    sign, integer, fraction, exponent = (f"get({parts}, {index})" for index in range(4))
    digits = f"trim(TRAILING '0' FROM {integer} || {fraction})"
    shifted_pos = f"length({integer}) + double({exponent})"
    point_pos = f"int(greatest(0D, least({shifted_pos}, length({digits}) + 20D)))"
    fraction_marker = f"if(length({digits}) > {point_pos}, '.', '')"
    return f"concat({sign}, '0', rpad({digits}, {point_pos}, '0'), {fraction_marker})"


def _is_within_safe_depth(text: str) -> str:
    """Check nesting against `_SAFE_DEPTH` by adding brackets so deeper JSON fails to parse."""
    pad_depth = _PARSER_MAX_DEPTH - _SAFE_DEPTH
    padded = f"concat(repeat('[', {pad_depth}), {text}, repeat(']', {pad_depth}))"
    return f"octet_length({text}) <= {2 * _SAFE_DEPTH} OR json_array_length({padded}) IS NOT NULL"
