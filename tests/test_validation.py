"""Tests for raw line validation. All lines are synthetic, and most are deliberately corrupted."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulselake.functions.times import EPOCH
from pulselake.models.line_patterns import cluster_rejected_lines
from pulselake.operators.decoding import decode_records
from pulselake.operators.lineage import with_lineage
from pulselake.operators.validation import (
    validate_lines,
    get_rejected_lines,
    get_valid_events,
)
from pulselake.reports.feed_quality import schema_drift
from pulselake.session import temporary_settings
from tests.builders import (
    ABSENT,
    RUN_LINEAGE,
    utc_time,
    make_lines_df,
    json_record,
    json_record_with_suffix,
    values,
)

NESTING_DEPTHS = (511, 512, 513, 990, 5000)


def make_nested_json(depth, inner_json="1"):
    pairs, remainder = divmod(depth, 2)
    return (
        '{"a":[' * pairs + "[" * remainder + inner_json + "]" * remainder + "]}" * pairs
    )


# Accepted cases are (line, column, expected value); rejected cases are (line, expected errors).
ACCEPTED_CASES = [
    (json_record(), "event_ts", utc_time("10:30")),
    (json_record(event_id="evt-42"), "event_id", "evt-42"),
    (json_record(event_id=""), "event_id", ""),
    (json_record(event_id="null"), "event_id", "null"),
    (json_record(user_id=' a"\\\n\U0001f600 '), "user_id", ' a"\\\n\U0001f600 '),
    (json_record(service=None), "service", None),
    (
        json_record(service=ABSENT, Service="x", context={"service": "x"}),
        "service",
        None,
    ),
    (json_record_with_suffix('"service": "search"'), "service", "search"),
    (json_record_with_suffix(r'"servic\u0065": "se\u0061rch"'), "service", "search"),
    (json_record_with_suffix(r'"\ud800": 1, "\uDC01": 2, "?": 3'), "event_id", "evt-1"),
    (
        json_record_with_suffix(r'"user_id": "\ud83d\\ud83d"'),
        "user_id",
        "\ufffd\\ud83d",
    ),
    (json_record_with_suffix('"extra": {"a": 1, "a": 2}'), "event_id", "evt-1"),
    (json_record_with_suffix('"extra": ' + "9" * 3000), "latency_ms", 100),
    *(
        (
            json_record_with_suffix(f'"extra": {make_nested_json(depth)}'),
            "user_id",
            "u1",
        )
        for depth in NESTING_DEPTHS
    ),
    (
        json_record_with_suffix(
            f'"extra": {make_nested_json(990)}, "latency_ms": 2.5e2'
        ),
        "latency_ms",
        250,
    ),
    (
        json_record_with_suffix(
            rf'"extra": {make_nested_json(990)}, "user_\u0069d": "\"]"'
        ),
        "user_id",
        '"]',
    ),
    (json_record(**{"k" * 50_001: 1}), "event_id", "evt-1"),
    (json_record(extra={"k" * 50_001: 1}), "event_id", "evt-1"),
    (json_record(extra="x" * 200_000), "event_id", "evt-1"),
    (json_record(extra='"' * 50_000, latency_ms=1e16), "latency_ms", 10**16),
    (json_record(**{f"key{n}": n for n in range(20_000)}), "event_id", "evt-1"),
    (
        json_record_with_suffix(
            ", ".join(f'"key{n // 2}": {n}' for n in range(20_000))
        ),
        "user_id",
        "u1",
    ),
    (f" \t{json_record()} ", "event_id", "evt-1"),
    (json_record(timestamp="15/01/2025 10:30:00"), "event_ts", utc_time("10:30")),
    (
        json_record(timestamp="\n5/1/2025 1:2:3 "),
        "event_ts",
        utc_time("01:02:03", day=5),
    ),
    (json_record(timestamp="2025-01-15T12:30:00+02:00"), "event_ts", utc_time("10:30")),
    (json_record(timestamp="2025-01-15T10:00:00-0030"), "event_ts", utc_time("10:30")),
    (json_record(timestamp="2025-01-16T05:30:00+19:00"), "event_ts", utc_time("10:30")),
    (json_record(timestamp=" 2025-01-14 10:31-2359"), "event_ts", utc_time("10:30")),
    (json_record(timestamp="2025-01-15T11+01"), "event_ts", utc_time("10:00")),
    (json_record(timestamp="2025-01-15T10:30:00"), "event_ts", utc_time("10:30")),
    (json_record(timestamp="\xa02025-01-15 10:30Z\t"), "event_ts", utc_time("10:30")),
    (json_record(timestamp="20250115T103000Z"), "event_ts", utc_time("10:30")),
    (
        json_record(timestamp="2025-01-15T10:30:00,5"),
        "event_ts",
        utc_time("10:30:00.5"),
    ),
    (
        json_record(timestamp="2025-01-15T10:30:00.9999999Z"),
        "event_ts",
        utc_time("10:30:00.999999"),
    ),
    (json_record(timestamp="2025-01-15"), "event_ts", utc_time("00:00")),
    (json_record(timestamp="20250115"), "event_ts", utc_time("00:00")),
    (json_record(timestamp="0001-01-01"), "event_ts", datetime(1, 1, 1, tzinfo=UTC)),
    (
        json_record(timestamp=ABSENT, event_ts="2025-01-15T09:00Z"),
        "event_ts",
        utc_time("09:00"),
    ),
    (json_record(event_ts="soon"), "event_ts", utc_time("10:30")),
    (json_record(latency_ms=42), "latency_ms", 42),
    (json_record(latency_ms="150ms"), "latency_ms", 150),
    (json_record(latency_ms=" +0150 ms "), "latency_ms", 150),
    (json_record(latency_ms=""), "latency_ms", None),
    (json_record(latency_ms=" \t"), "latency_ms", None),
    (json_record(latency_ms=ABSENT), "latency_ms", None),
    (json_record(latency_ms=150.0), "latency_ms", 150),
    (json_record(latency_ms=True), "latency_ms", 1),
    (json_record(latency_ms=-(2**63)), "latency_ms", -(2**63)),
    (json_record_with_suffix('"latency_ms": 2.5e2'), "latency_ms", 250),
    (json_record_with_suffix('"latency_ms": 1000.000'), "latency_ms", 1000),
    (json_record_with_suffix('"latency_ms": 0e999999999999'), "latency_ms", 0),
    (
        json_record_with_suffix('"latency_ms": 9.223372036854775807E+18'),
        "latency_ms",
        2**63 - 1,
    ),
    (json_record(status_code=100), "status_code", 100),
    (json_record(status_code=500), "status_code", 500),
    (json_record(status_code=599.9), "status_code", 599),
    (json_record(status_code=" +0200 "), "status_code", 200),
    (json_record(status_code=None), "status_code", None),
    (json_record_with_suffix('"status_code": 599.' + "9" * 60), "status_code", 599),
    (
        json_record(processed_at="2025-01-15T12:00+01:00"),
        "processed_at",
        utc_time("11:00"),
    ),
    (
        json_record(processed_at="2025-01-16T06:00+19:00"),
        "processed_at",
        utc_time("11:00"),
    ),
    (json_record(processed_at="20250115"), "processed_at", utc_time("00:00")),
    (json_record(processed_at=1736937000), "processed_at", utc_time("10:30")),
    (json_record(processed_at=1736937000250), "processed_at", utc_time("10:30:00.25")),
    (
        json_record(processed_at="1736937000.0000006"),
        "processed_at",
        utc_time("10:30:00.000001"),
    ),
    (json_record(processed_at=2e10), "processed_at", datetime.fromtimestamp(2e10, UTC)),
    (
        json_record(processed_at=-2e10 - 1000),
        "processed_at",
        datetime.fromtimestamp(-2e7 - 1, UTC),
    ),
    (json_record_with_suffix('"processed_at": 1e-999999999'), "processed_at", EPOCH),
    (json_record(processed_by=""), "processed_by", ""),
]

MALFORMED_LINES = [
    "",
    " ",
    "not json",
    json_record()[:-1],
    json_record() * 2,
    json_record() + " x",
    json_record() + "]",
]
MALFORMED_LINES += [
    f"{json_record()},{json_record()}",
    f"{json_record()},1]",
    json_record().replace('"', "'"),
    "{,}",
]
MALFORMED_LINES += [
    "\ufeff" + json_record(),
    "\xa0" + json_record(),
    json_record() + "\x0c",
]
MALFORMED_LINES += [
    json_record_with_suffix(suffix)
    for suffix in ("", '"a": NaN', '"a": 01', '"a": 1.', '"a": "\t"')
]
MALFORMED_LINES += [
    json_record_with_suffix('"a": 0' + "1" * 2000),
    json_record_with_suffix("1" * 2000 + ": 1"),
]

INVALID_TIMESTAMPS = [
    "bad",
    "",
    "2025",
    "10:30:00",
    "2025-1-5",
    "2025-0115",
    "2025-W03-3",
    "2025-01-15Z",
]
INVALID_TIMESTAMPS += [
    "2025-02-29",
    "2025-01-15T24:00:00Z",
    "2025-01-15T10:30:60Z",
    "2025-01-15T10:30.5",
]
INVALID_TIMESTAMPS += [
    "2025-01-15T10:30:00 PST",
    "2025-01-15T10:30:00+24:00",
    "2025-01-15T10:30:00+01:60",
]
INVALID_TIMESTAMPS += [
    "31/02/2025 10:30:00",
    "01/15/2025 10:30:00",
    "15/01/25 10:30:00",
    "15/01/2025",
]
INVALID_TIMESTAMPS += [
    "15/01/2025 10:30:00.5",
    "0000-01-01",
    "9999-12-31T23:00:00-02:00",
]

DEEPLY_NESTED_LINES = [
    json_record_with_suffix(f'"status_code": {make_nested_json(depth)}')
    for depth in NESTING_DEPTHS
]
MALFORMED_FRAGMENTS = [
    "1,",
    "1 2",
    "01",
    '"a":1',
    "{1:1}",
    '{"a"}',
    "[}",
    "1]",
    '"\\x"',
    "nul",
]
MALFORMED_NESTED_LINES = [
    json_record_with_suffix(f'"extra": {make_nested_json(990, fragment)}')
    for fragment in MALFORMED_FRAGMENTS
]

REJECTED_CASES = [
    *((text, ["json:malformed"]) for text in MALFORMED_LINES),
    *(
        (text, ["json:not_object"])
        for text in (f"[{json_record()}]", "null", "3", '"{}"', "7" * 2000)
    ),
    (json_record(event_id=ABSENT), ["event_id:missing"]),
    (json_record(event_id=None), ["event_id:missing"]),
    (json_record(event_id=123), ["event_id:type"]),
    (json_record(user_id=["u1"]), ["user_id:type"]),
    (json_record(timestamp=12345), ["timestamp:type"]),
    (json_record(timestamp=20250115), ["timestamp:type"]),
    (json_record(timestamp=None, event_ts="2025-01-15"), ["timestamp:missing"]),
    *(
        (json_record(timestamp=text), ["timestamp:format"])
        for text in INVALID_TIMESTAMPS
    ),
    *(
        (json_record(service=name), ["service:enum"])
        for name in ("AUTH", "", "auth ", "billing", 4, [])
    ),
    (json_record(event_type="other"), ["event_type:enum"]),
    (json_record(event_type=2), ["event_type:type"]),
    *(
        (json_record(latency_ms=value), ["latency_ms:format"])
        for value in (
            "ms",
            "150MS",
            "1msms",
            "1.5ms",
            "150.0",
            "1_000",
            "\uff14",
            "- 1",
            150.5,
        )
    ),
    (json_record_with_suffix('"latency_ms": 1e-400'), ["latency_ms:format"]),
    (json_record_with_suffix('"latency_ms": 1e999'), ["latency_ms:range"]),
    (json_record_with_suffix('"latency_ms": ' + "1" * 2000), ["latency_ms:range"]),
    *(
        (json_record(latency_ms=value), ["latency_ms:range"])
        for value in (2**63, f"{2**63}ms", 10**50)
    ),
    (json_record(latency_ms={"value": 1}), ["latency_ms:type"]),
    *(
        (json_record(status_code=n), ["status_code:range"])
        for n in (99, 600, True, "9" * 30, 1e300)
    ),
    *(
        (json_record(status_code=text), ["status_code:format"])
        for text in ("", "OK", "200.0", "200ms")
    ),
    (json_record(status_code=[200]), ["status_code:type"]),
    *((text, ["status_code:type"]) for text in DEEPLY_NESTED_LINES),
    *(
        (text, ["json:malformed"])
        for text in (*MALFORMED_NESTED_LINES, "[" * 1000, "[" * 100_000)
    ),
    ("[" * 5000 + "]" * 5000, ["json:not_object"]),
    *(
        (json_record(processed_at=n), ["processed_at:format"])
        for n in (3e14, 1e300, "1e9", True)
    ),
    (json_record(processed_at="15/01/2025 10:30:00"), ["processed_at:format"]),
    (
        json_record(processed_at=None, processed_by=None),
        ["processed_at:format", "processed_by:type"],
    ),
    (
        json_record(timestamp="bad", user_id=ABSENT),
        ["timestamp:format", "user_id:missing"],
    ),
    (
        "{}",
        [
            "event_id:missing",
            "timestamp:missing",
            "event_type:missing",
            "user_id:missing",
        ],
    ),
]


@pytest.fixture(scope="module", params=["ansi", "lenient", "indented"])
def verdicts(spark, request):
    """Map each case's line to its validated row. Indented lines bypass the flat JSON fast path."""
    raw_lines = [case[0] for case in ACCEPTED_CASES + REJECTED_CASES]
    indent = " " if request.param == "indented" else ""
    with temporary_settings(
        spark, {"spark.sql.ansi.enabled": str(request.param != "lenient")}
    ):
        lines_df = make_lines_df(spark, (indent + text for text in raw_lines))
        validated_rows = validate_lines(lines_df).toArrow().to_pylist()
    assert len(validated_rows) == len(raw_lines)
    return {raw_lines[row["line_id"]]: row for row in validated_rows}


@pytest.mark.parametrize(
    ("text", "column", "value"), ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_accepts_valid_line(verdicts, text, column, value):
    assert (verdicts[text]["errors"], verdicts[text][column]) == ([], value)


@pytest.mark.parametrize(
    ("text", "errors"), REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_rejects_invalid_line(verdicts, text, errors):
    assert (verdicts[text]["errors"], verdicts[text]["event_type"]) == (errors, None)


def test_splits_valid_and_rejected_lines_using_custom_services(spark):
    lines_df = make_lines_df(
        spark, [json_record(), json_record(service="it's new"), "oops"]
    )
    validated_df = validate_lines(lines_df, services=["it's new"])
    assert values(get_valid_events(validated_df), "line_id", "service") == [
        (1, "it's new")
    ]
    assert values(get_rejected_lines(validated_df), "line_id", "raw") == [
        (0, json_record()),
        (2, "oops"),
    ]


def test_only_valid_lines_preserve_source_lineage(spark):
    valid_lines = [
        json_record(processed_by="relay"),
        json_record(processed_at="2025-01-15"),
    ]
    validated_df = validate_lines(
        make_lines_df(
            spark, [*valid_lines, json_record(processed_by="relay", user_id=None)]
        )
    )
    assert values(
        with_lineage(validated_df, RUN_LINEAGE),
        "line_id",
        "processed_at",
        "processed_by",
    ) == [
        (0, RUN_LINEAGE.processed_at, "relay"),
        (1, utc_time("00:00"), RUN_LINEAGE.processed_by),
        (2, RUN_LINEAGE.processed_at, RUN_LINEAGE.processed_by),
    ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    return ("object", value) if isinstance(value, dict) else ("not_object", None)


@pytest.fixture(scope="module")
def damaged_lines():
    rng = random.Random(7)
    seed_lines = [
        json_record(),
        json_record().replace(" ", ""),
        json_record(extra=[1.5e3, {"k": None}], user_id='"\\'),
    ]
    fragments = [*"{}[]\",:\\ \t0-.eE'nu/\x00\x7f\xe9", "null", '"user_id":', '"x"', ""]
    mutated_lines = []
    for _ in range(6000):
        text = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 1, 1, 4, 200]) :]
            )
        mutated_lines.append(text)
    return mutated_lines


@pytest.mark.parametrize(
    "opening", ["{", '{"twice":1,"twice":2,'], ids=["parsed", "walked"]
)
def test_decoding_matches_stdlib_json_parser(spark, damaged_lines, opening):
    damaged_lines = [text.replace("{", opening, 1) for text in damaged_lines]
    decoded_df = decode_records(make_lines_df(spark, damaged_lines))
    actual = values(
        decoded_df.selectExpr(
            "line_id", "outcome", "sort_array(map_keys(record)) AS keys"
        )
    )
    for line_id, outcome, keys in actual:
        expected, fields = parse_strict_json(damaged_lines[line_id])
        assert (outcome, keys) == (expected, None if fields is None else sorted(fields))


def test_validation_matches_stdlib_json_parser(spark, damaged_lines):
    validated_df = validate_lines(make_lines_df(spark, damaged_lines))
    for text, errors, user_id in values(validated_df, "raw", "errors", "user_id"):
        outcome, fields = parse_strict_json(text)
        if fields is None:
            assert errors == [f"json:{outcome}"], text
        else:
            assert ("user_id:missing" in errors) == (
                fields.get("user_id") is None
            ), text
            assert not any(error.startswith("json:") for error in errors), text
            assert errors or user_id == fields["user_id"], text


def test_reports_handle_deeply_nested_values(spark):
    lines_df = make_lines_df(spark, DEEPLY_NESTED_LINES)
    type_counts = values(
        schema_drift(decode_records(lines_df)), "field_name", "json_type", "line_count"
    )
    assert ("status_code", "object", len(DEEPLY_NESTED_LINES)) in type_counts
    patterns = cluster_rejected_lines(validate_lines(lines_df)).collect()
    assert sum(row.line_count for row in patterns) == len(DEEPLY_NESTED_LINES)
    assert DEEPLY_NESTED_LINES[-1] in {row.example for row in patterns}


def test_schema_drift_infers_json_type_of_arbitrary_values(spark):
    rng = random.Random(8)
    scalars = [
        None,
        True,
        0,
        10**40,
        0.001,
        1000.0,
        1e-300,
        1234567890.123,
        "",
        "\N{SNOWMAN}",
    ]

    def make_random_value(depth):
        children = [
            make_random_value(depth - 1)
            for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        keys = rng.sample(
            ["", "a", "A", "b.c", "`", "\uff5e", "\U0001f600"], len(children)
        )
        return rng.choice(
            [rng.choice(scalars), children, dict(zip(keys, children, strict=True))]
        )

    fields = {f"key{n:04d}": make_random_value(4) for n in range(2000)}
    lines_df = make_lines_df(
        spark, (json.dumps({key: value}) for key, value in fields.items())
    )
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = [
        (key, json_types.get(type(value), "number")) for key, value in fields.items()
    ]
    assert (
        values(schema_drift(decode_records(lines_df)), "field_name", "json_type")
        == expected
    )


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.from_regex(
            r"-?(0|[1-9][0-9]{0,20})(\.[05]{1,4})?([eE][-+]?1?[0-9])?", fullmatch=True
        ),
        min_size=60,
        unique=True,
    )
)
def test_latency_is_parsed_without_precision_loss(spark, number_literals):
    lines_df = make_lines_df(
        spark,
        [json_record_with_suffix(f'"latency_ms": {text}') for text in number_literals],
    )
    for line_id, latency, errors in values(
        validate_lines(lines_df), "line_id", "latency_ms", "errors"
    ):
        number = Decimal(number_literals[line_id])
        if number != int(number):
            assert errors == ["latency_ms:format"]
        elif -(2**63) <= number < 2**63:
            assert latency == number
        else:
            assert errors == ["latency_ms:range"]
