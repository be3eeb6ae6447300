"""Tests for deduplication, per-minute metrics and the four lookups against known results."""

from datetime import datetime, timedelta, timezone
from itertools import permutations

import pytest
from pyspark.errors import SparkRuntimeException

from pulselake.functions.measures import checked_bigint
from pulselake.operators import lookups
from pulselake.operators.dedup import deduplicate_events
from pulselake.operators.metrics import (
    aggregate_bucket_state,
    keyed_metrics,
    minute_metrics,
)
from pulselake.schemas import METRIC_VALUES
from pulselake.session import temporary_settings
from tests.builders import utc_time, event, make_df, values


@pytest.fixture(scope="module")
def events(spark):
    failure_fields = {
        "service": "catalog",
        "event_type": "request_failed",
        "status_code": 503,
    }
    return make_df(
        spark,
        [
            event("e1", "10:00"),
            event("e2", "10:05", latency_ms=200, status_code=500),
            event("e3", "11:00", latency_ms=None, **failure_fields),
        ],
    )


def test_dedup_keeps_entire_latest_record_regardless_of_input_order(spark):
    duplicates = [
        {
            "event_ts": utc_time("10:00"),
            "latency_ms": 900,
            "processed_at": utc_time("23:00"),
        },
        {"event_ts": utc_time("10:01"), "service": None},
        {"event_ts": utc_time("10:01"), "latency_ms": None},
    ]
    rows = [
        event(str(n), **fields)
        for n, ordering in enumerate(permutations(duplicates))
        for fields in ordering
    ]
    deduplicated_df = deduplicate_events(make_df(spark, rows * 2))
    assert (
        values(deduplicated_df, "event_ts", "service", "latency_ms")
        == [(utc_time("10:01"), "auth", None)] * 6
    )


def test_metrics_exclude_event_when_latest_record_has_null_service(spark):
    rows = [event("a"), event("b"), event("c", service="catalog")]
    rows.append(event("a", "10:31", service=None))
    assert values(minute_metrics(deduplicate_events(make_df(spark, rows)))) == [
        ("auth", "2025-01-15", 10, 30, 1, 100.0, 0.0),
        ("catalog", "2025-01-15", 10, 30, 1, 100.0, 0.0),
    ]


def test_non_2xx_status_counts_as_error(spark):
    rows = [event(str(code), status_code=code) for code in (199, 200, 299, 300, None)]
    assert values(minute_metrics(make_df(spark, rows)), "error_rate") == [(0.4,)]


def test_null_latency_is_zero_in_minute_metrics_but_ignored_in_aggregate_metrics(spark):
    df = make_df(spark, [event(str(ms), latency_ms=ms) for ms in (100, 200, None)])
    assert values(minute_metrics(df), "avg_latency_ms") == [(100.0,)]
    assert values(lookups.aggregate_metrics(df), "avg_latency_ms") == [(150.0,)]


def test_latency_sum_does_not_silently_overflow(spark):
    df = make_df(spark, [event(event_id, latency_ms=2**63 - 1) for event_id in "abc"])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert values(minute_metrics(df), *METRIC_VALUES) == [(3, float(2**63), 0.0)]
        with pytest.raises(SparkRuntimeException, match="exceeds 64 bits"):
            aggregate_bucket_state(df).select(checked_bigint("latency_sum")).collect()


def test_pre_epoch_timestamps_round_down_to_minute(spark):
    df = make_df(
        spark, [event("old", datetime.fromisoformat("1969-12-31T23:59:59.5Z"))]
    )
    assert values(minute_metrics(df))[0][1:4] == ("1969-12-31", 23, 59)


def test_row_keys_sort_newest_first(spark):
    timestamps = [
        datetime.fromisoformat(text)
        for text in ("2026-03-17T14:30Z", "2025-03-01T10:05Z")
    ]
    keyed_df = keyed_metrics(
        aggregate_bucket_state(
            make_df(spark, [event(str(ts), ts) for ts in timestamps])
        )
    )
    assert values(keyed_df, "row_key", "bucket_start") == [
        ("auth#7973-96-82T85:69", timestamps[0]),
        ("auth#7974-96-98T89:94", timestamps[1]),
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["e1", "e2", "e3"]),
        ({"service": "auth"}, ["e1", "e2"]),
        ({"event_type": "request_failed"}, ["e3"]),
        ({"start_ts": utc_time("10:00"), "end_ts": utc_time("10:05")}, ["e1", "e2"]),
        ({"start_ts": datetime(2025, 1, 15, 10, 0, 0, 1)}, ["e2", "e3"]),
        (
            {"end_ts": utc_time("10:00").astimezone(timezone(timedelta(hours=-11)))},
            ["e1"],
        ),
        ({"start_ts": utc_time("11:00"), "end_ts": utc_time("10:00")}, []),
    ],
)
def test_list_events(events, filters, expected):
    assert [
        row[0] for row in values(lookups.list_events(events, **filters))
    ] == expected


@pytest.mark.parametrize(
    ("event_id", "found"), [("e1", 1), ("E1", 0), ("", 0), ("e1' OR '1", 0)]
)
def test_get_event(events, event_id, found):
    assert lookups.get_event(events, event_id).count() == found


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ((), (None, 3, 150.0, 2 / 3)),
        (("auth",), ("auth", 2, 150.0, 0.5)),
        (("auth", utc_time("10:00"), utc_time("10:03")), ("auth", 1, 100.0, 0.0)),
        (("catalog",), ("catalog", 1, 0.0, 1.0)),
        (("search",), ("search", 0, 0.0, 0.0)),
    ],
)
def test_aggregate_metrics(events, arguments, expected):
    assert values(lookups.aggregate_metrics(events, *arguments)) == [expected]


def test_list_metrics_filters_by_bucket_start(events):
    result = lookups.list_metrics(
        minute_metrics(events), "auth", utc_time("10:00:30"), utc_time("10:05")
    )
    assert values(result, "bucket_start") == [(utc_time("10:05"),)]


def test_lookups_reject_unknown_service_or_event_type(events):
    for lookup in (lookups.list_events, lookups.aggregate_metrics):
        with pytest.raises(ValueError, match="unknown service"):
            lookup(events, service="")
    with pytest.raises(ValueError, match="unknown service"):
        lookups.list_metrics(minute_metrics(events), service="AUTH")
    with pytest.raises(ValueError, match="unknown event_type"):
        lookups.list_events(events, event_type="ping")
