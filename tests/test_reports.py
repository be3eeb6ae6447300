"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from pulselake.operators import metrics
from pulselake.operators.validation import validate_lines
from pulselake.plans.migration import read_evolved
from pulselake.reports import capacity, delivery, event_audits, feed_quality, health
from pulselake.schemas import EXTENDED_EVENTS, LINES
from tests.builders import (
    utc_time,
    event,
    make_df,
    make_line,
    make_lines_df,
    json_record,
    values,
)


def make_request_events(service, time, statuses, **overrides):
    return [
        event("e", time, service=service, status_code=code, **overrides)
        for code in statuses
    ]


def test_recent_metrics_returns_latest_buckets_per_service(spark):
    rows = [event("e", time) for time in ("09:59", "10:00", "10:00:59", "10:05")]
    state = metrics.aggregate_bucket_state(
        make_df(spark, [*rows, event("e", "08:00", service="search")])
    )
    recent_df = metrics.recent_metrics(metrics.keyed_metrics(state), 2)
    assert values(recent_df, "row_key", "recency", "request_count") == [
        ("auth#7974-98-84T89:94", 1, 1),
        ("auth#7974-98-84T89:99", 2, 2),
        ("search#7974-98-84T91:99", 1, 1),
    ]


def test_schema_evolution_fills_added_columns_with_defaults(spark, tmp_path):
    new_rows = [
        event("b", region="", attempt=3, tags=[None]),
        event("c", client={"platform": "ios"}),
    ]
    for df in (make_df(spark, [event("a")]), make_df(spark, new_rows, EXTENDED_EVENTS)):
        df.write.mode("append").parquet(str(tmp_path))
    evolved_df = read_evolved(spark, str(tmp_path))
    assert values(
        evolved_df, "event_id", "region", "attempt", "client.platform", "tags"
    ) == [
        ("a", "unknown", 1, None, []),
        ("b", "", 3, None, [None]),
        ("c", "unknown", 1, "ios", []),
    ]


def test_quality_report_counts_lines_events_and_missing_values(spark):
    valid_lines = [
        json_record(),
        json_record(latency_ms=None),
        json_record(event_id="b", service=None, latency_ms=""),
    ]
    validated_df = validate_lines(
        make_lines_df(spark, [*valid_lines, "not json", "[]"])
    )
    report = values(feed_quality.quality_report(validated_df))
    assert report == [(date(2025, 1, 15), 5, 3, 2, 2, 2 / 5, 1 / 5, 2 / 3, 1 / 3)]


def test_key_skew_includes_empty_partitions(spark):
    # The MD5 of "a" begins with 0cc175b9, and that of "b" with 92eb5ffe.
    skew_df = capacity.key_skew(
        make_df(spark, map(event, "aaab")), ["event_id"], buckets=4
    )
    bucket_loads = values(skew_df, "bucket", "row_count", "load_share", "load_factor")
    assert bucket_loads == [
        (0, 0, 0, 0),
        (1, 3, 0.75, 3),
        (2, 1, 0.25, 1),
        (3, 0, 0, 0),
    ]


def test_freshness_excludes_pending_and_clock_skewed_rows(spark):
    loaded_at = {"09:50": "10:00", "10:05": "10:20", "09:00": "10:25", "11:00": "10:10"}
    history = make_df(
        spark,
        [event("e", ts, processed_at=utc_time(loaded_at[ts])) for ts in loaded_at],
    )
    assert values(
        delivery.freshness(history, utc_time("09:45"), utc_time("10:30"))
    ) == [
        (utc_time("10:00"), "auth", utc_time("09:50"), 600),
        (utc_time("10:15"), "auth", utc_time("09:50"), 1500),
        (utc_time("10:30"), "auth", utc_time("10:05"), 1500),
    ]


def test_producer_lag_includes_null_producer_group(spark):
    arrivals = [
        ("p1", "10:29:50"),
        ("p1", "10:30:10"),
        ("p1", "10:50"),
        (None, "10:40"),
    ]
    lines = [
        make_line(0, json_record(), producer=name, received_at=utc_time(time))
        for name, time in arrivals
    ]
    lag_df = delivery.producer_lag(
        validate_lines(make_df(spark, [*lines, make_line(1, "")], LINES))
    )
    assert values(lag_df) == [
        (None, 1, 0, 0, 600, 600, 600),
        ("p1", 3, 1, 1, 10, pytest.approx(10 + 0.98 * 1190), 1200),
    ]


def test_backlog_counts_events_awaiting_ingestion(spark):
    loaded_at = {
        "10:00:10": "10:00:50",
        "10:00:20": "10:03",
        "10:01": "10:03",
        "10:09": "10:02",
    }
    history = make_df(
        spark,
        [event("e", ts, processed_at=utc_time(loaded_at[ts])) for ts in loaded_at],
    )
    assert values(delivery.ingest_backlog(history)) == [
        ("auth", utc_time("10:00"), 2, 1, 1),
        ("auth", utc_time("10:01"), 1, 0, 2),
        ("auth", utc_time("10:03"), 0, 2, 0),
    ]


def test_worst_services_uses_last_hour_and_breaks_ties_by_name(spark):
    rows = make_request_events("search", "10:00", [500, 200]) + make_request_events(
        "auth", "11:00", [302, None]
    )
    rows += make_request_events("catalog", "10:30", [200]) + make_request_events(
        "catalog", "09:59:59", [500]
    )
    rows += make_request_events("payments", "10:30", [200]) + make_request_events(
        None, "10:30", [500]
    )
    assert values(health.worst_services(make_df(spark, rows), utc_time("11:00"))) == [
        (1, "auth", 2, 1, 0.5),
        (2, "search", 2, 1, 0.5),
        (3, "catalog", 1, 0, 0),
    ]


def test_trends_compare_each_hour_with_previous_hour_and_daily_baseline(spark):
    rows = make_request_events("auth", "08:00", [200, 200, 200, 500])
    rows += make_request_events("auth", "10:00", [200] * 4, latency_ms=150)
    rows += make_request_events("auth", "11:00", [500, 500, 500, 200], latency_ms=200)
    assert [row[1:] for row in values(health.service_trends(make_df(spark, rows)))] == [
        (utc_time("08:00"), 4, 100, 0.25, None, None, None, None, False, False),
        (utc_time("10:00"), 4, 150, 0, None, None, 100, 0.25, False, False),
        (utc_time("11:00"), 4, 200, 0.75, 150, 0, 125, 0.125, True, True),
    ]


def test_only_server_errors_consume_error_budget(spark):
    rows = make_request_events("auth", utc_time("10:00", 1), [200, 404, None, 200, 200])
    rows += make_request_events("auth", utc_time("10:00", 2), [500, 503, 599, 200])
    assert values(health.error_budget(make_df(spark, rows), objective=0.75)) == [
        ("auth", date(2025, 1, 1), 4, 0, 0, 1),
        ("auth", date(2025, 1, 2), 4, 3, 3, -0.5),
    ]


def test_error_correlation_includes_newly_allowed_services(spark):
    hourly_statuses = {
        "auth": [200, 500, 200],
        "search": [500, 200, 500],
        "shipping": [200, 500, 200],
    }
    rows = [
        event("e", f"1{hour}:00", service=service, status_code=status)
        for service, statuses in hourly_statuses.items()
        for hour, status in enumerate(statuses)
    ]
    assert values(health.error_correlation(make_df(spark, rows))) == [
        ("auth", "search", 3, pytest.approx(-1)),
        ("auth", "shipping", 3, pytest.approx(1)),
        ("search", "shipping", 3, pytest.approx(-1)),
    ]


def test_duplicate_report_flags_ties_only_at_latest_timestamp(spark):
    rows = [event("resent"), event("resent", processed_by="other"), event("single")]
    rows += [event("tied"), event("tied", service=None)]
    rows += [
        event("settled"),
        event("settled", service=None),
        event("settled", "10:31"),
    ]
    report = event_audits.duplicate_report(make_df(spark, rows))
    assert values(report, "event_id", "copy_count", "version_count", "tied") == [
        ("resent", 2, 1, False),
        ("settled", 3, 3, False),
        ("tied", 2, 2, True),
    ]
