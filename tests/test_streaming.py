"""Tests for streaming jobs. Each `run` stops its queries, so the next resumes from the checkpoint."""

import logging
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulselake.functions.times import SECOND
from pulselake.plans import settlement
from pulselake.schemas import EVENTS, LINES
from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.tables import Table
from pulselake.streaming import alerts, ingestion, producers, windows
from tests.builders import (
    RUN_LINEAGE,
    make_arrow_table,
    utc_time,
    event,
    make_line,
    json_record,
    values,
)
from tests.stops import stopping


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feeding(spark, tmp_path):
    """Return a factory that builds a job on an empty source table and a function to append rows."""

    def build_job(job_builder, schema):
        source_table = Table(spark, str(tmp_path / "feed"), schema)
        source_table.create()
        file_ids = count()

        def append_rows(*rows):
            pq.write_table(make_arrow_table(schema, rows), tmp_path / "next")
            (tmp_path / "next").rename(f"{source_table.path}/{next(file_ids)}.parquet")

        job = job_builder(
            source_table.read_stream(), str(tmp_path / "out"), str(tmp_path / "state")
        )
        return job, append_rows

    return build_job


def count_state_rows(queries):
    return sum(
        op.numRowsTotal for query in queries for op in query.lastProgress.stateOperators
    )


def make_start_event(event_id, event_time, **overrides):
    return event(event_id, event_time, event_type="request_started", **overrides)


def test_crash_between_table_writes_creates_no_duplicates(feeding):
    job, append_rows = feeding(ingestion.stream_ingest, LINES)
    valid_table = job.warehouse.events_valid
    invalid_table = job.warehouse.events_invalid
    append_rows(make_line(1, json_record()), make_line(2, "made-up garbage"))
    with pytest.raises(StreamingQueryException), stopping(Files, "move", after=2):
        job.run()
    assert (valid_table.read().count(), invalid_table.read().count()) == (1, 0)

    append_rows(make_line(3, json_record(), received_at=utc_time("00:00", 16)))
    job.run()
    assert values(valid_table.read(), "line_id", "run_no") == [(1, 1), (3, 2)]
    assert values(invalid_table.read(), "line_id", "errors") == [
        (2, ["json:malformed"])
    ]
    assert [day.day for day in valid_table.dates()] == [15, 16]


def test_streaming_upsert_merges_duplicates_regardless_of_lateness(feeding):
    job, append_rows = feeding(ingestion.stream_upsert_events, EVENTS)
    (query,) = job.start(SECOND)
    for day in (10, 12, 1):
        append_rows(event("a", utc_time("10:00", day)))
        query.processAllAvailable()
    query.stop()
    assert values(job.warehouse.events.read(), "event_ts", "copy_count") == [
        (utc_time("10:00", 12), 3)
    ]


def test_deduplication_keeps_latest_record_per_hour_and_evicts_state(feeding):
    job, append_rows = feeding(windows.stream_deduplicate, EVENTS)
    deduplicated_table = job.warehouse.windowed_events
    append_rows(event("a", "10:50"), event("b", "10:55"))
    assert count_state_rows(job.run()) == 2
    append_rows(
        event("a", "10:56"),
        event("b", "10:47", processed_at=utc_time("10:57")),
        event("b", "10:59", processed_at=utc_time("11:09:00.000001")),
        event("a", "11:30"),
    )
    assert count_state_rows(job.run()) == 1
    closed_window_rows = values(deduplicated_table.read(), "event_id", "event_ts")
    assert closed_window_rows == [("a", utc_time("10:56")), ("b", utc_time("10:55"))]
    job.drain()
    assert deduplicated_table.read().count() == 3
    assert values(job.warehouse.events_set_aside.read(), "event_ts") == [
        (utc_time("10:59"),)
    ]
    with pytest.raises(RuntimeError, match="drained"):
        job.run()


def test_minute_window_stays_open_for_earliest_on_time_event(feeding):
    job, append_rows = feeding(windows.stream_minute_metrics, EVENTS)
    arrival = {"processed_at": utc_time("10:10:59.999999")}
    append_rows(event("ahead", "10:20:59.999999", **arrival))
    job.run()
    append_rows(
        event("behind", "10:00:59.999999", **arrival), event("out of order", "09:00")
    )
    job.drain()
    quarantined_rows = values(
        job.warehouse.events_set_aside.read(), "event_id", "reason"
    )
    assert quarantined_rows == [("out of order", "delayed")]
    assert values(job.warehouse.metrics.read(), "event_hour", "event_minute") == [
        (10, 0),
        (10, 20),
    ]


@pytest.mark.parametrize("mode", ["run", "start"])
def test_delayed_file_is_quarantined_counted_and_reconciled(feeding, caplog, mode):
    caplog.set_level(logging.INFO, "pulselake")
    job, append_rows = feeding(windows.stream_minute_metrics, EVENTS)
    warehouse = job.warehouse
    late_event = event("late", "11:00", processed_at=utc_time("12:00"))
    early_event = event("early", "12:00", processed_at=utc_time("10:00"))
    first_batch = [
        event("a", "10:00"),
        event("b", "10:00", service=None),
        late_event,
        event("clock", "12:00"),
    ]
    delayed_batch = [
        event("c", "10:00", latency_ms=400),
        event("d", "10:01", service=None),
        early_event,
    ]
    active_queries = job.start(SECOND) if mode == "start" else []
    for rows in (first_batch, delayed_batch):
        append_rows(*rows)
        for query in active_queries or job.run():
            query.processAllAvailable()
    for query in active_queries:
        query.stop()
    assert values(warehouse.stream_intake.read()) == [(1, 4, 1, 1), (2, 3, 3, 0)]
    assert "batch 2: set aside 3 of 3 rows" in caplog.text

    settlement.settle_stream_metrics(warehouse, RUN_LINEAGE, drained=False)
    assert values(settlement.read_settled_metrics(warehouse)) == [
        ("auth", utc_time("10:00"), 2, 250, 0, 1)
    ]
    with pytest.raises(settlement.RowCountMismatchError):
        settlement.check_stream_row_counts(warehouse)
    job.drain()
    changed_dates = [
        settlement.settle_stream_metrics(warehouse, RUN_LINEAGE, drained=True)
        for _ in range(2)
    ]
    assert changed_dates == [[utc_time("10:00").date()], []]
    settled_metrics = values(
        settlement.read_settled_metrics(warehouse), "bucket_start", "request_count"
    )
    assert settled_metrics == [
        (utc_time("10:00"), 2),
        (utc_time("11:00"), 1),
        (utc_time("12:00"), 2),
    ]


def test_replayed_batch_does_not_duplicate_alerts(feeding, tmp_path):
    job, append_rows = feeding(alerts.stream_error_alerts, EVENTS)
    errors = [event(f"bad{n}", "10:00", status_code=500) for n in range(3)]
    successes = [event(f"ok{n}", "10:01") for n in range(12)]
    append_rows(
        *errors, *successes, event("one too many", "10:10"), event("clock", "11:00")
    )
    job.run()
    # Simulate a crash after the alerts are written but before Spark commits the batch.
    for commit_file in (tmp_path / "state" / "error_alerts" / "commits").glob("*1*"):
        commit_file.unlink()
    job.drain()
    alert_rows = values(job.warehouse.error_alerts.read(), "window_start", "error_rate")
    assert alert_rows == [(utc_time("09:50"), 0.2), (utc_time("09:55"), 0.2)]


def test_lines_to_metrics_populates_all_tables(feeding):
    job, append_rows = feeding(windows.stream_lines_to_metrics, LINES)
    late_record = json_record(event_id="late", timestamp="2025-01-15")
    append_rows(
        make_line(1, json_record()), make_line(2, ""), make_line(3, late_record)
    )
    job.run()
    append_rows(
        make_line(
            4, json_record(timestamp="2025-01-15T10:31Z", processed_at="2020-01-01")
        )
    )
    job.drain()
    warehouse = job.warehouse
    assert [table.read().count() for table in warehouse.core_tables] == [3, 1, 1, 1]
    assert values(warehouse.metrics.read(), "event_minute", "request_count") == [
        (31, 1)
    ]
    assert values(warehouse.events_set_aside.read(), "event_id") == [("late",)]


def test_request_start_matches_end_within_one_minute_across_batches(feeding):
    job, append_rows = feeding(alerts.stream_unfinished_requests, EVENTS)
    append_rows(
        event("end", "10:01:30"), make_start_event("too early", "10:00:29.999999")
    )
    job.run()
    arrival = {"processed_at": utc_time("10:05")}
    append_rows(
        make_start_event("just in time", "10:00:30", **arrival),
        make_start_event("same instant", "10:01:30", **arrival),
        make_start_event("after the end", "10:01:30.000001", **arrival),
        make_start_event("other user", "10:01", user_id="", **arrival),
        make_start_event("no service", "10:01", service=None, **arrival),
        event("clock", "11:00"),
    )
    job.run()
    unfinished_table = job.warehouse.unfinished_requests
    unfinished_ids = values(unfinished_table.read(), "event_id")
    assert unfinished_ids == [("after the end",), ("other user",), ("too early",)]
    append_rows(make_start_event("last", "11:01"))
    assert count_state_rows(job.drain()) == 0
    assert unfinished_table.read().count() == 4


def test_hourly_quality_is_published_immediately_and_updated_by_late_data(feeding):
    job, append_rows = feeding(producers.stream_quality_monitor, LINES)
    columns = ["hour_start", "line_count", "reject_rate", "parse_error_rate"]
    append_rows(make_line(1, "[]", producer=None))
    job.run()
    assert values(job.warehouse.producer_quality.read(), *columns) == [
        (utc_time("10:00"), 1, 1.0, 0.0)
    ]
    append_rows(make_line(3, json_record(), received_at=utc_time("12:00")))
    job.run()
    append_rows(make_line(2, "", producer=None))
    assert count_state_rows(job.run()) == 0
    assert values(job.warehouse.producer_quality.read(), *columns) == [
        (utc_time("10:00"), 2, 1.0, 0.5),
        (utc_time("12:00"), 1, 0.0, 0.0),
    ]


def test_ongoing_producer_silence_is_published(feeding):
    job, append_rows = feeding(producers.stream_silent_producers, LINES)

    def run_and_get_silences(*arrivals):
        append_rows(
            *(
                make_line(0, "", producer=name, received_at=time)
                for name, time in arrivals
            )
        )
        job.run()
        return values(producers.producer_silences(job.warehouse.producer_status.read()))

    last_seen = utc_time("10:00")
    resumed_at = utc_time("08:00", 16)
    assert run_and_get_silences(("p", last_seen), (None, utc_time("10:30"))) == []
    assert run_and_get_silences((None, utc_time("10:30:00.000001"))) == [
        ("p", last_seen, None)
    ]
    assert run_and_get_silences() == [("p", last_seen, None)]
    assert run_and_get_silences(("p", resumed_at)) == [("p", last_seen, resumed_at)]
