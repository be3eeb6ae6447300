"""Backtests of the streaming jobs, each returning the job's output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import HOUR, floor_time, timestamp_literal
from pulselake.plans import settlement
from pulselake.queries.common import RUN_LINEAGE
from pulselake.schemas import EVENT_FIELDS, EVENTS, METRIC_VALUES, MINUTE_KEY
from pulselake.sources.datasets import read_dataset, read_event_lines
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming import alerts, ingestion, producers, windows
from pulselake.streaming.backtest import JobBuilder, backtest


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested line, labeled with its target table."""
    warehouse = _backtest_on_lines(spark, data_dir, ingestion.stream_ingest)
    valid = warehouse.events_valid.read().selectExpr(
        "line_id", "'events_valid' AS target_table", *EVENT_FIELDS
    )
    invalid = warehouse.events_invalid.read().selectExpr(
        "line_id", "'events_invalid' AS target_table", "raw", "errors"
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def stream_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed history and return the events table with each id's delivery count."""
    warehouse = _backtest_on_events(
        spark, data_dir, "event_history", ingestion.stream_upsert_events
    )
    return warehouse.events.read().select(*EVENTS, "copy_count")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest on-time record for each event in each hourly window."""
    warehouse = _backtest_on_events(
        spark, data_dir, "event_history", windows.stream_deduplicate
    )
    return warehouse.windowed_events.read().select("window_start", *EVENTS)


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute metrics for on-time events."""
    warehouse = _backtest_on_events(
        spark, data_dir, "stored_events", windows.stream_minute_metrics
    )
    return warehouse.metrics.read().select(*MINUTE_KEY, *METRIC_VALUES)


def settle_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute metrics reconciled for late data after one hour's file arrives last."""
    events = read_dataset(spark, data_dir, "stored_events")
    is_delayed = floor_time("processed_at", HOUR) == timestamp_literal(
        datetime(2025, 3, 1, 10)
    )
    warehouse = backtest(
        windows.stream_minute_metrics, events, "processed_at", delayed=is_delayed
    )
    settlement.settle_stream_metrics(warehouse, RUN_LINEAGE, drained=True)
    return settlement.read_settled_metrics(warehouse)


def stream_lines_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute metrics computed from raw lines by the end-to-end streaming job."""
    warehouse = _backtest_on_lines(spark, data_dir, windows.stream_lines_to_metrics)
    return warehouse.metrics.read().select(*MINUTE_KEY, *METRIC_VALUES)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which a service's error rate reached 20%."""
    warehouse = _backtest_on_events(
        spark, data_dir, "stored_events", alerts.stream_error_alerts
    )
    return warehouse.error_alerts.read()


def stream_unfinished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start events with no matching completion or failure within a minute."""
    warehouse = _backtest_on_events(
        spark, data_dir, "stored_events", alerts.stream_unfinished_requests
    )
    return warehouse.unfinished_requests.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and reject rates per producer and hour."""
    table = _backtest_on_lines(
        spark, data_dir, producers.stream_quality_monitor
    ).producer_quality
    return table.read().drop(table.partition_by, "malformed_count")


def stream_silent_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's inactivity periods of over 30 minutes, including ongoing ones."""
    warehouse = _backtest_on_lines(spark, data_dir, producers.stream_silent_producers)
    return producers.producer_silences(warehouse.producer_status.read())


def _backtest_on_lines(
    spark: SparkSession, data_dir: str, job: JobBuilder
) -> Warehouse:
    return backtest(job, read_event_lines(spark, data_dir), "received_at")


def _backtest_on_events(
    spark: SparkSession, data_dir: str, name: str, job: JobBuilder
) -> Warehouse:
    return backtest(job, read_dataset(spark, data_dir, name), "processed_at")
