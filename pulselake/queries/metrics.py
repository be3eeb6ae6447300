"""Saved queries that compute, store, correct and serve the per-service metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.measures import checked_bigint, metric_values
from pulselake.operators import lookups, metrics
from pulselake.operators.dedup import deduplicate_events, deduplicate_for_metrics
from pulselake.plans import metric_tables, upsert
from pulselake.plans.refresh import rebuild_events_and_metrics
from pulselake.queries.common import (
    RUN_LINEAGE,
    union_call_results,
    create_scratch_warehouse,
    split_by_arrival,
)
from pulselake.reports import event_audits
from pulselake.schemas import METRIC_VALUES, MINUTE_KEY
from pulselake.sources.datasets import read_dataset

# Rows loaded at or after this cutoff are treated as late arrivals in corrections and backfills.
LATE_ARRIVAL_CUTOFF = datetime(2025, 3, 2)


def with_known_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that have a service and therefore contribute to the metrics."""
    return metrics.with_known_service(_read_stored_events(spark, data_dir))


def with_error_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error flag for each stored event."""
    flagged = metrics.with_error_flag(_read_stored_events(spark, data_dir))
    return flagged.select("event_id", "status_code", "is_error")


def with_minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute bucket for each stored event."""
    bucketed = metrics.with_minute_bucket(_read_stored_events(spark, data_dir))
    return bucketed.select("event_id", *MINUTE_KEY)


def with_bucket_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute metrics for the stored events, with each bucket's start timestamp."""
    return metrics.with_bucket_start(
        metrics.minute_metrics(_read_stored_events(spark, data_dir))
    )


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, mean latency and error rate per service and minute from the history."""
    history = read_dataset(spark, data_dir, "event_history")
    return metrics.minute_metrics(deduplicate_for_metrics(history))


def list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the minute metrics, then list one night for `checkout` and the last day for all services."""
    stored = _store_and_read_metrics(spark, data_dir)
    night_range = (datetime(2025, 2, 28, 22, 0, 30), datetime(2025, 3, 1, 10, 5))
    results = {
        "checkout_night": lookups.list_metrics(stored, "checkout", *night_range),
        "last_day": lookups.list_metrics(stored, start_ts=datetime(2025, 3, 3)),
    }
    return union_call_results(results).select(
        "call_name", *MINUTE_KEY, "bucket_start", *METRIC_VALUES
    )


def aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four on-demand aggregates, with filters ranging from all stored events to none."""
    events = _read_stored_events(spark, data_dir)
    hour_range = (datetime(2025, 2, 28, 14), datetime(2025, 2, 28, 15))
    return union_call_results(
        {
            "everything": lookups.aggregate_metrics(events),
            "search": lookups.aggregate_metrics(events, "search"),
            "payments_hour": lookups.aggregate_metrics(events, "payments", *hour_range),
            "long_ago": lookups.aggregate_metrics(
                events, "auth", end_ts=datetime(2000, 1, 1)
            ),
        }
    )


def correct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the early history, merge the late arrivals, and return every bucket that changed."""
    warehouse = create_scratch_warehouse(spark)
    early_events, late_events = split_by_arrival(
        read_dataset(spark, data_dir, "event_history"), LATE_ARRIVAL_CUTOFF
    )
    rebuild_events_and_metrics(warehouse, early_events, RUN_LINEAGE)
    upsert.correct_metrics(warehouse, late_events, "late-arrivals", RUN_LINEAGE)
    return warehouse.metric_corrections.read().drop("load_id")


def backfill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store metrics for the early history, then recompute 1 March 2025 with the late arrivals."""
    day = date(2025, 3, 1)
    warehouse = create_scratch_warehouse(spark)
    history = read_dataset(spark, data_dir, "event_history")
    early_events, _ = split_by_arrival(history, LATE_ARRIVAL_CUTOFF)
    metric_tables.store_metrics(
        warehouse, deduplicate_for_metrics(early_events), RUN_LINEAGE
    )
    metric_tables.backfill_metrics(warehouse, history, day, RUN_LINEAGE)
    is_backfilled = (F.col("event_date") == str(day)).alias("backfilled")
    return warehouse.metrics.read().select(*MINUTE_KEY, *METRIC_VALUES, is_backfilled)


def partial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partial aggregates per daily load and minute, and return them with 64-bit sums."""
    warehouse = create_scratch_warehouse(spark)
    metric_tables.store_partial_metrics(warehouse, _read_stored_events(spark, data_dir))
    return warehouse.partial_metrics.read().withColumn(
        "latency_sum", checked_bigint("latency_sum")
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the partial aggregates of all daily loads, replay the first, and return the metrics."""
    warehouse = create_scratch_warehouse(spark)
    metric_tables.store_partial_metrics(warehouse, _read_stored_events(spark, data_dir))
    loads = metric_tables.merge_metrics(warehouse)
    metric_tables.merge_metrics(warehouse, loads[:1])
    return warehouse.merged_metrics.read().select(
        *MINUTE_KEY, *metric_values(), "load_count"
    )


def rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return hourly and daily metrics, per service and across all services."""
    warehouse = create_scratch_warehouse(spark)
    metric_tables.store_rollups(warehouse, _compute_minute_state(spark, data_dir))
    return warehouse.metric_rollups.read()


def export_keyed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the serving table, whose row keys sort newest first within each service."""
    warehouse = create_scratch_warehouse(spark)
    metric_tables.export_keyed_metrics(
        warehouse, _compute_minute_state(spark, data_dir)
    )
    return warehouse.keyed_metrics.read()


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 most recent minute buckets for each service."""
    return metrics.recent_metrics(
        metrics.keyed_metrics(_compute_minute_state(spark, data_dir)), 60
    )


def metrics_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily service metrics by region and client platform, with subtotals."""
    events = read_dataset(spark, data_dir, "events_extended")
    return metrics.metrics_by_dimensions(
        deduplicate_events(events, ["region", "client.platform"])
    )


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the minute metrics, then reconcile them against the events per service and day."""
    return event_audits.reconcile_metrics(
        _read_stored_events(spark, data_dir), _store_and_read_metrics(spark, data_dir)
    )


def _read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_events")


def _compute_minute_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.aggregate_bucket_state(_read_stored_events(spark, data_dir))


def _store_and_read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    metric_tables.store_metrics(
        warehouse, _read_stored_events(spark, data_dir), RUN_LINEAGE
    )
    return warehouse.metrics.read()
