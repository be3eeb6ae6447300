"""Saved queries for event deduplication, storage, schema evolution and lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import utc_date
from pulselake.operators import dedup, lookups, versions
from pulselake.plans import history, migration, retraction, statements, upsert
from pulselake.plans.refresh import rebuild_events_and_metrics, refresh_tables
from pulselake.queries.common import (
    RUN_LINEAGE,
    iter_daily_loads,
    union_call_results,
    create_scratch_warehouse,
)
from pulselake.schemas import EVENTS
from pulselake.sources.datasets import DATASETS, read_dataset, read_event_lines
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import Layout, Table

VERSIONED_TABLES = ("events_v1", "event_history", "events_extended")

HOURLY_ROW_COUNTS_SQL = """
    WITH all_rows AS (
        SELECT 'valid' AS kind, floor(unix_seconds(event_ts) / 3600) AS hour, 0 AS requests
        FROM events_valid WHERE service = :service
        UNION ALL
        SELECT 'kept', floor(unix_seconds(event_ts) / 3600), 0
        FROM events WHERE service = :service
        UNION ALL
        SELECT 'bucket', unix_date(date(event_date)) * 24L + event_hour, request_count
        FROM metrics WHERE service = :service
    )
    SELECT
        timestamp_seconds(hour * 3600) AS hour_start,
        count_if(kind = 'valid') AS valid_rows,
        count_if(kind = 'kept') AS kept_rows,
        count_if(kind = 'bucket') AS metric_buckets,
        sum(requests) AS metric_requests
    FROM all_rows
    GROUP BY hour
    HAVING valid_rows > 0
"""


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each event in the history."""
    return dedup.deduplicate_events(read_dataset(spark, data_dir, "event_history"))


def list_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored events using four combinations of event type, time range and service filters."""
    events = read_dataset(spark, data_dir, "stored_events")
    filters = {
        "failures": {"event_type": "request_failed"},
        "window": {
            "start_ts": datetime(2025, 2, 28, 14),
            "end_ts": datetime(2025, 2, 28, 16),
        },
        "auth_since": {"service": "auth", "start_ts": datetime(2025, 3, 3, 12)},
        "payment_failures": {
            "service": "payments",
            "event_type": "request_failed",
            "end_ts": datetime(2025, 2, 28, 15),
        },
    }
    return union_call_results(
        {
            name: lookups.list_events(events, **kwargs)
            for name, kwargs in filters.items()
        }
    )


def get_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a frequently resent event ID, an empty ID and an unknown ID."""
    events = read_dataset(spark, data_dir, "stored_events")
    return lookups.get_events(events, ["evt-000000000000", "", "evt-unknown"])


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored events to a warehouse table and return them with the partition column."""
    table = create_scratch_warehouse(spark).events
    table.overwrite(
        dedup.with_default_merge_metadata(
            read_dataset(spark, data_dir, "stored_events")
        )
    )
    return table.read().select(*EVENTS, table.partition_by)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored events using their fixed schema."""
    return read_dataset(spark, data_dir, "stored_events")


def query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the core tables, then query their hourly `payments` row counts with ad-hoc SQL."""
    warehouse = create_scratch_warehouse(spark)
    refresh_tables(warehouse, read_event_lines(spark, data_dir), lineage=RUN_LINEAGE)
    return statements.query_tables(
        warehouse, HOURLY_ROW_COUNTS_SQL, {"service": "payments"}
    )


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily load, replay the last one, and summarize by ingest date and event date."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.event_history.create()
    loads = list(iter_daily_loads(read_dataset(spark, data_dir, "event_history")))
    for day, load in loads + loads[-1:]:
        history.append_events(warehouse, load, str(day))
    return (
        warehouse.event_history.read()
        .groupBy("ingest_date", utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(event_ts) AS first_event_ts"),
            F.expr("max(event_ts) AS last_event_ts"),
        )
    )


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily load into an initially empty events table, then replay the last one."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.events.create()
    loads = list(iter_daily_loads(read_dataset(spark, data_dir, "event_history")))
    for day, load in loads + loads[-1:]:
        upsert.upsert_events(warehouse, load, str(day), day)
    return warehouse.events.read().select(*EVENTS, "first_load_date", "update_count")


def retract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, retract one loader's rows for one day, and return the affected events."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.event_history.overwrite(read_dataset(spark, data_dir, "event_history"))
    rebuild_events_and_metrics(warehouse, warehouse.event_history.read(), RUN_LINEAGE)
    faulty_load = retraction.Retraction(
        "loader-2.4", datetime(2025, 3, 1), datetime(2025, 3, 2)
    )
    retraction.retract_load(warehouse, faulty_load, RUN_LINEAGE)
    return retraction.read_affected_events(warehouse).drop("retraction")


def read_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write files with the base and extended schemas to one directory, and read it as one table."""
    path = new_scratch_path(spark, "evolved")
    for name in ("event_history", "events_extended"):
        table = Table(spark, path, DATASETS[name], layout=Layout.AS_READ)
        table.append(read_dataset(spark, data_dir, name))
    return migration.read_evolved(spark, path)


def latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of all table versions in the current schema via the `events_latest` view."""
    migration.publish_latest_view(_read_versions(spark, data_dir))
    return spark.table(migration.LATEST_VIEW)


def migrate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all table versions into one new table with the latest record for each event."""
    return migration.migrate_versions(
        create_scratch_warehouse(spark), _read_versions(spark, data_dir), 3
    )


def reconcile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from the legacy version that are missing or different in the history."""
    tables = _read_versions(spark, data_dir)
    return versions.reconcile_versions(tables["events_v1"], tables["event_history"])


def _read_versions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_dataset(spark, data_dir, name) for name in VERSIONED_TABLES}
