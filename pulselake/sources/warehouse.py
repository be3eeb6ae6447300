"""Schema and layout definitions for the tables in a warehouse directory."""

from typing import Any

from pyspark.sql import SparkSession

from pulselake import schemas
from pulselake.schemas import Schema
from pulselake.sources.tables import Layout, Table

_LANDING_COLUMNS = schemas.SOURCE_METADATA | {"run_no": "int", "ingest_date": "date"}
_MERGE_AUDIT_COLUMNS = {
    "first_load_date": "date",
    "update_count": "bigint",
    "copy_count": "bigint",
}
_BUCKET_COLUMNS = {"service": "string", "bucket_start": "timestamp"}

_BY_ARRIVAL = {"partition_by": "ingest_date", "date_of": "received_at"}
BY_EVENT_TIME = {
    "partition_by": "event_date",
    "date_of": "event_ts",
    "sort_by": ("event_ts",),
}
_BY_MINUTE = {
    "partition_by": "event_date",
    "sort_by": ("service", "event_hour", "event_minute"),
}

# Lets point lookups on `event_id` skip nearly every row group.
_ID_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#event_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}


class _TableDescriptor:
    """Descriptor for a `Table` stored in a subdirectory named after the attribute."""

    def __init__(self, schema: Schema, **layout: Any) -> None:
        self._schema = schema
        self._layout = layout

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: "Warehouse", owner: type | None = None) -> Table:
        path = f"{warehouse.root}/{self._name}"
        return Table(warehouse.spark, path, self._schema, **self._layout)


class Warehouse:
    """An output directory with one subdirectory per table. Other contents are left untouched."""

    # Core tables, rebuilt by a full refresh.
    events_valid = _TableDescriptor(
        schemas.EVENTS | _LANDING_COLUMNS, layout=Layout.AS_READ, **_BY_ARRIVAL
    )
    events_invalid = _TableDescriptor(
        schemas.REJECTED_LINES | _LANDING_COLUMNS, **_BY_ARRIVAL
    )
    events = _TableDescriptor(
        schemas.EVENTS | _MERGE_AUDIT_COLUMNS | {"event_date": "date"},
        options=_ID_BLOOM_FILTER,
        **BY_EVENT_TIME,
    )
    metrics = _TableDescriptor(schemas.METRICS, **_BY_MINUTE)

    # Source files loaded into the core tables by either a full or an incremental run.
    loaded_files = _TableDescriptor({"file_name": "string", "run_no": "int"})

    # Written by the other batch jobs.
    event_history = _TableDescriptor(
        schemas.EVENTS | {"ingest_date": "date"},
        partition_by="ingest_date",
        date_of="processed_at",
        sort_by=("event_ts",),
        layout=Layout.CLUSTERED,
    )
    retractions = _TableDescriptor(
        {"loader": "string", "start": "timestamp", "end": "timestamp"}
    )
    retracted_events = _TableDescriptor(
        {"retraction": "string", "event_id": "string", "outcome": "string"}
        | {"retracted_rows": "bigint"}
    )
    partial_metrics = _TableDescriptor(
        {"load_date": "date"} | schemas.MINUTE_KEY | schemas.METRIC_STATE,
        partition_by="load_date",
    )
    merged_metrics = _TableDescriptor(
        schemas.MINUTE_KEY | schemas.METRIC_STATE | {"load_count": "bigint"},
        **_BY_MINUTE,
    )
    metric_corrections = _TableDescriptor(
        {"load_id": "string"}
        | _BUCKET_COLUMNS
        | {"change_type": "string"}
        | {f"old_{name}": sql_type for name, sql_type in schemas.METRIC_VALUES.items()}
        | {f"new_{name}": sql_type for name, sql_type in schemas.METRIC_VALUES.items()}
    )
    metric_rollups = _TableDescriptor(
        {"grain": "string", "period_start": "timestamp", "service": "string"}
        | schemas.METRIC_VALUES
        | {"peak_minute_count": "bigint"}
    )
    keyed_metrics = _TableDescriptor(
        {"row_key": "string"} | _BUCKET_COLUMNS | schemas.METRIC_VALUES,
        sort_by=("row_key",),
        layout=Layout.CLUSTERED,
    )
    daily_health = _TableDescriptor(
        {
            "service": "string",
            "event_date": "date",
            "request_count": "bigint",
            "error_rate": "double",
            "p95_ms": "double",
            "user_count": "bigint",
            "affected_users": "bigint",
            "busiest_minute": "timestamp",
        }
    )
    user_sketches = _TableDescriptor(
        {
            "service": "string",
            "hour_start": "timestamp",
            "request_count": "bigint",
            "users": "binary",
            "affected": "binary",
        }
    )

    # Written by the streaming jobs.
    events_set_aside = _TableDescriptor(
        schemas.EVENTS | {"arrived_at": "timestamp", "reason": "string"}
    )
    stream_intake = _TableDescriptor(
        {"batch_no": "bigint"}
        | dict.fromkeys(
            ["event_count", "set_aside_count", "no_service_count"], "bigint"
        ),
        layout=Layout.AS_READ,
    )
    streamed_states = _TableDescriptor(
        schemas.MINUTE_KEY | schemas.METRIC_STATE, **_BY_MINUTE
    )
    settled_states = _TableDescriptor(
        schemas.MINUTE_KEY | schemas.METRIC_STATE, **_BY_MINUTE
    )
    windowed_events = _TableDescriptor(
        {"window_start": "timestamp"} | schemas.EVENTS | {"event_date": "date"},
        **BY_EVENT_TIME,
    )
    error_alerts = _TableDescriptor(
        {
            "service": "string",
            "window_start": "timestamp",
            "window_end": "timestamp",
            "request_count": "bigint",
            "error_count": "bigint",
            "error_rate": "double",
        }
    )
    unfinished_requests = _TableDescriptor(
        {
            name: schemas.EVENTS[name]
            for name in ("event_id", "event_ts", "service", "user_id")
        }
    )
    producer_quality = _TableDescriptor(
        {
            "producer": "string",
            "hour_start": "timestamp",
            "line_count": "bigint",
            "rejected_count": "bigint",
            "malformed_count": "bigint",
            "reject_rate": "double",
            "parse_error_rate": "double",
            "received_date": "date",
        },
        partition_by="received_date",
        date_of="hour_start",
    )
    producer_status = _TableDescriptor(
        {
            "producer": "string",
            "state": "string",
            "silent_from": "timestamp",
            "resumed_at": "timestamp",
            "silent_date": "date",
        },
        partition_by="silent_date",
        date_of="silent_from",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def core_tables(self) -> tuple[Table, Table, Table, Table]:
        return self.events_valid, self.events_invalid, self.events, self.metrics

    def table(self, name: str) -> Table:
        """Look up a warehouse table by name."""
        return getattr(self, name)
