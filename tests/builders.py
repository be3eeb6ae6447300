"""Builders for small, synthetic test records and DataFrames."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.operators.lineage import Lineage
from pulselake.schemas import EVENTS, LINES, Schema, to_ddl
from pulselake.sources.tables import Table

ABSENT = object()
RUN_LINEAGE = Lineage(datetime(2025, 2, 1, tzinfo=UTC), "test-run")


def utc_time(time: str, day: int = 15) -> datetime:
    """Return a UTC timestamp for the given time and day in January 2025."""
    return datetime.fromisoformat(f"2025-01-{day:02d}T{time}+00:00")


def event(
    event_id: str, event_ts: datetime | str = "10:30", **changes: Any
) -> dict[str, Any]:
    """Build a typed event record whose `processed_at` defaults to its event time."""
    event_ts = utc_time(event_ts) if isinstance(event_ts, str) else event_ts
    return {
        "event_id": event_id,
        "event_ts": event_ts,
        "service": "auth",
        "event_type": "request_completed",
        "latency_ms": 100,
        "status_code": 200,
        "user_id": "u1",
        "processed_at": event_ts,
        "processed_by": "test",
    } | changes


def make_large_events(count: int, size: int) -> list[dict[str, Any]]:
    """Build events `e0`, `e1`, ... whose user IDs cannot be compressed below `size` bytes."""
    return [
        event(f"e{i}", user_id=Random(i).randbytes(size).hex()) for i in range(count)
    ]


def json_record(**changes: Any) -> str:
    """Build a JSON line from valid defaults and `changes`, omitting fields set to `ABSENT`."""
    fields = {
        "event_id": "evt-1",
        "timestamp": "2025-01-15T10:30:00+00:00",
        "service": "auth",
        "event_type": "request_completed",
        "latency_ms": 100,
        "status_code": 200,
        "user_id": "u1",
    } | changes
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def json_record_with_suffix(suffix: str) -> str:
    """Insert raw JSON before a valid record's closing brace. Duplicate keys override the defaults."""
    return f"{json_record()[:-1]}, {suffix}}}"


def make_line(line_id: int, raw: str, **changes: Any) -> dict[str, Any]:
    metadata = {
        "line_id": line_id,
        "file_name": "feed",
        "producer": "p1",
        "received_at": utc_time("10:30"),
    }
    return metadata | {"raw": raw} | changes


def make_arrow_table(schema: Schema, rows: Iterable[dict[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: Schema = EVENTS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_lines_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Build raw lines numbered from 0. Repartition so decoding runs in tasks, not in the planner."""
    return make_df(
        spark, (make_line(*indexed_text) for indexed_text in enumerate(texts)), LINES
    ).repartition(2)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]


def get_file_mtimes(table: Table) -> dict[str, int]:
    """Return the modification time of each Parquet file in the table, keyed by relative path."""
    root = Path(table.path)
    paths = root.rglob("*.parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in paths}
