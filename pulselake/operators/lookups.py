"""Client queries over the stored events and metrics tables.

All filters are optional; an omitted filter matches every row, including null services. Time bounds
are inclusive, and naive datetimes are treated as UTC. All filters are pushed down to the Parquet
scan.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import on_demand_values, event_state_aggregates
from pulselake.functions.times import as_utc, timestamp_literal
from pulselake.operators.metrics import with_bucket_start
from pulselake.schemas import EVENT_TYPES, EVENTS, SERVICES


def list_events(
    events: DataFrame,
    service: str | None = None,
    event_type: str | None = None,
    start_ts: datetime | None = None,
    end_ts: datetime | None = None,
    *,
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Return the events that match all given filters, in no particular order.

    Raises `ValueError` for an unknown service or event type.
    """
    events = _filter_by_name(events, "service", service, services)
    events = _filter_by_name(events, "event_type", event_type, EVENT_TYPES)
    return _filter_by_time_range(events, "event_ts", start_ts, end_ts).selectExpr(
        *EVENTS
    )


def get_event(events: DataFrame, event_id: str) -> DataFrame:
    """Return the event with this exact id, or no rows. `events` must be deduplicated."""
    return get_events(events, [event_id])


def get_events(events: DataFrame, event_ids: Sequence[str]) -> DataFrame:
    """Look up a small set of ids in a single scan that stops once all are found."""
    matched_df = events.filter(F.col("event_id").isin(list(event_ids))).selectExpr(
        *EVENTS
    )
    return matched_df.limit(len(set(event_ids)))


def list_metrics(
    metrics: DataFrame,
    service: str | None = None,
    start_ts: datetime | None = None,
    end_ts: datetime | None = None,
    *,
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Return the stored minute metrics whose `bucket_start` is within the time range.

    Buckets are never split: a range from 10:00:30 to 10:05:00 excludes the 10:00 bucket and
    includes the entire 10:05 bucket.
    """
    metrics = _filter_by_name(with_bucket_start(metrics), "service", service, services)
    return _filter_by_time_range(metrics, "bucket_start", start_ts, end_ts)


def aggregate_metrics(
    events: DataFrame,
    service: str | None = None,
    start_ts: datetime | None = None,
    end_ts: datetime | None = None,
    *,
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Return exactly one row with the count, mean latency and error rate of the matching events.

    Unlike the minute metrics, this ignores null latencies and includes events with a null service,
    so it cannot be derived from them. The `service` column holds the argument's value.
    """
    return (
        list_events(events, service, None, start_ts, end_ts, services=services)
        .agg(*event_state_aggregates(), F.expr("count(latency_ms) AS measured_count"))
        .select(F.lit(service).cast("string").alias("service"), *on_demand_values())
    )


def _filter_by_name(
    df: DataFrame, column: str, name: str | None, allowed: Sequence[str]
) -> DataFrame:
    if name is None:
        return df
    if name not in allowed:
        raise ValueError(
            f"unknown {column} {name!r}; expected one of {', '.join(allowed)}"
        )
    return df.filter(F.col(column) == name)


def _filter_by_time_range(
    df: DataFrame, ts_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    # The `event_date` filters do not change the result, but enable partition pruning.
    has_date = "event_date" in df.columns
    if start is not None:
        df = df.filter(F.col(ts_col) >= timestamp_literal(start))
        if has_date:
            df = df.filter(f"event_date >= '{as_utc(start).date()}'")
    if end is not None:
        df = df.filter(F.col(ts_col) <= timestamp_literal(end))
        if has_date:
            df = df.filter(f"event_date <= '{as_utc(end).date()}'")
    return df
