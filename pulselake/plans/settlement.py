"""Merge rows deferred by the minute metrics stream into its stored metrics.

Each bucket's metrics are recomputed from two exact aggregates: the streamed state and the state of
all its deferred rows. This makes settlement idempotent. The feed is not read again.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import metric_values, merge_state_aggregates
from pulselake.functions.times import is_in_dates
from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.operators.metrics import (
    BUCKET_KEYS,
    aggregate_bucket_state,
    with_bucket_start,
    with_minute_bucket,
)
from pulselake.schemas import METRIC_VALUES, MINUTE_KEY
from pulselake.sources.journal import Journal
from pulselake.sources.scratch import materialize
from pulselake.sources.warehouse import Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when a stream's aggregated and deferred row counts do not reconcile with its input."""


def settle_stream_metrics(
    warehouse: Warehouse, lineage: Lineage, *, drained: bool
) -> list[date]:
    """Merge `events_set_aside` into `metrics`. Call this between runs of the stream.

    If the stream was not `drained`, it may still emit buckets after its latest one, so rows in those
    buckets are left for a later settlement. If it was, every row must be accounted for, or
    `RowCountMismatchError` is raised. Return the dates that changed.
    """
    streamed = warehouse.streamed_states
    settled = warehouse.settled_states
    journal = Journal(
        warehouse, settled, streamed, warehouse.metrics, warehouse.events_set_aside
    )
    deferred = aggregate_bucket_state(warehouse.events_set_aside.read())
    if drained:
        check_stream_row_counts(warehouse)
    else:
        latest_bucket = with_bucket_start(streamed.read()).select(F.max("bucket_start"))
        deferred = deferred.filter(F.col("bucket_start") <= latest_bucket.scalar())
    deferred = materialize(
        settled.conform(with_minute_bucket(deferred, "bucket_start")), "owed-states"
    )
    dates = settled.dates_of(deferred.subtract(settled.read()))
    if dates:
        with journal.change(f"settlement-{uuid4().hex}") as change:
            updates = deferred.filter(is_in_dates(settled.partition_by, dates))
            combined = change.replace_dates(settled, updates, dates).union(
                streamed.read(dates)
            )
            totals = combined.groupBy(*MINUTE_KEY).agg(*merge_state_aggregates())
            metrics = with_lineage(
                totals.select(*MINUTE_KEY, *metric_values()), lineage
            )
            change.replace_dates(warehouse.metrics, metrics, dates)
    return sorted(dates)


def check_stream_row_counts(warehouse: Warehouse) -> None:
    """Check that a drained stream's aggregated, no-service and deferred rows sum to its input."""
    input_counts = warehouse.stream_intake.read()
    (expected,) = input_counts.selectExpr(
        "nvl(sum(event_count - no_service_count), 0)"
    ).first()
    (aggregated,) = (
        warehouse.streamed_states.read()
        .selectExpr("nvl(sum(request_count), 0)")
        .first()
    )
    if missing := expected - aggregated - warehouse.events_set_aside.read().count():
        raise RowCountMismatchError(f"{missing} rows are neither counted nor set aside")


def read_settled_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the stored metrics with the number of requests that settlement added to each bucket."""
    settled = warehouse.settled_states.read().withColumnRenamed(
        "request_count", "settled_count"
    )
    joined = with_bucket_start(warehouse.metrics.read()).join(
        settled, list(MINUTE_KEY), "left"
    )
    return joined.select(*BUCKET_KEYS, *METRIC_VALUES, "settled_count").fillna(
        0, "settled_count"
    )
