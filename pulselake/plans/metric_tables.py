"""Jobs that write the metrics table and the tables derived from it."""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.row_keys import key_prefix
from pulselake.functions.times import DAY, timestamp_literal, utc_midnight
from pulselake.operators import metrics
from pulselake.operators.dedup import deduplicate_for_metrics
from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.sources.journal import Journal, recover_pending_changes
from pulselake.sources.warehouse import Warehouse


def store_metrics(warehouse: Warehouse, events: DataFrame, lineage: Lineage) -> None:
    """Overwrite the metrics table with the minute metrics of deduplicated events."""
    recover_pending_changes(warehouse, warehouse.metrics)
    warehouse.metrics.overwrite(with_lineage(metrics.minute_metrics(events), lineage))


def backfill_metrics(
    warehouse: Warehouse, history: DataFrame, day: date, lineage: Lineage
) -> None:
    """Recompute metrics for a single event date from a history that may contain duplicates.

    Earlier rows cannot supersede a row from that date, so they are skipped. Later rows are read
    because a newer record moves its event to another date. Metrics for other dates are unchanged.
    """
    start = utc_midnight(day)
    latest_df = deduplicate_for_metrics(
        history.filter(F.col("event_ts") >= timestamp_literal(start))
    )
    metrics_df = metrics.minute_metrics(
        latest_df.filter(F.col("event_ts") < timestamp_literal(start + DAY))
    )
    with Journal(warehouse, warehouse.metrics).change(
        f"backfill-{uuid4().hex}"
    ) as change:
        change.replace_dates(
            warehouse.metrics, with_lineage(metrics_df, lineage), [day]
        )


def store_partial_metrics(warehouse: Warehouse, events: DataFrame) -> None:
    """Write the additive state of complete daily loads, overwriting their existing partitions."""
    warehouse.partial_metrics.overwrite_partitions(metrics.partial_metrics(events))


def merge_metrics(
    warehouse: Warehouse, load_dates: Collection[date] | None = None
) -> list[date]:
    """Merge the stored state of `load_dates` (default: all) into `merged_metrics` idempotently.

    The loads must have disjoint event ids. Returns the load dates merged by this call.
    """
    merged_table = warehouse.merged_metrics
    journal = Journal(warehouse, merged_table)
    new_loads = [
        day
        for day in warehouse.partial_metrics.dates()
        if (load_dates is None or day in load_dates)
        and not journal.is_applied(str(day))
    ]
    if new_loads:
        states = warehouse.partial_metrics.read(new_loads).selectExpr(
            "*", "1L AS load_count"
        )
        dates = merged_table.dates_of(states)
        with journal.change(*map(str, new_loads)) as change:
            change.replace_dates(
                merged_table,
                metrics.merge_states(merged_table.read(dates), states),
                dates,
            )
    return new_loads


def store_rollups(warehouse: Warehouse, minute_state: DataFrame) -> None:
    """Overwrite the table of hourly and daily rollups."""
    warehouse.metric_rollups.overwrite(metrics.rollup_metrics(minute_state))


def export_keyed_metrics(warehouse: Warehouse, minute_state: DataFrame) -> None:
    """Overwrite the serving table, whose files are sorted by `row_key`."""
    warehouse.keyed_metrics.overwrite(metrics.keyed_metrics(minute_state))


def read_keyed_metrics(warehouse: Warehouse, service: str) -> DataFrame:
    """Read one service's rows from the serving table, skipping other services' row groups."""
    return warehouse.keyed_metrics.read().filter(
        F.col("row_key").startswith(key_prefix(service))
    )
