"""Upsert loads into the events table and keep the stored metrics in sync.

Write volume scales with the load rather than the table. New IDs are written to new files, and only
files containing an ID from the load are rewritten. For all other files, only the ID column is
scanned. Earlier loads are never reread.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import merge_state_aggregates
from pulselake.operators.dedup import merge_events
from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.operators.metrics import (
    BUCKET_KEYS,
    aggregate_bucket_state,
    get_changed_buckets,
    with_minute_bucket,
)
from pulselake.schemas import METRIC_STATE, METRIC_VALUES, MINUTE_KEY
from pulselake.session import temporary_settings
from pulselake.sources.journal import Change, Journal
from pulselake.sources.key_sets import KeySet
from pulselake.sources.tables import date_in
from pulselake.sources.warehouse import Warehouse

_SMALL_FILE_BYTES = 4 << 20
# An open cost larger than the split size prevents Spark from packing multiple files into one task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "16g"}


@dataclass(frozen=True)
class Rewrite:
    """A staged change to `events`: rows of the removed and added files, and their partition dates."""

    removed: DataFrame
    added: DataFrame
    dates: set[date]


def upsert_events(
    warehouse: Warehouse, load: DataFrame, load_id: str, load_date: date
) -> bool:
    """Insert new events and update outdated ones. Return False if `load_id` was already merged."""
    journal = Journal(warehouse, warehouse.events)
    if journal.is_applied(load_id):
        return False
    with journal.change(load_id) as change:
        stage_merge(change, warehouse, load, load_date)
    return True


def correct_metrics(
    warehouse: Warehouse, load: DataFrame, load_id: str, lineage: Lineage
) -> bool:
    """Upsert a load as `upsert_events` does, and update the metrics in the same change.

    Every changed bucket is recorded under `load_id` in the `metric_corrections` table.
    """
    journal = Journal(
        warehouse, warehouse.events, warehouse.metrics, warehouse.metric_corrections
    )
    if journal.is_applied(load_id):
        return False
    with journal.change(load_id) as change:
        stage_correction(change, warehouse, load, load_id, lineage)
    return True


def stage_correction(
    change: Change,
    warehouse: Warehouse,
    load: DataFrame,
    load_id: str,
    lineage: Lineage,
) -> None:
    """Stage the writes for `correct_metrics` as part of a larger change."""
    rewrite = stage_merge(change, warehouse, load, lineage.run_date)
    stage_metric_repair(change, warehouse, rewrite, load_id, lineage)


def stage_metric_repair(
    change: Change,
    warehouse: Warehouse,
    rewrite: Rewrite,
    load_id: str,
    lineage: Lineage,
) -> None:
    """Stage the `metrics` updates for a rewrite of `events`, and record each changed bucket."""
    dates = rewrite.dates
    old_state = aggregate_bucket_state(warehouse.events.read(dates))
    removal_delta = aggregate_bucket_state(rewrite.removed).selectExpr(
        *BUCKET_KEYS, *(f"-{name}" for name in METRIC_STATE)
    )
    new_state = (
        old_state.union(removal_delta)
        .union(aggregate_bucket_state(rewrite.added))
        .groupBy(*BUCKET_KEYS)
        .agg(*merge_state_aggregates())
    )
    changed = get_changed_buckets(old_state, new_state.filter("request_count > 0"))
    corrections = with_minute_bucket(
        change.append(
            warehouse.metric_corrections, changed.withColumn("load_id", F.lit(load_id))
        ),
        "bucket_start",
    )
    corrected = corrections.filter("change_type <> 'delete'").selectExpr(
        *MINUTE_KEY, *(f"new_{name} AS {name}" for name in METRIC_VALUES)
    )
    unchanged = warehouse.metrics.read(dates).join(
        corrections, list(MINUTE_KEY), "left_anti"
    )
    metrics = unchanged.unionByName(with_lineage(corrected, lineage))
    change.replace_dates(warehouse.metrics, metrics, dates)


def stage_merge(
    change: Change, warehouse: Warehouse, load: DataFrame, load_date: date
) -> Rewrite:
    """Stage the write for `upsert_events` as part of a change."""
    ids = change.key_set(load.select("event_id").distinct())
    return stage_rewrite(
        change, warehouse, ids, lambda stored: merge_events(stored, load, load_date)
    )


def stage_rewrite(
    change: Change,
    warehouse: Warehouse,
    ids: KeySet,
    transform: Callable[[DataFrame], DataFrame],
) -> Rewrite:
    """Stage a rewrite that replaces the stored events matching `ids` with the output of `transform`.

    Unmatched rows in a large file are copied to a new file without a shuffle. Those in small files
    are repartitioned together with the updated rows, which compacts the small files.
    """
    table = warehouse.events
    matched_keys = change.key_set(ids.members(table.read_located("event_id")))
    files = dict(matched_keys.rows.select("file", "file_size").distinct().collect())
    small_files = {name for name, size in files.items() if size < _SMALL_FILE_BYTES}

    def read_rows(file_names: Collection[str]) -> DataFrame:
        return table.read_files(file_names).drop(table.partition_by)

    stored = read_rows(files)
    updated = transform(matched_keys.members(stored))
    unmatched = matched_keys.false_candidates(stored).unionByName(
        matched_keys.ruled_out(read_rows(small_files))
    )
    staged = change.replace_files(table, updated.unionByName(unmatched), files)
    if large_files := files.keys() - small_files:
        with temporary_settings(table.spark, _ONE_FILE_PER_TASK):
            staged.append_as_read(matched_keys.ruled_out(read_rows(large_files)))
    return Rewrite(stored, staged.read(), {*map(date_in, files), *staged.dates()})
