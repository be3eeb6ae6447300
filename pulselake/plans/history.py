"""Append-only history of all valid rows, partitioned by ingestion date and clustered by event time.

A late event is written to the partition for its arrival date, so it never rewrites an old partition.
"""

import math
from collections.abc import Collection
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame

from pulselake.sources.journal import Change, Journal, append_once
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20
# File size is a poor estimate of in-memory size, so sorts are capped by row count.
_MAX_SORTED_ROWS = 1_000_000
_RUNS_PER_JOB = 512


def append_events(warehouse: Warehouse, load_df: DataFrame, load_id: str) -> bool:
    """Append a load to the history unchanged. Returns False if `load_id` was already appended."""
    return append_once(warehouse, warehouse.event_history, load_df, load_id)


def compact_history(
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact date partitions into files of about `target_bytes` with disjoint event-time ranges.

    If `dates` is omitted, compacts the fragmented partitions: those whose data would fit in half as
    many files. Returns the compacted dates.
    """
    history = warehouse.event_history
    journal = Journal(warehouse, history)
    target_file_counts = {
        day: max(1, math.ceil(history.total_bytes(day) / target_bytes))
        for day in history.dates()
        if dates is None or day in dates
    }
    if dates is None:
        target_file_counts = {
            day: n
            for day, n in target_file_counts.items()
            if 2 * n <= history.file_count(day)
        }

    row_counts = dict(
        history.read(target_file_counts).groupBy(history.partition_by).count().collect()
    )
    runs_per_file = {
        day: math.ceil(row_counts.get(day, 1) / file_count / _MAX_SORTED_ROWS)
        for day, file_count in target_file_counts.items()
    }

    # Single-file partitions share a job. Larger ones run separately to limit rework if interrupted.
    if small_partitions := [
        day
        for day in target_file_counts
        if target_file_counts[day] == runs_per_file[day] == 1
    ]:
        with journal.change(f"compaction-{uuid4().hex}") as change:
            change.replace_dates(
                history, history.read(small_partitions), small_partitions, 1
            )
    for day in sorted(target_file_counts.keys() - small_partitions):
        with journal.change(f"compaction-{uuid4().hex}") as change:
            if runs_per_file[day] == 1:
                change.replace_dates(
                    history, history.read([day]), [day], target_file_counts[day]
                )
            else:
                _rewrite_in_sorted_runs(
                    change, history, day, target_file_counts[day], runs_per_file[day]
                )
    return sorted(target_file_counts)


def _rewrite_in_sorted_runs(
    change: Change, history: Table, day: date, file_count: int, runs_per_file: int
) -> None:
    """Sort a partition into small, disjoint time ranges, then concatenate adjacent runs per file."""
    sorted_runs = change.work_table(history)
    sorted_runs.overwrite(history.read([day]), file_count * runs_per_file)
    staging_table = change.stage(history, [history.folder_name(day)])

    def read_in_order(names: list[str]) -> DataFrame:
        # A single multi-file scan would order the files by size, losing the sort order.
        return reduce(
            DataFrame.union, (sorted_runs.read_files([name]) for name in names)
        )

    file_groups = _split_into_chunks(sorted_runs.file_names(day), runs_per_file)
    for batch in _split_into_chunks(
        file_groups, math.ceil(_RUNS_PER_JOB / runs_per_file)
    ):
        staging_table.append_files(day, [read_in_order(names) for names in batch])


def _split_into_chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
