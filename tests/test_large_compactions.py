"""Tests for compacting date partitions with too many rows to sort in a single task."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pulselake.plans import history
from pulselake.sources.files import Files
from pulselake.sources.tables import Table
from tests.builders import utc_time, get_file_mtimes, event, make_df, values
from tests.stops import SimulatedCrash, stopping

DAY = date(2025, 1, 15)


@pytest.mark.parametrize("file_count", [1, 2])
def test_compaction_combines_sorted_runs_into_target_size_files(
    spark, warehouse, monkeypatch, file_count
):
    monkeypatch.setattr(history, "_MAX_SORTED_ROWS", 100, raising=False)
    table = warehouse.event_history
    rows = [
        event(f"e{n}", utc_time("10:00") + timedelta(seconds=n * 37 % 300))
        for n in range(300)
    ]
    history.append_events(warehouse, make_df(spark, rows * 2), "all")
    rows_before = values(table.read())
    target_bytes = table.total_bytes(DAY) // file_count + 1

    with (
        patch.object(
            Table, "overwrite", autospec=True, side_effect=Table.overwrite
        ) as overwrite_spy,
        pytest.raises(SimulatedCrash),
        stopping(Files, "move", after=2),
    ):
        history.compact_history(warehouse, [DAY], target_bytes)
    history.compact_history(warehouse, [])

    assert [call.args[2] for call in overwrite_spy.call_args_list] == [6]
    assert values(table.read()) == rows_before
    timestamps_per_file = sorted(
        pq.read_table(Path(table.path, name))["event_ts"].to_pylist()
        for name in get_file_mtimes(table)
    )
    assert len(timestamps_per_file) == file_count
    assert [ts for timestamps in timestamps_per_file for ts in timestamps] == sorted(
        row[1] for row in rows_before
    )
