"""Tests for line files, tables and the journal. Crashes are simulated by failing a file operation."""

import gzip
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pulselake.operators.dedup import with_default_merge_metadata
from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.journal import Journal, append_once
from pulselake.sources.lines import number_lines, scan_lines
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.warehouse import Warehouse
from tests.builders import utc_time, event, make_df, values
from tests.stops import SimulatedCrash, stopping


def test_scan_lines_reads_all_lines_with_file_name(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a+b%20.jsonl").write_text(
        "x\n\n \ny\N{LINE SEPARATOR}z", "utf-8"
    )
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b"w\r\n"))
    assert values(scan_lines(spark, str(tmp_path)), "file_name", "raw") == [
        *(
            ("day 1/a+b%20.jsonl", text)
            for text in ("", " ", "x", "y\N{LINE SEPARATOR}z")
        ),
        ("packed.jsonl.gz", "w"),
    ]
    single_file_df = scan_lines(spark, str(tmp_path / "packed.jsonl.gz"))
    assert values(single_file_df, "file_name") == [("packed.jsonl.gz",)]


def test_scan_lines_logs_skipped_files_and_infers_producer_from_path(
    spark, tmp_path, caplog
):
    for name in (
        ".a.jsonl",
        "producer=p1/.old/b",
        "producer=p1/c",
        "_temporary/d",
        "_SUCCESS",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    assert values(scan_lines(spark, str(tmp_path)), "file_name", "producer") == [
        (".a.jsonl", None),
        ("producer=p1/.old/b", "p1"),
        ("producer=p1/c", "p1"),
    ]
    assert "skipping 1 files with hidden names, such as _temporary/d" in caplog.text
    assert values(scan_lines(spark, str(tmp_path / ".a.jsonl")), "file_name") == [
        (".a.jsonl",)
    ]


@pytest.mark.parametrize("split_bytes", ["257", "128m"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    files = {
        "a": ["same"] * 300,
        "b": ["", "x" * 900, *map(str, range(200))],
        "c": [""],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for text in lines))
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, settings):
        numbered_df = number_lines(spark, str(tmp_path))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines)
    ]
    assert values(numbered_df) == expected


def test_table_is_plain_parquet_and_isolated_from_other_tables(spark, warehouse):
    events_df = make_df(spark, [event("a", "10:30:00.000001", service=None)])
    warehouse.events.overwrite(with_default_merge_metadata(events_df))
    make_df(spark, [event("b")]).write.parquet(warehouse.events_valid.path)
    assert values(warehouse.events.read(), *events_df.columns) == values(events_df)
    arrow_table = pq.read_table(warehouse.events.path)
    assert arrow_table.schema.field("event_ts").type == pa.timestamp("us", "UTC")


def test_overwrite_raises_on_missing_column(spark, warehouse):
    with pytest.raises(AnalysisException, match="user_id"):
        warehouse.event_history.overwrite(make_df(spark, [event("a")]).drop("user_id"))


def test_journal_applies_change_exactly_once_after_crash_at_any_step(spark, tmp_path):
    def shift_events_by_one_day(warehouse):
        events = warehouse.events
        history = warehouse.event_history
        journal = Journal(warehouse, events, history)
        if not journal.is_applied("move"):
            with journal.change("move") as change:
                existing_df = events.read()
                change.append(history, existing_df)
                shifted_df = existing_df.withColumn(
                    "event_ts",
                    existing_df.event_ts + (utc_time("10", 2) - utc_time("10", 1)),
                )
                change.replace_dates(
                    events, shifted_df, [date(2025, 1, day) for day in (1, 2, 3)]
                )

    events_df = with_default_merge_metadata(
        make_df(
            spark, [event("a", utc_time("10:00", 1)), event("b", utc_time("10:00", 2))]
        )
    )
    for moves_before_crash in count():
        warehouse = Warehouse(spark, str(tmp_path / str(moves_before_crash)))
        warehouse.events.overwrite(events_df)
        try:
            with stopping(Files, "move", after=moves_before_crash):
                shift_events_by_one_day(warehouse)
            break
        except SimulatedCrash:
            shift_events_by_one_day(warehouse)
        assert values(warehouse.events.read(), "event_ts") == [
            (utc_time("10:00", 2),),
            (utc_time("10:00", 3),),
        ]
        assert values(warehouse.event_history.read(), "event_id") == [("a",), ("b",)]
    assert moves_before_crash == 8


def test_committed_change_leaves_no_staged_files(spark, warehouse):
    events_df = make_df(spark, [event("a")])
    results = [
        append_once(warehouse, warehouse.event_history, events_df, "../a b")
        for _ in range(2)
    ]
    assert results == [True, False]
    assert not [
        path for path in Path(warehouse.root, "_journal").rglob("*") if path.is_file()
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert new_scratch_path(make_cluster_session(checkpoint_conf), "x").startswith(
        "hdfs:///shared/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
