"""Test batch job output, preservation of unaffected data, and crash recovery."""

import os
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pulselake.plans import history, metric_tables, migration, statements, upsert
from pulselake.plans.incremental import ingest_new_files
from pulselake.plans.named_reports import run_report
from pulselake.plans.refresh import full_refresh, rebuild_events_and_metrics
from pulselake.plans.replay import replay_quarantine
from pulselake.plans.retraction import Retraction, retract_load, read_active_history
from pulselake.schemas import EVENTS, LINEAGE, SERVICES
from pulselake.sources.files import Files
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse
from tests.builders import (
    RUN_LINEAGE,
    utc_time,
    get_file_mtimes,
    event,
    make_df,
    json_record,
    values,
)
from tests.stops import SimulatedCrash, stopping

DAYS = {day: date(2025, 1, day) for day in range(1, 20)}

# Synthetic test data; the last four lines are deliberately invalid.
FEED = [
    json_record(event_id="a", timestamp="2025-01-15T10:31:00Z", latency_ms="300ms"),
    json_record(event_id="a"),
    json_record(event_id="b", status_code=500),
    json_record(event_id="b", timestamp="2025-01-16T09:00:00Z", service="shipping"),
    json_record(event_id="c", service="shipping", status_code=0),
    "not json",
    "",
]


def run_refresh(warehouse, lines, **options):
    feed_path = Path(warehouse.root).with_name("feed.jsonl")
    feed_path.write_text("".join(f"{line}\n" for line in lines))
    full_refresh(
        warehouse.spark, str(feed_path), warehouse.root, lineage=RUN_LINEAGE, **options
    )


def row_counts(warehouse):
    return [table.read().count() for table in warehouse.core_tables]


def test_refresh_rerun_matches_single_clean_run(spark, warehouse, tmp_path):
    run_refresh(warehouse, [json_record(event_id="old", timestamp="2024-01-01")])
    unrelated_file = Path(warehouse.root, "notes.txt")
    unrelated_file.write_text("keep")
    with pytest.raises(SimulatedCrash), stopping(Table, "overwrite", after=2):
        run_refresh(warehouse, FEED)
    run_refresh(warehouse, FEED)
    (tmp_path / "no files").mkdir()
    for missing in ("absent.jsonl", "no files"):
        with pytest.raises(FileNotFoundError):
            full_refresh(spark, str(tmp_path / missing), warehouse.root)

    assert row_counts(warehouse) == [3, 4, 2, 2]
    assert values(warehouse.metrics.read()) == [
        (
            "auth",
            "2025-01-15",
            10,
            30,
            1,
            100.0,
            1.0,
            RUN_LINEAGE.processed_at,
            RUN_LINEAGE.processed_by,
        ),
        (
            "auth",
            "2025-01-15",
            10,
            31,
            1,
            300.0,
            0.0,
            RUN_LINEAGE.processed_at,
            RUN_LINEAGE.processed_by,
        ),
    ]
    blank_row = values(
        warehouse.events_invalid.read(), "raw", "errors", "file_name", *LINEAGE
    )[0]
    assert blank_row == (
        "",
        ["json:malformed"],
        "feed.jsonl",
        RUN_LINEAGE.processed_at,
        RUN_LINEAGE.processed_by,
    )
    assert unrelated_file.read_text() == "keep"


def test_empty_feed_creates_readable_empty_tables(warehouse):
    written_tables = []
    run_refresh(warehouse, [], on_written=written_tables.append)
    assert written_tables == list(warehouse.core_tables)
    assert row_counts(warehouse) == [0, 0, 0, 0]


def test_new_files_are_ingested_once_regardless_of_mtime(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.jsonl").write_text(f"{json_record()}\n\n")
    ingest_new_files(spark, str(feed_dir), warehouse.root)
    (feed_dir / "b [1] %20.jsonl").write_text(f"{json_record()}\n")
    os.utime(feed_dir / "b [1] %20.jsonl", (86400, 86400))
    for _ in range(2):
        ingest_new_files(spark, str(feed_dir), warehouse.root)
    loaded_files = values(run_report(warehouse, "loaded_files"))
    assert loaded_files == [("a.jsonl", 1, 2, 1, 1), ("b [1] %20.jsonl", 2, 1, 1, 0)]


@pytest.mark.parametrize("moves", [0, 3])
def test_incremental_ingestion_after_refresh_recovers_from_crash(
    spark, warehouse, tmp_path, moves
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.jsonl").write_text("".join(f"{line}\n" for line in FEED[1:]))
    full_refresh(spark, str(feed_dir), warehouse.root, numbered=True)
    (feed_dir / ".b.jsonl").write_text(f"{FEED[0]}\nnot json")
    with pytest.raises(SimulatedCrash), stopping(Files, "move", after=moves):
        ingest_new_files(
            spark, str(feed_dir), warehouse.root, merge=True, numbered=True
        )
    ingest_new_files(spark, str(feed_dir), warehouse.root, merge=True, numbered=True)

    assert row_counts(warehouse) == [3, 5, 2, 2]
    assert values(warehouse.loaded_files.read()) == [(".b.jsonl", 2), ("a.jsonl", 1)]
    malformed_df = warehouse.events_invalid.read().filter("raw = 'not json'")
    assert values(malformed_df, "file_name", "line_id") == [
        (".b.jsonl", 1),
        ("a.jsonl", 4),
    ]


def test_replay_recovers_lines_exactly_once_after_crash(warehouse):
    run_refresh(warehouse, FEED)
    services = (*SERVICES, "shipping")
    with pytest.raises(SimulatedCrash), stopping(Files, "move", after=4):
        replay_quarantine(warehouse, services, RUN_LINEAGE)
    assert not replay_quarantine(warehouse, services, RUN_LINEAGE)

    assert row_counts(warehouse) == [4, 3, 2, 2]
    assert values(warehouse.events_invalid.read(), "errors")[-1] == (
        ["status_code:range"],
    )
    assert values(
        warehouse.metrics.read(), "service", "event_date", "event_minute"
    ) == [
        ("auth", "2025-01-15", 31),
        ("shipping", "2025-01-16", 0),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    first_batch = make_df(
        spark,
        [event("moves", utc_time("10:00", 1)), event("stays", utc_time("10:00", 2))],
    )
    second_batch = make_df(spark, [event("moves", utc_time("10:00", 3))] * 2)
    upsert.upsert_events(warehouse, first_batch, "first", DAYS[2])
    unaffected_files = {
        item for item in get_file_mtimes(warehouse.events).items() if "01-02" in item[0]
    }
    with pytest.raises(SimulatedCrash), stopping(Files, "move", after=2):
        upsert.upsert_events(warehouse, second_batch, "second", DAYS[3])

    assert not upsert.upsert_events(warehouse, second_batch, "second", DAYS[3])
    assert not upsert.upsert_events(warehouse, first_batch, "first", DAYS[2])
    audit_columns = [
        "event_id",
        "event_date",
        "first_load_date",
        "update_count",
        "copy_count",
    ]
    assert values(warehouse.events.read(), *audit_columns) == [
        ("moves", DAYS[3], DAYS[2], 1, 3),
        ("stays", DAYS[2], DAYS[2], 0, 1),
    ]
    assert (
        unaffected_files
        and unaffected_files <= get_file_mtimes(warehouse.events).items()
    )


def test_upsert_writes_once_and_skips_files_without_matching_ids(spark, warehouse):
    file_snapshots = []
    for event_ids in (["a", "b"], ["c"]):
        upsert.upsert_events(
            warehouse, make_df(spark, map(event, event_ids)), event_ids[0], DAYS[15]
        )
        file_snapshots.append(get_file_mtimes(warehouse.events).items())
    assert file_snapshots[0] < file_snapshots[1]

    with patch.object(
        Table, "overwrite", autospec=True, side_effect=Table.overwrite
    ) as overwrite_spy:
        upsert.upsert_events(
            warehouse, make_df(spark, [event("c", "10:31")]), "retry", DAYS[15]
        )
    assert overwrite_spy.call_count == 1
    assert (
        get_file_mtimes(warehouse.events).items() & file_snapshots[1]
        == file_snapshots[0]
    )
    stored = values(warehouse.events.read(), "event_id", "event_ts")
    assert stored == [
        ("a", utc_time("10:30")),
        ("b", utc_time("10:30")),
        ("c", utc_time("10:31")),
    ]


def test_retractions_match_rebuild_without_retracted_rows(spark, warehouse, tmp_path):
    valid_rows = [event("back", "10:00"), event("kept", "10:40")]
    valid_rows.append(event("later", "11:00", processed_by="x"))
    faulty_rows = [
        event(name, "10:30", processed_by="x")
        for name in ("back", "kept", "gone", "gone")
    ]
    history.append_events(
        warehouse,
        make_df(
            spark, [*valid_rows, *faulty_rows, event("back", "10:35", processed_by="y")]
        ),
        "all",
    )
    rebuild_events_and_metrics(warehouse, warehouse.event_history.read(), RUN_LINEAGE)
    original_mtimes = get_file_mtimes(warehouse.event_history)
    first, second = (
        Retraction(loader, utc_time("10:30"), utc_time("11:00")) for loader in "xy"
    )
    with pytest.raises(SimulatedCrash), stopping(Files, "move", after=4):
        retract_load(warehouse, first, RUN_LINEAGE)
    assert [
        retract_load(warehouse, retraction, RUN_LINEAGE)
        for retraction in (first, second)
    ] == [False, True]

    outcomes = values(
        warehouse.retracted_events.read(), "event_id", "outcome", "retracted_rows"
    )
    assert outcomes == [
        ("back", "kept", 1),
        ("back", "restored", 1),
        ("gone", "removed", 2),
        ("kept", "kept", 1),
    ]
    expected_warehouse = Warehouse(spark, str(tmp_path / "clean"))
    rebuild_events_and_metrics(
        expected_warehouse, make_df(spark, valid_rows), RUN_LINEAGE
    )
    assert values(warehouse.events.read(), *EVENTS) == values(
        read_active_history(warehouse), *EVENTS
    )
    assert values(warehouse.metrics.read()) == values(expected_warehouse.metrics.read())
    assert get_file_mtimes(warehouse.event_history) == original_mtimes


def test_corrections_update_stored_metrics(spark, warehouse):
    stored = [event("a", "10:00"), event("b", "10:01"), event("c", "10:02")]
    late_df = make_df(
        spark, [event("a", "10:03"), event("d", "10:01", latency_ms=300), stored[2]]
    )
    rebuild_events_and_metrics(warehouse, make_df(spark, stored), RUN_LINEAGE)
    assert [
        upsert.correct_metrics(warehouse, late_df, "late", RUN_LINEAGE)
        for _ in range(2)
    ] == [True, False]

    assert values(
        warehouse.metric_corrections.read(), "bucket_start", "change_type"
    ) == [
        (utc_time("10:00"), "delete"),
        (utc_time("10:01"), "update"),
        (utc_time("10:03"), "insert"),
    ]
    corrected = values(
        warehouse.metrics.read(), "event_minute", "request_count", "avg_latency_ms"
    )
    assert corrected == [(1, 2, 200.0), (2, 1, 100.0), (3, 1, 100.0)]


def test_corrections_handle_extreme_dates(spark, warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    stored = [event(day, datetime.fromisoformat(f"{day}T00:00Z")) for day in days]
    rebuild_events_and_metrics(warehouse, make_df(spark, stored), RUN_LINEAGE)
    late_df = make_df(
        spark, [row | {"event_id": f"late {row['event_id']}"} for row in stored]
    )
    upsert.correct_metrics(warehouse, late_df, "late", RUN_LINEAGE)
    assert values(warehouse.metrics.read(), "event_date", "request_count") == [
        (d, 2) for d in days
    ]


def test_backfill_can_empty_target_partition_without_modifying_others(spark, warehouse):
    initial_rows = [event("a", utc_time("10:00", 1)), event("b", utc_time("10:00", 2))]
    metric_tables.store_metrics(warehouse, make_df(spark, initial_rows), RUN_LINEAGE)
    unaffected_files = {
        item
        for item in get_file_mtimes(warehouse.metrics).items()
        if "01-02" in item[0]
    }
    history_df = make_df(spark, [*initial_rows, event("a", utc_time("11:00", 2))])
    metric_tables.backfill_metrics(warehouse, history_df, DAYS[1], RUN_LINEAGE)
    assert values(warehouse.metrics.read(), "event_date", "event_hour") == [
        ("2025-01-02", 10)
    ]
    assert (
        unaffected_files
        and unaffected_files <= get_file_mtimes(warehouse.metrics).items()
    )


def test_loads_merge_exactly_once_in_any_order(spark, warehouse):
    rows = [
        event("a"),
        event("b"),
        event("c", latency_ms=400, processed_at=utc_time("00:00", 16)),
    ]
    metric_tables.store_partial_metrics(warehouse, make_df(spark, rows))
    assert metric_tables.merge_metrics(warehouse, [DAYS[16]]) == [DAYS[16]]
    assert metric_tables.merge_metrics(warehouse) == [DAYS[15]]
    assert metric_tables.merge_metrics(warehouse) == []
    merged = values(
        warehouse.merged_metrics.read(), "request_count", "latency_sum", "load_count"
    )
    assert merged == [(3, 600, 2)]


def test_history_is_appended_in_place_and_compacted_without_loss(spark, warehouse):
    table = warehouse.event_history
    loads = {
        str(n): [
            event(f"e{n}", f"{hour:02d}:00", processed_at=utc_time("23:00"))
            for hour in range(20)
        ]
        for n in range(4)
    }
    previous_mtimes = {}
    for load_id, rows in loads.items():
        assert history.append_events(warehouse, make_df(spark, rows), load_id)
        assert previous_mtimes.items() < get_file_mtimes(table).items()
        previous_mtimes = get_file_mtimes(table)
    original_rows = values(table.read())

    half_partition_bytes = table.total_bytes(DAYS[15]) // 2 + 1
    with pytest.raises(SimulatedCrash), stopping(Files, "move", after=2):
        history.compact_history(warehouse, target_bytes=half_partition_bytes)
    # Worst-case crash point: the old files are removed but the new ones are not yet in place.
    assert not get_file_mtimes(table)
    assert (
        history.compact_history(warehouse, target_bytes=half_partition_bytes // 2) == []
    )

    assert not history.append_events(warehouse, make_df(spark, loads["0"]), "0")
    assert values(table.read()) == original_rows
    file_event_times = sorted(
        pq.read_table(Path(table.path, name))["event_ts"].to_pylist()
        for name in get_file_mtimes(table)
    )
    assert len(file_event_times) == 2
    assert all(
        earlier <= later
        for earlier, later in pairwise(file_event_times[0] + file_event_times[1])
    )


def test_latest_view_switches_only_after_complete_migration(spark, warehouse):
    versions = {
        "old": make_df(spark, [event("a"), event("b")]),
        "new": make_df(spark, [event("a")]),
    }
    migration.publish_latest_view(versions)
    with (
        patch.object(migration, "deduplicate_events", lambda df, **_: df.limit(1)),
        pytest.raises(migration.IncompleteMigrationError),
    ):
        migration.migrate_versions(warehouse, versions, 3)
    assert spark.table("events_latest").count() == 3
    migration.migrate_versions(warehouse, versions, 3)
    assert values(spark.table("events_latest"), "event_id") == [("a",), ("b",)]
    with pytest.raises(ValueError, match="events_v3"):
        migration.migrate_versions(
            warehouse, {"events_v3": spark.table("events_latest")}, 3
        )


def test_new_session_reads_latest_version_after_failed_or_crashed_rerun(
    spark, warehouse
):
    versions = {"old": make_df(spark, [event("a"), event("b")])}
    migration.migrate_versions(warehouse, {"old": make_df(spark, [event("a")])}, 2)
    migration.migrate_versions(warehouse, versions, 3)
    with (
        patch.object(migration, "deduplicate_events", lambda df, **_: df.limit(1)),
        pytest.raises(migration.IncompleteMigrationError),
    ):
        migration.migrate_versions(warehouse, versions, 3)
    with pytest.raises(SimulatedCrash), stopping(Files, "move"):
        migration.migrate_versions(warehouse, {"old": make_df(spark, [event("c")])}, 3)

    consumer = Warehouse(spark.newSession(), warehouse.root)
    for name, ids in {
        "events_latest": "ab",
        "events_v3": "ab",
        "events_v2": "a",
    }.items():
        result_df = statements.query_tables(consumer, f"SELECT event_id FROM {name}")
        assert values(result_df) == [(event_id,) for event_id in ids]


def test_jobs_preserve_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    run_refresh(Warehouse(session, str(tmp_path / "warehouse")), FEED)
    assert session.conf.getAll == original_conf


def test_sql_parameters_are_bound_as_literals_in_order(spark):
    arguments = [
        *range(8),
        None,
        "it's; -- ? :x \\",
        datetime(2025, 1, 15, 10, 30, 0, 1),
    ]
    columns = ", ".join(f"? AS c{position}" for position in range(len(arguments)))
    result_df = statements.execute(
        spark, f"SELECT {columns}, '?' AS mark", arguments
    ).drop("c8")
    assert values(result_df) == [
        (*range(8), arguments[9], utc_time("10:30:00.000001"), "?")
    ]


def test_created_table_accepts_inserts_with_positional_and_named_parameters(
    spark, tmp_path
):
    statements.create_events_table(spark, "manual_events", str(tmp_path / "manual"))
    assert statements.execute(spark, "SELECT * FROM manual_events").count() == 0
    rows = [event("a", service=None), event("b", latency_ms=7)]
    insert_sql = "INSERT INTO manual_events VALUES ({})"
    statements.execute(
        spark, insert_sql.format(", ".join("?" * 9)), list(rows[0].values())
    )
    statements.execute(
        spark, insert_sql.format(", ".join(f":{name}" for name in rows[1])), rows[1]
    )
    assert values(spark.table("manual_events")) == [tuple(row.values()) for row in rows]
    slow_events = statements.execute(
        spark, "SELECT event_id FROM manual_events WHERE latency_ms > ?", [7]
    )
    assert values(slow_events) == [("a",)]
