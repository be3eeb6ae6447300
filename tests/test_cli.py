"""Tests for the CLI, using a synthetic input feed."""

import json

import pytest

from pulselake.cli import main
from pulselake.plans.named_reports import REPORTS, run_report
from tests.builders import get_file_mtimes, event, make_df, json_record


@pytest.fixture
def run(warehouse, tmp_path, monkeypatch, capsys):
    """Set the feed and warehouse env vars and provide a CLI runner that returns output rows."""
    lines = [
        json_record(),
        json_record(event_id="b", status_code=500),
        json_record(event_id="c", service="new"),
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.jsonl").write_text("\n".join(lines))
    monkeypatch.setenv("PULSELAKE_INPUT_PATH", str(tmp_path / "feed"))
    monkeypatch.setenv("PULSELAKE_OUTPUT_DIR", warehouse.root)

    def run_command(*args):
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_queries_return_refreshed_and_replayed_data(run):
    run("refresh")
    assert (
        len(run("list-events", "--service", "auth", "--end-ts", "2025-01-15T10:30"))
        == 2
    )
    assert run("get-event", "b")[0]["event_ts"] == "2025-01-15T10:30:00.000000Z"
    assert run("get-event", "c") == []
    assert run("list-metrics", "--start-ts", "2025-01-15")[0]["request_count"] == 2
    assert run("aggregate-metrics") == [
        {
            "service": None,
            "request_count": 2,
            "avg_latency_ms": 100.0,
            "error_rate": 0.5,
        }
    ]
    query = "SELECT errors FROM events_invalid WHERE contains(raw, :word)"
    assert run("sql", query, "--parameters", '{"word": "new"}') == [
        {"errors": ["service:enum"]}
    ]
    run("replay", "--admit", "new")
    assert len(run("list-events", "--service", "new", "--admit", "new")) == 1


def test_loads_are_appended_compacted_and_merged(spark, warehouse, run, tmp_path):
    make_df(spark, [event("a")]).write.parquet(str(tmp_path / "load"))
    for load_id in ("first", "second", "second"):
        run("append", tmp_path / "load", "--load-id", load_id)
    run("compact", "2025-01-15")
    assert warehouse.event_history.read().count() == 2
    assert len(get_file_mtimes(warehouse.event_history)) == 1
    assert (
        run("merge", tmp_path / "load", "--load-id", "first")[0]["change_type"]
        == "insert"
    )
    assert run("retract", "test", "2025-01-15", "2025-01-16")[0]["outcome"] == "removed"
    run("backfill", "2025-01-15", "--from-table", "event_history")
    assert run("list-events") == run("list-metrics") == []


def test_migrated_version_can_be_queried(run, odd_dir):
    run("migrate", 2, "events_v1", "--data-dir", odd_dir)
    sources = run("sql", "SELECT DISTINCT source_table FROM events_latest")
    assert sources == [{"source_table": "events_v1"}]


def test_ingested_files_can_be_backfilled(run):
    run("ingest", "--admit", "new")
    run("backfill", "2025-01-15")
    assert sorted(row["service"] for row in run("list-metrics")) == ["auth", "new"]


def test_incremental_merge_matches_full_refresh(run, tmp_path):
    def read_metrics():
        return run("sql", "SELECT * EXCEPT (processed_at) FROM metrics ORDER BY ALL")

    run("ingest", "--merge")
    (tmp_path / "feed" / "b.jsonl").write_text(
        json_record(event_id="b", timestamp="2025-01-16")
    )
    run("ingest", "--merge")
    incremental = read_metrics()
    run("refresh")
    assert len(incremental) == 2 and incremental == read_metrics()


def test_all_reports_resolve_against_refreshed_warehouse(warehouse, run):
    run("refresh")
    assert run("report", "rejection_reasons")[0]["reason"] == "service:enum"
    assert run("report", "latency_percentiles")[0]["p50_ms"] == 100
    (lag,) = run("report", "producer_lag")
    assert (lag["producer"], lag["row_count"]) == (None, 2)
    for name in REPORTS:
        assert run_report(warehouse, name).columns


def test_stream_ingests_jsonl_files(warehouse, run, tmp_path):
    run("stream", "ingest", "--checkpoint-dir", tmp_path / "state", "--drain")
    assert warehouse.events_valid.read().count() == 2


def test_saved_query_result_is_written_as_parquet(spark, run, sample_dir, tmp_path):
    run(
        "query", "worst_services", "--data-dir", sample_dir, "--save-to", tmp_path / "r"
    )
    assert spark.read.parquet(str(tmp_path / "r")).count() == 3


@pytest.mark.parametrize(
    "words", [["refresh", "--input-path", "absent.jsonl"], ["list-events"]]
)
def test_missing_path_exits_with_error_message(run, capsys, words):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code == 1
    assert "pulselake: " in capsys.readouterr().err
