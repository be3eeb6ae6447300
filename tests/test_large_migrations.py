"""Tests for the large-table migration path, which shuffles only events with duplicate IDs."""

from datetime import timedelta

import pytest

from pulselake.operators.dedup import deduplicate_events
from pulselake.operators.versions import union_versions
from pulselake.plans import migration
from pulselake.sources import key_sets
from tests.builders import (
    utc_time,
    make_large_events,
    get_file_mtimes,
    event,
    make_df,
    values,
)
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(migration, "_MANY_ROWS", 0, raising=False)


def test_events_without_duplicates_are_not_shuffled(spark, warehouse):
    versions = {
        "old": make_df(spark, make_large_events(2000, 1000)),
        "new": make_df(spark, [event("e7")]),
    }
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: migration.migrate_versions(warehouse, versions, 3)
    )
    assert 0 < shuffle_bytes < 500_000
    assert spark.table("events_latest").count() == 2000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_migration_keeps_latest_record_per_event(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(key_sets, "_BLOOM_WORDS", 2)
    old_rows = [event(f"e{n}") for n in range(300)] + [event(None), event("")]
    new_rows = [event(f"e{n}", f"10:{29 + n % 3}") for n in range(250, 350)] + old_rows[
        -2:
    ]
    versions = {"old": make_df(spark, old_rows), "new": make_df(spark, new_rows)}
    expected_df = deduplicate_events(union_versions(versions), ["source_table"])
    output_table = migration.write_version(warehouse, versions, 3)
    assert values(output_table.read(), *expected_df.columns) == values(expected_df)


def test_unclustered_input_writes_one_file_per_date(spark, warehouse):
    rows = [event(f"e{n}", utc_time("10:30") + timedelta(n % 20)) for n in range(400)]
    output_table = migration.write_version(
        warehouse, {"old": make_df(spark, rows).repartition(4)}, 3
    )
    assert len(get_file_mtimes(output_table)) == 20
