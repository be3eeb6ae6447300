"""Tests for upserts with key sets too large to broadcast and files too large to shuffle."""

from datetime import date

import pytest

from pulselake.plans import upsert
from pulselake.sources import key_sets
from tests.builders import utc_time, make_large_events, event, make_df, values
from tests.shuffles import measure_shuffle_bytes

DAY = date(2025, 1, 15)


def test_upsert_does_not_shuffle_unmatched_rows_in_large_file(spark, warehouse):
    upsert.upsert_events(
        warehouse, make_df(spark, make_large_events(5000, 1000)), "first", DAY
    )
    late_df = make_df(spark, [event("e7", "10:31"), event("new")])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert.upsert_events(warehouse, late_df, "late", DAY)
    )
    assert 0 < shuffle_bytes < 500_000
    stored_df = warehouse.events.read()
    assert stored_df.count() == stored_df.select("event_id").distinct().count() == 5001
    assert values(stored_df.filter("update_count = 1"), "event_id", "event_ts") == [
        ("e7", utc_time("10:31"))
    ]


@pytest.mark.parametrize("small_file_bytes", [0, 1 << 30])
def test_bloom_filter_false_positives_do_not_affect_results(
    spark, warehouse, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_sets, "_BLOOM_WORDS", 4)
    monkeypatch.setattr(upsert, "_SMALL_FILE_BYTES", small_file_bytes)
    for event_time, ids in {"10:30": range(300), "10:31": range(250, 350)}.items():
        batch_df = make_df(spark, [event(f"{n:03d}", event_time) for n in ids])
        upsert.upsert_events(warehouse, batch_df, event_time, DAY)
    assert values(warehouse.events.read(), "event_id", "event_ts", "update_count") == [
        (f"{n:03d}", utc_time("10:30" if n < 250 else "10:31"), int(250 <= n < 300))
        for n in range(350)
    ]
