"""Tests for retractions with key sets too large to broadcast."""

from pulselake.queries import events
from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from tests.builders import utc_time, make_large_events, event, make_df, values
from tests.shuffles import measure_shuffle_bytes


def test_retraction_shuffles_only_affected_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Files, "total_bytes", lambda *_: 1 << 40)
    bad_load_fields = {
        "processed_by": "loader-2.4",
        "processed_at": utc_time("12:00", 1).replace(month=3),
    }
    event_times = {"e1": "10:29", "e2": "10:31", "gone": "10:30"}
    rows = make_large_events(5000, 1000) + [
        event(event_id, time, **bad_load_fields)
        for event_id, time in event_times.items()
    ]
    history_df = make_df(spark, rows)
    history_df.write.parquet(str(tmp_path / "event_history.parquet"))

    def retract():
        result = events.retract_load(spark, str(tmp_path)).localCheckpoint()
        assert values(result, "event_id", "outcome", "event_ts") == [
            ("e1", "kept", utc_time("10:30")),
            ("e2", "restored", utc_time("10:30")),
            ("gone", "removed", None),
        ]

    full_shuffle_bytes = measure_shuffle_bytes(
        spark, history_df.repartition("event_id").collect
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Writing the history and events tables before the retraction takes three full shuffles.
        assert measure_shuffle_bytes(spark, retract) < 3.5 * full_shuffle_bytes
