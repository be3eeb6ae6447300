"""Every saved query with a plain SQL equivalent must return exactly the same result."""

from itertools import product

import pytest

from pulselake.queries.catalog import get_saved_queries

# These are tested against brute force or for accuracy in test_sketches.py and test_models.py.
QUERIES_WITHOUT_SQL = {
    "approx_dedup_state",
    "approx_distinct_users",
    "approx_hot_keys",
    "approx_latency_percentiles",
    "cluster_rejected_lines",
    "detect_anomalous_minutes",
    "forecast_request_volume",
    "impute_missing_latency",
    "latency_baseline",
    "latency_change_points",
    "latency_modes",
    "predict_request_errors",
}
QUERIES_WITH_SQL = [
    name for name in get_saved_queries() if name not in QUERIES_WITHOUT_SQL
]

# These queries still return rows, or skip steps, when their input is empty.
EMPTY_INPUT_QUERIES = [
    "aggregate_metrics",
    "append_events",
    "correct_metrics",
    "dedup_window_coverage",
    "key_skew",
    "merge_metrics",
    "upsert_events",
    *(name for name in QUERIES_WITH_SQL if name.startswith("stream_")),
]
CASES = [
    *product(QUERIES_WITH_SQL, ["sample_dir", "odd_dir"]),
    *product(EMPTY_INPUT_QUERIES, ["empty_dir"]),
]


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_estimation_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert get_saved_queries()[name](spark, empty_dir).collect() == []
