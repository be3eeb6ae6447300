"""Test sketch estimates against exact counts on a sample that exceeds sketch capacity."""

import pandas as pd
import pytest

from pulselake.queries import quality, services


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_hot_keys(spark, data_dir):
    history = pd.read_parquet(f"{data_dir}/event_history.parquet")
    hot_keys = quality.approx_hot_keys(spark, data_dir).collect()
    for key in ("user_id", "event_id"):
        frequencies = history[key].value_counts(normalize=True)
        estimates = {
            row.key_value: row.estimated_rows for row in hot_keys if row.key_name == key
        }
        assert set(frequencies[frequencies >= 0.003].index) <= set(estimates)
        for value, estimated_rows in estimates.items():
            assert frequencies[value] >= 0.002
            assert estimated_rows / len(history) == pytest.approx(
                frequencies[value], abs=0.001
            )


def test_dedup_state(spark, data_dir):
    history = pd.read_parquet(f"{data_dir}/event_history.parquet")
    hours = history.event_ts.dt.floor("h")
    ids = history.event_id.astype("category")
    estimates = quality.approx_dedup_state(spark, data_dir).toArrow().to_pandas()
    assert sorted(estimates.hour_start) == sorted(set(hours))
    for row in estimates.itertuples():
        age_hours = (row.hour_start - hours) / pd.Timedelta(hours=1)
        assert row.row_count == (age_hours == 0).sum()
        assert_close(row.ids_in_hour, ids[age_hours == 0].nunique())
        assert_close(row.ids_in_24_hours, ids[age_hours.between(0, 23)].nunique())
        assert_close(row.ids_so_far, ids[age_hours >= 0].nunique())


def test_distinct_users(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/stored_events.parquet")
    is_error = (events.status_code < 200) | (events.status_code > 299)
    events["affected"] = events.user_id.where(is_error)
    estimates = {
        (row["grain"], row["period_start"], row["service"]): row
        for row in services.approx_distinct_users(spark, data_dir).toArrow().to_pylist()
    }
    groups = {
        ("all", None, service): group for service, group in events.groupby("service")
    }
    for grain, freq in (("hour", "h"), ("day", "D")):
        for key, group in events.groupby([events.event_ts.dt.floor(freq), "service"]):
            groups[grain, *key] = group
    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        assert estimates[key]["request_count"] == len(group)
        assert_close(estimates[key]["user_count"], group.user_id.nunique())
        assert_close(estimates[key]["affected_users"], group.affected.nunique())
        assert (estimates[key]["affected_users"] == 0) == group.affected.isna().all()


def test_latency_percentiles(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/stored_events.parquet").dropna(
        subset="latency_ms"
    )
    groups = dict(list(events.groupby(["service", events.event_ts.dt.date]).latency_ms))
    rows = services.approx_latency_percentiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        latencies = groups[row.service, row.event_date]
        assert row.sample_count == len(latencies)
        for fraction, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert (latencies == estimate).any()
            assert (latencies < estimate).mean() <= fraction + 0.005
            assert (latencies <= estimate).mean() >= fraction - 0.005
