"""Test the models against brute force, on holdout days, and on synthetic data with injected faults."""

import math
import random
from datetime import timedelta
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulselake.functions.times import utc_midnight
from pulselake.models import (
    anomalies,
    event_estimates,
    fitting,
    forecast,
    latency_structure,
)
from pulselake.models.line_patterns import cluster_rejected_lines
from pulselake.operators.validation import validate_lines
from pulselake.queries import models
from pulselake.schemas import LINES
from pulselake.sources.datasets import read_dataset
from tests.builders import (
    ABSENT,
    utc_time,
    event,
    make_df,
    make_line,
    make_lines_df,
    json_record,
    values,
)

HOLDOUT_START = utc_midnight(models.HELD_OUT_DAY)


@pytest.fixture(scope="module")
def latencies():
    rng = random.Random(11)
    mixture = [int(rng.lognormvariate(rng.choice([2, 4, 6]), 0.6)) for _ in range(400)]
    return {
        "auth": [*mixture, -50, 0, 2**63 - 1, -(2**63)],
        "catalog": [5],
        # The last value lies exactly three standard deviations from the mean.
        "checkout": [7] * 9 + [11],
    }


@pytest.fixture(scope="module")
def measured(spark, latencies):
    rows = [
        event("e", service=name, latency_ms=ms)
        for name in latencies
        for ms in latencies[name]
    ]
    return make_df(
        spark, [*rows, event("e", latency_ms=None), event("e", service=None)]
    )


def reference_sigma_clip(sample):
    retained, passes = sample, 0
    while True:
        size, total = len(retained), sum(retained)
        distances = [(size * value - total) ** 2 for value in retained]
        threshold = 9 * sum(distances)
        inliers = [
            value
            for value, d in zip(retained, distances, strict=True)
            if size * d <= threshold
        ]
        if inliers == retained:
            return (
                len(sample),
                size,
                passes,
                fmean(retained),
                pstdev(retained),
                min(retained),
                max(retained),
            )
        retained, passes = inliers, passes + 1


def reference_modes(sample):
    positive = sorted(value for value in sample if value > 0)
    centroids = [
        math.log(positive[math.ceil(len(positive) * p / 100) - 1]) for p in (5, 50, 95)
    ]
    for _ in range(100):
        clusters = [[], [], []]
        for value in positive:
            distances = [
                round(abs(math.log(value) - centroid), 12) for centroid in centroids
            ]
            clusters[distances.index(min(distances))].append(value)
        centroids = [
            fmean(map(math.log, c)) if c else centroids[n]
            for n, c in enumerate(clusters)
        ]
    return [
        (n + 1, len(c), math.exp(centroids[n]), c[0], c[-1])
        for n, c in enumerate(clusters)
        if c
    ]


def test_baseline_and_modes_match_brute_force(measured, latencies):
    baseline = values(latency_structure.latency_baseline(measured))
    assert baseline == [
        pytest.approx((name, *reference_sigma_clip(ms)))
        for name, ms in latencies.items()
    ]
    modes = values(latency_structure.latency_modes(measured))
    assert modes == [
        pytest.approx((name, *m))
        for name, ms in latencies.items()
        for m in reference_modes(ms)
    ]


def run_fit(fit, sample):
    def summarise_range(low, high):
        subset = [value for value in sample if low <= value <= high]
        sums = (
            sum(subset),
            sum(value**2 for value in subset),
            sum(map(math.log, subset)),
        )
        return (
            fitting.RangeSummary(len(subset), *sums, min(subset), max(subset))
            if subset
            else None
        )

    ranges = next(fit)
    try:
        while True:
            ranges = fit.send([summarise_range(*bounds) for bounds in ranges])
    except StopIteration as exc:
        return exc.value


def test_fitting_matches_brute_force_on_many_small_samples():
    rng = random.Random(12)
    for _ in range(300):
        sample = rng.choices([1, 3, 7, 7, 7, 7, 20, 110, 5003], k=rng.randint(1, 40))
        assert run_fit(fitting.clip_outliers(3), sample) == [
            pytest.approx(reference_sigma_clip(sample))
        ]
        modes = run_fit(fitting.log_k_means((5, 50, 95), 100), sample)
        assert modes == [pytest.approx(mode) for mode in reference_modes(sample)]


def greedy_change_points(points):
    def compute_cost(splits):
        return sum(
            segment.var() * len(segment) for segment in np.split(points, sorted(splits))
        )

    splits = []
    while True:
        boundaries = [0, *splits, len(points)]
        candidates = [
            k
            for k in range(len(points))
            if all(abs(k - boundary) >= 6 for boundary in boundaries)
        ]
        best = min(candidates, key=lambda k: compute_cost([*splits, k]), default=None)
        if best is None or compute_cost(splits) - compute_cost(
            [*splits, best]
        ) <= 0.05 * compute_cost([]):
            return sorted(splits)
        splits.append(best)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_change_points_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = pd.read_parquet(f"{data_dir}/stored_events.parquet").dropna(
        subset="latency_ms"
    )
    expected = []
    for service, group in events.groupby("service"):
        series = group.groupby(group.event_ts.dt.floor("h")).latency_ms.median()
        for positions in np.split(
            np.arange(len(series)), greedy_change_points(series.to_numpy())
        ):
            segment = series.iloc[positions]
            expected.append(
                (
                    service,
                    *segment.index[[0, -1]],
                    len(segment),
                    pytest.approx(segment.mean()),
                )
            )
    assert values(models.latency_change_points(spark, data_dir)) == expected


def test_split_series_picks_earliest_split_on_ties_and_skips_constant_series():
    assert fitting.split_series([0.0] * 6 + [0.5] + [1.0] * 6, 6, 0.05) == [0, 6, 13]
    assert fitting.split_series([0.1] * 30, 6, 0.05) == [0, 30]


@pytest.mark.parametrize(
    ("folder", "most"), [("sample_dir", 0.9), ("large_sample_dir", 0.5)]
)
def test_forecast_beats_constant_baseline(spark, request, folder, most):
    data_dir = request.getfixturevalue(folder)
    events = pd.read_parquet(f"{data_dir}/stored_events.parquet")
    baseline = events[events.event_ts < HOLDOUT_START].service.value_counts() / 96
    predictions = models.forecast_request_volume(spark, data_dir).toPandas()
    assert len(predictions) == 24 * len(baseline)
    error = (predictions.actual_count - predictions.forecast_count).abs().sum()
    assert (
        error
        <= most
        * (predictions.actual_count - predictions.service.map(baseline)).abs().sum()
    )


def test_forecast_ignores_traffic_spike_and_outlier_dates(spark):
    normal = [
        event("e", utc_time(f"{hour:02d}:00", day))
        for day in (1, 2, 3)
        for hour in range(8, 20)
    ]
    outliers = [event("e", utc_time("03:00", day)) for day in range(4, 10)]
    spike = [event("e", utc_time("09:00", 2))] * 500
    forecast_df = forecast.forecast_request_volume(
        make_df(spark, normal + outliers + spike), utc_time("00").date()
    )
    hourly_counts = [
        count for _, count in values(forecast_df, "hour_start", "forecast_count")
    ]
    assert hourly_counts == [0] * 8 + [1] * 12 + [0] * 4


def test_error_probabilities_meet_minimum_auc_on_holdout(spark, sample_dir):
    events = pd.read_parquet(f"{sample_dir}/stored_events.parquet")
    predictions = models.predict_request_errors(spark, sample_dir).toPandas()
    expected_events = events[
        (events.event_ts >= HOLDOUT_START) | events.status_code.isna()
    ]
    assert sorted(predictions.event_id) == sorted(expected_events.event_id)
    assert predictions.error_probability.between(0, 1).all()
    labelled = predictions.dropna()
    error_ranks = labelled.error_probability.rank()[labelled.is_error.astype(bool)]
    auc = (error_ranks.mean() - (len(error_ranks) + 1) / 2) / (
        len(labelled) - len(error_ranks)
    )
    assert auc >= 0.7


def test_imputed_latencies_beat_median_baseline(spark, sample_dir):
    events = pd.read_parquet(f"{sample_dir}/stored_events.parquet")
    finished = events[events.event_type != "request_started"]
    median = finished[
        (finished.event_ts < HOLDOUT_START) & (finished.latency_ms >= 0)
    ].latency_ms.median()
    predictions = models.impute_missing_latency(spark, sample_dir).toPandas()
    assert (
        len(predictions)
        == ((finished.event_ts >= HOLDOUT_START) | finished.latency_ms.isna()).sum()
    )
    assert predictions.estimated_ms.between(0, 2**63).all()
    labelled = predictions[predictions.latency_ms >= 0]

    def compute_loss(estimate):
        return (np.log1p(estimate) - np.log1p(labelled.latency_ms)).abs().mean()

    assert compute_loss(labelled.estimated_ms) <= 0.8 * compute_loss(median)


@pytest.mark.parametrize(
    ("predict", "hidden"),
    [
        (
            lambda df: forecast.forecast_request_volume(df, HOLDOUT_START.date()),
            {"service": "catalog"},
        ),
        (
            lambda df: event_estimates.predict_request_errors(df, HOLDOUT_START),
            {"status_code": 500, "event_type": "request_failed"},
        ),
        (
            lambda df: event_estimates.impute_missing_latency(df, HOLDOUT_START),
            {"latency_ms": 1},
        ),
    ],
    ids=["forecast", "errors", "latency"],
)
def test_predictions_have_no_target_leakage(spark, odd_dir, predict, hidden):
    events = read_dataset(spark, odd_dir, "stored_events")
    is_holdout = F.col("event_ts") >= HOLDOUT_START
    altered_events = events.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in hidden.items()
        }
    )
    before, after = (
        [row[-1] for row in values(predict(df))] for df in (events, altered_events)
    )
    assert before and all(0 <= estimate < math.inf for estimate in before)
    assert after == pytest.approx(before)


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng = random.Random(13)
    traffic_spike, outage, latency_spike, error_spike = (
        utc_time(f"{hour}:30", 3) for hour in (10, 12, 14, 16)
    )
    rows = []
    for minute in (
        utc_time("00:00", 1) + timedelta(minutes=n) for n in range(3 * 1440)
    ):
        baseline_count = sum(
            rng.random() < 0.5 for _ in range(30 if 9 <= minute.hour < 18 else 4)
        )
        for _ in range({traffic_spike: 60, outage: 0}.get(minute, baseline_count)):
            latency = int(
                rng.lognormvariate(6 if minute == latency_spike else 4.5, 0.4)
            )
            status = (
                500 if rng.random() < (0.8 if minute == error_spike else 0.03) else 200
            )
            rows.append(event("e", minute, latency_ms=latency, status_code=status))
    rows.append(event("e", utc_time("05:00", 2), latency_ms=-9, status_code=None))
    detected = values(
        anomalies.detect_anomalous_minutes(make_df(spark, rows)),
        "bucket_start",
        "signal",
    )
    injected = {
        (traffic_spike, "traffic"),
        (outage, "traffic"),
        (latency_spike, "latency"),
        (error_spike, "error_rate"),
    }
    assert injected <= set(detected)
    assert len(detected) <= len(injected) + 2


def test_detects_sample_incidents_at_low_request_rates(spark, large_sample_dir):
    detected = values(models.detect_anomalous_minutes(spark, large_sample_dir))

    def get_anomaly_scores(service, signal, start, end):
        matching_rows = (
            row for row in detected if (row[0], row[3]) == (service, signal)
        )
        return [
            row[-1] for row in matching_rows if start <= f"{row[1]:%m-%d %H:%M}" <= end
        ]

    outage_scores = get_anomaly_scores(
        "catalog", "traffic", "03-02 08:00", "03-02 09:19"
    )
    assert len(outage_scores) >= 0.8 * 80 and max(outage_scores) < 0
    assert (
        len(get_anomaly_scores("payments", "error_rate", "02-28 14:00", "02-28 16:00"))
        >= 10
    )
    assert (
        len(get_anomaly_scores("payments", "error_rate", "03-03 17:00", "03-03 18:00"))
        >= 10
    )
    # These five hours are incident-free across all five days and all five services.
    assert sum(1 <= row[1].hour < 6 for row in detected) <= 0.005 * 5 * 5 * 300


def test_detects_entire_three_day_outage_despite_outlier_dates(spark):
    minutes = [utc_time("00:00", 1) + timedelta(minutes=n) for n in range(5 * 1440)]
    outage = minutes[1440 + 720 : 4 * 1440 + 720]
    rows = [event("e", minute) for minute in sorted(set(minutes) - set(outage))] * 10
    rows += [event("e", utc_time("12:00").replace(year=year)) for year in (1970, 9999)]
    detected = anomalies.detect_anomalous_minutes(make_df(spark, rows)).where(
        "request_count = 0"
    )
    assert values(detected, "bucket_start", "signal") == [
        (minute, "traffic") for minute in outage
    ]


def test_rare_fault_gets_own_template_and_lists_producers(spark):
    # Deliberately corrupted for the test.
    common = [make_line(n, f"WARN queue full after {n} records") for n in range(990)]
    producers = ["edge-2"] * 6 + ["edge-1"] * 3 + [None]
    rare = [
        make_line(1000 + n, f"disk {n} is gone", producer=name)
        for n, name in enumerate(producers)
    ]
    patterns = cluster_rejected_lines(
        validate_lines(make_df(spark, common + rare, LINES))
    )
    assert values(patterns, "template", "line_count", "producers") == [
        ("WARN queue full after # records", 990, ["p1"]),
        ("disk # is gone", 10, ["edge-2", "edge-1"]),
    ]


def test_injected_faults_cluster_into_one_template_each(spark):
    # Deliberately corrupted for the test.
    names = [a + b for a in "klmnopqr" for b in "stuvw"]
    lines = [f"WARN queue {name} dropped {n} records" for n, name in enumerate(names)]
    lines += [json_record(event_id=f"evt-{n}")[:n] for n in range(30, 150)]
    lines += [json_record(user_id=ABSENT, userId=name) for name in names]
    lines += [json_record(service="shipping", user_id=name) for name in names]
    lines += ["\N{GRINNING FACE}", json_record()]
    patterns = cluster_rejected_lines(validate_lines(make_lines_df(spark, lines)))
    assert values(patterns, "reason", "template", "line_count", "example") == [
        ("json:malformed", "<*>", 1, lines[240]),
        ("json:malformed", "WARN queue <*> dropped # records", 40, lines[39]),
        ("json:malformed", "{<fields><cut>", 120, lines[159]),
        ("service:enum", 'service="shipping"', 40, lines[239]),
        ("user_id:missing", "+userId", 40, lines[199]),
    ]
