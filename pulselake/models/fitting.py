"""Iterative fitting algorithms for the latency models, run on aggregates computed by Spark.

This module does not depend on Spark or the rest of the package, so it can be pickled by value and
shipped to executors.
"""

import math
from bisect import bisect_left
from collections.abc import Generator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple, TypeVar

SMALLEST, LARGEST = -(2**63), 2**63 - 1

Range = tuple[int, int]


class RangeSummary(NamedTuple):
    """Statistics for the latencies in an inclusive range. `log_sum` covers positive values only."""

    size: int
    sum: int
    square_sum: int
    log_sum: float
    least: int
    greatest: int

    @property
    def log_mean(self) -> float:
        return (
            math.log(self.least)
            if self.least == self.greatest
            else self.log_sum / self.size
        )


Result = TypeVar("Result")
# A fit yields the ranges it needs next and receives their summaries (None for an empty range).
Fit = Generator[list[Range], list[RangeSummary | None], Result]


def clip_outliers(deviations: int) -> Fit[list[tuple]]:
    """Sigma-clip values over `deviations` standard deviations from the mean until convergence.

    Bounds are computed with integer arithmetic, so a value exactly on a bound is always retained.
    """
    (overall,) = yield [(SMALLEST, LARGEST)]
    inliers, iterations = overall, 0
    while True:
        scaled_variance = inliers.size * inliers.square_sum - inliers.sum**2
        scaled_margin = math.isqrt(deviations**2 * scaled_variance)
        low = max(inliers.least, -((scaled_margin - inliers.sum) // inliers.size))
        high = min(inliers.greatest, (inliers.sum + scaled_margin) // inliers.size)
        if (low, high) == (inliers.least, inliers.greatest):
            mean = inliers.sum / inliers.size
            stddev = math.sqrt(scaled_variance) / inliers.size
            return [(overall.size, inliers.size, iterations, mean, stddev, low, high)]
        (inliers,) = yield [(low, high)]
        iterations += 1


def log_k_means(start_percents: Sequence[int], max_steps: int) -> Fit[list[tuple]]:
    """Run k-means on the logarithm of positive values. In 1D, each cluster is a contiguous range."""
    centroids = list(map(math.log, (yield from _lower_percentiles(start_percents))))
    clusters: list[RangeSummary | None] = []
    for _ in range(max_steps):
        previous_clusters, clusters = clusters, (yield _nearest_ranges(centroids))
        if _cluster_ranges(previous_clusters) == _cluster_ranges(clusters):
            break
        centroids = [
            cluster.log_mean if cluster else centroid
            for centroid, cluster in zip(centroids, clusters, strict=True)
        ]
    return [
        (
            cluster_id,
            cluster.size,
            math.exp(cluster.log_mean),
            cluster.least,
            cluster.greatest,
        )
        for cluster_id, cluster in enumerate(clusters, start=1)
        if cluster
    ]


def split_series(
    points: Sequence[float], min_points: int, min_gain_ratio: float
) -> list[int]:
    """Run binary segmentation and return the segment start indexes, followed by the series length.

    A split must reduce the squared error by more than `min_gain_ratio` of the unsplit series' cost.
    Splits do not affect other segments, so each segment is processed independently. `Fraction`
    arithmetic keeps ties exact, and ties resolve to the earliest index.
    """
    exact_points = [Fraction(point) for point in points]
    prefix_sums = list(accumulate(exact_points, initial=0))

    def score_segment(start: int, stop: int) -> Fraction:
        return (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)

    min_gain = Fraction(str(min_gain_ratio)) * (
        sum(p * p for p in exact_points) - score_segment(0, len(exact_points))
    )

    def find_splits(start: int, stop: int) -> list[int]:
        def compute_gain(split: int) -> Fraction:
            return (
                score_segment(start, split)
                + score_segment(split, stop)
                - score_segment(start, stop)
            )

        best_split = max(
            range(start + min_points, stop - min_points + 1),
            key=compute_gain,
            default=None,
        )
        if best_split is None or compute_gain(best_split) <= min_gain:
            return []
        return [
            *find_splits(start, best_split),
            best_split,
            *find_splits(best_split, stop),
        ]

    return [0, *find_splits(0, len(exact_points)), len(exact_points)]


def _cluster_ranges(clusters: Sequence[RangeSummary | None]) -> list[Range | None]:
    return [cluster and (cluster.least, cluster.greatest) for cluster in clusters]


def _lower_percentiles(percents: Sequence[int]) -> Fit[list[int]]:
    """Find the nearest-rank percentiles of positive values by binary search."""
    (overall,) = yield [(SMALLEST, LARGEST)]
    lows = [overall.least] * len(percents)
    highs = [overall.greatest] * len(percents)
    while lows != highs:
        midpoints = [
            math.isqrt(low * high) for low, high in zip(lows, highs, strict=True)
        ]
        for index, summary in enumerate(
            (yield [(SMALLEST, midpoint) for midpoint in midpoints])
        ):
            if 100 * summary.size >= percents[index] * overall.size:
                highs[index] = summary.greatest
            else:
                lows[index] = midpoints[index] + 1
    return highs


def _nearest_ranges(centroids: Sequence[float]) -> list[Range]:
    """Return the value range nearest to each centroid in log space; ties go to the lowest index."""
    cluster_ids = sorted(
        {centroids.index(centroid) for centroid in centroids}, key=centroids.__getitem__
    )

    def find_boundary(lower: int, upper: int) -> int:
        def belongs_to_upper(value: int) -> bool:
            x = math.log(value)
            return (centroids[upper] - x, upper) < (x - centroids[lower], lower)

        return bisect_left(range(1, LARGEST + 1), True, key=belongs_to_upper)

    boundaries = [0, *(find_boundary(*pair) for pair in pairwise(cluster_ids)), LARGEST]
    ranges = {
        cluster_id: (a + 1, b)
        for cluster_id, (a, b) in zip(cluster_ids, pairwise(boundaries), strict=True)
    }
    return [ranges.get(index, (1, 0)) for index in range(len(centroids))]
