"""Model each service's latency baseline, modes and change points.

Spark aggregates the events in one pass into a histogram or an hourly series, and the iterative fits
run on that result. Each iteration over the histogram is a single aggregation across all services.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from statistics import fmean

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.functions.times import HOUR, period_number, period_start
from pulselake.models import fitting
from pulselake.operators.percentiles import exact_percentiles
from pulselake.reports.latency import filter_measured_events
from pulselake.sources.scratch import materialize

cloudpickle.register_pickle_by_value(fitting)


def latency_baseline(events: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each service's baseline latency statistics by iterative sigma clipping.

    An outlier is more than `deviations` standard deviations from the mean of the retained values.
    """
    return _fit_histograms(
        filter_measured_events(events),
        partial(fitting.clip_outliers, deviations=deviations),
        "sample_count bigint, kept_count bigint, rounds int, "
        "mean_ms double, stddev_ms double, min_ms bigint, max_ms bigint",
    )


def latency_modes(
    events: DataFrame, start_percents: Sequence[int] = (5, 50, 95), max_steps: int = 100
) -> DataFrame:
    """Cluster each service's requests into fast, typical and slow modes by k-means on log latency.

    One centroid is initialized at each percentile. `typical_ms` is the cluster's geometric mean.
    """
    return _fit_histograms(
        filter_measured_events(events).where("latency_ms > 0"),
        partial(
            fitting.log_k_means, start_percents=start_percents, max_steps=max_steps
        ),
        "mode_no int, sample_count bigint, typical_ms double, min_ms bigint, max_ms bigint",
    )


def latency_change_points(
    events: DataFrame, min_hours: int = 6, min_saving: float = 0.05
) -> DataFrame:
    """Split each service's hourly median latency series into constant-level segments."""

    def find_segments(hours: list[int], medians: list[float]) -> list[tuple]:
        return [
            (hours[start], hours[stop - 1], stop - start, fmean(medians[start:stop]))
            for start, stop in pairwise(
                fitting.split_series(medians, min_hours, min_saving)
            )
        ]

    measured_df = filter_measured_events(events).withColumn(
        "hour", period_number("event_ts", HOUR)
    )
    series_df = exact_percentiles(
        measured_df, ["service", "hour"], "latency_ms", {"median": 0.5}
    )
    result_ddl = (
        "first_hour bigint, last_hour bigint, hour_count bigint, level_ms double"
    )
    return _apply_per_service(series_df, find_segments, result_ddl).withColumns(
        {name: period_start(name, HOUR) for name in ("first_hour", "last_hour")}
    )


def _fit_histograms(
    samples_df: DataFrame,
    fit_factory: Callable[[], fitting.Fit[list[tuple]]],
    result_ddl: str,
) -> DataFrame:
    """Run one fit per service in lockstep until all have finished."""
    counts_df = samples_df.groupBy("service", "latency_ms").agg(
        F.expr("count(*) AS weight")
    )
    histograms_df = materialize(counts_df, "latency-histograms")
    fits = {
        service: fit_factory()
        for (service,) in histograms_df.select("service").distinct().collect()
    }
    pending_ranges = {service: next(fit) for service, fit in fits.items()}
    rows = []
    while pending_ranges:
        summaries_by_service = _summarize_ranges(histograms_df, pending_ranges)
        pending_ranges = {}
        for service, summaries in summaries_by_service.items():
            try:
                pending_ranges[service] = fits[service].send(summaries)
            except StopIteration as exc:
                rows += [(service, *row) for row in exc.value]
    return samples_df.sparkSession.createDataFrame(
        rows, f"service string, {result_ddl}"
    )


def _apply_per_service(
    series_df: DataFrame, func: Callable[[list, list], list[tuple]], result_ddl: str
) -> DataFrame:
    """Group (service, x, y) rows by service and call `func(xs, ys)` on executors, sorted by x."""
    _, x_col, y_col = series_df.columns
    schema = StructType.fromDDL(f"service string, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        points = group.sort_by(x_col).to_pydict()
        rows = [
            (points["service"][0], *row) for row in func(points[x_col], points[y_col])
        ]
        return pa.table(
            [list(column) for column in zip(*rows, strict=True)], schema=arrow_schema
        )

    return series_df.groupBy("service").applyInArrow(process_group, schema)


def _summarize_ranges(
    histograms_df: DataFrame, ranges: Mapping[str, Sequence[fitting.Range]]
) -> dict[str, list[fitting.RangeSummary | None]]:
    """Compute summary statistics for each service and range in one distributed aggregation."""
    # Pass the ranges as a single literal so the generated code is identical in every iteration.
    ranges_by_service = F.from_json(
        F.lit(json.dumps(ranges)), "map<string, array<array<bigint>>>"
    )
    exploded_ranges = F.posexplode(ranges_by_service[F.col("service")]).alias(
        "range_no", "bounds"
    )
    # Summed squares of 64-bit values overflow 38 digits, so multiply the 32-bit halves separately.
    totals_df = (
        histograms_df.select("*", exploded_ranges)
        .where("latency_ms BETWEEN bounds[0] AND bounds[1]")
        .selectExpr(
            "* EXCEPT (weight)",
            "CAST(weight AS decimal(38,0)) AS weight",
            "shiftright(latency_ms, 32) AS high",
            f"latency_ms & {2**32 - 1} AS low",
        )
        .groupBy("service", "range_no")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("sum(weight * latency_ms) AS sum"),
            F.expr("sum(weight * high * high) AS high_high"),
            F.expr("sum(weight * high * low) AS high_low"),
            F.expr("sum(weight * low * low) AS low_low"),
            F.expr("sum(weight * ln(greatest(latency_ms, 1))) AS log_sum"),
            F.expr("min(latency_ms) AS least"),
            F.expr("max(latency_ms) AS greatest"),
        )
    )

    def to_summary(row: Row) -> fitting.RangeSummary:
        square_sum = (
            (int(row.high_high) << 64) + (int(row.high_low) << 33) + int(row.low_low)
        )
        return fitting.RangeSummary(
            int(row.size),
            int(row.sum),
            square_sum,
            row.log_sum,
            row.least,
            row.greatest,
        )

    summaries = {
        (row.service, row.range_no): to_summary(row) for row in totals_df.collect()
    }
    return {
        service: [summaries.get((service, i)) for i in range(len(service_ranges))]
        for service, service_ranges in ranges.items()
    }
