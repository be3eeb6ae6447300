"""Request latency reports. They expect deduplicated events and ignore null latencies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import exact_sum, ratio_exceeds, safe_divide
from pulselake.functions.times import DAY, to_micros, micros_between, utc_date
from pulselake.operators.metrics import with_known_service
from pulselake.operators.percentiles import exact_percentiles

DEFAULT_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A KLL sketch with this k retains about 12,000 values and has a rank error of about 0.0007.
_QUANTILE_SKETCH_K = 4096


def filter_measured_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null service and latency."""
    return with_known_service(events).filter("latency_ms IS NOT NULL")


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Return min, max and exact p50, p95 and p99 latency per service, or nulls if it has none."""
    events = with_known_service(events)
    stats_df = events.groupBy("service").agg(
        F.expr("count(latency_ms) AS sample_count"),
        F.expr("min(latency_ms) AS min_ms"),
        F.expr("max(latency_ms) AS max_ms"),
    )
    percentiles_df = exact_percentiles(
        events, ["service"], "latency_ms", DEFAULT_PERCENTILES
    )
    return stats_df.join(percentiles_df, "service", "left").select(
        "service", "sample_count", "min_ms", *DEFAULT_PERCENTILES, "max_ms"
    )


def approx_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per service and day in a single pass.

    Each estimate is an observed latency value.
    """
    return (
        filter_measured_events(events)
        .groupBy("service", utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS sample_count"),
            F.expr(
                f"kll_sketch_agg_bigint(latency_ms, {_QUANTILE_SKETCH_K}) AS sketch"
            ),
        )
        .selectExpr(
            "* EXCEPT (sketch)",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {quantile}D) AS {name}"
                for name, quantile in DEFAULT_PERCENTILES.items()
            ),
        )
    )


def latency_degradation(
    events: DataFrame, recent: timedelta = DAY, factor: float = 1.2
) -> DataFrame:
    """Return each service's least-squares latency slope and its recent and earlier mean latency.

    The `recent` window ends at the latest measured event across all services. A service is
    degrading if its slope is positive and its recent mean exceeds `factor` times the earlier mean.
    """
    samples_df = filter_measured_events(events)
    latest_ts = samples_df.select(F.max("event_ts")).scalar()
    period_filters = {
        "recent": f"age < {to_micros(recent)}",
        "earlier": f"age >= {to_micros(recent)}",
    }
    mean_cols = {
        period: (f"{period}_sum", f"{period}_count") for period in period_filters
    }
    period_aggs = (
        F.expr(f"{agg_sql} FILTER (WHERE {condition}) AS {period}_{name}")
        for period, condition in period_filters.items()
        for name, agg_sql in {
            "sum": exact_sum("latency_ms"),
            "count": "count(*)",
        }.items()
    )
    slope_sql = f"if(min(age) < max(age), regr_slope(latency_ms, -age / {to_micros(DAY)}), NULL)"
    is_increasing = F.expr("coalesce(slope_ms_per_day > 0, false)")
    return (
        samples_df.withColumn("newest", latest_ts)
        .withColumn("age", micros_between("event_ts", "newest"))
        .groupBy("service")
        .agg(
            F.expr("count(*) AS sample_count"),
            F.expr(f"{slope_sql} AS slope_ms_per_day"),
            *period_aggs,
        )
        .select(
            "service",
            "sample_count",
            "slope_ms_per_day",
            *(
                safe_divide(*cols).alias(f"{period}_avg_ms")
                for period, cols in mean_cols.items()
            ),
            (
                is_increasing
                & ratio_exceeds(mean_cols["recent"], factor, mean_cols["earlier"])
            ).alias("degrading"),
        )
    )


def slowest_events(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` slowest events per service and day.

    Each task shuffles only its local top `count` rows per group.
    """
    rank_window = Window.partitionBy("service", "event_date").orderBy(
        F.desc("latency_ms"), "event_ts", "event_id"
    )
    detail_cols = [
        "event_id",
        "event_ts",
        "event_type",
        "latency_ms",
        "status_code",
        "user_id",
    ]
    return (
        filter_measured_events(events)
        .withColumn("event_date", utc_date("event_ts"))
        .withColumn("place", F.row_number().over(rank_window))
        .select("service", "event_date", "place", *detail_cols)
        .filter(F.col("place") <= count)
    )
