"""Service health reports. They expect deduplicated events and ignore null services.

Events are pre-aggregated into time buckets, so the input to window functions scales with the time
range rather than with traffic volume.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import (
    ratio_exceeds,
    is_error,
    safe_divide,
    ratio_at_least,
    event_state_aggregates,
    merge_state_aggregates,
)
from pulselake.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_date,
)
from pulselake.operators.lookups import list_events
from pulselake.operators.metrics import (
    BUCKET_KEYS,
    aggregate_bucket_state,
    build_minute_grid,
    with_known_service,
)
from pulselake.operators.percentiles import exact_percentiles
from pulselake.schemas import METRIC_STATE, SERVICES
from pulselake.sources.scratch import materialize

_ERROR_RATE = ("error_count", "request_count")
_MEAN_LATENCY = ("latency_sum", "measured_count")


def worst_services(
    events: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = HOUR,
    count: int = 3,
) -> DataFrame:
    """Return the top `count` services by error rate in the `lookback` window ending at `as_of`.

    `as_of` defaults to the current time.
    """
    as_of = as_of or datetime.now(UTC)
    sort_order = [F.desc("error_rate"), "service"]
    return (
        with_known_service(list_events(events, start_ts=as_of - lookback, end_ts=as_of))
        .groupBy("service")
        .agg(*event_state_aggregates())
        .select(
            "service",
            "request_count",
            "error_count",
            safe_divide(*_ERROR_RATE).alias("error_rate"),
        )
        .orderBy(sort_order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*")
    )


def service_trends(
    events: DataFrame,
    baseline_hours: int = 24,
    slowdown_factor: float = 1.5,
    spike_factor: float = 2,
    min_errors: int = 3,
) -> DataFrame:
    """Compare hourly service latency and error rate with the previous hour and a trailing baseline.

    Null latencies are ignored. An hour is flagged if it exceeds its baseline by the given factor.
    """
    hourly_df = (
        with_known_service(events)
        .groupBy("service", period_number("event_ts", HOUR).alias("hour"))
        .agg(*event_state_aggregates(), F.expr("count(latency_ms) AS measured_count"))
    )
    service_window = Window.partitionBy("service").orderBy("hour")
    lookback_hours = {"previous": 1, "baseline": baseline_hours}
    trailing_totals = {
        f"{prefix}_{name}": F.sum(name).over(service_window.rangeBetween(-hours, -1))
        for prefix, hours in lookback_hours.items()
        for name in (*_MEAN_LATENCY, *_ERROR_RATE)
    }

    def add_prefix(prefix: str, ratio_cols: tuple[str, str]) -> tuple[str, str]:
        return f"{prefix}_{ratio_cols[0]}", f"{prefix}_{ratio_cols[1]}"

    is_slowdown = ratio_exceeds(
        _MEAN_LATENCY, slowdown_factor, add_prefix("baseline", _MEAN_LATENCY)
    )
    is_rate_spike = ratio_exceeds(
        _ERROR_RATE, spike_factor, add_prefix("baseline", _ERROR_RATE)
    )
    return hourly_df.withColumns(trailing_totals).select(
        "service",
        period_start("hour", HOUR).alias("hour_start"),
        "request_count",
        safe_divide(*_MEAN_LATENCY).alias("avg_latency_ms"),
        safe_divide(*_ERROR_RATE).alias("error_rate"),
        *(
            safe_divide(*add_prefix(prefix, ratio_cols)).alias(f"{prefix}_{name}")
            for prefix in lookback_hours
            for name, ratio_cols in (
                ("latency_ms", _MEAN_LATENCY),
                ("error_rate", _ERROR_RATE),
            )
        ),
        is_slowdown.alias("slowdown"),
        (is_rate_spike & (F.col("error_count") >= min_errors)).alias("error_spike"),
    )


def daily_health(events: DataFrame) -> DataFrame:
    """Return daily traffic, error rate, exact p95 latency, user counts and peak minute per service.

    This scans `events` three times, so cache it if it is expensive to compute.
    """
    group_keys = ["service", "event_date"]
    events = with_known_service(events).withColumn("event_date", utc_date("event_ts"))
    busiest_minute = F.expr(
        "min_by(bucket_start, struct(-request_count, bucket_start)) AS busiest_minute"
    )
    traffic_df = (
        aggregate_bucket_state(events, by=["event_date"])
        .groupBy(group_keys)
        .agg(*merge_state_aggregates(), busiest_minute)
    )
    user_counts_df = (
        events.groupBy(*group_keys, "user_id")
        .agg(F.bool_or(is_error()).alias("affected"))
        .groupBy(group_keys)
        .agg(
            F.expr("count(*) AS user_count"),
            F.expr("count_if(affected) AS affected_users"),
        )
    )
    return (
        traffic_df.join(user_counts_df, group_keys)
        .join(
            exact_percentiles(events, group_keys, "latency_ms", {"p95_ms": 0.95}),
            group_keys,
            "left",
        )
        .select(
            *group_keys,
            "request_count",
            safe_divide(*_ERROR_RATE).alias("error_rate"),
            "p95_ms",
            "user_count",
            "affected_users",
            "busiest_minute",
        )
    )


def dashboard_series(events: DataFrame, moving_minutes: int = 15) -> DataFrame:
    """Return gap-filled rolling traffic, mean latency and error rate per service and minute."""
    rolling_window = (
        Window.partitionBy("service")
        .orderBy("bucket_start")
        .rowsBetween(1 - moving_minutes, 0)
    )
    return (
        build_minute_grid(events)
        .join(aggregate_bucket_state(events), list(BUCKET_KEYS), "left")
        .fillna(0, "request_count")
        .withColumns(
            {
                f"moving_{name}": F.sum(name).over(rolling_window)
                for name in METRIC_STATE
            }
        )
        .select(
            *BUCKET_KEYS,
            "request_count",
            F.expr("moving_request_count AS moving_count"),
            safe_divide("moving_latency_sum", "moving_request_count").alias(
                "moving_avg_latency_ms"
            ),
            safe_divide("moving_error_count", "moving_request_count").alias(
                "moving_error_rate"
            ),
        )
    )


def error_episodes(
    events: DataFrame, step: timedelta = 5 * MINUTE, min_error_rate: float = 0.2
) -> DataFrame:
    """Return runs of consecutive buckets at or above `min_error_rate` with affected user counts."""
    bucketed_df = with_known_service(events).withColumn(
        "slot", period_number("event_ts", step)
    )
    # Gaps and islands: slot minus row number is constant within a run of consecutive buckets.
    run_id = F.col("slot") - F.row_number().over(
        Window.partitionBy("service").orderBy("slot")
    )
    high_error_buckets_df = (
        bucketed_df.groupBy("service", "slot")
        .agg(*event_state_aggregates())
        .filter(ratio_at_least(_ERROR_RATE, min_error_rate))
        .withColumn("run", run_id)
    )
    episodes_df = high_error_buckets_df.groupBy("service", "run").agg(
        period_start("min(slot)", step).alias("episode_start"),
        period_start("max(slot) + 1", step).alias("episode_end"),
        F.expr("sum(request_count) AS request_count"),
        F.expr("sum(error_count) AS error_count"),
        F.max(safe_divide(*_ERROR_RATE)).alias("peak_error_rate"),
    )
    affected_users_df = (
        bucketed_df.filter(is_error())
        .select("service", "slot", "user_id")
        .distinct()
        .join(high_error_buckets_df, ["service", "slot"])
        .groupBy("service", "run")
        .agg(F.expr("count(DISTINCT user_id) AS affected_users"))
    )
    return episodes_df.join(affected_users_df, ["service", "run"]).drop("run")


def error_budget(
    events: DataFrame, objective: float = 0.99, period_days: int = 28
) -> DataFrame:
    """Return each service's daily error budget consumption against the SLO `objective`.

    Only requests with a status code are included, and only 5xx responses consume the budget. A
    `burn_rate` of 1 consumes it exactly. `budget_left` is the fraction remaining over the trailing
    period, and is negative once the SLO is breached.
    """
    allowed_errors_sql = f"answered_count * {1 - Decimal(str(objective))}D"
    window = Window.partitionBy("service").orderBy(F.unix_date("event_date"))
    window = window.rangeBetween(1 - period_days, 0)
    return (
        with_known_service(events)
        .filter("status_code IS NOT NULL")
        .groupBy("service", utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS answered_count"),
            F.expr("count_if(status_code >= 500) AS server_errors"),
        )
        .withColumn("burn_rate", safe_divide("server_errors", allowed_errors_sql))
        .withColumn(
            "budget_left",
            1
            - F.sum("server_errors").over(window)
            / F.sum(F.expr(allowed_errors_sql)).over(window),
        )
    )


def error_correlation(events: DataFrame, min_hours: int = 3) -> DataFrame:
    """Return the Pearson correlation of hourly error rates for each pair of services with events.

    The correlation is null if the pair shares fewer than `min_hours` hours or either rate is
    constant over them. Rates are pivoted to one column per service, so all pairs are computed in a
    single aggregation without a self-join.
    """
    hourly_df = materialize(aggregate_bucket_state(events, HOUR), "hourly-states")
    services = sorted(
        {
            *SERVICES,
            *(name for (name,) in hourly_df.select("service").distinct().collect()),
        }
    )
    rates_df = (
        hourly_df.groupBy("bucket_start")
        .pivot("service", services)
        .agg(F.max(safe_divide(*_ERROR_RATE)))
        .toDF("bucket_start", *(f"rate_{index}" for index in range(len(services))))
    )
    pairs = []
    for (i, service_a), (j, service_b) in combinations(enumerate(services), 2):
        a = f"nvl2(rate_{j}, rate_{i}, NULL)"
        b = f"nvl2(rate_{i}, rate_{j}, NULL)"
        is_defined_sql = (
            f"count({a}) >= {min_hours} AND min({a}) < max({a}) AND min({b}) < max({b})"
        )
        pearson_sql = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        pairs.append(
            F.struct(
                F.lit(service_a).alias("service_a"),
                F.lit(service_b).alias("service_b"),
                F.expr(f"count({a}) AS shared_hours"),
                F.expr(f"if({is_defined_sql}, {pearson_sql}, NULL) AS correlation"),
                F.expr(f"count(rate_{i}) > 0 AND count(rate_{j}) > 0 AS present"),
            )
        )
    return (
        rates_df.agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
        .filter("present")
        .drop("present")
    )
