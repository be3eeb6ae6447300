"""Detect minutes in which a service deviates from its time-of-day baseline.

The baseline is a median across days, so an incident does not skew its own baseline. One minute of a
low-traffic service is too small a sample, so each minute is also scored over sliding windows. After
one aggregation the model works on one row per service and minute, regardless of traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import is_error
from pulselake.functions.times import DAY, HOUR, MINUTE, period_number, period_start
from pulselake.operators.metrics import with_known_service
from pulselake.sources.scratch import materialize

# Minutes included on each side of the scored minute, giving windows of 1, 5, 15 and 59 minutes.
_WINDOW_RADII = (0, 2, 7, 29)
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Minimum relative spread assumed for latency, even when all observed values are equal.
_MIN_LATENCY_SPREAD = 0.05
# Days below this fraction of a service's typical traffic are excluded from the baseline.
_MIN_DAY_SHARE = 0.05

_SUM_COLUMNS = ("request_count", "errors", "measured", "log_sum", "log_squares")
_DAY = f"floor(minute / {DAY // MINUTE})"
_HOUR_OF_DAY = f"pmod(minute, {DAY // MINUTE}) div {HOUR // MINUTE}"


def detect_anomalous_minutes(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return minutes where a service's traffic, latency or error rate is anomalous for the hour.

    The result has one row per minute and `signal`, with the `observed` and `expected` request
    count, geometric mean latency or error rate. `score` is the z-score over the surrounding window
    with the largest deviation, whose size is `window_minutes`. It accounts for sampling noise and
    is scaled down for overdispersed signals. Both the preceding and the following minutes must
    deviate, so minutes adjacent to an incident are not flagged.

    Every minute from a service's first regular day to the end of the feed is scored, so an outage
    of any length appears as a traffic drop. Outlier dates do not affect the baseline or extend
    that range.
    """
    observed_df = materialize(_aggregate_by_minute(events), "observed-minutes")
    days_df = materialize(_classify_days(observed_df), "service-days")
    minutes_df = _with_baselines(_fill_missing_minutes(observed_df, days_df), days_df)
    scores_df = _combine_side_scores(_compute_side_scores(minutes_df))
    flagged_df = scores_df.filter(
        f"if(signal = 'error_rate', score, abs(score)) > {threshold}"
    )
    strongest_window = F.max(F.struct(F.abs("score"), "window_minutes", "score")).alias(
        "clearest"
    )
    group_keys = ["request_count", "signal", "observed", "expected"]
    return (
        flagged_df.groupBy(
            "service", period_start("minute", MINUTE).alias("bucket_start"), *group_keys
        )
        .agg(strongest_window)
        .selectExpr("* EXCEPT (clearest)", "clearest.window_minutes", "clearest.score")
    )


def _aggregate_by_minute(events: DataFrame) -> DataFrame:
    log_latency = "if(latency_ms >= 0, log1p(latency_ms), NULL)"
    return (
        with_known_service(events)
        .groupBy("service", period_number("event_ts", MINUTE).alias("minute"))
        .agg(
            F.expr("count(*) AS request_count"),
            F.count_if(is_error()).alias("errors"),
            F.expr(f"count({log_latency}) AS measured"),
            F.expr(f"sum({log_latency}) AS log_sum"),
            F.expr(f"sum(pow({log_latency}, 2)) AS log_squares"),
        )
    )


def _classify_days(observed_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` minute and an `is_regular` flag for each service and day."""
    service_window = Window.partitionBy("service")
    # Weight each day by its traffic so that outlier dates, however many, cannot lower the mean.
    typical_requests = F.sum(F.pow("requests", 2)).over(service_window) / F.sum(
        "requests"
    ).over(service_window)
    return (
        observed_df.groupBy("service", F.expr(f"{_DAY} AS day"))
        .agg(
            F.expr("sum(request_count) AS requests"),
            F.expr("min(minute) AS first"),
            F.expr("max(minute) AS last"),
        )
        .withColumn(
            "is_regular", F.col("requests") >= _MIN_DAY_SHARE * typical_requests
        )
    )


def _fill_missing_minutes(observed_df: DataFrame, days_df: DataFrame) -> DataFrame:
    # A day adjacent to a regular one may be a partial day: the feed's first day, or today.
    adjacent_days_window = (
        Window.partitionBy("service").orderBy("day").rangeBetween(-1, 1)
    )
    eligible_days_df = days_df.withColumn(
        "counts", F.max("is_regular").over(adjacent_days_window)
    ).filter("counts")
    minutes_per_day = DAY // MINUTE
    time_spine_df = (
        eligible_days_df.groupBy("service")
        .agg(F.expr("min(first) AS first"))
        .withColumn("end", eligible_days_df.select(F.max("last")).scalar())
        .selectExpr(
            "service",
            "end",
            f"explode(sequence(first, end, {minutes_per_day})) AS start",
        )
        .repartition("service", "start")
        .withColumn("end", F.least("end", F.col("start") + minutes_per_day - 1))
        .selectExpr("service", "explode(sequence(start, end)) AS minute")
    )
    return observed_df.join(time_spine_df, ["service", "minute"], "full").fillna(
        0, list(_SUM_COLUMNS)
    )


def _with_baselines(minutes_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Add baseline columns: each metric's median across regular days, by service and hour of day."""
    baseline_keys = ["service", "hour_of_day"]
    minutes_df = minutes_df.selectExpr(
        "*", f"{_DAY} AS day", f"{_HOUR_OF_DAY} AS hour_of_day"
    ).join(days_df.select("service", "day", "is_regular"), ["service", "day"], "left")
    hourly_df = (
        minutes_df.filter("is_regular")
        .groupBy(*baseline_keys, "day")
        .agg(
            F.expr("count(*) AS minutes"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    mean_log = "try_divide(log_sum, measured)"
    metric_exprs = {
        "normal_count": "request_count / minutes",
        "normal_log": mean_log,
        "normal_variance": f"try_divide(log_squares - log_sum * {mean_log}, measured - 1)",
        # Additive smoothing keeps the rate strictly between 0 and 1.
        "normal_rate": "if(request_count > 0, (errors + 0.5D) / (request_count + 1), NULL)",
    }
    medians = (
        F.expr(f"median({expr}) AS {name}") for name, expr in metric_exprs.items()
    )
    baseline_df = hourly_df.groupBy(baseline_keys).agg(
        *medians, F.expr("sum(minutes) AS learned_minutes")
    )
    return minutes_df.join(materialize(baseline_df, "normal-levels"), baseline_keys)


def _compute_side_scores(minutes_df: DataFrame) -> DataFrame:
    """Compute a z-score per minute, signal, window radius and side (preceding or following)."""
    sum_exprs = {
        "requests": "request_count",
        "due": "normal_count",
        "failed": "errors",
        "due_to_fail": "request_count * normal_rate",
        "log_excess": "log_sum - measured * normal_log",
        "log_variance": f"measured * (normal_variance + {_MIN_LATENCY_SPREAD**2})",
    }

    def build_side_struct(radius: int, frame: str) -> str:
        over_clause = (
            f"OVER (PARTITION BY service ORDER BY minute RANGE BETWEEN {frame})"
        )
        sums = ", ".join(
            f"sum({expr}) {over_clause} AS {name}" for name, expr in sum_exprs.items()
        )
        return f"struct({2 * radius + 1} AS window_minutes, {sums})"

    frames = ("{} PRECEDING AND CURRENT ROW", "CURRENT ROW AND {} FOLLOWING")
    side_structs = ", ".join(
        build_side_struct(radius, frame.format(radius))
        for radius in _WINDOW_RADII
        for frame in frames
    )
    # Score counts by their Poisson or binomial deviance residual, which suits small counts.
    traffic_deviance = f"{_deviance_term('requests', 'due')} - (requests - due)"
    success_term = _deviance_term("(requests - failed)", "requests - due_to_fail")
    error_deviance = f"{_deviance_term('failed', 'due_to_fail')} + {success_term}"
    sides_df = minutes_df.selectExpr("*", f"array({side_structs}) AS sides").selectExpr(
        "*", "inline(sides)"
    )
    scored_df = sides_df.selectExpr(
        "service",
        "minute",
        "request_count",
        "window_minutes",
        "learned_minutes",
        "is_regular",
        f"""stack(3,
            'traffic', double(request_count), normal_count,
            sign(requests - due) * sqrt(2 * abs({traffic_deviance})),
            'latency', expm1(try_divide(log_sum, measured)), expm1(normal_log),
            try_divide(log_excess, sqrt(log_variance)),
            'error_rate', try_divide(errors, request_count), normal_rate,
            sign(failed - due_to_fail) * sqrt(2 * abs({error_deviance}))
        ) AS (signal, observed, expected, score)""",
    )
    return scored_df.filter("observed IS NOT NULL")


def _combine_side_scores(side_scores_df: DataFrame) -> DataFrame:
    """Score each window as if both sides matched the weaker one, or 0 if their signs differ."""
    series_window = Window.partitionBy("service", "signal", "window_minutes")
    median_abs_score = F.median(F.when(F.col("is_regular"), F.abs("score"))).over(
        series_window
    )
    scaled_score = F.col("score") / F.greatest(
        F.lit(1), median_abs_score * _MAD_TO_STDDEV
    )
    weaker_score = "greatest(min(score), 0) + least(max(score), 0)"
    # Sampling variance of the full window plus that of the baseline, relative to one side. The
    # baseline is a median, so its variance is pi / 2 times that of a mean over the same minutes.
    variance = (
        "(window_minutes + 1) / 2 * (1 / window_minutes + pi() / 2 / learned_minutes)"
    )
    return (
        side_scores_df.withColumn("score", scaled_score)
        .groupBy(*(name for name in side_scores_df.columns if name != "score"))
        .agg(F.expr(f"({weaker_score}) / sqrt({variance}) AS score"))
    )


def _deviance_term(count: str, expected: str) -> str:
    """Return SQL for count * ln(count / expected), with `expected` floored at one per hour."""
    return f"if({count} = 0, 0, {count} * ln({count} / greatest({expected}, 1D / 60)))"
