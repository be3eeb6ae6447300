"""User experience reports.

Traffic can be heavily skewed by user, so these avoid sorting all of a user's events in one task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import is_error
from pulselake.functions.sketches import distinct_count_sketch, estimate_distinct_count
from pulselake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    period_number,
    explode_periods,
    seconds_between,
)
from pulselake.operators.metrics import with_error_flag, with_known_service


def failure_recovery(events: DataFrame) -> DataFrame:
    """For each error, return the user's next success on that service and the time to recovery.

    Each (minute, user, service) partition is scanned in reverse time order. An error with no later
    success in its minute falls back to the first success in subsequent minutes, found by a second
    window over one row per minute.
    """
    user_service_keys = ["user_id", "service"]
    bucket_keys = ["minute", *user_service_keys]
    # Apply the null filters that the join would infer, so both sides can reuse one shuffle.
    valid_df = with_known_service(events).filter(
        "status_code IS NOT NULL AND user_id IS NOT NULL"
    )
    minute = period_number("event_ts", MINUTE).alias("minute")
    outcomes_df = with_error_flag(valid_df).select(
        "event_id", *user_service_keys, "event_ts", "is_error", minute
    )
    # Sort errors first on ties, so they do not match a success with the same timestamp.
    reverse_window = Window.partitionBy(bucket_keys).orderBy(
        F.desc("event_ts"), F.desc("is_error"), F.desc("event_id")
    )
    running_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    success = F.expr("if(is_error, NULL, struct(event_ts, event_id))")
    within_minute_df = outcomes_df.withColumns(
        {
            "in_minute": F.last(success, ignorenulls=True).over(running_window),
            "any_error": F.max("is_error").over(running_window),
            "opens_minute": F.lead("event_id").over(reverse_window).isNull(),
        }
    )
    lookahead_window = Window.partitionBy(user_service_keys).orderBy(F.desc("minute"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    later_successes_df = (
        within_minute_df.filter("opens_minute")
        .withColumn(
            "after_minute", F.last("in_minute", ignorenulls=True).over(lookahead_window)
        )
        .filter("any_error")
        .select(*bucket_keys, "after_minute")
    )
    return (
        within_minute_df.filter("is_error")
        .join(later_successes_df, bucket_keys, "left")
        .withColumn("recovery", F.coalesce("in_minute", "after_minute"))
        .select(
            "event_id",
            *user_service_keys,
            "event_ts",
            F.expr("recovery.event_id AS recovery_event_id"),
            seconds_between("event_ts", "recovery.event_ts").alias("recovery_seconds"),
        )
    )


def user_sessions(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's events across services. Inactivity of `gap` or more ends a session.

    A user's events within a `gap`-sized time bucket always share a session, so they are
    pre-aggregated before the shuffle and only the buckets are merged into sessions.
    """
    buckets_df = events.groupBy(
        "user_id", period_number("event_ts", gap).alias("slot"), "service"
    ).agg(
        F.expr("min(event_ts) AS first_ts"),
        F.expr("max(event_ts) AS last_ts"),
        F.expr("count(*) AS event_count"),
        F.count_if(is_error()).alias("error_count"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "service")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = micros_between("active_until", "first_ts") >= to_micros(gap)
    return (
        buckets_df.withColumn("active_until", F.max("last_ts").over(preceding_window))
        .withColumn("session", F.count_if(is_new_session).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.expr("min(first_ts) AS session_start"),
            F.expr("max(last_ts) AS session_end"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("count(DISTINCT service) AS service_count"),
            F.expr("sum(error_count) AS error_count"),
        )
        .drop("session")
    )


def user_sketches(events: DataFrame) -> DataFrame:
    """Build hourly per-service sketches of distinct `users` and of those `affected` by an error."""
    return (
        with_known_service(events)
        .groupBy("service", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS request_count"),
            distinct_count_sketch("user_id").alias("users"),
            distinct_count_sketch("user_id", where=is_error()).alias("affected"),
        )
    )


def approx_distinct_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct users and affected users per service by hour, by day and overall."""
    return (
        sketches_df.select(
            "*", explode_periods("hour_start", {"hour": HOUR, "day": DAY, "all": None})
        )
        .groupBy("grain", "period_start", "service")
        .agg(
            F.expr("sum(request_count) AS request_count"),
            estimate_distinct_count("users").alias("user_count"),
            estimate_distinct_count("affected").alias("affected_users"),
        )
    )
