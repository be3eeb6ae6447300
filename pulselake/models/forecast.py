"""Forecast each service's traffic from its daily seasonality, for capacity planning.

The hourly profile is a median across days, which makes it robust to spikes and outages. After one
aggregation the model works on hourly counts, so its input does not grow with traffic volume.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    utc_midnight,
    position_in_cycle,
    period_start,
    utc_date,
)
from pulselake.operators.metrics import with_known_service

# Expected hourly requests at which a service's own profile and the shared one have equal weight.
_MIN_RELIABLE_REQUESTS = 500


def forecast_request_volume(events: DataFrame, day: date) -> DataFrame:
    """Return forecast and actual request counts for each service and hour of `day`.

    Only earlier days are used for training. Each is weighted by its number of active hours, so
    sparse days have little influence. Low-traffic services have noisy profiles, so each service's
    profile is blended with the profile shared by all services, scaled to its volume.
    """
    hourly_counts_df = (
        with_known_service(events)
        .filter(F.col("event_ts") < timestamp_literal(utc_midnight(day) + DAY))
        .groupBy(
            "service",
            utc_date("event_ts").alias("day"),
            position_in_cycle("event_ts", HOUR, DAY).alias("hour"),
        )
        .agg(F.expr("count(*) AS requests"))
    )
    profiles_df = (
        hourly_counts_df.filter(F.col("day") < day)
        .groupBy("service", "day")
        .agg(
            F.expr("count(*) AS active_hours"),
            F.expr("map_from_entries(collect_list(struct(hour, requests))) AS by_hour"),
        )
        .selectExpr("*", "explode(sequence(0L, 23L)) AS hour")
        .groupBy("service", "hour")
        .agg(F.expr("percentile(coalesce(by_hour[hour], 0), 0.5, active_hours) AS own"))
    )
    forecast_df = profiles_df.selectExpr(
        "*",
        """coalesce(try_divide(
            sum(own) OVER (PARTITION BY service) * sum(own) OVER (PARTITION BY hour),
            sum(own) OVER ()
        ), 0) AS shared""",
    )
    service_weight = f"shared / (shared + {_MIN_RELIABLE_REQUESTS})"
    return forecast_df.join(
        hourly_counts_df.filter(F.col("day") == day), ["service", "hour"], "left"
    ).select(
        "service",
        period_start(
            f"{to_micros(utc_midnight(day)) // to_micros(HOUR)} + hour", HOUR
        ).alias("hour_start"),
        F.expr("coalesce(requests, 0) AS actual_count"),
        F.expr(f"shared + (own - shared) * {service_weight} AS forecast_count"),
    )
