"""Compute per-service minute metrics, along with their rollups and breakdowns.

All functions expect deduplicated events. Only additive state (partial aggregates) is shuffled, so
a high-traffic service or minute does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import (
    is_error,
    metric_values,
    event_state_aggregates,
    merge_state_aggregates,
)
from pulselake.functions.row_keys import row_key
from pulselake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    position_in_cycle,
    period_number,
    period_start,
    explode_periods,
    utc_date,
)
from pulselake.schemas import METRIC_STATE, METRIC_VALUES, MINUTE_KEY

BUCKET_KEYS = ("service", "bucket_start")


def with_known_service(events: DataFrame) -> DataFrame:
    """Filter out events with a null service, which cannot be assigned to a bucket.

    Apply after deduplication, so an event is excluded when its latest record has a null service.
    """
    return events.filter("service IS NOT NULL")


def with_error_flag(events: DataFrame) -> DataFrame:
    """Add `is_error`, which is never null."""
    return events.withColumn("is_error", is_error())


def with_minute_bucket(df: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Add `event_date` (as a string), `event_hour` and `event_minute`, derived from `ts_col`."""
    return df.withColumns(
        {
            "event_date": utc_date(ts_col).cast("string"),
            "event_hour": position_in_cycle(ts_col, HOUR, DAY),
            "event_minute": position_in_cycle(ts_col, MINUTE, HOUR),
        }
    )


def with_bucket_start(metrics: DataFrame) -> DataFrame:
    """Add the `bucket_start` timestamp, derived from the stored date, hour and minute."""
    epoch_minute = (
        "(unix_date(date(event_date)) * 24L + event_hour) * 60 + event_minute"
    )
    return metrics.withColumn("bucket_start", period_start(epoch_minute, MINUTE))


def aggregate_bucket_state(
    events: DataFrame, interval: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate additive state by service, `bucket_start` and `by`. Empty buckets are omitted."""
    return (
        with_known_service(events)
        .groupBy(*by, "service", floor_time("event_ts", interval).alias("bucket_start"))
        .agg(*event_state_aggregates())
    )


def build_minute_grid(events: DataFrame) -> DataFrame:
    """Return a row per service and minute, from the first to the last event across all services."""
    service_ranges = (
        with_known_service(events)
        .groupBy("service")
        .agg(
            F.min(period_number("event_ts", MINUTE)).alias("first"),
            F.max(period_number("event_ts", MINUTE)).alias("last"),
        )
    )
    # Generate the minutes one day at a time to keep the arrays small.
    minutes_per_day = DAY // MINUTE
    return (
        service_ranges.selectExpr(
            "service", "min(first) OVER () AS first", "max(last) OVER () AS last"
        )
        .selectExpr(
            "service",
            "last",
            f"explode(sequence(first, last, {minutes_per_day})) AS start",
        )
        .repartition("service", "start")
        .selectExpr(
            "service",
            f"explode(sequence(start, least(start + {minutes_per_day - 1}, last))) AS n",
        )
        .select("service", period_start("n", MINUTE).alias("bucket_start"))
    )


def state_to_metrics(state: DataFrame) -> DataFrame:
    """Convert minute state to the metrics table schema."""
    return with_minute_bucket(state, "bucket_start").select(
        *MINUTE_KEY, *metric_values()
    )


def minute_metrics(events: DataFrame) -> DataFrame:
    """Compute request count, mean latency and error rate per service and minute."""
    return state_to_metrics(aggregate_bucket_state(events))


def partial_metrics(events: DataFrame) -> DataFrame:
    """Aggregate minute state per `load_date`, the date of `processed_at`.

    The result can be merged later without rereading the events.
    """
    state = aggregate_bucket_state(
        events.withColumn("load_date", utc_date("processed_at")), by=["load_date"]
    )
    return with_minute_bucket(state, "bucket_start").select(
        "load_date", *MINUTE_KEY, *METRIC_STATE
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Merge minute states built from disjoint sets of events, summing their `load_count`."""
    columns = [*MINUTE_KEY, *METRIC_STATE, "load_count"]
    return (
        reduce(DataFrame.union, (state.select(columns) for state in states))
        .groupBy(*MINUTE_KEY)
        .agg(*merge_state_aggregates(), F.expr("sum(load_count) AS load_count"))
    )


def rollup_metrics(minute_state: DataFrame) -> DataFrame:
    """Roll up metrics by hour and day, per service and across all services (null `service`).

    `peak_minute_count` is the request count of the busiest minute, so the cross-service totals are
    computed per minute before the rollup.
    """
    minute_totals = minute_state.groupingSets(
        [BUCKET_KEYS, ["bucket_start"]], *BUCKET_KEYS
    ).agg(*merge_state_aggregates())
    keys = ["grain", "period_start", "service"]
    return (
        minute_totals.select(
            "*", explode_periods("bucket_start", {"hour": HOUR, "day": DAY})
        )
        .groupBy(keys)
        .agg(
            *merge_state_aggregates(), F.expr("max(request_count) AS peak_minute_count")
        )
        .select(*keys, *metric_values(), "peak_minute_count")
    )


def keyed_metrics(minute_state: DataFrame) -> DataFrame:
    """Return minute metrics with a `row_key` that sorts newest first within each service."""
    return minute_state.select(
        row_key().alias("row_key"), *BUCKET_KEYS, *metric_values()
    )


def recent_metrics(keyed_df: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` keyed buckets per service, ranked by `recency` starting at 1."""
    recency = F.row_number().over(Window.partitionBy("service").orderBy("row_key"))
    ranked_df = keyed_df.withColumn("recency", recency).filter(
        F.col("recency") <= count
    )
    return ranked_df.select(
        "service", "recency", "row_key", "bucket_start", *METRIC_VALUES
    )


def get_changed_buckets(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
    """Return each changed bucket as an insert, update or delete, with its old and new metrics."""

    def prepare_join_side(state: DataFrame, name: str) -> DataFrame:
        return state.select(
            *BUCKET_KEYS,
            F.struct(*METRIC_STATE).alias(f"{name}_state"),
            F.struct(*metric_values()).alias(name),
        )

    return (
        prepare_join_side(old_state, "old")
        .join(prepare_join_side(new_state, "new"), list(BUCKET_KEYS), "full")
        .filter("old_state IS DISTINCT FROM new_state")
        .selectExpr(
            *BUCKET_KEYS,
            """CASE WHEN old_state IS NULL THEN 'insert' WHEN new_state IS NULL THEN 'delete'
               ELSE 'update' END AS change_type""",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("old", "new")
                for name in METRIC_VALUES
            ),
        )
    )


def metrics_by_dimensions(extended_events: DataFrame) -> DataFrame:
    """Compute daily service metrics by region, by client platform, by both and overall.

    A missing region or platform is reported as `unknown`; null marks a dimension that is not part
    of the row's `breakdown`. Subtotals are computed from the finest-grained aggregates rather than
    from the events.
    """
    daily_keys = ["service", "event_date"]
    base_state = (
        with_known_service(extended_events)
        .groupBy(
            "service",
            utc_date("event_ts").alias("event_date"),
            F.expr("coalesce(region, 'unknown') AS region"),
            F.expr("coalesce(client.platform, 'unknown') AS platform"),
        )
        .agg(*event_state_aggregates())
    )
    keys = [*daily_keys, "region", "platform"]
    breakdown = F.expr("""
        CASE WHEN region IS NULL THEN if(platform IS NULL, 'none', 'platform')
        ELSE if(platform IS NULL, 'region', 'both') END AS breakdown""")
    return (
        base_state.groupingSets(
            [daily_keys, [*daily_keys, "region"], [*daily_keys, "platform"], keys],
            *keys,
        )
        .agg(*merge_state_aggregates())
        .select(breakdown, *keys, *metric_values())
    )
