"""Reports on event lag, gaps and duplicates, for tuning watermarks and deduplication windows."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
    period_number,
    seconds_between,
)
from pulselake.operators.metrics import with_known_service
from pulselake.operators.percentiles import exact_percentiles
from pulselake.operators.running import compute_prefix_totals
from pulselake.operators.validation import get_valid_events
from pulselake.sources.scratch import lookup_table, materialize

CANDIDATE_DELAY_MINUTES = (1, 10, 60, 360, 1440)

# An event time later than the load time indicates clock skew on the producer.
_VALID_CLOCK_CONDITION = "event_ts <= processed_at"


def freshness(
    history: DataFrame,
    first_clock: datetime,
    last_clock: datetime,
    step: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Compute the age of each service's latest loaded event at each clock tick.

    Each row is assigned to the first tick at or after its load time. A service's running maximum
    is then forward-filled until the next tick with new data, which avoids joining rows to ticks.
    """
    start_micros = to_micros(first_clock)
    step_micros = to_micros(step)
    last_tick = (to_micros(last_clock) - start_micros) // step_micros
    tick_expr = f"(greatest(unix_micros(processed_at) - {start_micros}, 0) + {step_micros - 1}) div {step_micros} AS tick"
    tick_window = Window.partitionBy("service").orderBy("tick")
    return (
        with_known_service(history)
        .filter(_VALID_CLOCK_CONDITION)
        .filter(F.col("processed_at") <= timestamp_literal(last_clock))
        .groupBy("service", F.expr(tick_expr))
        .agg(F.expr("max(event_ts) AS newest"))
        .filter(f"tick <= {last_tick}")
        .withColumns(
            {
                "latest_event_ts": F.max("newest").over(tick_window),
                "next_news": F.lead("tick", default=last_tick + 1).over(tick_window),
            }
        )
        .selectExpr("*", "explode(sequence(tick, next_news - 1)) AS n")
        .withColumn(
            "as_of", F.expr(f"timestamp_micros({start_micros} + n * {step_micros})")
        )
        .select("as_of", "service", "latest_event_ts")
        .withColumn("lag_seconds", seconds_between("latest_event_ts", "as_of"))
    )


def ingest_lag(history: DataFrame, late_after: timedelta = 10 * MINUTE) -> DataFrame:
    """Compute statistics on the lag from `event_ts` to `processed_at`, per load hour."""
    hourly = history.withColumn("hour_start", floor_time("processed_at", HOUR))
    return _compute_lag_stats(hourly, "hour_start", "processed_at", late_after)


def producer_lag(judged: DataFrame, late_after: timedelta = 10 * MINUTE) -> DataFrame:
    """Compute statistics on the lag from `event_ts` to `received_at` for valid lines, per producer.

    While `ingest_lag` shows when the feed lagged, this shows which producers lagged or have a
    clock running ahead. Lines with a null producer form their own group.
    """
    # Wrap the producer in a struct to make the join key null-safe.
    valid_events = get_valid_events(judged).withColumn("sender", F.struct("producer"))
    arrival_times = materialize(
        valid_events.select("sender", "event_ts", "received_at"), "arrival-times"
    )
    lag_stats = _compute_lag_stats(arrival_times, "sender", "received_at", late_after)
    return lag_stats.selectExpr("sender.producer", "* EXCEPT (sender)")


def ingest_backlog(history: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Count events that had occurred but were not yet loaded, per service at each period's end.

    This measures lag in rows rather than time. Periods with no events or loads are omitted. Rows
    with an event time after their load time never enter the backlog and are excluded.
    """
    running_window = Window.partitionBy("service").orderBy("period_start")
    return (
        history.filter(_VALID_CLOCK_CONDITION)
        .selectExpr(
            "service", "stack(2, event_ts, false, processed_at, true) AS (ts, is_load)"
        )
        .groupBy("service", floor_time("ts", step).alias("period_start"))
        .agg(
            F.expr("count_if(NOT is_load) AS happened_count"),
            F.expr("count_if(is_load) AS loaded_count"),
        )
        .withColumn(
            "backlog_rows",
            F.expr("sum(happened_count - loaded_count)").over(running_window),
        )
    )


def silent_periods(events: DataFrame, longer_than: timedelta = 5 * MINUTE) -> DataFrame:
    """Find gaps between a service's consecutive events that exceed `longer_than`.

    Events are grouped into time slots of that length. No such gap fits within a slot, so only
    the first and last timestamps of each slot are compared.
    """
    slot_window = Window.partitionBy("service").orderBy("slot")
    return (
        with_known_service(events)
        .groupBy("service", period_number("event_ts", longer_than).alias("slot"))
        .agg(
            F.expr("min(event_ts) AS silent_until"), F.expr("max(event_ts) AS last_ts")
        )
        .select(
            "service",
            F.lag("last_ts").over(slot_window).alias("silent_from"),
            "silent_until",
        )
        .filter(micros_between("silent_from", "silent_until") > to_micros(longer_than))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def watermark_loss(
    history: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the late rows a stream would drop, per service and watermark delay (in minutes).

    Each row is compared with its load's high-water mark: the maximum event time across all
    earlier loads, ignoring rows with an event time after their load time.
    """
    events = history.selectExpr("*", "unix_micros(processed_at) AS at")
    valid_event_times = events.filter(_VALID_CLOCK_CONDITION).selectExpr(
        "at", "event_ts AS mark"
    )
    high_water_marks = lookup_table(
        compute_prefix_totals(valid_event_times, events, [], {"mark": "max"}),
        "load-marks",
    )
    late_counts = (
        F.expr(f"count_if(behind > {to_micros(delay * MINUTE)}) AS late_{delay}")
        for delay in delays
    )
    stack_args = ", ".join(f"{delay}, late_{delay}" for delay in delays)
    return (
        events.join(high_water_marks, "at")
        .select("service", micros_between("event_ts", "mark").alias("behind"))
        .groupBy("service")
        .agg(F.expr("count(*) AS row_count"), *late_counts)
        .selectExpr(
            "*", f"stack({len(delays)}, {stack_args}) AS (delay_minutes, late_count)"
        )
        .select("delay_minutes", "service", "row_count", "late_count")
        .selectExpr("*", "late_count / row_count AS late_share")
    )


def dedup_window_coverage(
    history: DataFrame, windows: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Compute the share of duplicates removed for each tumbling window length (in minutes).

    A duplicate is missed when consecutive occurrences of an id fall in different windows, so a
    single pass over each id's distinct minutes covers all window lengths.
    """
    event_minutes = history.select(
        "event_id", period_number("event_ts", MINUTE).alias("minute")
    )
    previous_minute = F.lag("minute").over(
        Window.partitionBy("event_id").orderBy("minute")
    )
    missed_counts = (
        F.expr(
            f"count_if(previous < minute - pmod(minute, {length})) AS missed_{length}"
        )
        for length in windows
    )
    stack_args = ", ".join(f"{length}, missed_{length}" for length in windows)
    return (
        event_minutes.groupBy("event_id", "minute")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("previous", previous_minute)
        .agg(
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            F.expr("count_if(previous IS NULL) AS distinct_ids"),
            *missed_counts,
        )
        .selectExpr(
            "*",
            f"stack({len(windows)}, {stack_args}) AS (window_minutes, missed_copies)",
        )
        .selectExpr(
            "window_minutes",
            "row_count",
            "distinct_ids",
            "distinct_ids + missed_copies AS kept_rows",
            "missed_copies",
            "nvl(try_divide(row_count - kept_rows, row_count - distinct_ids), 1) AS caught_share",
        )
    )


def _compute_lag_stats(
    events: DataFrame, key: str, arrival_column: str, late_after: timedelta
) -> DataFrame:
    lags = events.select(key, micros_between("event_ts", arrival_column).alias("lag"))
    counts = lags.groupBy(key).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(lag < 0) AS early_count"),
        F.expr(f"count_if(lag > {to_micros(late_after)}) AS late_count"),
        F.expr("max(lag) AS max"),
    )
    percentiles = exact_percentiles(
        lags,
        [key],
        "lag",
        {"p50": 0.5, "p99": 0.99},
        partial(lookup_table, label="lag-blocks"),
    )
    seconds_exprs = (
        f"{name} / {to_micros(SECOND)} AS {name}_seconds"
        for name in ("p50", "p99", "max")
    )
    return counts.join(percentiles, key).selectExpr(
        "* EXCEPT (max, p50, p99)", *seconds_exprs
    )
