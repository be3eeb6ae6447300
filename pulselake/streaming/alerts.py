"""Alerts on a deduplicated event stream. Each is emitted once, when its window is finalized."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import (
    safe_divide,
    ratio_at_least,
    event_state_aggregates,
)
from pulselake.functions.times import MINUTE, format_interval, to_micros
from pulselake.operators.metrics import with_known_service
from pulselake.streaming.job import StreamJob
from pulselake.streaming.timeliness import LATENESS_TOLERANCE, split_by_timeliness

# Salt buckets (`lane`) for the start events of each user, service and window; one per bit of a long.
_LANES = 64


def stream_error_alerts(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    window: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    min_errors: int = 3,
    min_error_rate: float = 0.2,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamJob:
    """Write sliding windows in which a service meets both error thresholds to `error_alerts`."""
    job = StreamJob(events.sparkSession, output_dir, checkpoint_dir)
    rate_columns = ("error_count", "request_count")
    alerts_df = (
        with_known_service(split_by_timeliness(job, events, tolerance))
        .groupBy(
            F.window("event_ts", format_interval(window), format_interval(slide)),
            "service",
        )
        .agg(*event_state_aggregates())
        .filter(
            (F.col("error_count") >= min_errors)
            & ratio_at_least(rate_columns, min_error_rate)
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .withColumn("error_rate", safe_divide(*rate_columns))
    )
    job.add_append(alerts_df, job.warehouse.error_alerts, holds_windows=True)
    return job


def stream_unfinished_requests(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    within: timedelta = MINUTE,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamJob:
    """Write start events with no end event inside the `within` timeout to `unfinished_requests`.

    Events have no request id, so any completion or failure for the same user and service matches.
    """
    job = StreamJob(events.sparkSession, output_dir, checkpoint_dir)
    on_time_df = with_known_service(split_by_timeliness(job, events, tolerance))
    unfinished_df = find_unmatched_starts(on_time_df, within)
    job.add_append(unfinished_df, job.warehouse.unfinished_requests, holds_windows=True)
    return job


def find_unmatched_starts(events: DataFrame, within: timedelta) -> DataFrame:
    """Return start events with no matching end event, from a batch or a watermarked stream.

    A direct join would pair every start of a high-volume user with every nearby end. Instead, time
    is split into buckets of length `within`. A start is matched if and only if the last end in its
    bucket is at or after it, or the first end in the next bucket is within the timeout. A single
    aggregation computes both and is joined once to each start, replicated only to the salt values
    (`lane`) that contain a start.
    """
    timeout_micros = to_micros(within)
    keys = ["window", "user_id", "service"]
    windowed_df = (
        events.withColumn(
            "window",
            F.window("event_ts", format_interval(2 * within), format_interval(within)),
        )
        .selectExpr(
            *keys,
            "event_id",
            f"int(pmod(xxhash64(event_id), {_LANES})) AS lane",
            f"unix_micros(event_ts) - unix_micros(window.start) < {timeout_micros} AS in_own_slot",
            "if(event_type = 'request_started', unix_micros(event_ts), NULL) AS started_at",
            "if(event_type = 'request_started', NULL, unix_micros(event_ts)) AS ended_at",
        )
        .filter("in_own_slot OR ended_at IS NOT NULL")
    )
    ends_df = (
        windowed_df.groupBy(keys)
        .agg(
            F.expr("max(if(in_own_slot, ended_at, NULL)) AS last_end"),
            F.expr("min(if(in_own_slot, NULL, ended_at)) AS next_end"),
            F.expr("max(started_at) AS last_start"),
            F.expr("bit_or(if(started_at IS NULL, 0L, shiftleft(1L, lane))) AS lanes"),
        )
        .filter("last_start IS NOT NULL AND (last_end >= last_start) IS NOT TRUE")
        .selectExpr(
            *keys,
            "last_end",
            "next_end",
            f"explode(filter(sequence(0, {_LANES - 1}), n -> getbit(lanes, n) = 1)) AS lane",
        )
    )
    starts_df = windowed_df.filter("started_at IS NOT NULL").select(
        *keys, "lane", "event_id", "started_at"
    )
    return (
        starts_df.join(ends_df, [*keys, "lane"])
        .filter(
            f"(last_end >= started_at OR next_end <= started_at + {timeout_micros}) IS NOT TRUE"
        )
        .selectExpr(
            "event_id", "timestamp_micros(started_at) AS event_ts", "service", "user_id"
        )
    )
