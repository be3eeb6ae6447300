"""Monitor the producers of a stream of raw lines. All state is kept in the output tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    period_number,
)
from pulselake.operators.validation import validate_lines
from pulselake.reports.feed_quality import line_count_columns, line_rate_columns
from pulselake.schemas import SERVICES
from pulselake.sources.scratch import cached
from pulselake.streaming.job import MicroBatch, StreamJob


def stream_quality_monitor(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    services: Sequence[str] = SERVICES,
) -> StreamJob:
    """Maintain hourly line counts and reject rates per producer in `producer_quality`.

    Each batch's counts are added to the stored hourly totals, so late data is always included.
    """
    job = StreamJob(lines.sparkSession, output_dir, checkpoint_dir)
    table = job.warehouse.producer_quality
    keys = ["producer", "hour_start"]

    def upsert_counts(batch: MicroBatch) -> None:
        validated_df = validate_lines(batch.rows, services)
        grouped = validated_df.withColumn(
            "hour_start", floor_time("received_at", HOUR)
        ).groupBy(keys)
        with cached(grouped.agg(*line_count_columns())) as counts_df:
            dates = table.dates_of(counts_df)
            sum_exprs = (
                F.sum(name).alias(name)
                for name in counts_df.columns
                if name not in keys
            )
            totals_df = (
                table.read(dates)
                .select(counts_df.columns)
                .union(counts_df)
                .groupBy(keys)
                .agg(*sum_exprs)
            )
            batch.change.replace_dates(
                table, totals_df.select("*", *line_rate_columns()), dates
            )

    job.add_query(
        lines.select("producer", "received_at", "raw"), [table], upsert_counts
    )
    return job


def stream_silent_producers(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    after: timedelta = 30 * MINUTE,
) -> StreamJob:
    """Track active producers and inactivity gaps longer than `after` in `producer_status`.

    Each producer has one open row, with its last-seen time as `silent_from`. Its state changes from
    `sending` to `silent` once other producers' lines advance stream time past the timeout, and to
    `resumed` when it sends again. Lines must arrive in `received_at` order.
    """
    job = StreamJob(lines.sparkSession, output_dir, checkpoint_dir)
    table = job.warehouse.producer_status

    def upsert_status(batch: MicroBatch) -> None:
        open_df = table.read().filter("resumed_at IS NULL")
        with cached(update_producer_status(open_df, batch.rows, after)) as updates_df:
            dates = table.dates_of(updates_df.union(open_df.select(updates_df.columns)))
            closed_df = table.read(dates).filter("resumed_at IS NOT NULL")
            batch.change.replace_dates(
                table, closed_df.unionByName(table.conform(updates_df)), dates
            )

    job.add_query(lines.select("producer", "received_at"), [table], upsert_status)
    return job


def update_producer_status(
    open_df: DataFrame, lines: DataFrame, after: timedelta
) -> DataFrame:
    """Return the status rows that replace `open_df` after processing `lines`.

    A gap longer than `after` cannot fit in a time bucket of that length, so lines are
    pre-aggregated to the first and last timestamp per producer and bucket.
    """
    activity_df = open_df.selectExpr(
        "producer", "silent_from AS seen_at", "state"
    ).union(lines.selectExpr("producer", "received_at", "NULL"))
    buckets_df = activity_df.groupBy(
        "producer", period_number("seen_at", after).alias("slot")
    ).agg(
        F.expr("min(seen_at) AS first_seen"),
        F.expr("max(seen_at) AS silent_from"),
        F.expr("bool_and(state <=> 'silent') AS was_silent"),
    )
    next_seen_at = F.lead("first_seen").over(
        Window.partitionBy("producer").orderBy("slot")
    )
    gap_micros = micros_between("silent_from", "coalesce(resumed_at, clock)")
    return (
        buckets_df.withColumns(
            {
                "resumed_at": next_seen_at,
                "clock": lines.select(F.max("received_at")).scalar(),
            }
        )
        .withColumn("is_silence", F.col("was_silent") | (gap_micros > to_micros(after)))
        .filter("producer IS NOT NULL AND (resumed_at IS NULL OR is_silence)")
        .selectExpr(
            "producer",
            "if(resumed_at IS NOT NULL, 'resumed', if(is_silence, 'silent', 'sending')) AS state",
            "silent_from",
            "resumed_at",
        )
    )


def producer_silences(status_df: DataFrame) -> DataFrame:
    """Return the past and ongoing inactivity gaps in `producer_status`."""
    return status_df.filter("state <> 'sending'").select(
        "producer", "silent_from", "resumed_at"
    )
