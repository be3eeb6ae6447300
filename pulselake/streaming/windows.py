"""Streaming deduplication and per-minute metrics, with state evicted as windows close.

Each window is emitted once, when finalized. `timeliness` routes late rows to a side output.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import metric_values, event_state_aggregates
from pulselake.functions.times import HOUR, MINUTE, format_interval
from pulselake.operators.dedup import latest_record_agg, with_default_merge_metadata
from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.operators.metrics import (
    minute_metrics,
    with_known_service,
    with_minute_bucket,
)
from pulselake.plans.landing import build_landing_rows, stage_landing
from pulselake.schemas import MINUTE_KEY, SERVICES
from pulselake.sources.scratch import cached
from pulselake.streaming.job import MicroBatch, StreamJob
from pulselake.streaming.timeliness import (
    LATENESS_TOLERANCE,
    WatermarkFilter,
    split_by_timeliness,
)


def stream_deduplicate(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    window: timedelta = HOUR,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamJob:
    """Write the latest record per event id and window to `windowed_events`.

    To keep state bounded, duplicates that fall in different windows are not removed.
    """
    job = StreamJob(events.sparkSession, output_dir, checkpoint_dir)
    deduped_df = deduplicate_in_windows(
        split_by_timeliness(job, events, tolerance), window
    )
    job.add_append(deduped_df, job.warehouse.windowed_events, holds_windows=True)
    return job


def stream_minute_metrics(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    tolerance: timedelta = LATENESS_TOLERANCE,
    stamp: Callable[[], Lineage] = Lineage,
) -> StreamJob:
    """Append per-minute metrics for a deduplicated event stream to `metrics`.

    Exact totals are stored in `streamed_states` so `settlement` can merge side output rows later.
    """
    job = StreamJob(events.sparkSession, output_dir, checkpoint_dir)
    metrics_table = job.warehouse.metrics
    states_table = job.warehouse.streamed_states
    state_df = (
        with_known_service(split_by_timeliness(job, events, tolerance))
        .groupBy(F.window("event_ts", format_interval(MINUTE)), "service")
        .agg(*event_state_aggregates())
        .withColumn("bucket_start", F.col("window.start"))
    )

    def write_batch(batch: MicroBatch) -> None:
        finalized_df = batch.change.append(
            states_table, with_minute_bucket(batch.rows, "bucket_start")
        )
        metrics_df = finalized_df.select(*MINUTE_KEY, *metric_values())
        batch.change.append(metrics_table, with_lineage(metrics_df, stamp()))

    job.add_query(
        state_df, [metrics_table, states_table], write_batch, holds_windows=True
    )
    return job


def stream_lines_to_metrics(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    window: timedelta = HOUR,
    tolerance: timedelta = LATENESS_TOLERANCE,
    services: Sequence[str] = SERVICES,
    stamp: Callable[[], Lineage] = Lineage,
) -> StreamJob:
    """Stream raw lines end to end into all four core tables, deduplicating within windows.

    `window` must be a whole number of minutes. A window's deduplicated rows are emitted in a single
    batch, so every minute is complete and the metrics aggregation can be stateless.
    """
    if window % MINUTE:
        raise ValueError(f"a window of {window} would split minutes between batches")
    job = StreamJob(lines.sparkSession, output_dir, checkpoint_dir)
    warehouse = job.warehouse
    valid_table, invalid_table, events_table, metrics_table = warehouse.core_tables
    watermark_filter = WatermarkFilter(job, tolerance)

    def ingest_batch(batch: MicroBatch) -> None:
        with cached(
            build_landing_rows(batch.rows, stamp(), services, batch.number)
        ) as landing_df:
            valid_df = stage_landing(batch.change, warehouse, landing_df)
        watermark_filter.sort(
            replace(batch, rows=valid_df.withColumnRenamed("received_at", "arrived_at"))
        )

    def write_batch(batch: MicroBatch) -> None:
        staged_df = batch.change.append(
            events_table, with_default_merge_metadata(batch.rows)
        )
        batch.change.append(
            metrics_table, with_lineage(minute_metrics(staged_df), stamp())
        )

    job.add_query(
        lines, [valid_table, invalid_table, *watermark_filter.tables], ingest_batch
    )
    deduped_df = deduplicate_in_windows(watermark_filter.admitted(), window)
    job.add_query(
        deduped_df, [events_table, metrics_table], write_batch, holds_windows=True
    )
    return job


def deduplicate_in_windows(events: DataFrame, window: timedelta) -> DataFrame:
    """Return the latest record per event id and tumbling window.

    `dropDuplicatesWithinWatermark` would keep the first record to arrive, not the latest one.
    """
    return (
        events.groupBy(F.window("event_ts", format_interval(window)), "event_id")
        .agg(latest_record_agg().alias("winner"))
        .selectExpr("window.start AS window_start", "event_id", "winner.*")
    )
