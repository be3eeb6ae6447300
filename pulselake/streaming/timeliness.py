"""Handle late and out-of-order events in windowed streams without data loss.

A watermark alone would drop rows silently. `WatermarkFilter` classifies each row first and routes
rejected rows to the side output table `events_set_aside`, with a `reason`:

- `late` or `early`: its event time differs from its arrival time by more than the tolerance;
- `delayed`: it was on time, but its file arrived after rows newer by over twice the tolerance.

Windowed queries read only accepted rows, with a watermark delay of twice the tolerance, so Spark
drops nothing. If the source preserves arrival order, no row is delayed and results do not depend
on batch boundaries.
"""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import MINUTE, to_micros, micros_between
from pulselake.schemas import EVENTS
from pulselake.sources.files import Files
from pulselake.sources.tables import Layout, Table
from pulselake.streaming.job import MicroBatch, StreamJob

logger = logging.getLogger(__name__)

LATENESS_TOLERANCE = 10 * MINUTE


def split_by_timeliness(
    job: StreamJob, events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return on-time events, adding a query to `job` that routes the rest to the side output."""
    watermark_filter = WatermarkFilter(job, tolerance)
    job.add_query(
        events.withColumn("arrived_at", F.col("processed_at")),
        watermark_filter.tables,
        watermark_filter.sort,
    )
    return watermark_filter.admitted()


class WatermarkFilter:
    """Writes each batch's accepted rows and updated watermark to a checkpoint subdirectory.

    The directory is published by an atomic rename, so windowed queries never see a partial batch.
    """

    def __init__(self, job: StreamJob, tolerance: timedelta) -> None:
        spark = job.warehouse.spark
        accepted_dir = f"{job.checkpoint_dir}/admitted"
        self.tables = [job.warehouse.events_set_aside, job.warehouse.stream_intake]
        self._job, self._tolerance = job, tolerance
        self._files = Files(spark, accepted_dir)
        self._admitted = Table(spark, accepted_dir, EVENTS, layout=Layout.AS_READ)
        self._admitted.create()

    def admitted(self) -> DataFrame:
        """Return the watermarked stream of accepted events."""
        events = self._admitted.read_stream()
        return self._job.with_watermark(events, "event_ts", 2 * self._tolerance)

    def sort(self, batch: MicroBatch) -> None:
        """Route events by timeliness and record counts in `stream_intake`. Needs `arrived_at`."""
        watermark = self._mark_before(batch.number)
        classified_df = batch.rows.withColumn("reason", self._reason(watermark))
        stats = classified_df.selectExpr(
            "count(*) AS event_count",
            "count(reason) AS set_aside_count",
            "count_if(reason IS NULL AND service IS NULL) AS no_service_count",
            "nvl(max(if(reason IS NULL, unix_micros(event_ts), NULL)), 0) AS newest",
        ).first()
        logger.info(
            "batch %d: set aside %d of %d rows",
            batch.number,
            stats.set_aside_count,
            stats.event_count,
        )
        side_output_table, stats_table = self.tables
        if stats.set_aside_count:
            batch.change.append(
                side_output_table, classified_df.filter("reason IS NOT NULL")
            )
        stats_record = {"batch_no": batch.number, **stats.asDict()}
        literals = ", ".join(
            f"{value} AS {name}" for name, value in stats_record.items()
        )
        batch.change.append(
            stats_table, classified_df.sparkSession.sql(f"SELECT {literals}")
        )
        next_watermark = max(watermark, stats.newest - 2 * to_micros(self._tolerance))
        self._hand_on(
            classified_df.filter("reason IS NULL"), batch.number, next_watermark
        )

    def _reason(self, watermark: int) -> Column:
        lag = micros_between("event_ts", "arrived_at")
        max_lag = to_micros(self._tolerance)
        is_delayed = F.unix_micros("event_ts") < watermark
        return (
            F.when(lag > max_lag, "late")
            .when(lag < -max_lag, "early")
            .when(is_delayed, "delayed")
        )

    def _mark_before(self, batch_number: int) -> int:
        """Return the batch's watermark (earliest accepted event time). Starts at 0, as in Spark."""
        path = f"{self._admitted.path}/{batch_number - 1}/_mark"
        return int(self._files.read_text(path)) if batch_number > 1 else 0

    def _hand_on(self, events: DataFrame, batch_number: int, watermark: int) -> None:
        target_dir = f"{self._admitted.path}/{batch_number}"
        if self._files.exists(target_dir):
            return
        with self._files.work_folder(
            f"{self._job.checkpoint_dir}/admitting"
        ) as staging_dir:
            replace(self._admitted, path=f"{staging_dir}/batch").overwrite(events)
            self._files.write_text(f"{staging_dir}/batch/_mark", str(watermark))
            self._files.move(f"{staging_dir}/batch", target_dir)
