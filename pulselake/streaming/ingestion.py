"""Streaming ingestion into the core tables. These jobs are stateless and never drop late data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pulselake.operators.lineage import Lineage
from pulselake.plans.landing import build_landing_rows, stage_landing
from pulselake.plans.upsert import stage_correction, stage_merge
from pulselake.schemas import SERVICES
from pulselake.sources.scratch import cached
from pulselake.streaming.job import MicroBatch, StreamJob


def stream_ingest(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    merge: bool = False,
    services: Sequence[str] = SERVICES,
    stamp: Callable[[], Lineage] = Lineage,
) -> StreamJob:
    """Append each line to `events_valid` or `events_invalid`, committing each batch atomically.

    With `merge`, the same transaction also updates `events` and `metrics`, keeping them consistent
    with a full refresh. `stamp` returns the lineage metadata for each batch.
    """
    job = StreamJob(lines.sparkSession, output_dir, checkpoint_dir)
    warehouse = job.warehouse
    tables = [warehouse.events_valid, warehouse.events_invalid]
    if merge:
        tables += [warehouse.events, warehouse.metrics, warehouse.metric_corrections]

    def ingest_batch(batch: MicroBatch) -> None:
        lineage = stamp()
        with cached(
            build_landing_rows(batch.rows, lineage, services, batch.number)
        ) as landing_df:
            valid_df = stage_landing(batch.change, warehouse, landing_df)
        if merge:
            stage_correction(
                batch.change, warehouse, valid_df, f"run-{batch.number}", lineage
            )

    job.add_query(lines, tables, ingest_batch)
    return job


def stream_upsert_events(
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    stamp: Callable[[], Lineage] = Lineage,
) -> StreamJob:
    """Upsert each batch of valid events into `events`, including late and out-of-order data."""
    job = StreamJob(events.sparkSession, output_dir, checkpoint_dir)
    warehouse = job.warehouse
    job.add_query(
        events,
        [warehouse.events],
        lambda batch: stage_merge(
            batch.change, warehouse, batch.rows, stamp().run_date
        ),
    )
    return job
