"""Reprocess quarantined lines after the validation rules change."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import functions as F

from pulselake.functions.times import is_in_dates
from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.operators.validation import (
    is_valid,
    validate_lines,
    get_rejected_lines,
    get_valid_events,
)
from pulselake.plans.upsert import stage_correction
from pulselake.schemas import LINEAGE
from pulselake.sources.journal import Journal
from pulselake.sources.scratch import cached
from pulselake.sources.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse, services: Sequence[str], lineage: Lineage
) -> bool:
    """Revalidate quarantined lines, allowing `services`. Return False if nothing changed.

    Valid lines move to `events_valid` and are merged into `events` and `metrics`. Invalid lines
    stay quarantined with their remaining errors. Only the quarantine is parsed, never the feed.
    """
    journal = Journal(warehouse, *warehouse.core_tables, warehouse.metric_corrections)
    quarantine = warehouse.events_invalid
    quarantined_lines = quarantine.read().withColumn(
        "before", F.struct("errors", *LINEAGE)
    )
    validated = with_lineage(validate_lines(quarantined_lines, services), lineage)
    # A line that is still rejected keeps the lineage of the run that first rejected it.
    validated = validated.withColumns(
        {
            name: F.when(is_valid(), F.col(name)).otherwise(F.col("before")[name])
            for name in LINEAGE
        }
    )
    with cached(validated):
        dates = quarantine.dates_of(validated.filter("errors <> before.errors"))
        if not dates:
            return False
        replay_id = f"replay-{uuid4().hex}"
        with journal.change(replay_id) as change:
            recovered = change.append(
                warehouse.events_valid, get_valid_events(validated)
            )
            stage_correction(change, warehouse, recovered, replay_id, lineage)
            remaining = get_rejected_lines(validated).filter(
                is_in_dates(quarantine.partition_by, dates)
            )
            change.replace_dates(quarantine, remaining, dates)
    return True
