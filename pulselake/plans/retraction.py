"""Retract rows written by a faulty loader without modifying the append-only history.

A retraction is a persisted filter on lineage columns. Each event whose stored row matches is
reverted to its latest non-retracted record, or deleted if it has none. Metrics are updated in the
same journaled change.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import EPOCH, MICROSECOND, as_utc, timestamp_literal
from pulselake.operators.dedup import TIE_BREAKER_COLUMNS, latest_record_agg
from pulselake.operators.lineage import Lineage
from pulselake.plans.upsert import stage_metric_repair, stage_rewrite
from pulselake.schemas import EVENTS
from pulselake.sources.journal import Journal
from pulselake.sources.key_sets import key_set
from pulselake.sources.scratch import materialize
from pulselake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Retraction:
    """A rule matching rows processed by `loader` from `start` (inclusive) to `end` (exclusive)."""

    loader: str
    start: datetime
    end: datetime

    @property
    def name(self) -> str:
        return f"{self.loader} {as_utc(self.start).isoformat()} {as_utc(self.end).isoformat()}"

    def covers(self) -> Column:
        processed_at = F.col("processed_at")
        in_range = (processed_at >= timestamp_literal(self.start)) & (
            processed_at < timestamp_literal(self.end)
        )
        return (F.col("processed_by") == self.loader) & in_range


def retract_load(
    warehouse: Warehouse, retraction: Retraction, lineage: Lineage
) -> bool:
    """Retract a load from `events` and `metrics`. Return False if it was already retracted.

    `retracted_events` lists each ID with retracted rows. Its `outcome` is `removed` if no rows
    remain, `restored` if a different row is now the latest, and `kept` otherwise.
    """
    tables = [warehouse.events, warehouse.metrics, warehouse.metric_corrections]
    journal = Journal(
        warehouse, warehouse.retractions, warehouse.retracted_events, *tables
    )
    if journal.is_applied(retraction.name):
        return False
    history = read_active_history(warehouse)
    ids = key_set(
        history.filter(retraction.covers()).select("event_id").distinct(),
        "retracted-ids",
    )
    outcomes = materialize(
        _get_retraction_outcomes(ids.members(history), retraction.covers()), "fates"
    )

    def apply_retraction(stored: DataFrame) -> DataFrame:
        current_row = F.struct(*TIE_BREAKER_COLUMNS)
        row = (
            F.when(retraction.covers(), F.col("survivor"))
            .otherwise(current_row)
            .alias("row")
        )
        copy_count = F.greatest(F.col("copy_count") - F.col("retracted_rows"), F.lit(1))
        merge_metadata = [
            "first_load_date",
            "update_count",
            copy_count.alias("copy_count"),
        ]
        updated = stored.join(outcomes, "event_id").select(
            "event_id", row, *merge_metadata
        )
        return updated.filter("row IS NOT NULL").select("*", "row.*").drop("row")

    rule = warehouse.spark.range(1).select(
        F.lit(retraction.loader).alias("loader"),
        timestamp_literal(retraction.start).alias("start"),
        timestamp_literal(retraction.end).alias("end"),
    )
    with journal.change(retraction.name) as change:
        change.append(warehouse.retractions, rule)
        change.append(
            warehouse.retracted_events,
            outcomes.withColumn("retraction", F.lit(retraction.name)),
        )
        rewrite = stage_rewrite(change, warehouse, ids, apply_retraction)
        stage_metric_repair(change, warehouse, rewrite, retraction.name, lineage)
    return True


def read_affected_events(warehouse: Warehouse) -> DataFrame:
    """Left join `retracted_events` to the current events, with nulls for deleted events."""
    affected = warehouse.retracted_events.read()
    ids = key_set(affected.select("event_id"), "affected-ids")
    stored = ids.candidates(warehouse.events.read().select(*EVENTS))
    return affected.join(stored, "event_id", "left")


def read_active_history(warehouse: Warehouse) -> DataFrame:
    """Read the event history, excluding retracted rows. Use this for rebuilds and backfills."""
    history = warehouse.event_history.read()
    warehouse.retractions.create()
    rules = warehouse.retractions.read().select(
        "loader", *map(F.unix_micros, ["start", "end"])
    )
    for loader, *bounds in rules.collect():
        rule = Retraction(loader, *(EPOCH + micros * MICROSECOND for micros in bounds))
        history = history.filter(~rule.covers())
    return history


def _get_retraction_outcomes(history: DataFrame, is_retracted: Column) -> DataFrame:
    """Return each ID's retracted row count, `outcome` and latest remaining record, if any."""
    outcome = "nvl2(survivor, if(winner.is_retracted, 'restored', 'kept'), 'removed') AS outcome"
    return (
        history.withColumn("is_retracted", is_retracted)
        .groupBy("event_id")
        .agg(
            F.count_if("is_retracted").alias("retracted_rows"),
            latest_record_agg("is_retracted").alias("winner"),
            F.max(F.when(~F.col("is_retracted"), F.struct(*TIE_BREAKER_COLUMNS))).alias(
                "survivor"
            ),
        )
        .selectExpr("event_id", "retracted_rows", "survivor", outcome)
    )
