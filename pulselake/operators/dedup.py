"""Deduplicate events caused by retries and redelivery, keeping the latest record per `event_id`.

The row with the greatest `event_ts` is kept in full, including nulls. Ties are broken by the
remaining columns in table order (descending, nulls last), so the result is deterministic regardless
of row order or partitioning.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.schemas import EVENTS

TIE_BREAKER_COLUMNS = tuple(name for name in EVENTS if name != "event_id")


def deduplicate_events(
    events: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each `event_id`.

    `tie_breakers` order duplicates that are equal in all nine event columns. Spark also applies the
    top-1 limit before the shuffle, so each task emits one row per id regardless of how many
    duplicates it read.
    """
    return _get_latest_per_id(events, [*TIE_BREAKER_COLUMNS, *tie_breakers])


def deduplicate_for_metrics(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping only the columns that affect metrics to reduce shuffle size."""
    order_cols = TIE_BREAKER_COLUMNS[: TIE_BREAKER_COLUMNS.index("status_code") + 1]
    return _get_latest_per_id(events.select("event_id", *order_cols), order_cols)


def latest_record_agg(*tie_breakers: str) -> Column:
    """Return an aggregate that selects the latest record as a struct, for streams and merges."""
    return F.expr(f"max(struct({', '.join((*TIE_BREAKER_COLUMNS, *tie_breakers))}))")


def with_default_merge_metadata(events: DataFrame) -> DataFrame:
    """Project unmerged events to the stored table's schema, with default merge metadata."""
    return events.selectExpr(
        *EVENTS,
        "date(NULL) AS first_load_date",
        "0L AS update_count",
        "1L AS copy_count",
    )


def merge_events(
    stored_df: DataFrame, load_df: DataFrame, load_date: date
) -> DataFrame:
    """Upsert a load into the stored events and update each id's merge metadata.

    `first_load_date` is the date of the load that inserted the id, `update_count` counts the later
    loads that replaced its row, and `copy_count` counts its rows in all merged loads. A row
    identical to the stored one does not count as an update.
    """
    combined_df = stored_df.selectExpr("*", "true AS is_stored").unionByName(
        with_default_merge_metadata(load_df).selectExpr("*", "false AS is_stored"),
        allowMissingColumns=True,
    )
    merged_df = combined_df.groupBy("event_id").agg(
        latest_record_agg("is_stored").alias("winner"),
        F.expr("bool_or(is_stored) AS was_stored"),
        F.expr("max(first_load_date) AS first_load_date"),
        F.expr("max(update_count) AS update_count"),
        F.expr("sum(copy_count) AS copy_count"),
    )
    return merged_df.selectExpr(
        "event_id",
        *(f"winner.{name}" for name in TIE_BREAKER_COLUMNS),
        f"if(was_stored, first_load_date, DATE '{load_date.isoformat()}') AS first_load_date",
        "update_count + int(was_stored AND NOT winner.is_stored) AS update_count",
        "copy_count",
    )


def _get_latest_per_id(events: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy("event_id").orderBy(*map(F.desc, order_cols))
    ranked_df = events.withColumn("copy_rank", F.row_number().over(window))
    return ranked_df.filter("copy_rank = 1").drop("copy_rank")
