"""Read events across schema versions, handling both added columns and breaking changes."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import MILLISECOND, floor_time
from pulselake.operators.dedup import deduplicate_events
from pulselake.schemas import EVENT_FIELDS, EVENTS

# Defaults for added columns that are null or missing from a file. `client` has no default.
COLUMN_DEFAULTS = {"region": "'unknown'", "attempt": "1", "tags": "array()"}


def with_column_defaults(extended_events: DataFrame) -> DataFrame:
    """Fill nulls with defaults in the optional columns that were added to the events schema."""
    return extended_events.withColumns(
        {
            name: F.expr(f"coalesce({name}, {value})")
            for name, value in COLUMN_DEFAULTS.items()
        }
    )


def upgrade_v1(events_v1: DataFrame) -> DataFrame:
    """Convert legacy v1 events to the current schema. Status placeholders like `n/a` become null."""
    return events_v1.selectExpr(
        "event_key AS event_id",
        "timestamp_millis(epoch_ms) AS event_ts",
        "lower(service_name) AS service",
        "'request_' || phase AS event_type",
        "bigint(latency_s * 1000) AS latency_ms",
        r"if(http_status RLIKE r'\A[1-5]\d\d\z', bigint(http_status), NULL) AS status_code",
        "user_id",
        "loaded_at AS processed_at",
        "'v1' AS processed_by",
    )


UPGRADES: dict[str, Callable[[DataFrame], DataFrame]] = {"events_v1": upgrade_v1}


def union_versions(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given tables under the current schema, adding a `source_table` column.

    A table without an entry in `UPGRADES` must already have the current schema.
    """

    def to_current_schema(name: str, df: DataFrame) -> DataFrame:
        upgraded_df = UPGRADES[name](df) if name in UPGRADES else df
        return upgraded_df.select(F.lit(name).alias("source_table"), *EVENTS)

    return reduce(
        DataFrame.union, (to_current_schema(name, df) for name, df in versions.items())
    )


def reconcile_versions(events_v1: DataFrame, current_events: DataFrame) -> DataFrame:
    """Compare the latest record of each v1 id with its latest record in the current table.

    The outcome is `same`, `only_v1`, or `different` with the mismatched columns in `differences`.
    Timestamps are compared in milliseconds, the precision of the v1 schema.
    """
    compare_cols = [name for name in EVENT_FIELDS if name != "event_id"]

    def get_latest_records(events: DataFrame, name: str) -> DataFrame:
        truncated_ts = floor_time("event_ts", MILLISECOND)
        latest_df = deduplicate_events(events).withColumn("event_ts", truncated_ts)
        return latest_df.select("event_id", F.struct(*compare_cols).alias(name))

    mismatch_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        get_latest_records(upgrade_v1(events_v1), "old")
        .join(get_latest_records(current_events, "new"), "event_id", "left")
        .selectExpr(
            "*",
            f"nvl2(new, array_compact(array({mismatch_exprs})), array()) AS differences",
        )
        .selectExpr(
            "event_id",
            "if(new IS NULL, 'only_v1', if(size(differences) > 0, 'different', 'same')) AS outcome",
            "differences",
        )
    )
