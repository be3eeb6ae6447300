"""Convert raw lines into rows for `events_valid` and `events_invalid`, for all load types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.lineage import Lineage, with_lineage
from pulselake.operators.validation import (
    is_valid,
    validate_lines,
    get_rejected_lines,
    get_valid_events,
)
from pulselake.schemas import SERVICES
from pulselake.sources.journal import Change
from pulselake.sources.warehouse import Warehouse


def build_landing_rows(
    lines: DataFrame,
    lineage: Lineage,
    services: Sequence[str] = SERVICES,
    run_no: int = 1,
) -> DataFrame:
    """Validate lines and add the lineage columns and `run_no`.

    Cache the result to write both tables without parsing twice. Only rejected lines keep their raw
    text, so the cache is much smaller than the input.
    """
    return with_lineage(validate_lines(lines, services), lineage).withColumns(
        {"run_no": F.lit(run_no), "raw": F.when(~is_valid(), F.col("raw"))}
    )


def stage_landing(
    change: Change, warehouse: Warehouse, validated_df: DataFrame
) -> DataFrame:
    """Stage appends of valid and rejected rows to their tables, and return the valid rows."""
    valid_df = change.append(warehouse.events_valid, get_valid_events(validated_df))
    change.append(warehouse.events_invalid, get_rejected_lines(validated_df))
    return valid_df


def get_source_files(validated_df: DataFrame) -> DataFrame:
    """Return the `loaded_files` records for the output of `build_landing_rows`."""
    return validated_df.select("file_name", "run_no").distinct()


def read_landed_lines(warehouse: Warehouse) -> DataFrame:
    """Read both landing tables as validated lines, so reports do not have to reparse the feed."""
    valid_df = warehouse.events_valid.read().selectExpr("*", "array() AS errors")
    return warehouse.events_invalid.read().unionByName(
        valid_df, allowMissingColumns=True
    )
