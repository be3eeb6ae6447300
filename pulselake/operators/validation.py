"""Validate raw lines, producing typed events or rejected lines with their errors.

Validation uses only native row-level Spark expressions, so it needs no shuffle and runs unchanged
on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators import cleaning
from pulselake.operators.decoding import FIELDS, project_fields
from pulselake.operators.fence import fence
from pulselake.schemas import EVENT_FIELDS, EVENT_TYPES, EVENTS, SERVICES


def validate_lines(
    lines: DataFrame,
    services: Sequence[str] = SERVICES,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Parse and validate the `raw` column, adding the nine event columns and `errors`.

    A valid line has no errors; its lineage columns are null unless the input provides them. A
    rejected line has null event columns and either one `json:<outcome>` error or one
    `<field>:<code>` error per invalid field, in field order.
    """
    passthrough_cols = [
        name for name in lines.columns if name not in (*EVENTS, "errors")
    ]
    checked_df = (
        project_fields(lines.selectExpr(*passthrough_cols))
        .transform(cleaning.normalize_latency)
        .transform(fence)
        .transform(cleaning.normalize_status)
        .transform(fence)
        .transform(cleaning.check_lineage)
        .transform(fence)
        .transform(cleaning.check_required, ["event_id", "user_id"])
        .transform(cleaning.check_service, services)
        .transform(cleaning.check_event_type, event_types)
        .transform(cleaning.normalize_timestamps)
    )
    field_errors = ", ".join(f"'{field}:' || {field}_error" for field in FIELDS)
    reasons_expr = (
        f"if(outcome = 'object', concat_ws(',', {field_errors}), 'json:' || outcome)"
    )
    return fence(
        checked_df.selectExpr(*passthrough_cols, *EVENTS, f"{reasons_expr} AS reasons")
    ).selectExpr(
        *passthrough_cols,
        *(f"if(reasons = '', {name}, NULL) AS {name}" for name in EVENTS),
        "if(reasons = '', array(), split(reasons, ',')) AS errors",
    )


def is_valid() -> Column:
    """Return a predicate matching lines that passed every validation check."""
    return F.expr("size(errors) = 0")


def is_malformed() -> Column:
    """Return a predicate matching malformed JSON. Well-formed non-object JSON does not match."""
    return F.expr("array_contains(errors, 'json:malformed')")


def get_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed events, with their source metadata columns."""
    return validated_df.filter(is_valid()).drop("raw", "errors")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and all errors."""
    return validated_df.filter(~is_valid()).drop(*EVENT_FIELDS)
