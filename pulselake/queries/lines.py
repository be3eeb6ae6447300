"""Saved queries that run each decoding and validation step on the raw `event_lines` feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.json_values import token_type
from pulselake.functions.measures import is_error
from pulselake.operators import cleaning, decoding, lineage
from pulselake.operators.validation import (
    is_valid,
    validate_lines,
    get_rejected_lines,
    get_valid_events,
)
from pulselake.plans import replay
from pulselake.plans.landing import build_landing_rows
from pulselake.plans.refresh import refresh_tables
from pulselake.queries.common import RUN_LINEAGE, create_scratch_warehouse
from pulselake.schemas import EVENT_FIELDS, LINEAGE, SERVICES
from pulselake.sources.datasets import read_event_lines


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as a JSON object, another value or malformed, and list object keys."""
    return decoding.decode_records(_read_raw_lines(spark, data_dir)).selectExpr(
        "line_id", "outcome", "sort_array(map_keys(record)) AS field_names"
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each known field in each object, or null if the field is absent."""
    type_exprs = (
        f"{token_type(f'{field}_token')} AS {field}_type" for field in decoding.FIELDS
    )
    return _read_json_fields(spark, data_dir, decoding.FIELDS).selectExpr(
        "line_id", *type_exprs
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required fields of each object are missing or are not strings."""
    fields = _read_json_fields(spark, data_dir, cleaning.REQUIRED_FIELDS)
    error_columns = (f"{field}_error" for field in cleaning.REQUIRED_FIELDS)
    return cleaning.check_required(fields).select("line_id", *error_columns)


def check_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's service or its validation error code."""
    checked = cleaning.check_service(_read_json_fields(spark, data_dir, ["service"]))
    return checked.selectExpr("line_id", "service", "service_error AS error_code")


def check_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's event type or its validation error code."""
    checked = cleaning.check_event_type(
        _read_json_fields(spark, data_dir, ["event_type"])
    )
    return checked.selectExpr("line_id", "event_type", "event_type_error AS error_code")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's timestamp in UTC or its parse error code."""
    cleaned = cleaning.normalize_timestamps(
        _read_json_fields(spark, data_dir, ["timestamp"])
    )
    return cleaned.selectExpr("line_id", "event_ts", "timestamp_error AS error_code")


def normalize_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latency in integer milliseconds or its parse error code."""
    cleaned = cleaning.normalize_latency(
        _read_json_fields(spark, data_dir, ["latency_ms"])
    )
    return cleaned.selectExpr("line_id", "latency_ms", "latency_ms_error AS error_code")


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's HTTP status and error flag, or its validation error code."""
    return cleaning.normalize_status(
        _read_json_fields(spark, data_dir, ["status_code"])
    ).select(
        "line_id",
        "status_code",
        F.when(F.isnull("status_code_error"), is_error()).alias("is_error"),
        F.expr("status_code_error AS error_code"),
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed event for each line that passes validation."""
    return get_valid_events(validate_lines(_read_raw_lines(spark, data_dir))).select(
        "line_id", *EVENT_FIELDS
    )


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines with their raw text and all errors, and return the stored rows."""
    quarantine = create_scratch_warehouse(spark).events_invalid
    quarantine.overwrite(
        get_rejected_lines(
            build_landing_rows(read_event_lines(spark, data_dir), RUN_LINEAGE)
        )
    )
    return quarantine.read().select("line_id", "raw", "errors")


def with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table and lineage columns for each line."""
    target = F.when(is_valid(), "events_valid").otherwise("events_invalid")
    lines_with_lineage = lineage.with_lineage(
        validate_lines(_read_raw_lines(spark, data_dir)), RUN_LINEAGE
    )
    return lines_with_lineage.select("line_id", target.alias("target_table"), *LINEAGE)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, replay rejected lines with `shipping` allowed, and return their outcomes."""
    new_service = "shipping"
    warehouse = create_scratch_warehouse(spark)
    refresh_tables(warehouse, read_event_lines(spark, data_dir), lineage=RUN_LINEAGE)
    replay.replay_quarantine(warehouse, (*SERVICES, new_service), RUN_LINEAGE)
    recovered = (
        warehouse.events_valid.read()
        .filter(F.col("service") == new_service)
        .selectExpr("line_id", "true AS recovered", *EVENT_FIELDS, "array() AS errors")
    )
    quarantine = warehouse.events_invalid.read()
    remaining = quarantine.selectExpr("line_id", "false AS recovered", "errors")
    return recovered.unionByName(remaining, allowMissingColumns=True)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_lines(spark, data_dir).select("line_id", "raw")


def _read_json_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return decoding.project_object_fields(_read_raw_lines(spark, data_dir), fields)
