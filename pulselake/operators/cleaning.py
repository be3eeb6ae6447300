"""Field-level validation and type conversion.

Each function reads a `<field>_token` column from `decoding.project_fields` and adds the typed value
and `<field>_error`. The error is null or one of:

- `missing`: a required field is absent or null;
- `type`: the JSON type is invalid for the field;
- `format`: the value cannot be parsed;
- `range`: the number is out of range;
- `enum`: the value is not in the allowed set.

The typed value is null whenever there is an error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions import json_values, text_formats
from pulselake.functions.json_values import is_missing, is_string, string_value
from pulselake.schemas import EVENT_TYPES, SERVICES

REQUIRED_FIELDS = ("event_id", "timestamp", "event_type", "user_id")


def check_required(
    fields: DataFrame, names: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add the named fields, each of which must be a JSON string. Empty strings are valid."""
    return fields.selectExpr(
        "*",
        *(f"{string_value(f'{name}_token')} AS `{name}`" for name in names),
        *(
            f"{_required_string_error(f'{name}_token')} AS {name}_error"
            for name in names
        ),
    )


def check_service(fields: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Add `service`, which is optional but must exactly match one of `services` if present."""
    error_expr = (
        f"if(service IS NOT NULL OR {is_missing('service_token')}, NULL, 'enum')"
    )
    return _with_canonical_name(fields, "service", services).selectExpr(
        "*", f"{error_expr} AS service_error"
    )


def check_event_type(
    fields: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Add `event_type`, which is required and must exactly match one of `event_types`."""
    error_expr = _required_string_error(
        "event_type_token", "if(event_type IS NULL, 'enum', NULL)"
    )
    canonical_df = _with_canonical_name(fields, "event_type", event_types)
    return canonical_df.selectExpr("*", f"{error_expr} AS event_type_error")


def normalize_timestamps(fields: DataFrame) -> DataFrame:
    """Parse ISO 8601 or day-first strings into `event_ts`, applying any offset or assuming UTC."""
    parsed_ts = text_formats.iso_or_day_first_timestamp("timestamp_token")
    valid_ts = text_formats.null_if_out_of_range("parsed")
    error_expr = _required_string_error(
        "timestamp_token", f"if({valid_ts} IS NULL, 'format', NULL)"
    )
    return fields.selectExpr("*", f"{parsed_ts} AS parsed").selectExpr(
        "* EXCEPT (parsed)",
        f"{valid_ts} AS event_ts",
        f"{error_expr} AS timestamp_error",
    )


def normalize_latency(fields: DataFrame) -> DataFrame:
    """Parse `latency_ms` from a whole number or a string like `150ms`. Blank strings become null."""
    token = "latency_ms_token"
    error_expr = f"""CASE
        WHEN latency_ms IS NOT NULL THEN NULL
        WHEN {is_missing(token)} OR {text_formats.is_blank(token)} THEN NULL
        WHEN digits IS NULL THEN 'type'
        WHEN digits = '' OR endswith(digits, '.') THEN 'format'
        ELSE 'range'
    END"""
    return (
        _with_digits(fields, token, unit="ms")
        .selectExpr("*", "try_cast(digits AS bigint) AS latency_ms")
        .selectExpr("* EXCEPT (digits)", f"{error_expr} AS latency_ms_error")
    )


def normalize_status(fields: DataFrame) -> DataFrame:
    """Add `status_code` (100-599). Numbers are truncated toward zero; strings must be integers."""
    token = "status_code_token"
    in_range = "whole >= 100 AND whole <= 599"
    error_expr = f"""CASE
        WHEN {in_range} OR {is_missing(token)} THEN NULL
        WHEN digits IS NULL THEN 'type'
        WHEN digits = '' THEN 'format'
        ELSE 'range'
    END"""
    return (
        _with_digits(fields, token)
        .selectExpr("*", "try_cast(replace(digits, '.', '') AS bigint) AS whole")
        .selectExpr(
            "* EXCEPT (digits, whole)",
            f"if({in_range}, whole, NULL) AS status_code",
            f"{error_expr} AS status_code_error",
        )
    )


def check_lineage(fields: DataFrame) -> DataFrame:
    """Add `processed_at` and `processed_by`. Both are optional, but an explicit null is invalid.

    The timestamp is parsed as ISO 8601, falling back to Unix epoch seconds or milliseconds.
    """
    at_token = "processed_at_token"
    by_token = "processed_by_token"
    parse_exprs = f"{text_formats.iso_timestamp(at_token)}, {text_formats.epoch_timestamp('number')}"
    valid_ts = text_formats.null_if_out_of_range("parsed")
    number_expr = f"if({at_token} = '', '', {text_formats.extract_number(at_token)})"
    with_number_df = fields.selectExpr("*", f"{number_expr} AS number")
    return with_number_df.selectExpr(
        "*", f"if({at_token} = '', NULL, coalesce({parse_exprs})) AS parsed"
    ).selectExpr(
        "* EXCEPT (number, parsed)",
        f"{valid_ts} AS processed_at",
        f"if({at_token} = '' OR {valid_ts} IS NOT NULL, NULL, 'format') AS processed_at_error",
        f"{string_value(by_token)} AS processed_by",
        f"if({by_token} = '' OR {is_string(by_token)}, NULL, 'type') AS processed_by_error",
    )


def _required_string_error(token: str, value_error_expr: str = "NULL") -> str:
    return f"if({is_string(token)}, {value_error_expr}, if({is_missing(token)}, 'missing', 'type'))"


def _with_canonical_name(
    fields: DataFrame, field: str, allowed_names: Sequence[str]
) -> DataFrame:
    names = sorted(set(allowed_names))
    name_by_token = F.create_map(
        *(F.lit(text) for name in names for text in (f'"{name}"', name))
    )
    return fields.withColumn(field, F.try_element_at(name_by_token, f"{field}_token"))


def _with_digits(fields: DataFrame, token: str, unit: str = "") -> DataFrame:
    """Add `digits`: the value's integer part, with a trailing `.` if it has a fractional part.

    The result is empty for non-integer strings and null for types that cannot represent a number.
    """
    digits_expr = f"""CASE
        WHEN {is_string(token)} THEN {text_formats.extract_integer_digits(token, unit)}
        WHEN parts IS NOT NULL THEN {json_values.integer_part_digits("parts")}
        WHEN {json_values.is_number(token)} THEN {token}
        WHEN {token} = 'true' THEN '1'
        WHEN {token} = 'false' THEN '0'
    END"""
    with_parts_df = fields.selectExpr(
        "*", f"{json_values.decimal_parts(token)} AS parts"
    )
    return with_parts_df.selectExpr("* EXCEPT (parts)", f"{digits_expr} AS digits")
