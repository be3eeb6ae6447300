"""Parse the JSON text in the `raw` column. Malformed lines never fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulselake.functions import json_values, json_walk
from pulselake.operators.fence import fence

# Recognized event keys. `timestamp` and `event_ts` are aliases for the event time.
KNOWN_KEYS = (
    "event_id",
    "timestamp",
    "event_ts",
    "service",
    "event_type",
    "latency_ms",
    "status_code",
    "user_id",
    "processed_at",
    "processed_by",
)
FIELDS = tuple(key for key in KNOWN_KEYS if key != "event_ts")


def decode_records(lines_df: DataFrame) -> DataFrame:
    """Add `outcome` and, for JSON objects, `record`: a map from top-level keys to variants.

    `outcome` is `object`, `not_object` for any other single JSON value, or `malformed`. For
    duplicate keys, the last value is used.
    """
    record_expr = (
        f"coalesce(record, {json_walk.members_to_variants('members')}) AS record"
    )
    return fence(
        _with_record(lines_df, "raw").selectExpr(
            *lines_df.columns, record_expr, "outcome"
        )
    )


def project_fields(lines_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add `outcome` and a `<field>_token` column per field; see `json_values` for the token format.

    Unknown keys are ignored. The `timestamp` field falls back to `event_ts` only if the `timestamp`
    key is absent. For lines that are not JSON objects, all fields are treated as absent.
    """
    keys = [*fields, "event_ts"] if "timestamp" in fields else list(fields)
    token_exprs = {
        key: f"get(tokens, {position})" for position, key in enumerate(keys, start=1)
    }
    if "timestamp" in fields:
        token_exprs["timestamp"] = (
            "if({timestamp} = '', {event_ts}, {timestamp})".format(**token_exprs)
        )
    key_list = ", ".join(f"'{key}'" for key in keys)
    fallback_token = (
        f"coalesce(members[key], {json_values.variant_token('record', 'key', 'raw')})"
    )
    fast_path_df = lines_df.selectExpr(
        "*", f"{json_values.extract_flat_tokens('raw', keys)} AS flat"
    )
    with_unparsed_df = fast_path_df.selectExpr(
        "*", "if(get(flat, 0) = '{', NULL, coalesce(raw, '')) AS unread"
    )
    return (
        _with_record(with_unparsed_df, "unread")
        .selectExpr(
            *lines_df.columns,
            "if(unread IS NULL, 'object', outcome) AS outcome",
            f"""if(unread IS NULL, flat, transform(array(NULL, {key_list}), key -> {fallback_token}))
                AS tokens""",
        )
        .selectExpr(
            "* EXCEPT (tokens)",
            *(f"{token_exprs[field]} AS {field}_token" for field in fields),
        )
    )


def project_object_fields(
    lines_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Apply `project_fields` and keep only the lines that are JSON objects."""
    return fence(project_fields(lines_df, fields)).filter("outcome = 'object'")


def _with_record(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Add `outcome` and, for objects, `record` (native parser) or `members` (fallback scanner)."""
    is_single_value = json_values.is_single_json_value("framed", "body")
    value_expr = f"if({is_single_value}, variant_get(framed, '$[0]'), NULL)"
    outcome_expr = """CASE
        WHEN record IS NOT NULL OR walked.members IS NOT NULL THEN 'object'
        WHEN parsed IS NOT NULL OR walked IS NOT NULL THEN 'not_object'
        ELSE 'malformed'
    END"""
    return (
        lines_df.selectExpr(
            "*", f"{json_values.replace_lone_surrogates(text_col)} AS body"
        )
        .selectExpr("*", f"{json_values.parse_with_sentinel('body')} AS framed")
        .selectExpr(
            *lines_df.columns,
            f"{value_expr} AS parsed",
            "nvl2(framed, NULL, body) AS refused",
        )
        .selectExpr(
            "* EXCEPT (refused)",
            "try_cast(parsed AS map<string, variant>) AS record",
            f"{json_walk.scan_json('refused')} AS walked",
        )
        .selectExpr(
            *lines_df.columns, "record", "walked.members", f"{outcome_expr} AS outcome"
        )
    )
