"""Data quality reports on producer payloads and rejected lines.

The reports take the result of `validate_lines` or `decode_records`, and parse each line once.
Lines are not deduplicated before counting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.json_values import variant_kind, variant_type
from pulselake.functions.measures import ratio_exceeds, safe_divide
from pulselake.functions.times import HOUR, period_number, period_start, utc_date
from pulselake.operators.decoding import KNOWN_KEYS
from pulselake.operators.validation import is_malformed, is_valid
from pulselake.schemas import LINES
from pulselake.sources.scratch import materialize


def line_count_columns() -> list[Column]:
    """Return aggregate expressions for the total, rejected and malformed line counts."""
    return [
        F.expr("count(*) AS line_count"),
        F.count_if(~is_valid()).alias("rejected_count"),
        F.count_if(is_malformed()).alias("malformed_count"),
    ]


def line_rate_columns() -> list[Column]:
    """Return reject rate and parse error rate expressions based on `line_count_columns`."""
    return [
        safe_divide("rejected_count", "line_count").alias("reject_rate"),
        safe_divide("malformed_count", "line_count").alias("parse_error_rate"),
    ]


def quality_report(judged: DataFrame) -> DataFrame:
    """Report valid and rejected line counts and optional-field null rates per arrival date."""
    return (
        judged.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            *line_count_columns(),
            F.expr("count(event_id) AS valid_count"),
            F.expr("count(DISTINCT event_id) AS distinct_events"),
            F.expr("count(latency_ms) AS with_latency"),
            F.expr("count(service) AS with_service"),
        )
        .select(
            "received_date",
            "line_count",
            "valid_count",
            "rejected_count",
            "distinct_events",
            *line_rate_columns(),
            safe_divide("valid_count - with_latency", "valid_count").alias(
                "missing_latency_rate"
            ),
            safe_divide("valid_count - with_service", "valid_count").alias(
                "missing_service_rate"
            ),
        )
    )


def loaded_files(landed: DataFrame) -> DataFrame:
    """Count total, valid and invalid stored lines per source file and load run."""
    return landed.groupBy("file_name", "run_no").agg(
        F.expr("count(*) AS line_count"),
        F.count_if(is_valid()).alias("valid_count"),
        F.count_if(~is_valid()).alias("invalid_count"),
    )


def rejection_reasons(judged: DataFrame) -> DataFrame:
    """Report rejection counts, rates and first and last seen times per producer and reason."""
    producer_lines = F.sum("counted_once").over(Window.partitionBy("producer"))
    return (
        _count_lines_by_reason(judged, F.col("producer"))
        .withColumn("producer_lines", producer_lines)
        .filter("reason IS NOT NULL")
        .select(
            "producer",
            "reason",
            "line_count",
            "producer_lines",
            safe_divide("line_count", "producer_lines").alias("reason_rate"),
            "first_seen",
            "last_seen",
        )
    )


def rejection_spikes(
    judged: DataFrame,
    baseline_hours: int = 24,
    factor: float = 2,
    min_rejected: int = 3,
) -> DataFrame:
    """Compute the reject rate and most common reason per arrival hour, and flag spikes.

    A spike has at least `min_rejected` rejected lines and more than `factor` times the reject rate
    of the preceding `baseline_hours`. It usually indicates an upstream schema change or a faulty
    producer.
    """
    hourly_counts = (
        _count_lines_by_reason(judged, period_number("received_at", HOUR).alias("hour"))
        .groupBy("hour")
        .agg(
            F.expr("sum(counted_once) AS line_count"),
            F.expr("sum(if(reason IS NULL, 0, counted_once)) AS rejected_count"),
            F.expr(
                "min_by(reason, struct(reason IS NULL, -line_count, reason)) AS top_reason"
            ),
        )
    )
    # An unpartitioned window is safe because there is only one row per hour.
    baseline_window = Window.orderBy("hour").rangeBetween(-baseline_hours, -1)
    current_ratio = ("rejected_count", "line_count")
    baseline_ratio = ("rejected_before", "lines_before")
    return hourly_counts.withColumns(
        {
            total: F.sum(name).over(baseline_window)
            for name, total in zip(current_ratio, baseline_ratio, strict=True)
        }
    ).select(
        period_start("hour", HOUR).alias("hour_start"),
        "line_count",
        "rejected_count",
        safe_divide(*current_ratio).alias("reject_rate"),
        safe_divide(*baseline_ratio).alias("baseline_rate"),
        (
            (F.col("rejected_count") >= min_rejected)
            & ratio_exceeds(current_ratio, factor, baseline_ratio)
        ).alias("spike"),
        "top_reason",
    )


def sample_quarantine(judged: DataFrame, per_reason: int = 5) -> DataFrame:
    """Return the latest lines per rejection reason, untruncated, with each reason's line count."""
    rejected = materialize(
        judged.filter(~is_valid()).select(*LINES, "errors"), "rejected-lines"
    )
    by_reason = rejected.selectExpr("explode(errors) AS reason", *LINES)
    sort_order = map(F.desc, ["received_at", "line_id", "file_name", "raw"])
    recency_window = Window.partitionBy("reason").orderBy(*sort_order)
    return (
        by_reason.withColumn("example_no", F.row_number().over(recency_window))
        .filter(F.col("example_no") <= per_reason)
        .join(
            by_reason.groupBy("reason").agg(F.expr("count(*) AS reason_lines")),
            "reason",
        )
        .select("reason", "example_no", "reason_lines", *LINES)
    )


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Report line and producer counts and first and last seen times per top-level key and type.

    This detects new fields, which validation ignores, and changed JSON types, which it rejects.
    """
    per_producer = (
        decoded.selectExpr(
            "producer", "received_at", "explode(record) AS (field_name, value)"
        )
        .selectExpr("*", f"{variant_kind('value')} AS kind")
        .groupBy(
            "field_name", F.expr(f"{variant_type('kind')} AS json_type"), "producer"
        )
        .agg(F.expr("count(*) AS line_count"), *_first_and_last_seen())
    )
    is_known = F.col("field_name").isin(*KNOWN_KEYS).alias("known")
    return per_producer.groupBy("field_name", "json_type", is_known).agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("count(producer) AS producer_count"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def _count_lines_by_reason(judged: DataFrame, key: Column) -> DataFrame:
    """Count lines per key and rejection reason, grouping valid lines under a null reason.

    `line_count` includes a line under each of its reasons; `counted_once` only under the first.
    """
    return (
        judged.selectExpr("*", "posexplode_outer(errors) AS (reason_no, reason)")
        .groupBy(key, "reason")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(coalesce(reason_no, 0) = 0) AS counted_once"),
            *_first_and_last_seen(),
        )
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.expr("min(received_at) AS first_seen"),
        F.expr("max(received_at) AS last_seen"),
    ]
