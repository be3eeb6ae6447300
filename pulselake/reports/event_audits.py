"""Data quality checks on validated events and the metrics computed from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.measures import (
    ratio_exceeds,
    safe_divide,
    event_state_aggregates,
)
from pulselake.functions.times import utc_date
from pulselake.schemas import EVENT_FIELDS, FINISHED_TYPES


def missing_latency_check(events: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Check that at most `max_share` of finished requests have null latency, per service and day."""
    is_finished = F.col("event_type").isin(*FINISHED_TYPES)
    missing_ratio = ("finished_missing", "finished_count")
    return (
        events.groupBy("service", utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(latency_ms IS NULL) AS missing_count"),
            F.expr("count_if(latency_ms < 0) AS negative_count"),
            F.count_if(is_finished).alias("finished_count"),
            F.count_if(is_finished & F.isnull("latency_ms")).alias("finished_missing"),
        )
        .withColumns(
            {
                "finished_missing_rate": safe_divide(*missing_ratio),
                "passed": ~ratio_exceeds(missing_ratio, max_share),
            }
        )
        .drop("finished_missing")
    )


def status_breakdown(events: DataFrame) -> DataFrame:
    """Count events by service, type and status class, flagging type and status mismatches."""
    keys = ["service", "event_type", "status_class"]
    return (
        events.groupBy("service", "event_type", "status_code")
        .agg(F.expr("count(*) AS status_count"))
        .selectExpr(
            "*", "coalesce(string(status_code div 100) || 'xx', 'none') AS status_class"
        )
        .groupBy(keys)
        .agg(
            F.expr("sum(status_count) AS event_count"),
            F.expr(
                "min_by(status_code, struct(-status_count, status_code)) AS top_status"
            ),
        )
        .withColumn(
            "service_count", F.sum("event_count").over(Window.partitionBy("service"))
        )
        .selectExpr(
            *keys,
            "event_count",
            "event_count / service_count AS service_share",
            "top_status",
            """CASE event_type
                WHEN 'request_failed' THEN status_class = '2xx'
                WHEN 'request_completed' THEN status_class NOT IN ('2xx', 'none')
                ELSE false
            END AS contradicts""",
        )
    )


def duplicate_report(history: DataFrame) -> DataFrame:
    """Report event ids that were delivered more than once.

    Duplicates that differ only in lineage count as one version. `tied` flags ids with several
    versions at the latest timestamp, where deduplication needs a tiebreaker.
    """
    payload_columns = ", ".join(
        name for name in EVENT_FIELDS if name not in ("event_id", "event_ts")
    )
    # Select the maximum and minimum payloads among the versions at the latest timestamp.
    max_payload = f"max(struct(event_ts, struct({payload_columns}) AS content)).content"
    min_payload = f"min(struct(-unix_micros(event_ts), struct({payload_columns}) AS content)).content"
    return (
        history.groupBy(*EVENT_FIELDS)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("event_id")
        .agg(
            F.expr("sum(copies) AS copy_count"),
            F.expr("count(*) AS version_count"),
            F.expr("min(event_ts) AS first_event_ts"),
            F.expr("max(event_ts) AS last_event_ts"),
            F.expr(f"{max_payload} <> {min_payload} AS tied"),
        )
        .filter("copy_count > 1")
    )


def reconcile_metrics(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare counts and mean latency between events and stored metrics, per service and day.

    The counts must match, except for events without a service, which have no metrics. The means
    differ by design: the metrics treat null latency as 0, while the event-based mean ignores it.
    """
    event_totals = events.groupBy(
        "service", utc_date("event_ts").alias("event_date")
    ).agg(*event_state_aggregates(), F.expr("count(latency_ms) AS measured_count"))
    metric_totals = metrics.groupBy(
        "service", F.expr("date(event_date) AS event_date")
    ).agg(
        F.expr("sum(request_count) AS metric_count"),
        F.expr("sum(avg_latency_ms * request_count) AS weighted_ms"),
    )
    return event_totals.join(metric_totals, ["service", "event_date"], "left").select(
        "service",
        "event_date",
        F.expr("request_count AS event_count"),
        "measured_count",
        F.zeroifnull(safe_divide("latency_sum", "measured_count")).alias(
            "on_demand_avg_ms"
        ),
        F.expr("coalesce(metric_count, 0) AS metric_count"),
        safe_divide("weighted_ms", "metric_count").alias("metric_avg_ms"),
    )
