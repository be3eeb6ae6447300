"""Data quality, ingestion lag and key distribution reports for the event feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.models import line_patterns
from pulselake.operators.decoding import decode_records
from pulselake.operators.validation import validate_lines
from pulselake.reports import capacity, delivery, event_audits, feed_quality
from pulselake.schemas import SOURCE_METADATA
from pulselake.sources.datasets import read_dataset, read_event_lines


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily valid and rejected line counts, and null rates for latency and service."""
    return feed_quality.quality_report(
        _read_validated_lines(spark, data_dir, "received_at")
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by producer and rejection reason."""
    return feed_quality.rejection_reasons(
        _read_validated_lines(spark, data_dir, "producer", "received_at")
    )


def rejection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly reject rates and flag those over twice the rate of the previous 24 hours."""
    return feed_quality.rejection_spikes(
        _read_validated_lines(spark, data_dir, "received_at")
    )


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest lines for each rejection reason."""
    return feed_quality.sample_quarantine(
        _read_validated_lines(spark, data_dir, *SOURCE_METADATA)
    )


def cluster_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rejected lines into templates, each with a count and an example."""
    validated_lines = _read_validated_lines(
        spark, data_dir, "line_id", "producer", "received_at"
    )
    return line_patterns.cluster_rejected_lines(validated_lines)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in producer payloads."""
    lines = read_event_lines(spark, data_dir).select("producer", "received_at", "raw")
    return feed_quality.schema_drift(decode_records(lines))


def missing_latency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least 90% of finished requests have a latency, per service and day."""
    return event_audits.missing_latency_check(
        read_dataset(spark, data_dir, "stored_events")
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by service, event type and status class."""
    return event_audits.status_breakdown(read_dataset(spark, data_dir, "stored_events"))


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes in which a service logged no events."""
    return delivery.silent_periods(read_dataset(spark, data_dir, "stored_events"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once: exact duplicates, updates and conflicts."""
    return event_audits.duplicate_report(_read_history(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data freshness per service at 15-minute intervals over the history's load period."""
    start_time = datetime(2025, 2, 27, 0, 15)
    end_time = datetime(2025, 3, 4, 6)
    return delivery.freshness(_read_history(spark, data_dir), start_time, end_time)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the lag from event time to load time."""
    return delivery.ingest_lag(_read_history(spark, data_dir))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows waiting to be loaded, per service and minute."""
    return delivery.ingest_backlog(_read_history(spark, data_dir))


def producer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-producer statistics on the lag from event time to arrival time."""
    return delivery.producer_lag(
        _read_validated_lines(spark, data_dir, "producer", "received_at")
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows a stream would drop with watermark delays from a minute to a day."""
    return delivery.watermark_loss(_read_history(spark, data_dir))


def dedup_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of duplicates removed by deduplication windows from a minute to a day."""
    return delivery.dedup_window_coverage(_read_history(spark, data_dir))


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across 16 partitions when partitioning by service, user or event id."""
    return capacity.key_skew(_read_history(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which user and event ids are frequent enough to overload a worker."""
    return capacity.approx_hot_keys(_read_history(spark, data_dir))


def approx_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ids held in deduplication state for hourly, daily and unbounded retention."""
    return capacity.approx_dedup_state(_read_history(spark, data_dir))


def _read_validated_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return validate_lines(read_event_lines(spark, data_dir).select(*columns, "raw"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "event_history")
