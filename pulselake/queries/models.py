"""Saved queries that fit models to the stored events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import utc_midnight
from pulselake.models import anomalies, event_estimates, forecast, latency_structure
from pulselake.sources.datasets import read_dataset

# Predictive models are trained on earlier days and evaluated on this one.
HELD_OUT_DAY = date(2025, 3, 3)


def latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's baseline latency range for alerting."""
    return latency_structure.latency_baseline(_read_stored_events(spark, data_dir))


def latency_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each service's fast, typical and slow latency modes."""
    return latency_structure.latency_modes(_read_stored_events(spark, data_dir))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each service's latency level."""
    return latency_structure.latency_change_points(_read_stored_events(spark, data_dir))


def forecast_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly request counts per service for the held-out day."""
    return forecast.forecast_request_volume(
        _read_stored_events(spark, data_dir), HELD_OUT_DAY
    )


def detect_anomalous_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes with anomalous traffic, latency or error rate for their time of day."""
    return anomalies.detect_anomalous_minutes(_read_stored_events(spark, data_dir))


def predict_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability for events without a status and for held-out events."""
    return event_estimates.predict_request_errors(
        _read_stored_events(spark, data_dir), utc_midnight(HELD_OUT_DAY)
    )


def impute_missing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency for finished requests where it is missing and for held-out requests."""
    return event_estimates.impute_missing_latency(
        _read_stored_events(spark, data_dir), utc_midnight(HELD_OUT_DAY)
    )


def _read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_events")
