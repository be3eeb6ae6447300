"""Reports on the services, their users and the query API."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.plans import report_tables
from pulselake.queries.common import create_scratch_warehouse
from pulselake.reports import api_log, health, latency, users
from pulselake.sources.datasets import read_dataset


def worst_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three services by error rate from 14:00 to 15:00 on 28 February 2025."""
    return health.worst_services(
        _read_stored_events(spark, data_dir), datetime(2025, 2, 28, 15)
    )


def service_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency and error rate per service, flagging slowdowns and error spikes."""
    return health.service_trends(_read_stored_events(spark, data_dir))


def daily_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return daily health metrics per service from the event history."""
    warehouse = create_scratch_warehouse(spark)
    report_tables.store_daily_health(
        warehouse, read_dataset(spark, data_dir, "event_history")
    )
    return warehouse.daily_health.read()


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled minute time series per service, with 15-minute rolling metrics."""
    return health.dashboard_series(_read_stored_events(spark, data_dir))


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a service's error rate was at least 20%."""
    return health.error_episodes(_read_stored_events(spark, data_dir))


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining error budget per service and day for a 99% availability SLO."""
    return health.error_budget(_read_stored_events(spark, data_dir))


def error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly error rates between services."""
    return health.error_correlation(_read_stored_events(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per service."""
    return latency.latency_percentiles(_read_stored_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per service and day."""
    return latency.approx_latency_percentiles(_read_stored_events(spark, data_dir))


def latency_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each service's latency is increasing over time."""
    return latency.latency_degradation(_read_stored_events(spark, data_dir))


def slowest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest events per service and day."""
    return latency.slowest_events(_read_stored_events(spark, data_dir))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each error to the user's next success on the same service."""
    return users.failure_recovery(_read_stored_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and report the errors in each session."""
    return users.user_sessions(_read_stored_events(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly user sketches and estimate hourly, daily and total distinct users from them."""
    warehouse = create_scratch_warehouse(spark)
    report_tables.store_user_sketches(warehouse, _read_stored_events(spark, data_dir))
    return users.approx_distinct_users(warehouse.user_sketches.read())


def batch_get_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged event lookup."""
    return api_log.batch_get_events(
        _read_api_requests(spark, data_dir), _read_stored_events(spark, data_dir)
    )


def batch_aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response to each logged on-demand aggregation request."""
    return api_log.batch_aggregate_metrics(
        _read_api_requests(spark, data_dir), _read_stored_events(spark, data_dir)
    )


def listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each logged list request returns, since list endpoints are not paginated."""
    return api_log.listing_sizes(
        _read_api_requests(spark, data_dir), _read_stored_events(spark, data_dir)
    )


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time percentiles and error rate per endpoint and day."""
    return api_log.endpoint_latency(_read_api_requests(spark, data_dir))


def _read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_events")


def _read_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_requests")
