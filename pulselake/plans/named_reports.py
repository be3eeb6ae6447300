"""Registry of named reports that run directly on the core warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pulselake.models import anomalies, latency_structure, line_patterns
from pulselake.plans.landing import read_landed_lines
from pulselake.reports import (
    capacity,
    delivery,
    event_audits,
    feed_quality,
    health,
    latency,
    users,
)
from pulselake.sources.warehouse import Warehouse

Report = Callable[[DataFrame], DataFrame]

_LINE_REPORTS: tuple[Report, ...] = (
    feed_quality.quality_report,
    feed_quality.rejection_reasons,
    feed_quality.rejection_spikes,
    feed_quality.sample_quarantine,
    feed_quality.loaded_files,
    line_patterns.cluster_rejected_lines,
    delivery.producer_lag,
)
_HISTORY_REPORTS: tuple[Report, ...] = (
    event_audits.duplicate_report,
    delivery.ingest_lag,
    delivery.ingest_backlog,
    delivery.watermark_loss,
    delivery.dedup_window_coverage,
    capacity.key_skew,
    capacity.approx_hot_keys,
    capacity.approx_dedup_state,
)
_EVENT_REPORTS: tuple[Report, ...] = (
    event_audits.missing_latency_check,
    event_audits.status_breakdown,
    delivery.silent_periods,
    health.worst_services,
    health.service_trends,
    health.daily_health,
    health.dashboard_series,
    health.error_episodes,
    health.error_budget,
    health.error_correlation,
    latency.latency_percentiles,
    latency.approx_latency_percentiles,
    latency.latency_degradation,
    latency.slowest_events,
    latency_structure.latency_baseline,
    latency_structure.latency_modes,
    latency_structure.latency_change_points,
    anomalies.detect_anomalous_minutes,
    users.failure_recovery,
    users.user_sessions,
)
REPORTS = {
    report.__name__: report
    for report in (*_LINE_REPORTS, *_HISTORY_REPORTS, *_EVENT_REPORTS)
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from `REPORTS` on its source tables, with default parameters."""
    report = REPORTS[name]
    if report in _LINE_REPORTS:
        return report(read_landed_lines(warehouse))
    return report(
        (
            warehouse.events_valid if report in _HISTORY_REPORTS else warehouse.events
        ).read()
    )
