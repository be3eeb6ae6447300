"""Jobs that persist reports and their underlying aggregates for downstream consumers."""

from pyspark.sql import DataFrame

from pulselake.operators.dedup import deduplicate_events
from pulselake.reports.health import daily_health
from pulselake.reports.users import user_sketches
from pulselake.sources.scratch import materialize
from pulselake.sources.warehouse import Warehouse


def store_daily_health(warehouse: Warehouse, history: DataFrame) -> None:
    """Deduplicate the event history and overwrite the daily health table with its report."""
    required_columns = ["service", "event_ts", "latency_ms", "status_code", "user_id"]
    events = materialize(
        deduplicate_events(history).select(required_columns), "latest-events"
    )
    warehouse.daily_health.overwrite(daily_health(events))


def store_user_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the hourly user sketches, which can be merged to estimate any longer period."""
    warehouse.user_sketches.overwrite(user_sketches(events))
