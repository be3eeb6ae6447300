"""Input tables that upstream systems export to a data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pulselake import schemas
from pulselake.sources.tables import Table

DATASETS = {
    "event_lines": schemas.LINES,
    "event_history": schemas.EVENTS,
    "stored_events": schemas.EVENTS,
    "events_extended": schemas.EXTENDED_EVENTS,
    "events_v1": schemas.EVENTS_V1,
    "api_requests": schemas.API_REQUESTS,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset with its schema from `DATASETS`."""
    return Table(spark, f"{data_dir}/{name}.parquet", DATASETS[name]).read()


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event feed, one row per line."""
    return read_dataset(spark, data_dir, "event_lines")
