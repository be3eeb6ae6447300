"""Shared helpers for the saved queries."""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import timestamp_literal
from pulselake.operators.lineage import Lineage
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import Layout
from pulselake.sources.warehouse import Warehouse

# A fixed run timestamp keeps query results deterministic.
RUN_LINEAGE = Lineage(datetime(2025, 3, 5, tzinfo=UTC), "event-loader")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def union_call_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of several calls, tagging each row with its `call_name`."""
    tagged = (
        df.select(F.lit(name).alias("call_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, tagged)


def split_by_arrival(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the history into rows processed before `cutoff` and rows processed at or after it."""
    is_before_cutoff = F.col("processed_at") < timestamp_literal(cutoff)
    return history.filter(is_before_cutoff), history.filter(~is_before_cutoff)


def iter_daily_loads(history: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Partition the history by UTC `processed_at` date in one scan, and iterate in date order."""
    loads = replace(
        create_scratch_warehouse(history.sparkSession).event_history,
        layout=Layout.AS_READ,
    )
    loads.overwrite(history)
    return ((day, loads.read([day]).select(history.columns)) for day in loads.dates())
