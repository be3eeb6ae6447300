"""Evolve the events table schema without breaking its readers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import utc_date
from pulselake.operators.dedup import deduplicate_events
from pulselake.operators.versions import union_versions, with_column_defaults
from pulselake.schemas import EXTENDED_EVENTS
from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.key_sets import KeySet
from pulselake.sources.table_versions import (
    LATEST_VIEW,
    create_staging_table,
    publish_version,
    version_name,
)
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse

# Below this row count, a full shuffle is cheaper than finding the duplicate ids first.
_MANY_ROWS = 1_000_000
_MAX_FILES_PER_TASK = 8
# Rows expand to at least 10x their on-disk size during a sort, so larger splits would spill.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


class IncompleteMigrationError(RuntimeError):
    """Raised when event ids from the source tables are missing from the migrated table."""


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read files written before and after the optional columns were added as a single table.

    Uses an explicit schema instead of schema merging, so no footers are read before the query runs.
    """
    return with_column_defaults(Table(spark, path, EXTENDED_EVENTS).read())


def publish_latest_view(versions: Mapping[str, DataFrame]) -> None:
    """Register the union of all table versions as the session's temporary view `events_latest`."""
    union_versions(versions).createOrReplaceTempView(LATEST_VIEW)


def migrate_versions(
    warehouse: Warehouse, versions: Mapping[str, DataFrame], new_version: int
) -> DataFrame:
    """Deduplicate events from all versions into `events_v<new_version>` and return the result.

    The source tables are not modified. `events_latest` switches to the new table for all sessions
    once every id is verified to be present. If the migration is interrupted or fails, the view is
    unchanged and the migration can be rerun.
    """
    staging_table = write_version(warehouse, versions, new_version)
    publish_if_complete(warehouse, staging_table, versions)
    migrated_df = staging_table.read().drop(staging_table.partition_by)
    migrated_df.createOrReplaceTempView(LATEST_VIEW)
    return migrated_df


def write_version(
    warehouse: Warehouse, versions: Mapping[str, DataFrame], new_version: int
) -> Table:
    """Write the new version to a staging table that is not yet visible to consumers.

    Rows with a unique id need no deduplication. When the source tables are large and already
    partitioned by date, the tasks that read those rows write them directly, and only the remaining
    rows are shuffled.
    """
    if version_name(new_version) in versions:
        raise ValueError(f"{version_name(new_version)} is one of the tables to migrate")
    staging_table = create_staging_table(warehouse, new_version)
    source_df = union_versions(versions)

    def write_deduplicated(df: DataFrame) -> None:
        staging_table.overwrite(deduplicate_events(df, tie_breakers=["source_table"]))

    with temporary_settings(source_df.sparkSession, _SMALL_SPLIT_SETTINGS):
        if not _should_skip_shuffle(source_df):
            write_deduplicated(source_df)
            return staging_table
        fs = Files(warehouse.spark, warehouse.root)
        with fs.work_folder(f"{warehouse.root}/_versions") as work_dir:
            id_counts = source_df.groupBy("event_id").count()
            duplicate_ids = KeySet(
                id_counts.filter("count > 1").drop("count"), work_dir
            )
            write_deduplicated(
                duplicate_ids.candidates(source_df).union(
                    source_df.filter("event_id IS NULL")
                )
            )
            staging_table.append_as_read(
                duplicate_ids.ruled_out(source_df.filter("event_id IS NOT NULL"))
            )
    return staging_table


def publish_if_complete(
    warehouse: Warehouse, attempt: Table, versions: Mapping[str, DataFrame]
) -> None:
    """Publish the staging table, or raise `IncompleteMigrationError` if it lacks a source id."""
    source_ids = union_versions(versions).select("event_id").distinct()
    if missing_count := source_ids.join(
        attempt.read(), "event_id", "left_anti"
    ).count():
        raise IncompleteMigrationError(
            f"{missing_count} event ids are missing from {attempt.path}"
        )
    publish_version(warehouse, attempt)


def _should_skip_shuffle(rows: DataFrame) -> bool:
    """Return whether the input is large and its read tasks span few event dates on average."""
    task_date_counts = rows.groupBy(
        F.spark_partition_id().alias("task"), utc_date("event_ts")
    ).count()
    totals = task_date_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)", "count(DISTINCT task)"
    )
    row_count, file_count, task_count = totals.first()
    return row_count >= _MANY_ROWS and file_count <= _MAX_FILES_PER_TASK * task_count
