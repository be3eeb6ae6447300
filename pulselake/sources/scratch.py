"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulselake.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 16 << 20


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the directory from `shared_folder`."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulselake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read them back, truncating their lineage."""
    return materialize_at(rows, new_scratch_path(rows.sparkSession, label))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` at `path`, which must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lookup_table(
    rows: DataFrame, label: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint if its files fit `max_bytes`.

    Broadcasting avoids shuffling the other side. Above `max_bytes` the join shuffles both sides,
    and adaptive query execution splits skewed partitions.
    """
    return create_lookup_table_at(
        rows, new_scratch_path(rows.sparkSession, label), max_bytes
    )


def create_lookup_table_at(
    rows: DataFrame, path: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Create a `lookup_table` at `path`, which must not already exist."""
    materialized_df = materialize_at(rows, path)
    can_broadcast = Files(rows.sparkSession, path).total_bytes(path) <= max_bytes
    return materialized_df.hint("broadcast") if can_broadcast else materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
