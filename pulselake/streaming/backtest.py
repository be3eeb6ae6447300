"""Replay historical data through a streaming job to inspect its output and alerts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.job import CLOSE_WINDOWS_WHEN_IDLE, StreamJob

# Signature shared by all `stream_` functions: (source, output directory, checkpoint directory).
JobBuilder = Callable[[DataFrame, str, str], StreamJob]


def backtest(
    build_job: JobBuilder,
    df: DataFrame,
    arrival_col: str,
    num_batches: int = 3,
    delayed: Column | None = None,
) -> Warehouse:
    """Replay `df` through a job in `arrival_col` order and return a temporary output warehouse.

    The job runs once per batch, resuming from its checkpoint, and is drained after the last batch.
    Rows matching `delayed` are withheld and replayed in an extra batch at the end.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "backtest")
    fs = Files(spark, root)
    staging_dir = f"{root}/waiting"
    batch_expr = _delivery_number(df, arrival_col, num_batches)
    if delayed is not None:
        batch_expr = F.when(delayed, num_batches).otherwise(batch_expr)
        num_batches = num_batches + 1
    df.withColumn("delivery", batch_expr).write.partitionBy("delivery").parquet(
        staging_dir
    )
    source_table = Table(spark, f"{root}/feed", dict(df.dtypes))
    source_table.create()
    job = build_job(source_table.read_stream(), f"{root}/output", f"{root}/checkpoint")

    # Skip no-data micro-batches: the next batch runs immediately and emits the finalized windows.
    with temporary_settings(spark, {CLOSE_WINDOWS_WHEN_IDLE: "false"}):
        for batch_idx in range(num_batches):
            if fs.exists(f"{staging_dir}/delivery={batch_idx}"):
                fs.move(
                    f"{staging_dir}/delivery={batch_idx}",
                    f"{source_table.path}/{batch_idx}",
                )
            if batch_idx < num_batches - 1:
                job.run()
        job.drain()
    return job.warehouse


def _delivery_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return each row's batch index, splitting the arrival time range into equal-width buckets."""
    ts_expr = f"unix_micros({arrival_col})"
    min_ts, max_ts = df.selectExpr(
        f"nvl(min({ts_expr}), 0)", f"nvl(max({ts_expr}), 0)"
    ).first()
    return F.expr(
        f"({ts_expr} - ({min_ts})) div {(max_ts - min_ts) // num_batches + 1}"
    )
