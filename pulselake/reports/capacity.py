"""Capacity planning reports: partition skew, hot keys and deduplication state size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.sketches import distinct_count_sketch, estimate_distinct_count
from pulselake.functions.times import HOUR, period_number, period_start

# Partial sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def key_skew(
    history: DataFrame,
    keys: Sequence[str] = ("service", "user_id", "event_id"),
    buckets: int = 16,
) -> DataFrame:
    """Measure each key's skew across `buckets` partitions; a `load_factor` of 1 is balanced.

    Rows are bucketed by the first 32 bits of the key's MD5 hash, so other systems can reproduce
    the assignment.
    """
    bucket_expr = (
        f"int(bigint(conv(left(md5(coalesce(key_value, '')), 8), 16, 10)) % {buckets})"
    )
    bucketed = _unpivot_keys(history, keys).selectExpr(
        "key_name", f"{bucket_expr} AS bucket", "1L AS n"
    )
    empty_buckets = history.sparkSession.range(0, buckets, numPartitions=1).select(
        F.explode(F.lit(list(keys))), F.expr("int(id)"), F.lit(0)
    )
    return (
        bucketed.union(empty_buckets)
        .groupBy("key_name", "bucket")
        .agg(F.expr("sum(n) AS row_count"))
        .withColumn("total", F.sum("row_count").over(Window.partitionBy("key_name")))
        .selectExpr(
            "* EXCEPT (total)",
            "coalesce(try_divide(row_count, total), 0) AS load_share",
            f"load_share * {buckets} AS load_factor",
        )
    )


def approx_hot_keys(
    history: DataFrame,
    keys: Sequence[str] = ("user_id", "event_id"),
    min_share: float = 0.0025,
) -> DataFrame:
    """Find the values of each key estimated to account for at least `min_share` of all rows.

    Uses a fixed-size frequent-items sketch instead of exact counts to avoid shuffling input rows.
    With m counters, the error is at most 3.5/m of all rows, which here is a tenth of `min_share`.
    """
    num_counters = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _unpivot_keys(history, keys)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch"),
            F.expr("count(*) AS total"),
        )
        .groupBy("key_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            "key_name", "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("total") * min_share)
        .selectExpr("key_name", "item AS key_value", "count AS estimated_rows")
    )


def approx_dedup_state(history: DataFrame) -> DataFrame:
    """Estimate ids held in state per event-time hour for 1-hour, 24-hour and unbounded retention."""
    hourly_sketches = history.groupBy(
        period_number("event_ts", HOUR).alias("hour")
    ).agg(
        F.expr("count(*) AS row_count"), distinct_count_sketch("event_id").alias("ids")
    )
    # An unpartitioned window is safe because there is only one sketch per hour.
    running_window = Window.orderBy("hour")
    return hourly_sketches.select(
        period_start("hour", HOUR).alias("hour_start"),
        "row_count",
        F.hll_sketch_estimate("ids").alias("ids_in_hour"),
        estimate_distinct_count("ids", running_window.rangeBetween(-23, 0)).alias(
            "ids_in_24_hours"
        ),
        estimate_distinct_count("ids", running_window).alias("ids_so_far"),
    )


def _unpivot_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    return history.unpivot([], list(keys), "key_name", "key_value")
