"""Compute exact percentiles without collecting all of a group's values in a single task."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block holds at most 2**20 distinct values, which bounds the sort size per task.
_BLOCK_BITS = 20


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    as_lookup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute exact percentiles of the integer column `value_col` for each group.

    Returns one row per group with a non-null value, and one column per entry in `percentiles`.
    Percentile p is at position p*(n-1) of the n sorted values, with linear interpolation. Values
    are counted in range-based blocks, and only blocks that contain a target position are sorted.
    Rows with a null key are dropped.

    By default the input is scanned once into a histogram, which suits low-cardinality values. For
    high-cardinality values, pass `as_lookup` to materialize the target blocks; a second scan then
    shuffles only the values in those blocks.
    """
    block_keys = [*keys, "block"]
    positions = {
        name: f"{Decimal(str(p)):f} * (total - 1)" for name, p in percentiles.items()
    }
    # Apply every null filter the join would infer, so both sides can reuse the same shuffle.
    values_df = df.selectExpr(
        *keys,
        f"{value_col} AS value",
        f"shiftright({value_col}, {_BLOCK_BITS}) AS block",
        "1L AS weight",
    ).filter(" AND ".join(f"{name} IS NOT NULL" for name in (*block_keys, "value")))
    if as_lookup:
        target_blocks = as_lookup(
            _find_percentile_blocks(values_df, keys, positions.values())
        )
        candidates = _build_histogram(values_df.join(target_blocks, block_keys))
    else:
        histogram = _build_histogram(values_df)
        candidates = histogram.join(
            _find_percentile_blocks(histogram, keys, positions.values()), block_keys
        )
    block_running_count = F.sum("weight").over(
        Window.partitionBy(block_keys).orderBy("value")
    )
    return (
        candidates.withColumn("through", F.col("below") + block_running_count)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"{_interpolation_sql(pos)} AS {name}")
                for name, pos in positions.items()
            )
        )
    )


def _build_histogram(df: DataFrame) -> DataFrame:
    """Sum `weight`, grouping by all other columns."""
    group_cols = [name for name in df.columns if name != "weight"]
    return df.groupBy(group_cols).agg(F.expr("sum(weight) AS weight"))


def _find_percentile_blocks(
    values_df: DataFrame, keys: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Return the blocks that contain the floor or ceiling rank of each position.

    `total` is the group's value count, and `below` is the number of values in preceding blocks.
    """
    ranks = [
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    return (
        _build_histogram(values_df.drop("value"))
        .withColumns(
            {
                "total": weight_sum.over(window),
                "through": weight_sum.over(window.orderBy("block")),
            }
        )
        .filter(" OR ".join(map(_contains_rank_sql, ranks)))
        .selectExpr(*keys, "block", "total", "through - weight AS below")
    )


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate that checks whether a histogram row contains the zero-based `rank`.

    Each row represents `weight` values, and `through` is its inclusive cumulative count.
    """
    return f"({rank} >= through - weight AND {rank} < through)"


def _interpolation_sql(position: str) -> str:
    lower, upper = (
        f"double(max(if({_contains_rank_sql(f'{round_fn}({position})')}, value, NULL)))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * double(max({position} % 1))"
