"""Compute running totals over time without sorting an entire series in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block spans 2**24 microseconds (about 17 seconds). This bounds the distinct timestamps per
# block while keeping a year under two million blocks.
_BLOCK_BITS = 24


def compute_prefix_totals(
    facts: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, str],
    count_once: str = "false",
) -> DataFrame:
    """For each distinct key and `at` in `probes`, aggregate the facts with an earlier `at`.

    `at` is a timestamp in microseconds, and keys must be non-null. `agg_funcs` maps columns of
    `facts` to `sum`, `min` or `max`; a total is null if no fact precedes the probe. For keys that
    match the SQL predicate `count_once`, facts with the same timestamp are treated as duplicates.

    The series is partitioned into time blocks. The total before each block is computed from the
    much smaller series of block totals and added to that block as an offset row. The running totals
    are then computed independently within each block.
    """
    # Spark sorts fastest when the leading column has high cardinality.
    block_keys = ["block", *keys]
    block_expr = f"shiftright(at, {_BLOCK_BITS}) AS block"
    aggregates = [
        F.expr(f"{function}({name}) AS {name}") for name, function in agg_funcs.items()
    ]

    def aggregate_preceding(
        df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: F.expr(f"{function}({name})").over(window)
                for name, function in agg_funcs.items()
            }
        ).filter("is_probed")

    combined_df = facts.selectExpr(*keys, "at", block_expr, *agg_funcs).unionByName(
        probes.selectExpr(*keys, "at", block_expr, "true AS is_probed"),
        allowMissingColumns=True,
    )
    is_probed = F.expr("bool_or(is_probed) AS is_probed")
    timestamp_aggs = (
        F.expr(f"if({count_once}, max({name}), {function}({name})) AS {name}")
        for name, function in agg_funcs.items()
    )
    # This aggregate order lets both uses of `timestamp_totals` share one scan and shuffle.
    timestamp_totals = combined_df.groupBy(*block_keys, "at").agg(
        is_probed, *timestamp_aggs
    )
    block_offsets = aggregate_preceding(
        timestamp_totals.groupBy(block_keys).agg(*aggregates, is_probed), keys, "block"
    )
    # An offset row has a null `at`, so it sorts first in its block.
    totals_with_offsets = timestamp_totals.unionByName(
        block_offsets.drop("is_probed"), allowMissingColumns=True
    )
    return aggregate_preceding(totals_with_offsets, block_keys, "at").select(
        *keys, "at", *agg_funcs
    )


def compute_range_sums(
    facts: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    count_once: str = "false",
) -> DataFrame:
    """For each range, sum the facts with matching keys and `at` in [`first_at`, `last_at`].

    All other columns of `facts` are summed, grouped by the range columns in `by`. Each range sum is
    the difference of two prefix sums, so the cost scales with the number of facts plus ranges,
    regardless of overlap. An empty or reversed range sums to 0.
    """
    measures = [name for name in facts.columns if name not in (*keys, "at")]
    bounds = ranges.selectExpr(
        *by,
        *keys,
        "stack(2, first_at, -1, greatest(first_at, last_at + 1), 1) AS (at, direction)",
    )
    prefix_sums = compute_prefix_totals(
        facts, bounds, keys, dict.fromkeys(measures, "sum"), count_once
    )
    sum_exprs = (
        f"coalesce(sum(if(direction > 0, {name}, -{name})), 0) AS {name}"
        for name in measures
    )
    return (
        bounds.join(prefix_sums, [*keys, "at"])
        .groupBy(*by)
        .agg(*map(F.expr, sum_exprs))
    )
