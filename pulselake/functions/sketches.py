"""Approximate distinct counts using bounded-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_count_sketch(column: str, where: Column | None = None) -> Column:
    """Aggregate a column into a sketch, optionally filtered by `where`. Expects no null values."""
    # Hash first: the sketch ignores empty strings, but they are valid ids and must be counted.
    hashed = F.xxhash64(column)
    return F.hll_sketch_agg(
        hashed if where is None else F.when(where, hashed), _REGISTER_BITS
    )


def estimate_distinct_count(sketch: str, window: WindowSpec | None = None) -> Column:
    """Merge the sketches in a group or window and estimate the distinct count."""
    merged = F.hll_union_agg(sketch)
    return F.hll_sketch_estimate(merged if window is None else merged.over(window))
