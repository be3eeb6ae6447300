"""Optimizer barrier that avoids re-evaluating expensive expressions and splits generated code."""

from pyspark.sql import DataFrame


def fence(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, via a one-to-one generator that acts as an optimizer barrier.

    Catalyst pushes a filter below a projection by inlining the projected expressions. For columns
    decoded from JSON, that would parse each line once per reference; filters are not pushed below a
    generator. The generator also starts a new method in the generated code, which keeps each method
    under the JVM's 8,000-byte limit for JIT compilation.

    The barrier also blocks column pruning, so select the required columns before it.
    """
    return rows.selectExpr("inline(array(struct(*)))")
