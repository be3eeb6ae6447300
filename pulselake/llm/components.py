"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.steps import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `input_edges` has two long columns. In each iteration, a node takes its smallest neighbour as
    its parent, shortcuts to its grandparent, and moves its other edges to their endpoints' parents
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components"). The edge
    count never grows, and even a long chain converges in about log n iterations. No task has to
    collect all of a node's edges.
    """
    a, b = input_edges.columns
    oriented = input_edges.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    )
    edges = stored(oriented.filter("node > other").distinct(), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        src = F.when(F.col("other") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "other")
        updated = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("other"),
            ((src != F.col("node")) | (dst != F.col("other"))).alias("moved"),
        )
        edges = stored(
            updated.groupBy("node", "other").agg(F.max("moved").alias("moved")), "links"
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("other").alias("root"))


def with_root(df: DataFrame, components: DataFrame, column: str = "node") -> DataFrame:
    """Set `root` to the component root of the node in `column`, defaulting to the node itself."""
    root_lookup = components.toDF("linked_node", "its_root")
    joined = df.join(root_lookup, F.col(column) == F.col("linked_node"), "left")
    return joined.withColumn("root", F.coalesce("its_root", column)).drop(
        *root_lookup.columns
    )
