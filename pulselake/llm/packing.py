"""Bin-pack document pieces into training sequences using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of a few thousand. Each shard is a representative sample of
the length distribution and packs almost as tightly as the whole corpus would, regardless of source
skew or duplicates. Each island of each shard is one row, so islands evolve in parallel and
migration is a shuffle. The search uses only lengths; the pieces are shuffled once, at the end.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.frames import temp_column_name
from pulselake.llm.grouping_genetics import EvolutionConfig, Island
from pulselake.llm.steps import in_steps, stored
from pulselake.llm.token_pieces import SEQUENCE_TOKENS

_ISLAND_SCHEMA = (
    "shard long, island int, lengths array<long>, packings array<array<int>>"
)
_PACKINGS_TYPE = pa.list_(pa.list_(pa.int32()))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and the `offset` within that sequence.

    Offsets start at 0 and leave no gaps. No shard uses more sequences than best-fit decreasing
    would. Every row is assigned, including duplicates. A row whose length is null, non-positive
    or at least `capacity` gets its own sequence. Rows of equal length are interchangeable, so
    their placement depends on read order. Existing `sequence_id` and `offset` columns are
    overwritten; other columns pass through, including nulls. Empty input gives an empty result.
    """
    row_id_col = temp_column_name(pieces)
    indexed = stored(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    items = indexed.filter(F.col("length").between(1, capacity - 1)).select(
        F.col(row_id_col).alias("row"), F.col("length").cast("long")
    )
    placement_col = temp_column_name(indexed)
    placements = _places(items, capacity, evolution).select(
        F.struct("*").alias(placement_col)
    )
    placement = F.col(placement_col)
    packed = indexed.join(
        placements, F.col(row_id_col) == placement["row"], "left"
    ).withColumns(
        {
            "sequence_id": F.coalesce(placement["sequence_id"], row_id_col),
            "offset": F.coalesce(placement["offset"], F.lit(0)),
        }
    )
    return packed.drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's `ids` and `length`, with the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


@in_steps
def _places(items: DataFrame, capacity: int, evolution: EvolutionConfig) -> DataFrame:
    """Return `sequence_id` and `offset` for each `row`. A sequence's id is its smallest row id."""
    shard_id = F.pmod(
        F.xxhash64("row"), F.lit(items.count() // evolution.shard_items + 1)
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("length", "row")), asc=False)
    shards = stored(
        items.groupBy(shard_id.alias("shard")).agg(sorted_items.alias("items")),
        "shards",
    )
    packed = shards.join(_find_best_packings(shards, capacity, evolution), "shard")
    binned = packed.select("shard", F.inline(F.arrays_zip("items", "packing"))).select(
        "shard", F.col("packing").alias("bin"), "items.*"
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("row")
    return binned.select(
        "row",
        F.min("row").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(evolution.epochs):
        evolve = partial(_evolve, capacity=capacity, evolution=evolution, epoch=epoch)
        islands = _migrate(islands, evolution.islands).mapInArrow(
            evolve, _ISLAND_SCHEMA
        )
    elite = F.col("packings")[0]
    best = F.min(F.struct(F.array_max(elite), elite.alias("packing")))
    return islands.groupBy("shard").agg(best["packing"].alias("packing"))


def _migrate(islands: DataFrame, n_islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in a ring topology."""

    def build_route(island: Column, packings: Column) -> Column:
        return F.struct(island.alias("island"), packings.alias("packings"))

    population = build_route(F.col("island"), F.col("packings"))
    migrant = build_route((F.col("island") + 1) % n_islands, F.slice("packings", 1, 1))
    routed = islands.select("shard", "lengths", F.inline(F.array(population, migrant)))
    # Island rows are small but CPU-heavy, so AQE would otherwise coalesce them into too few tasks.
    n_partitions = int(islands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        routed.repartition(n_partitions, "shard", "island")
        .groupBy("shard", "island")
        .agg(
            F.first("lengths").alias("lengths"),
            F.sort_array(F.flatten(F.collect_list("packings"))).alias("packings"),
        )
    )


def _evolve(
    batches: Iterator[pa.RecordBatch],
    capacity: int,
    evolution: EvolutionConfig,
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    """Evolve each island for one epoch, seeded so that task retries are deterministic."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        shard_id, island_id, lengths, packings = (column[0] for column in row.columns)
        rng = np.random.default_rng(
            [evolution.seed, shard_id.as_py(), island_id.as_py(), epoch]
        )
        island = Island(lengths.values.to_numpy(), capacity, rng)
        evolved = island.evolve(
            [packing.values.to_numpy() for packing in packings], evolution
        )
        yield row.set_column(3, "packings", pa.array([evolved], _PACKINGS_TYPE))
