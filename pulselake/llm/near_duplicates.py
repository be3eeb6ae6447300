"""Group near-duplicate documents with MinHash LSH, verifying each link on full shingle sets.

No link between two texts in an LSH bucket is missed, even though the pairs are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each bucket selects its most representative node as pivot, and buckets with the same pivot form
   a candidate cluster. Comparing every member with its pivot resolves most connected components.
3. Only clusters that still span multiple components are processed further. A node is pruned if too
   few of its shingles occur in other components to form a link, as when documents only share a
   passage.
4. The remaining nodes are partitioned into bounded-size tiles, where tasks compare across
   components and emit just enough links to connect them. A cluster's largest component is never
   compared with itself.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.arrays import lengths_to_bounds, list_array
from pulselake.llm.batches import map_texts
from pulselake.llm.circulant_minhash import MinHash
from pulselake.llm.components import connected_components, with_root
from pulselake.llm.frames import (
    has_words,
    bind_once,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from pulselake.llm.steps import in_steps, stored

BLOCK_SHINGLES = 1 << 18

# Fixed overhead added to each node's shingle count to bound the number of short texts per block.
_NODE_WEIGHT = 512


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the group's smallest id) and `kept` (true for that id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle. Null or blank texts yield none and match nothing. Matching depends only on the
    text. A row with a null id joins its text's group and is kept only if no member has an id.

    Duplicate rows get identical results, and texts are never truncated. Existing columns with the
    three output names are overwritten. Empty input produces empty output. `block_shingles`
    controls per-task memory and does not affect results.
    """
    digest_col = temp_column_name(documents)
    keyed_df = documents.withColumn(digest_col, _text_digest())
    group_col = temp_column_name(keyed_df)
    groups_df = _groups_of_texts(documents, minhash, block_shingles).select(
        F.struct("*").alias(group_col)
    )
    group = F.col(group_col)
    component_id = F.coalesce(group["component_id"], "doc_id")
    output_columns = {
        "n_shingles": F.coalesce(group["n_shingles"], F.lit(0)),
        "component_id": component_id,
        "kept": F.col("doc_id").eqNullSafe(component_id),
    }
    joined_df = keyed_df.join(groups_df, F.col(digest_col) == group["digest"], "left")
    return joined_df.withColumns(output_columns).drop(digest_col, group_col)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each `group_near_duplicates` group.

    Null and blank texts belong to no group and are all retained.
    """
    key_col = temp_column_name(documents)
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    keyed_df = documents.withColumn(
        key_col, F.struct("doc_id", _text_digest().alias("digest"))
    )
    canonical_df = _groups_of_texts(documents, minhash, BLOCK_SHINGLES).filter("leads")
    keys_df = canonical_df.select(
        F.struct(F.col("component_id").alias("doc_id"), "digest").alias(key_col)
    )
    deduplicated_df = (
        keyed_df.join(keys_df, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return deduplicated_df.union(documents.filter(~has_words()))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


@in_steps
def _groups_of_texts(
    documents: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `leads` for the `digest` of each non-blank text.

    `leads` marks the canonical text of each component.
    """
    keyed_df = documents.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
    )
    signatures = map_texts(
        F.col("text"),
        partial(_compute_signatures, minhash),
        "n_shingles long, bands array<long>",
    )
    distinct_df = (
        with_struct_fields(keyed_df, signatures)
        .filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("first_id"))
    )
    texts = stored(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "signed-texts"
    )
    members_df = stored(_build_candidate_clusters(texts), "circles")
    shingle_sets_df = _compute_shingle_sets(
        keyed_df, texts.join(members_df, "node", "left_semi"), minhash
    )

    pivot_components = connected_components(
        _find_pivot_links(members_df, shingle_sets_df, minhash.percent)
    )
    non_pivots_df = with_root(members_df.filter("node != pivot"), pivot_components)
    candidates_df = _filter_link_candidates(
        stored(non_pivots_df, "grouped-members"), shingle_sets_df, minhash.percent
    )
    tiles_df = _assign_tiles(candidates_df, block_shingles).join(
        shingle_sets_df, "node"
    )
    merged_components = connected_components(
        _find_tile_links(tiles_df, minhash.percent)
    )

    grouped_df = with_root(
        with_root(texts.drop("bands"), pivot_components), merged_components, "root"
    )
    grouped_df = stored(grouped_df, "grouped-texts")
    canonical = F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest")).alias(
        "leader"
    )
    return grouped_df.join(
        stored(grouped_df.groupBy("root").agg(canonical), "leaders"), "root"
    ).select(
        "digest",
        "n_shingles",
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )


def _compute_signatures(minhash: MinHash, texts: pa.Array) -> pa.StructArray:
    shingle_sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    band_keys = minhash.band_keys(
        [shingles for shingles in shingle_sets if len(shingles)]
    )
    bands = list_array(
        lengths_to_bounds((sizes > 0) * minhash.bands), band_keys.ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays([sizes, bands], ["n_shingles", "bands"])


def _build_candidate_clusters(texts: DataFrame) -> DataFrame:
    """Return one row per distinct `node` and `pivot` pair across buckets with multiple nodes.

    A bucket's pivot is the node with the most bucket collisions across all bands. Among many edited
    copies this is the original, which links the others even when they are too dissimilar to match
    each other.
    """
    buckets_df = texts.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_sizes_df = stored(
        buckets_df.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    collisions = F.sum("count").over(Window.partitionBy("node"))
    members_df = stored(
        buckets_df.join(bucket_sizes_df, "bucket").withColumn("company", collisions),
        "members",
    )
    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    pivots_df = stored(members_df.groupBy("bucket").agg(pivot), "pivots")
    return (
        members_df.join(pivots_df, "bucket")
        .select("node", "n_shingles", "pivot")
        .distinct()
    )


def _compute_shingle_sets(
    documents: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute `shingles` for each `node` in `texts`, using one document with that text."""

    def shingle_batch(batch: pa.Array) -> pa.ListArray:
        return pa.array(
            [shingles.view(np.int64) for shingles in minhash.shingle_sets(batch)]
        )

    nodes_df = texts.select("node", "first_id", F.col("digest").alias("wanted"))
    join_condition = (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(
        F.col("first_id")
    )
    # The node table grows with the corpus. A shuffle hash join avoids sorting the documents.
    node_texts_df = (
        documents.join(nodes_df.hint("shuffle_hash"), join_condition)
        .select("node", "text")
        .distinct()
    )
    shingles = map_texts(F.col("text"), shingle_batch, "array<long>").alias("shingles")
    return stored(node_texts_df.select("node", shingles), "shingle-sets")


def _find_pivot_links(
    members_df: DataFrame, shingle_sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    # Each node's shingle set is shuffled once to join with its pivot list, then once per pivot.
    pivots_df = (
        members_df.filter("node != pivot")
        .groupBy("node")
        .agg(F.collect_set("pivot").alias("all"))
    )
    pairs_df = shingle_sets_df.join(pivots_df, "node").withColumn(
        "pivot", F.explode("all")
    )
    paired_sets_df = pairs_df.join(
        shingle_sets_df.toDF("pivot", "pivot_shingles"), "pivot"
    )
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    is_linked = bind_once(
        F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long"),
        lambda overlap: 100 * overlap >= threshold_pct * (total_size - overlap),
    )
    return paired_sets_df.filter(is_linked).select("node", "pivot")


def _filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    key_flags_df = df.groupBy(key).agg((F.min("root") < F.max("root")).alias("spans"))
    return df.join(
        stored(key_flags_df.filter("spans").select(key), f"mixed-{key}s"),
        key,
        "left_semi",
    )


def _filter_link_candidates(
    members_df: DataFrame, shingle_sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep members of unresolved clusters that share enough shingles to link to another component."""
    unresolved_df = stored(
        _filter_cross_group_keys(members_df, "pivot"), "open-members"
    )
    nodes_df = unresolved_df.select("node", "root", "n_shingles").distinct()
    shingles_df = nodes_df.join(shingle_sets_df, "node").withColumn(
        "shingle", F.explode("shingles")
    )
    overlap_df = (
        _filter_cross_group_keys(shingles_df, "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    eligible_df = overlap_df.filter(
        100 * F.col("count") >= threshold_pct * F.col("n_shingles")
    )
    return stored(unresolved_df.join(eligible_df, "node", "left_semi"), "contenders")


def _assign_tiles(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to tiles so that every cross-component pair in a cluster shares a tile.

    A cluster's smaller components are hashed into its first blocks and its largest component into
    the rest. A tile pairs one of the first blocks (the probe side, flagged by `probes`) with itself
    or a later block. A cluster that fits in one block produces a single tile.
    """
    weight = F.sum(F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    components_df = members_df.groupBy("pivot", "root").agg(weight)
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    isolated_weight = F.when(total_weight > block_shingles, max_weight).otherwise(0)
    clusters_df = components_df.groupBy("pivot").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil((total_weight - isolated_weight) / block_shingles).alias("first_blocks"),
        F.ceil(isolated_weight / block_shingles).alias("last_blocks"),
    )
    layouts_df = stored(clusters_df.filter("groups > 1"), "tile-layouts")

    n_first = F.col("first_blocks")
    n_last = F.col("last_blocks")
    block = F.col("block")
    is_isolated = (n_last > 0) & (F.col("root") == F.col("largest"))
    node_hash = F.xxhash64("node")
    assigned_df = members_df.join(layouts_df, "pivot").withColumn(
        "block",
        F.when(is_isolated, n_first + F.pmod(node_hash, n_last)).otherwise(
            F.pmod(node_hash, n_first)
        ),
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_isolated, n_first).otherwise(n_first + n_last) - 1
    )
    return assigned_df.withColumn("partner", F.explode(paired_blocks)).select(
        F.xxhash64(
            "pivot", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("tile"),
        "node",
        "root",
        (block <= F.col("partner")).alias("probes"),
    )


def _find_tile_links(tiles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return links between the roots of components that have matching members in the same tile."""

    def merge_components(tile: pa.Table) -> pa.Table:
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        bounds = lengths_to_bounds(sizes)
        codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        roots = tile["root"].to_numpy()
        merged_roots = roots.copy()
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            if (merged_roots == merged_roots[probe]).all():
                break
            is_in_probe = np.zeros(len(codes), bool)
            is_in_probe[codes[bounds[probe] : bounds[probe + 1]]] = True
            overlap = np.add.reduceat(is_in_probe[codes], bounds[:-1], dtype=np.int64)
            linked_roots = merged_roots[
                100 * overlap >= threshold_pct * (sizes + sizes[probe] - overlap)
            ]
            merged_roots[np.isin(merged_roots, linked_roots)] = linked_roots.min()
        return pa.table({"root": roots, "joined": merged_roots}).filter(
            roots != merged_roots
        )

    return tiles_df.groupBy("tile").applyInArrow(
        merge_components, "root long, joined long"
    )
