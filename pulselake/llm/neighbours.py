"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Vectors and queries are joined on the buckets of several hash tables, and the resulting candidates
are scored exactly. Skewed buckets are split into cells of bounded size, each of which emits only
its top candidates per query. The number of probes is tuned empirically: it is increased until a
sample of queries reaches the target recall.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.arrays import list_array
from pulselake.llm.cross_polytope import CrossPolytopeHash, axis_count
from pulselake.llm.steps import in_steps, stored, materialize_lookup

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MIN_MEAN_BUCKET_SIZE = 16
_VECTOR_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class SearchConfig:
    """LSH index parameters and the target recall for probe tuning.

    Tuning runs an exact search for `tuning_queries` queries. Unless `polytopes` is set, each table
    concatenates as many hashes as it can while keeping a mean bucket size of at least 16 vectors.
    A cell holds about `cell_vectors` vectors and `cell_queries` queries.
    """

    tables: int = 8
    polytopes: int | None = None
    target_recall: float = 0.97
    tuning_queries: int = 100
    cell_vectors: int = 2048
    cell_queries: int = 512
    seed: int = 0


@in_steps
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product in double precision. Ranks start at 1 and ties go to the smaller id. A query never
    matches its own id, and gets fewer than `k` rows only if there are no more candidates.

    Rows are skipped if the id is null, or the vector is null, zero, or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids are deduplicated, keeping the
    highest score. If either input is empty, the result is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    n_vectors, dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    if not n_vectors:
        return exact_neighbours(vectors, queries, k, search)

    max_polytopes = int(
        math.log(n_vectors / _MIN_MEAN_BUCKET_SIZE, axis_count(dimensions))
    )
    polytopes = search.polytopes or max(max_polytopes, 1)
    hasher = CrossPolytopeHash(
        dimensions, max_norm, search.tables, polytopes, search.seed
    )
    n_probes = tune_probes(vectors, queries, k, hasher, search)
    index = _with_buckets(vectors, hasher.buckets, dimensions, _VECTOR_BATCH_SIZE)
    probes = _with_buckets(
        queries, lambda q: hasher.probes(q, n_probes), dimensions, _QUERY_BATCH_SIZE
    )
    matches = _search_buckets(
        stored(index, "index"), stored(probes, "probes"), k, search
    )
    matches = stored(matches, "neighbours")

    complete_ids = matches.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = stored(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"), "unserved"
    )
    fallback_matches = exact_neighbours(vectors, incomplete_queries, k, search)
    return matches.join(complete_ids, "query_id", "left_semi").unionByName(
        fallback_matches
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Like `nearest_neighbours`, but using blockwise brute-force search for a small query set."""
    single_bucket = F.array(F.lit(0))
    inputs = (
        _filter_valid_vectors(df).withColumn("buckets", single_bucket)
        for df in (vectors, queries)
    )
    return _search_buckets(*inputs, k, search)


def tune_probes(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hasher: CrossPolytopeHash,
    search: SearchConfig,
) -> int:
    """Return the number of probes per table needed to reach the target recall on a query sample."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "embedding").limit(
        search.tuning_queries
    )
    sample = stored(
        sample.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "sample"
    )
    ground_truth = materialize_lookup(
        exact_neighbours(vectors, sample, k, search), "true-neighbours"
    )
    pairs = (
        ground_truth.join(vectors, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("embedding").alias("neighbour"))
        .join(sample.toDF("query_id", "query"), "query_id")
        .toArrow()
    )
    if not len(pairs):
        return 1
    _, first_indices, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    query_matrix = _to_matrix(pairs["query"].combine_chunks(), hasher.dimensions)[
        first_indices
    ]
    neighbour_buckets = hasher.buckets(
        _to_matrix(pairs["neighbour"].combine_chunks(), hasher.dimensions)
    )

    def compute_recall(n_probes: int) -> float:
        probed = enumerate(hasher.probes(query_matrix, n_probes))
        return sum(
            np.isin(neighbour_buckets[query_indices == i], b).any(axis=1).sum()
            for i, b in probed
        ) / len(neighbour_buckets)

    n_probes = 1
    while (
        n_probes < hasher.buckets_per_table
        and compute_recall(n_probes) < search.target_recall
    ):
        n_probes += max(n_probes // 4, 1)
    return n_probes


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _with_buckets(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    batch_size: int,
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            b[i : i + batch_size] for b in batches for i in range(0, len(b), batch_size)
        ):
            bucket_ids = bucket_fn(_to_matrix(chunk, dimensions))
            yield list_array(
                np.arange(len(chunk) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
            )

    return df.withColumn(
        "buckets", F.arrow_udf(assign_buckets, "array<long>")("embedding")
    )


def _search_buckets(
    index: DataFrame, probes: DataFrame, k: int, search: SearchConfig
) -> DataFrame:
    """Return each query's top `k` vectors among those that share one of its `buckets`."""
    index, probes = (
        df.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
        for df in (index, probes)
    )

    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / block_size).alias(output_col)
        )

    grid = count_blocks(index, search.cell_vectors, "vector_block").join(
        count_blocks(probes, search.cell_queries, "query_block"), "bucket"
    )
    grid = materialize_lookup(grid, "cells")

    def assign_cells(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt each row into one block and replicate it across all blocks of the other side."""
        salted = df.join(grid, "bucket").withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.select(
            F.xxhash64(*grid.columns).alias("cell"), "vec_id", "embedding"
        )

    def find_top_matches(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _top_k_in_cell(cell_vectors, cell_queries, k)

    vectors_by_cell = assign_cells(index, "vector_block", "query_block").groupBy("cell")
    queries_by_cell = assign_cells(probes, "query_block", "vector_block").groupBy(
        "cell"
    )
    return _top_k_per_query(
        vectors_by_cell.cogroup(queries_by_cell).applyInArrow(
            find_top_matches, _MATCH_SCHEMA
        ),
        k,
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _top_k_in_cell(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids, first_indices = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
    candidate_matrix = _to_matrix(vectors["embedding"].combine_chunks())
    query_matrix = _to_matrix(
        queries["embedding"].combine_chunks(), candidate_matrix.shape[1]
    )

    # Sum in a fixed order so that identical vectors get exactly the same score in any cell.
    scores = np.zeros((len(query_matrix), len(candidate_matrix)))
    for query_values, candidate_values in zip(
        query_matrix.T, candidate_matrix.T.copy(), strict=True
    ):
        scores += query_values[:, None] * candidate_values
    scores = np.maximum.reduceat(scores, first_indices, axis=1)

    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
    rows, ranks = np.nonzero(vec_ids[top_indices] != query_ids[:, None])
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores[rows, columns],
        }
    )


def _to_matrix(embeddings: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert a list array to a float64 matrix, zero-padding or truncating rows to `width`."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]
