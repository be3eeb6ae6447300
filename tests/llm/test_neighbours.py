"""Tests for approximate nearest neighbour search, using brute force as the reference."""

import math

import numpy as np
import pytest

from pulselake.llm import queries
from pulselake.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from pulselake.llm.neighbours import SearchConfig, nearest_neighbours, tune_probes
from tests.llm.corpora import with_extra_columns


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def recall_at_k(result, matrix, query_ids, k):
    hits = 0
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        scores[query_id] = -math.inf
        neighbours = sorted(row for row in result if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 30, dimensions)).repeat(30, axis=0)
    return centroids + rng.normal(0, 0.25, centroids.shape)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_nearest_embeddings_query_has_at_least_90_percent_recall(
    spark, large_sample_dir
):
    vectors_df = spark.read.parquet(f"{large_sample_dir}/embeddings.parquet").orderBy(
        "vec_id"
    )
    matrix = np.array([row.embedding for row in vectors_df.collect()])
    result = queries.nearest_embeddings(spark, large_sample_dir).collect()
    assert recall_at_k(result, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_recall_with_varying_norms_two_polytopes_and_small_cells(spark):
    matrix = make_clustered_vectors(900, 7) * np.random.default_rng(1).lognormal(
        0, 0.5, (900, 1)
    )
    vectors_df = table(spark, enumerate(matrix.tolist()))
    config = SearchConfig(tables=3, polytopes=2, cell_vectors=100, cell_queries=10)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
    ).collect()
    assert recall_at_k(result, matrix, range(0, 900, 20), 10) >= 0.9


def test_clustered_vectors_need_few_probes(spark):
    matrix = make_clustered_vectors(3000, 60)
    vectors_df = table(
        spark, enumerate((matrix / np.linalg.norm(matrix, axis=1)[:, None]).tolist())
    )
    hasher = CrossPolytopeHash(60, max_norm=1.0, tables=8, polytopes=2, seed=0)
    assert (
        tune_probes(vectors_df, vectors_df, 10, hasher, SearchConfig())
        <= hasher.buckets_per_table / 1000
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = table(spark, ((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 4, SearchConfig(cell_vectors=50)
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_handles_edge_case_vectors_column_name_collisions_and_fewer_than_k_candidates(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0, 9.0]),
        (3, [0.0, 2.0]),
        (1, [1.0, 2.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = with_extra_columns(vectors_df, "score", "bucket", "query_id")
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"), 5
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 3, 4.0), (1, 2, 2, -3.0)]
    assert nearest_neighbours(vectors_df, table(spark, []), 5).collect() == []
    assert nearest_neighbours(table(spark, []), vectors_df, 5).collect() == []
