"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from pulselake.llm import queries
from pulselake.llm.circulant_minhash import MinHash
from pulselake.llm.components import connected_components
from pulselake.llm.frames import read_documents
from pulselake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    def is_near_duplicate(a, b):
        intersection_size = len(a & b)
        return intersection_size and 100 * intersection_size >= 75 * (
            len(a) + len(b) - intersection_size
        )

    shingle_sets = {
        doc_id: get_shingles(split_words(text, lower=True)) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize("size", [40, 20_000])
def test_minhash_match_rate_approximates_jaccard_similarity(size):
    matches = []
    for seed in range(20):
        hashes = np.random.default_rng(seed).integers(
            0, 2**64, size * 5 // 4, np.uint64
        )
        signature_a, signature_b = (
            MinHash().signature(np.sort(s)) for s in (hashes[:size], hashes[-size:])
        )
        matches.append(signature_a == signature_b)
    assert np.mean(matches) == pytest.approx(0.6, abs=0.03)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(300, 600))]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)]
    expected = find_connected_components(range(1000), edges)
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(result) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize("block_shingles", [9000, 1 << 18])
def test_dense_cluster_near_similarity_threshold_matches_brute_force(
    spark, block_shingles
):
    rng = random.Random(1)
    base_words = generate_words(1, 90)
    texts = []
    for i in range(150):
        edit_positions = rng.sample(range(90), rng.randint(2, 4))
        texts.append(
            [
                f"{word}{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            ]
        )
    texts += [
        base_words[:60] + generate_words(seed, rng.randint(8, 30))
        for seed in range(100, 160)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = group_near_duplicates(
        make_documents_df(spark, rows), block_shingles=block_shingles
    )
    assert sorted_tuples(result_df.drop("text").collect()) == sorted_tuples(
        brute_force_dedup(rows)
    )


def test_edge_case_borderline_and_long_texts_match_brute_force(spark):
    a = generate_words(1, 104)
    b = generate_words(2, 104)
    long_doc = generate_words(3, 400_000)
    texts = [
        a,
        a[:79],
        b,
        b[:78],
        long_doc,
        long_doc[9:],
        ["A", "b"],
        ["a\t", "B\n"],
        ["É"],
        ["é"],
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)]))
    result = (
        group_near_duplicates(make_documents_df(spark, rows)).drop("text").collect()
    )
    assert sorted_tuples(result) == sorted_tuples(brute_force_dedup(rows))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "A B"),
        (7, "a  b"),
        (None, "a b"),
        (None, "c"),
        (8, None),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "digest", "node"
    )
    grouped_df = group_near_duplicates(documents_df)
    assert_extra_columns_preserved(grouped_df, "digest", "node")
    assert sorted_tuples(
        grouped_df.select("doc_id", "component_id", "kept").collect()
    ) == sorted_tuples(
        [
            *[(5, 5, True)] * 3,
            (7, 5, False),
            (None, 5, False),
            (None, None, True),
            (8, 8, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert_extra_columns_preserved(deduplicated_df, "kept", "digest", "node")
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == [
        (5,),
        (8,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_dedup_query_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted_tuples(
        queries.near_dedup(spark, sample_dir).collect()
    ) == sorted_tuples(brute_force_dedup(rows))
