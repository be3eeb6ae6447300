"""Tests comparing bottom-k sketch estimates with exact set statistics."""

import statistics

import pytest
from pyspark.sql import functions as F

from pulselake.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_words,
    with_extra_columns,
)


def compute_similarities(spark, pairs):
    texts_df = spark.createDataFrame(
        [(" ".join(a), " ".join(b)) for a, b in pairs], ["a", "b"]
    )
    a, b = F.col("a"), F.col("b")
    sketches_df = texts_df.select(sketch(a).alias("a"), sketch(b).alias("b"))
    return sketches_df.select(
        estimate_jaccard(a, b), estimate_containment(a, b), estimate_containment(b, a)
    ).collect()


def test_similarities_are_exact_for_small_sets(spark):
    words = generate_words(1, 24)
    pairs = [
        (words[:14], words),
        (["A", "É"], ["a\n", "é"]),
        ([], []),
        ([], words),
        (["a"], ["b"]),
    ]
    assert compute_similarities(spark, pairs) == [
        (0.5, 1, 0.5),
        (1, 1, 1),
        (1, 1, 1),
        (0, 1, 0),
        (0, 0, 0),
    ]


def test_estimates_are_unbiased_for_large_sets(spark):
    texts = [generate_words(seed, 3004) for seed in range(60)]
    estimates = compute_similarities(
        spark, [(words[:2004], words[1000:]) for words in texts]
    )
    means = [statistics.mean(column) for column in zip(*estimates)]
    assert means == pytest.approx([1 / 3, 1 / 2, 1 / 2], abs=0.03)
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert fingerprints_df.agg(F.avg("n_shingles")).first()[0] == pytest.approx(
        3000, rel=0.05
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_words(1, 200_000)
    chunks = [
        (1, " ".join(words[start : start + 1004]))
        for start in range(0, len(words), 1000)
    ]
    merged_df = merge_sketches_by_key(
        fingerprint_documents(make_documents_df(spark, [*chunks, (None, "")])), "doc_id"
    )
    full_text_row = fingerprint_documents(
        make_documents_df(spark, [(1, " ".join(words))])
    ).first()
    assert dict(merged_df.collect()) == {1: full_text_row.sketch, None: []}
    assert "WindowGroupLimit" in get_physical_plan(merged_df)


def test_handles_edge_case_and_duplicate_texts(spark):
    result_df = fingerprint_documents(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    ).orderBy("doc_id")
    rows = result_df.collect()
    assert rows[::2] == rows[1::2]
    sizes = [(len(row.fingerprint), row.n_shingles) for row in rows[:8:2]]
    assert sizes == [(0, 0), (0, 0), (0, 0), (16, 1)]
    assert "Python" not in get_physical_plan(result_df)


def test_handles_column_name_collisions_and_empty_input(spark):
    df = with_extra_columns(make_documents_df(spark, [(1, "a")]), "sketch", "hash")
    assert_extra_columns_preserved(fingerprint_documents(df), "hash")
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
