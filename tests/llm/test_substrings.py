"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from hashlib import sha256

import pytest

from pulselake.llm import queries
from pulselake.llm.frames import read_documents
from pulselake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


def brute_force_dedup(rows, window):
    def get_window_keys(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [b" ".join(words[start : start + window]) for start in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for key in get_window_keys(doc_id, split_words(text)):
            min_doc_ids[key] = min(doc_id, min_doc_ids.get(key, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, key in enumerate(get_window_keys(doc_id, words))
            if min_doc_ids[key] < doc_id
        ]
        removed_positions = {
            n for start in duplicate_starts for n in range(start, start + window)
        }
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(make_documents_df(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force_dedup(rows, window))
    assert all(
        a.end < b.start for row in result for a, b in zip(row.removed, row.removed[1:])
    )


def test_merges_windows_into_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " x\ta b\nc d  y\n\nd e f a b c z\n"),
        (3, "a b c"),
        (4, None),
    ]
    result = sorted(
        remove_repeated_passages(make_documents_df(spark, rows), window=3).collect()
    )
    assert [row.text for row in result] == ["a b c d e f", " x\ty\n\nz\n", "", None]
    assert [row.removed for row in result] == [[], [(1, 5), (6, 12)], [(0, 3)], []]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (4, 6), (12, 2)])
def test_random_documents_match_brute_force(spark, window, vocabulary):
    rows = [(n - 20, " ".join(generate_words(n, 3 * n, vocabulary))) for n in range(50)]
    assert_matches_brute_force(spark, rows, window)


def test_edge_case_duplicate_and_long_rows_match_brute_force(spark):
    passage = generate_words(1, 60)
    long_document = generate_words(2, 400_000)
    texts = [
        passage[:49],
        passage + passage,
        passage[:50],
        [word.upper() for word in passage],
        ["same"] * 500,
        ["same"] * 70,
        long_document[:1000] + passage[5:55] + long_document[1000:],
        long_document[-80:],
    ]
    shared_text = " ".join(generate_words(3, 55))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(" ".join, texts)]),
        (None, shared_text),
        (None, shared_text),
    ]
    rows += [
        (50, shared_text),
        (50, shared_text),
        (51, shared_text),
        (51, shared_text),
        (51, "other " + shared_text),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_saved_query_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (*row, sha256(b" ".join(remaining_words)).hexdigest())
        for *row, remaining_words in brute_force_dedup(rows, 50)
    ]
    assert sorted_tuples(
        queries.substring_dedup(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_handles_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a b")]),
        "removed",
        "start",
        "text_key",
    )
    assert_extra_columns_preserved(
        remove_repeated_passages(df, window=2), "start", "text_key"
    )
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
