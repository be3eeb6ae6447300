"""Tests for backoff automaton scores against a recursive reference n-gram model."""

import math
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pulselake.llm import queries
from pulselake.llm.backoff_automaton import Smoothing
from pulselake.llm.frames import read_documents
from pulselake.llm.ngram_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


class ReferenceNgramModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(ngram[n:] for ngram in ngrams for n in range(len(ngram)))
        self.contexts = Counter(
            ngram[n:-1] for ngram in ngrams for n in range(len(ngram))
        )
        self.tokens = {ngram[-1] for ngram in ngrams}

    def grams(self, text):
        tokens = ("start", *split_words(text, lower=True), "end")
        ends = range(2, len(tokens) + 1)
        return [tokens[max(end - self.smoothing.order, 0) : end] for end in ends]

    def chance(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + len(self.tokens) + 1)
        prior = self.smoothing.strength * max(context_count, 1) ** self.smoothing.growth
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.tokens for ngram in ngrams),
            self.contexts[()],
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sorted_tuples(actual), sorted_tuples(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9)


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceNgramModel(
        [" ".join(generate_words(n, n, 4)) for n in range(9)], Smoothing()
    )
    for context in [*model.contexts, ("never", "seen")]:
        total = sum(
            model.chance((*context, token)) for token in [*model.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_shards_and_buckets(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(n, 9 * n, 5 + n)) for n in range(40)),
        "A b É " * 30_000,
    ]
    rows = [*enumerate(texts), (1, ""), (20, texts[20]), (None, "a b c")]
    smoothing = Smoothing(order)
    train_filter = F.col("doc_id") % 5 > 0
    result = score_documents(
        make_documents_df(spark, rows), train_filter, smoothing, 900, bucket_tokens=9000
    )
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id and doc_id % 5], smoothing
    )
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    assert_close(
        result.select(*columns).collect(), [(n, *model.scores(t)) for n, t in rows]
    )


def test_relays_aggregate_counts_for_words_in_every_shard(spark):
    texts = [" ".join(["in", "all", *generate_words(n, 20, 9)]) for n in range(12)]
    rows = list(enumerate(texts))
    smoothing = Smoothing(2)
    result = score_documents(
        make_documents_df(spark, rows), F.lit(True), smoothing, 1, 100, fan_in=4
    )
    model = ReferenceNgramModel(texts, smoothing)
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    assert_close(
        result.select(*columns).collect(), [(n, *model.scores(t)) for n, t in rows]
    )


def test_saved_query_matches_reference(spark, sample_dir):
    documents = read_documents(spark, sample_dir).collect()
    rows = [
        (row.doc_id, crc32(b"%d" % row.doc_id) % 7 == 2, row.text) for row in documents
    ]
    model = ReferenceNgramModel(
        [text for _, held_out, text in rows if not held_out], Smoothing()
    )
    result = queries.ngram_scores(spark, sample_dir).drop("perplexity").collect()
    assert_close(
        result, [(n, held_out, *model.scores(text)) for n, held_out, text in rows]
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_handles_no_training_data_column_collisions_and_empty_input(spark):
    df = with_extra_columns(
        make_documents_df(spark, [(1, "a b"), (2, None)]), "trained", "shard", "score"
    )
    result = score_documents(df, F.lit(False)).select(
        "doc_id", "n_tokens", "n_known", "score"
    )
    assert sorted(result.collect()) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []
