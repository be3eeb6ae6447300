"""Score documents with an unpruned n-gram language model trained on the corpus.

The model grows with the corpus, so it is never collected or broadcast. Instead, texts are split
into shards of a few megabytes. Each shard pre-aggregates its n-gram counts and partitions them into
buckets by hash range; each bucket sums the counts and returns the totals to the requesting shards.
A shard then builds and traverses only the part of the automaton that its texts can reach.

To limit skew, each shard requests an n-gram only once regardless of its frequency, and each task
reads from a bounded number of shards; see `key_counts`.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    lengths_to_bounds,
    factorize_keys,
    from_varints,
    list_array,
    concat_ranges,
    segment_sums,
)
from pulselake.llm.backoff_automaton import (
    END,
    START,
    BackoffAutomaton,
    Smoothing,
    TokenStream,
)
from pulselake.llm.batches import split_text_batches
from pulselake.llm.frames import text_or_empty
from pulselake.llm.key_counts import (
    FAN_IN,
    COUNT_REQUEST_SCHEMA,
    build_count_requests,
    aggregate_key_counts,
)
from pulselake.llm.steps import in_steps, stored
from pulselake.llm.words import LOWER_CASE, Words, split_words

SHARD_BYTES = 4 << 20
BUCKET_TOKENS = 1 << 20

# Sentinel tokens for START and END. They contain whitespace, so they cannot collide with a word.
_BOUNDARY_TOKENS = [b" start", b" end"]
_SHARD_SCHEMA = """doc_ids array<long>, trained array<boolean>, lengths array<long>, size long,
    hashes binary, codes binary"""
_SCORE_SCHEMA = """doc_id long, trained boolean, n_tokens long, n_known long,
    unigram_score double, score double"""


@in_steps
def score_documents(
    documents: DataFrame,
    train: Column,
    smoothing: Smoothing = Smoothing(),
    shard_bytes: int = SHARD_BYTES,
    bucket_tokens: int = BUCKET_TOKENS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score every document with a model trained on the rows where `train` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token. N-grams are identified by 64-bit hashes. Duplicate rows are
    trained on and scored once per occurrence. With no training data, all scores are 0.
    `shard_bytes`, `bucket_tokens` and `fan_in` control task memory and do not affect the result.

    Returns only `doc_id` (nulls preserved), `trained`, `n_tokens`, `n_known` (seen in training),
    the log10 probabilities `unigram_score` (add-one smoothing) and `score` (n-gram model),
    `train_tokens` and `perplexity`. Other columns are ignored, and empty input gives an empty
    result. A text larger than `shard_bytes` gets its own shard.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train, F.lit(False)).alias("trained"),
        text_or_empty().alias("text"),
    )
    tokenized = texts.mapInArrow(
        partial(_build_shards, limit=shard_bytes), _SHARD_SCHEMA
    )
    shards = stored(
        tokenized.withColumn("shard", F.monotonically_increasing_id()), "token-shards"
    )
    train_counts = F.zip_with(
        "trained", "lengths", lambda is_train, n: F.when(is_train, n - 1).otherwise(0)
    )
    train_counts = F.aggregate(
        train_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    totals = shards.agg(F.count("*"), F.sum("size"), F.sum(train_counts))
    n_shards, total_tokens, train_tokens = (total or 0 for total in totals.first())
    n_buckets = total_tokens // bucket_tokens + 1

    def count_ngrams(n: int) -> DataFrame:
        requests = shards.mapInArrow(
            partial(_request_ngram_counts, n=n, buckets=n_buckets), COUNT_REQUEST_SCHEMA
        )
        responses = aggregate_key_counts(requests, n_shards, fan_in)
        return stored(responses.withColumn("n", F.lit(n)), f"{n}-gram-counts")

    # The highest order has the largest shuffle, so run it first while the most disk space is free.
    ngram_counts = [count_ngrams(n) for n in range(smoothing.order, 0, -1)]
    # START is counted as a distinct word, which reserves the vocabulary slot for unknown words.
    vocab_size = ngram_counts[-1].agg(F.sum("discovered")).first()[0] or 1

    def score_group(shard: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_shard(shard, counts, train_tokens + vocab_size, smoothing)

    counts_by_shard = reduce(DataFrame.union, ngram_counts).groupBy("shard")
    scores = (
        shards.groupBy("shard")
        .cogroup(counts_by_shard)
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, limit):
        words = split_words(batch["text"], LOWER_CASE)
        bounds = lengths_to_bounds(words.counts + len(_BOUNDARY_TOKENS))
        codes = np.full(bounds[-1], END, np.int32)
        codes[bounds[:-1]] = START
        codes[concat_ranges(bounds[:-1] + 1, words.counts)] = words.codes + len(
            _BOUNDARY_TOKENS
        )
        tokens = Words(_BOUNDARY_TOKENS + words.vocabulary, codes, bounds)
        batch_bounds = np.array([0, len(batch)])
        # Split the codes into byte planes so that the mostly zero high bytes compress well.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "doc_ids": list_array(batch_bounds, batch["doc_id"]),
                "trained": list_array(batch_bounds, batch["trained"]),
                "lengths": list_array(batch_bounds, tokens.counts),
                "size": [len(codes)],
                "hashes": [tokens.vocabulary_hashes().tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _to_token_stream(shard: pa.RecordBatch | pa.Table) -> TokenStream:
    byte_planes = pa.decompress(
        shard["codes"][0].as_buffer(), 4 * shard["size"][0].as_py(), "zstd"
    )
    codes = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )
    return TokenStream(np.frombuffer(shard["hashes"][0].as_py(), np.uint64), codes)


def _get_per_text_values(shard: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return shard[column][0].values.to_numpy(zero_copy_only=False)


def _request_ngram_counts(
    batches: Iterator[pa.RecordBatch], n: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        *_, (end_positions, all_keys) = _to_token_stream(shard).ngram_keys(n)
        keys, key_indices = factorize_keys(all_keys)
        is_train = np.repeat(
            _get_per_text_values(shard, "trained"),
            _get_per_text_values(shard, "lengths"),
        )[end_positions]
        counts = np.bincount(key_indices[is_train], minlength=len(keys))
        yield build_count_requests(shard["shard"][0].as_py(), keys, counts, buckets)


def _score_shard(
    shard: pa.Table, responses: pa.Table, root_total: int, smoothing: Smoothing
) -> pa.Table:
    stream, responses = _to_token_stream(shard), responses.sort_by("bucket")
    counts = [
        from_varints(
            responses["counts"].combine_chunks().filter(responses["n"].to_numpy() == n)
        )
        for n in range(1, smoothing.order + 1)
    ]
    automaton = BackoffAutomaton(stream, counts, root_total, smoothing)
    n_tokens = _get_per_text_values(shard, "lengths") - 1

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[stream.codes != START], lengths_to_bounds(n_tokens))

    return pa.table(
        {
            "doc_id": shard["doc_ids"][0].values,
            "trained": shard["trained"][0].values,
            "n_tokens": n_tokens,
            "n_known": sum_per_document(np.sign(automaton.token_counts)),
            "unigram_score": sum_per_document(
                np.log10((automaton.token_counts + 1) / root_total)
            ),
            "score": sum_per_document(automaton.traverse(stream.codes)),
        }
    )
