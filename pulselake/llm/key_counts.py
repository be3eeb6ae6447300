"""Aggregate counts for 64-bit keys across shards and return the totals to each shard.

A shard sends one request per bucket (a key range) and receives responses in the same order. A hot
key present in every shard would send its bucket one row per shard, growing without bound with the
corpus. Requests therefore use tree aggregation: each relay merges the requests of about `fan_in`
shards and forwards them as one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    lengths_to_bounds,
    factorize_keys,
    from_varints,
    list_array,
    to_varints,
)
from pulselake.llm.steps import stored

FAN_IN = 1 << 16
COUNT_REQUEST_SCHEMA = "shard long, bucket long, keys array<long>, counts binary"

_COUNT_RESPONSE_SCHEMA = "shard long, bucket long, counts binary, discovered long"


def build_count_requests(
    shard: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build a shard's `COUNT_REQUEST_SCHEMA` rows from its distinct, ascending unsigned keys."""
    # Keys are range-partitioned, so responses sorted by bucket are also sorted by key.
    bucket_ids, sizes = np.unique(
        (keys >> 32) * np.uint64(buckets) >> 32, return_counts=True
    )
    return _build_request_batch(
        shard,
        bucket_ids.view(np.int64),
        keys.view(np.int64),
        counts,
        lengths_to_bounds(sizes),
    )


def aggregate_key_counts(
    questions: DataFrame, num_shards: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the requested keys' `counts`, summed over all shards, per `shard` and `bucket`.

    The `discovered` column sums to the number of distinct keys with a positive total.
    `fan_in` limits how many requests one task merges and does not affect the result.
    """
    if fan_in < 2:
        raise ValueError("a relay must pool at least two shards")
    levels = []
    while num_shards > fan_in:
        num_shards = -(-num_shards // fan_in)
        relay = F.pmod(F.xxhash64("shard"), F.lit(num_shards))
        relay_requests = stored(
            questions.withColumn("relay", relay), "relayed-questions"
        )
        levels.append(relay_requests.groupBy("relay", "bucket"))
        questions = levels[-1].applyInArrow(_merge_requests, COUNT_REQUEST_SCHEMA)

    responses = questions.groupBy("bucket").applyInArrow(
        _resolve_requests, _COUNT_RESPONSE_SCHEMA
    )
    for level in reversed(levels):
        relay_responses = stored(responses, "relayed-answers").groupBy(
            "shard", "bucket"
        )
        responses = level.cogroup(relay_responses).applyInArrow(
            _split_relay_response, _COUNT_RESPONSE_SCHEMA
        )
    return responses


def _merge_requests(questions: pa.Table) -> pa.Table:
    """Merge the requests from a relay's shards into a single request."""
    keys, _, sums = _sum_counts_by_key(questions)
    relay = questions["relay"][0].as_py()
    bucket = questions["bucket"].to_numpy()[:1]
    return pa.table(
        _build_request_batch(relay, bucket, keys, sums, np.array([0, len(keys)]))
    )


def _resolve_requests(questions: pa.Table) -> pa.Table:
    _, indices, totals = _sum_counts_by_key(questions)
    return _build_response_table(questions, totals[indices], np.count_nonzero(totals))


def _split_relay_response(questions: pa.Table, answer: pa.Table) -> pa.Table:
    """Split a relay's response into one response per requesting shard."""
    _, indices, _ = _sum_counts_by_key(questions)
    totals = from_varints(answer["counts"].combine_chunks())
    return _build_response_table(
        questions, totals[indices], answer["discovered"][0].as_py()
    )


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index into them, and their summed counts."""
    requested_keys, counts = (
        questions[name].combine_chunks() for name in ("keys", "counts")
    )
    keys, indices = factorize_keys(requested_keys.flatten().to_numpy())
    return (
        keys,
        indices,
        np.bincount(indices, from_varints(counts), len(keys)).astype(np.int64),
    )


def _build_request_batch(
    shard: int,
    buckets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.repeat(shard, len(buckets)),
            "bucket": buckets,
            "keys": list_array(bounds, keys),
            "counts": to_varints(counts, bounds),
        }
    )


def _build_response_table(
    questions: pa.Table, counts: np.ndarray, discovered: int
) -> pa.Table:
    sizes = questions["keys"].combine_chunks().value_lengths().to_numpy()
    return pa.table(
        {
            "shard": questions["shard"],
            "bucket": questions["bucket"],
            "counts": to_varints(counts, lengths_to_bounds(sizes)),
            "discovered": discovered * (np.arange(len(questions)) == 0),
        }
    )
