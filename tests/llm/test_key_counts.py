"""Tests for tree aggregation of key counts, using `Counter` as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm import key_counts
from pulselake.llm.arrays import from_varints, mix64
from pulselake.llm.key_counts import (
    FAN_IN,
    COUNT_REQUEST_SCHEMA,
    build_count_requests,
    aggregate_key_counts,
)

SHARDS, BUCKETS = 40, 3


def make_shard_counts(shard):
    """Return sorted keys and their counts: a global, a partly shared, a shard-local and a zero-count key."""
    keys = mix64(np.array([1, 10 + shard % 7, 100 + shard, 2], np.uint64))
    order = np.argsort(keys)
    return keys[order], np.array([1 << 33, shard, 1, 0])[order]


@pytest.fixture
def questions(spark):
    batches = [
        build_count_requests(shard, *make_shard_counts(shard), BUCKETS)
        for shard in range(SHARDS)
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches), COUNT_REQUEST_SCHEMA)


@pytest.mark.parametrize("fan_in", [4, 8, FAN_IN])
def test_each_shard_receives_global_totals_at_any_tree_depth(questions, fan_in):
    totals = Counter()
    for shard in range(SHARDS):
        totals.update(dict(zip(*make_shard_counts(shard), strict=True)))

    responses = (
        aggregate_key_counts(questions, SHARDS, fan_in)
        .orderBy("shard", "bucket")
        .toArrow()
    )
    expected = [
        totals[key] for shard in range(SHARDS) for key in make_shard_counts(shard)[0]
    ]
    assert from_varints(responses["counts"].combine_chunks()).tolist() == expected
    assert sum(responses["discovered"].to_pylist()) == len(+totals)


def test_hot_key_does_not_cause_task_skew(questions, monkeypatch):
    levels, original_stored = [], key_counts.stored

    def stored_spy(df, label):
        stored_df = original_stored(df, label)
        if "relay" in stored_df.columns:
            levels.append(stored_df.groupBy("relay", "bucket").count().collect())
        return stored_df

    monkeypatch.setattr(key_counts, "stored", stored_spy)
    aggregate_key_counts(questions, SHARDS, fan_in=5)
    assert max(group["count"] for level in levels for group in level) <= 2 * 5
    assert len({group.relay for group in levels[-1]}) <= 5


def test_rejects_fan_in_of_one(questions):
    with pytest.raises(ValueError, match="at least two"):
        aggregate_key_counts(questions, SHARDS, fan_in=1)
