"""Test block-wise percentiles and running totals against brute-force results."""

import random
from functools import partial

import numpy as np
import pytest

from pulselake.operators.percentiles import exact_percentiles
from pulselake.operators.running import compute_range_sums, compute_prefix_totals
from pulselake.sources.scratch import lookup_table
from tests.builders import values


def sample_near_block_boundary(rng, bits):
    return rng.randint(-3, 3) * 2**bits + rng.choice([-1, 0, 1, rng.randrange(2**bits)])


@pytest.mark.parametrize(
    "max_bytes", [None, 0, 2**20], ids=["one read", "shuffled", "broadcast"]
)
def test_percentiles_match_numpy(spark, max_bytes):
    lookup = (
        None
        if max_bytes is None
        else partial(lookup_table, label="test", max_bytes=max_bytes)
    )
    rng = random.Random(3)
    groups = {
        size: [sample_near_block_boundary(rng, 20) for _ in range(size)]
        for size in (1, 2, 21, 500)
    }
    groups[0] = [-(2**63), 2**63 - 1]
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    fractions = {"least": 0, "median": 0.5, "tail": 0.95, "most": 1}
    df = spark.createDataFrame([*rows, (-1, None)], "key int, x bigint")
    actual = values(exact_percentiles(df, ["key"], "x", fractions, lookup))
    assert [row[0] for row in actual] == sorted(groups)
    for key, *percentiles in actual:
        expected = np.quantile(
            np.array(groups[key], dtype=float), list(fractions.values())
        )
        assert percentiles == pytest.approx(expected)


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(4)
    return [
        (key, sample_near_block_boundary(rng, 24), rng.randint(-9, 99))
        for key in "ab" * 150
    ]


def test_running_maximum_includes_only_earlier_rows(spark, facts):
    df = spark.createDataFrame(facts, "key string, at bigint, x bigint")
    expected = {
        (key, at, max((x for k, t, x in facts if k == key and t < at), default=None))
        for key, at, _ in facts
    }
    assert values(compute_prefix_totals(df, df, ["key"], {"x": "max"})) == sorted(
        expected
    )


def test_range_sums_include_both_bounds(spark, facts):
    rng = random.Random(5)
    ranges = [
        (
            n,
            rng.choice("abc"),
            sample_near_block_boundary(rng, 24),
            sample_near_block_boundary(rng, 24),
        )
        for n in range(200)
    ]
    sums = compute_range_sums(
        spark.createDataFrame(facts, "key string, at bigint, x bigint"),
        spark.createDataFrame(
            ranges, "n int, key string, first_at bigint, last_at bigint"
        ),
        ["key"],
        by=["n"],
    )
    assert values(sums) == [
        (n, sum(x for k, at, x in facts if k == key and start <= at <= end))
        for n, key, start, end in ranges
    ]
