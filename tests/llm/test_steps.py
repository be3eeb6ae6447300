"""Tests for intermediate table cleanup in the shared folder and varint encoding between steps."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.arrays import lengths_to_bounds, from_varints, to_varints
from pulselake.llm.steps import in_steps, stored
from pulselake.sources.files import Files


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Provide a temporary shared folder isolated from other sessions."""
    for module in ("pulselake.llm.steps", "pulselake.sources.scratch"):
        monkeypatch.setattr(f"{module}.shared_folder", lambda spark: str(tmp_path))
    return str(tmp_path)


def test_operator_cleanup_keeps_only_result_and_existing_tables(spark, shared):
    @in_steps
    def doubled(df):
        return stored(df, "copy").selectExpr("2 * id AS id")

    @in_steps
    def quadrupled(df):
        return doubled(doubled(df))

    existing_df = stored(spark.range(3), "earlier")
    before = set(Files(spark, shared).matching(f"{shared}/*"))
    assert sorted(quadrupled(existing_df).collect()) == [(0,), (4,), (8,)]
    after = set(Files(spark, shared).matching(f"{shared}/*"))
    assert before < after and ["/quadrupled-" in path for path in after - before] == [
        True
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_round_trip_preserves_each_sequence(sequences):
    numbers = np.array(
        [number for sequence in sequences for number in sequence], np.int64
    )
    encoded = to_varints(
        numbers, lengths_to_bounds([len(sequence) for sequence in sequences])
    )
    assert [
        from_varints(encoded[i : i + 1]).tolist() for i in range(len(encoded))
    ] == sequences
