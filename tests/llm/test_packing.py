"""Tests for token chunking against the tokenizers library, and packing against lower bounds."""

import math
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulselake.llm import queries
from pulselake.llm.fragments import resolve_tokenizer_path
from pulselake.llm.frames import read_documents
from pulselake.llm.grouping_genetics import EvolutionConfig, Island
from pulselake.llm.packing import assemble_sequences, pack_pieces
from pulselake.llm.token_pieces import split_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
)


def reference_chunks(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizers_library(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        " ".join(generate_words(1, 100_000)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    path = resolve_tokenizer_path(name)
    chunks_df = split_into_pieces(make_documents_df(spark, rows), path, capacity=64)
    assert sorted_tuples(chunks_df.collect()) == sorted_tuples(
        reference_chunks(rows, path, 64)
    )


def test_genetic_algorithm_beats_best_fit_on_triplet_instance(spark):
    rng = np.random.default_rng(1)
    large = rng.integers(380, 440, 40)
    medium = rng.integers(270, 310, 40)
    lengths = np.sort(np.r_[large, medium, 1000 - large - medium])[::-1]
    (best_fit,) = Island(lengths, 1000, rng).evolve(
        [], EvolutionConfig(population=1, children=0)
    )
    chunks_df = spark.createDataFrame([(int(n),) for n in lengths], "length long")
    packed_rows = pack_pieces(chunks_df, 1000, EvolutionConfig(children=300)).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert 40 <= validate_and_count_sequences(packed_rows, 1000) < best_fit.max() + 1


def test_packing_across_shards_preserves_all_chunks(spark):
    rows = [(n % 150, " ".join(generate_words(n % 150, n % 25))) for n in range(300)]
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = split_into_pieces(make_documents_df(spark, rows), path, 64)
    packed_df = pack_pieces(chunks_df, 64, EvolutionConfig(shard_items=50))
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    validate_and_count_sequences(packed_df.collect(), 64)
    assert sorted_tuples(unpacked) == sorted_tuples(
        (chunk[0], chunk[4]) for chunk in reference_chunks(rows, path, 64)
    )


def test_saved_query_is_within_one_percent_of_lower_bound(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected_chunks = reference_chunks(
        rows, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2048
    )
    packed_rows = queries.sequence_packing(spark, sample_dir).collect()
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(
        (*fields, crc32(ids)) for *fields, ids in expected_chunks
    )
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert validate_and_count_sequences(packed_rows, 2048) <= 1.01 * lower_bound


def test_unpackable_lengths_get_separate_sequences(spark):
    chunks_df = spark.createDataFrame(
        [(None,), (0,), (-3,), (10,), (11,), (5,), (5,)], "length long"
    )
    packed_rows = pack_pieces(chunks_df, 10).collect()
    assert len({row.sequence_id for row in packed_rows}) == 6
    assert sorted(row.offset for row in packed_rows) == [0] * 6 + [5]


def test_handles_column_collisions_and_empty_input(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    df = with_extra_columns(
        make_documents_df(spark, [(1, "a")]), "length", "offset", "row", "shard"
    )
    assert_extra_columns_preserved(
        pack_pieces(split_into_pieces(df, path)), "row", "shard"
    )
    assert (
        pack_pieces(split_into_pieces(make_documents_df(spark, []), path)).collect()
        == []
    )
