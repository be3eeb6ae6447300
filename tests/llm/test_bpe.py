"""Tests for byte-level BPE, using tiktoken and a linear-search merge as references."""

from hashlib import sha256
from operator import add
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import bpe, queries
from pulselake.llm.bpe import decode_ids, encode_texts, merge_bytes, parse_ranks
from pulselake.llm.fragments import SPLIT_PATTERN, FragmentCache, resolve_tokenizer_path
from pulselake.llm.frames import read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_words,
    sorted_tuples,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.text("abc", min_size=5),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_tree_merge_matches_linear_search(text, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate([*"abc", *tokens])}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[p], i) for i, p in enumerate(map(add, parts, parts[1:])) if p in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    assert merge_bytes(text.encode(), ranks) == [ranks[part] for part in parts]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abc", min_size=1, max_size=40))),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_batched_merge_matches_per_piece_merge(piece_lists, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate([*"abc", *tokens])}
    with patch.object(bpe, "_FOREST_MIN_TREES", 1):
        ids = bpe.Vocabulary(ranks).encode(pa.array(piece_lists, pa.list_(pa.binary())))
    assert ids.to_pylist() == [
        [token for piece in pieces for token in merge_bytes(piece.encode(), ranks)]
        for pieces in piece_lists
    ]


def test_unique_words_are_merged_in_batches(ranks_path, library):
    rng = Random(1)
    words = [
        "".join(rng.choices("aeinrstöж東", k=rng.randint(4, 30))) for _ in range(20_000)
    ]
    texts = [" ".join(words[start::10]) for start in range(10)]
    with patch.object(bpe, "merge_bytes", side_effect=merge_bytes) as merge_bytes_spy:
        ids = bpe._get_encoder(Path(ranks_path).read_bytes()).encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert merge_bytes_spy.call_count < len(words) / 100


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("ast'l1. \n\t\x0b\x1c\x85   　é東"), min_size=1))
def test_small_fragment_cache_matches_full_text_encoding(library, texts):
    def encode(fragments):
        return pa.array(map(library.encode_ordinary, fragments), pa.list_(pa.int32()))

    cache = FragmentCache(encode, capacity=3)
    for batch in (texts, texts[::-1]):
        assert cache.encode(pa.array(batch)) == encode(batch)


def test_edge_case_duplicate_and_long_texts_round_trip(spark, ranks_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 10_000,
        " " * 5_000,
        " ".join(generate_words(1, 900_000, 1000)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    result_df = decode_ids(
        encode_texts(make_documents_df(spark, rows), ranks_path), ranks_path
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted_tuples(result_df.drop("text").collect()) == sorted_tuples(expected)


def test_null_and_unknown_ids_decode_to_null(spark, ranks_path):
    id_lists = [[64], None, [64, None], [-1], [64, 50256], [10**9], []]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode_ids(df, ranks_path).orderBy("n").collect()]
    assert decoded == [b"a", None, None, None, None, None, b""]


def test_handles_column_name_collisions_and_empty_input(spark, ranks_path):
    encoded_df = encode_texts(
        with_extra_columns(make_documents_df(spark, [(1, "a")]), "ids", "decoded"),
        ranks_path,
    )
    assert_extra_columns_preserved(encoded_df, "decoded")
    assert decode_ids(encoded_df, ranks_path).first().decoded == b"a"
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )


def test_bpe_round_trip_query_digests_match_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        serialized_ids = ",".join(map(str, ids)).encode()
        return (
            doc_id,
            len(ids),
            sha256(serialized_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = queries.bpe_round_trip(spark, sample_dir)
    documents = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        build_expected_row(*row) for row in documents
    )
    assert "Exchange" not in get_physical_plan(result_df)
