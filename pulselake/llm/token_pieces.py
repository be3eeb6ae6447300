"""Tokenize documents and split long ones into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulselake.llm.arrays import (
    lengths_to_bounds,
    array_from_buffer,
    list_array,
    concat_ranges,
)
from pulselake.llm.batches import map_texts
from pulselake.llm.fragments import FragmentCache
from pulselake.llm.frames import text_or_empty, explode_structs

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_TEXTS_PER_CALL = 2048


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece, replacing `text` with `piece`, `start`, `length` and `ids`.

    Each text is encoded using a `tokenizers` file, without adding special tokens, and `eos_id` is
    appended. A null or empty text yields only `eos_id`. Only documents over `capacity` tokens are
    split: the first piece holds the remainder and the rest are full. `start` is the piece's token
    offset in the document, and `ids` holds little-endian uint32 token ids. Duplicate rows produce
    duplicate pieces, and existing columns with these four names are overwritten.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = map_texts(
        F.make_valid_utf8(text_or_empty()),
        lambda texts: _split_token_ids(
            _get_encoder(definition)(texts), capacity, eos_id
        ),
        _PIECES_TYPE,
    )
    return explode_structs(documents, pieces).drop("text")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for batch in encoded for encoding in batch),
            pa.list_(pa.int32()),
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: encode(texts.to_pylist())

    cache = FragmentCache(encode)
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode_by_fragments(texts: pa.Array) -> pa.ListArray:
        # Added tokens are matched before pre-tokenization, so texts with one must not be split.
        has_added_token = [
            any(token in text for token in added_tokens)
            for text in texts.cast(pa.binary()).tolist()
        ]
        return cache.encode(texts, np.array(has_added_token))

    return encode_by_fragments


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether the tokenizer's only preprocessing is splitting on the byte-level regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and is_plain
        and not definition.get("normalizer")
    )


def _split_token_ids(encoded: pa.ListArray, capacity: int, eos_id: int) -> pa.ListArray:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
        np.cumsum(token_counts),
        eos_id,
    )
    piece_counts = token_counts // capacity + 1
    first_lengths = token_counts % capacity + 1
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = np.repeat(first_lengths, piece_counts) + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": array_from_buffer(
            ids, lengths_to_bounds(lengths) * _TOKEN_ID_DTYPE.itemsize, pa.binary()
        ),
    }
    return list_array(
        lengths_to_bounds(piece_counts), pa.record_batch(fields).to_struct_array()
    )
