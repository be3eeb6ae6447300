"""Byte-level BPE encoding and decoding of text columns using a rank file.

Both operations are row-wise and need no shuffle. The rank file is read on the driver and serialized
with the tasks, so executors do not need a local copy.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import (
    lengths_to_bounds,
    array_from_buffer,
    list_array,
    concat_ranges,
    slices_by_size,
    get_text_buffer,
)
from pulselake.llm.batches import map_texts
from pulselake.llm.fragments import SPLIT_PATTERN, FragmentCache
from pulselake.llm.frames import text_or_empty, with_struct_fields

_NO_PAIR = 1 << 62
_NO_RANK = 1 << 31
_NO_TOKEN = -257
_DECODING_BATCH_IDS = 1 << 20
# Maximum total leaves per vectorized merge, and minimum trees needed to amortize NumPy overhead.
_MAX_FOREST_LEAVES = 1 << 18
_FOREST_MIN_TREES = 32


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize `text` into `ids`, using a file with one base64 token and its rank per line.

    Null or empty text yields an empty array. Special tokens are encoded as ordinary text.
    Every row is encoded in full, including duplicates. An existing `ids` column is replaced, other
    columns are preserved, and empty input produces empty output.
    """
    rank_file = Path(ranks_path).read_bytes()
    texts = F.make_valid_utf8(text_or_empty())
    ids = map_texts(
        texts, lambda batch: _get_encoder(rank_file).encode(batch), "array<int>"
    )
    return with_struct_fields(documents, F.struct(ids.alias("ids")))


def decode_ids(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into `decoded`, which is null if the array is null or has a null or unknown ID.

    The result is binary because a token sequence may end in the middle of a multibyte character.
    """
    rank_file = Path(ranks_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in slices_by_size(sizes, _DECODING_BATCH_IDS):
                yield _join_tokens(
                    _get_decode_table(rank_file),
                    batch[chunk],
                    lengths_to_bounds(sizes[chunk]),
                )

    return with_struct_fields(
        rows, F.struct(F.arrow_udf(decode, "binary")("ids").alias("decoded"))
    )


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode `piece` by repeatedly merging the leftmost lowest-rank pair, in O(n log n).

    Uses a segment tree with one leaf per byte position. The leaf at a token's start holds the rank
    of that token merged with the next, with the position in the low bits, so the root is always the
    leftmost minimum. A merge updates three leaves: both merged tokens and the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    num_leaves = 1 << (size - 1).bit_length()
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_priority(start: int, end: int) -> int:
        rank = ranks.get(piece[start:end]) if end <= size else None
        return _NO_PAIR if rank is None else rank * num_leaves + start

    def update(position: int, value: int) -> None:
        node = num_leaves + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * (2 * num_leaves)
    tree[num_leaves : num_leaves + size] = [
        get_priority(start, start + 2) for start in range(size)
    ]
    for node in range(num_leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        start = tree[1] % num_leaves
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update(right_start, _NO_PAIR)
        if start:
            update(prev_pos[start], get_priority(prev_pos[start], end))
        update(start, get_priority(start, next_pos[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Vocabulary:
    """A vectorized version of `merge_bytes` that uses one segment tree per piece.

    Trees of equal height share an array, and each step merges the pair at the root of every tree.
    The number of Python calls therefore scales with piece length rather than piece count.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array([*ranks.values(), _NO_TOKEN])
        # An unranked byte can still be merged into a token, so it gets a negative placeholder ID.
        ids = {bytes([byte]): ~byte for byte in range(256)} | dict(ranks)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            (ids[token[:split]] << 32) + ids[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def encode(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token IDs for each list of non-empty binary pieces."""
        pieces = piece_lists.flatten()
        data, bounds = get_text_buffer(pieces)
        starts, sizes = bounds[:-1], np.diff(bounds)
        # Allocate one slot per byte. Each piece stores its IDs within its own byte range.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = self._token_ids[
            pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ]
        needs_merge = ids[starts] == _NO_TOKEN
        _, heights = np.frexp(sizes - 1)
        for height in np.unique(heights[needs_merge]).tolist():
            same_height = np.flatnonzero(needs_merge & (heights == height))
            for chunk in slices_by_size(
                np.full(len(same_height), 1 << height), _MAX_FOREST_LEAVES
            ):
                batch = same_height[chunk]
                if len(batch) >= _FOREST_MIN_TREES:
                    positions = concat_ranges(starts[batch], sizes[batch])
                    byte_ids = self._byte_ids[np.frombuffer(data, np.uint8)[positions]]
                    ids[positions] = self._merge_forest(byte_ids, sizes[batch], height)
                    continue
                for start, end in zip(bounds[batch], bounds[batch + 1], strict=True):
                    merged = merge_bytes(data[start:end], self._ranks)
                    ids[start : start + len(merged)] = merged

        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        if (min_id := ids[token_positions].min(initial=0)) < 0:
            raise KeyError(bytes([~min_id]))
        list_bounds = bounds[lengths_to_bounds(piece_lists.value_lengths().to_numpy())]
        return list_array(
            np.searchsorted(token_positions, list_bounds), ids[token_positions]
        )

    def _merge_forest(
        self, byte_ids: np.ndarray, sizes: np.ndarray, height: int
    ) -> np.ndarray:
        """Encode pieces of equal tree height, returning the token ID that starts at each byte."""
        num_leaves = 1 << height
        # Each piece has twice as many slots as leaves, so `_NO_TOKEN` padding separates the pieces.
        bases = np.arange(len(sizes)) * 2 * num_leaves
        slots = concat_ranges(bases, sizes)
        tokens = np.full(len(sizes) * 2 * num_leaves, _NO_TOKEN)
        tokens[slots] = byte_ids
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)

        def get_priority(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer((tokens[left] << 32) + tokens[right])
            return (self._pair_ranks[pair_indices] << height) + (
                left & (num_leaves - 1)
            )

        def update(start: np.ndarray, value: np.ndarray | int) -> None:
            position = start & (num_leaves - 1)
            base = start - position
            node = num_leaves + position
            for _ in range(height):
                slot = base + node
                trees[slot] = value
                value = np.minimum(value, trees[slot ^ 1])
                node >>= 1
            trees[base + 1] = value

        trees = np.full(len(tokens), _NO_PAIR)
        trees[slots + num_leaves] = get_priority(slots, slots + 1)
        nodes = trees.reshape(len(sizes), -1)
        for width in (1 << level for level in reversed(range(height))):
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[trees[bases + 1] < _NO_RANK << height]):
            roots = trees[bases + 1]
            start = bases + (roots & (num_leaves - 1))
            right_start = next_pos[start]
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end] = start
            tokens[start], tokens[right_start] = roots >> height, _NO_TOKEN
            update(right_start, _NO_PAIR)
            non_first = start[start > bases]
            update(prev_pos[non_first], get_priority(prev_pos[non_first], non_first))
            update(start, get_priority(start, end))
        return tokens[slots]


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    fields = rank_file.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


@lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes) -> FragmentCache:
    vocabulary = Vocabulary(parse_ranks(rank_file))
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    return FragmentCache(
        lambda texts: vocabulary.encode(
            pa.array(map(pretokenize, texts), pa.list_(pa.binary()))
        )
    )


@lru_cache(maxsize=1)
def _get_decode_table(rank_file: bytes) -> pa.Array:
    """Return token bytes indexed by ID, with a trailing null sentinel for out-of-range IDs."""
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def _join_tokens(
    tokens_by_id: pa.Array, id_lists: pa.ListArray, bounds: np.ndarray
) -> pa.Array:
    unknown_id = len(tokens_by_id) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = tokens_by_id.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    data, token_bounds = get_text_buffer(tokens.fill_null(b""))
    null_counts = np.diff(
        lengths_to_bounds(tokens.is_null().to_numpy(zero_copy_only=False))[bounds]
    )
    is_null = (null_counts > 0) | id_lists.is_null().to_numpy(zero_copy_only=False)
    decoded = array_from_buffer(data, token_bounds[bounds], pa.binary())
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_null))
