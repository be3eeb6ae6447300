"""A cache for tokenizing each distinct word once per worker instead of once per occurrence.

A byte-level tokenizer pre-tokenizes text with `SPLIT_PATTERN` and never merges across the splits.
Most splits can be detected from two adjacent bytes. Splitting there produces fragments, usually
single words, whose concatenated token IDs exactly match those of the full text.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.arrays import array_from_buffer, list_array, get_text_buffer

# Pre-tokenization pattern for the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_SPACE = bytes(bytes([b]).isspace() for b in range(256))
_IS_VISIBLE = bytes(b > 32 and b not in _UNICODE_SPACE_LEAD_BYTES for b in range(256))
_IS_LETTER = bytes(bytes([b]).isalpha() for b in range(256))
_ENDS_LETTERS = bytes(b < 128 and not _IS_LETTER[b] for b in range(256))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class FragmentCache:
    """An LRU cache of token IDs per fragment that calls `encode_fn` on cache misses."""

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], capacity: int = 500_000
    ) -> None:
        self._encode_new = encode_fn
        self._capacity = capacity
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._ages = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.Array, no_split_mask: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return each text's token IDs. Texts flagged in `no_split_mask` are tokenized whole."""
        data, bounds = get_text_buffer(texts)
        is_split = _find_safe_splits(data)
        for i in () if no_split_mask is None else np.flatnonzero(no_split_mask):
            is_split[bounds[i] : bounds[i + 1]] = False
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        fragments = array_from_buffer(data, splits, pa.string()).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(splits, bounds)], ids.values
        )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Look up distinct fragments and cache the misses. Entry age is calls since last use."""
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._ids) + np.arange(is_miss.sum())
        new_fragments = fragments.filter(is_miss)
        new_ids = self._encode_new(
            new_fragments.to_numpy(zero_copy_only=False).tolist()
        )

        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._ages = np.pad(self._ages + 1, (0, len(new_fragments)))
        self._ages[cache_indices] = 0
        ids = self._ids.take(cache_indices)
        if len(self._ages) > self._capacity:
            self._forget_oldest()
        return ids

    def _forget_oldest(self) -> None:
        """Evict LRU entries in bulk, to 75% of capacity, since each eviction rebuilds the cache."""
        retained = np.sort(
            np.argsort(self._ages, kind="stable")[: self._capacity * 3 // 4]
        )
        self._fragments, self._ids = self._fragments.take(retained), self._ids.take(
            retained
        )
        self._ages = self._ages[retained]


def _find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where `SPLIT_PATTERN` splits regardless of context.

    These occur before the last whitespace character preceding a visible character, and at the end
    of a run of letters.
    """

    def build_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = build_mask(_IS_SPACE)[:-1] & build_mask(_IS_VISIBLE)[1:]
    is_split[1:-1] |= build_mask(_IS_LETTER)[:-1] & build_mask(_ENDS_LETTERS)[1:]
    return is_split
