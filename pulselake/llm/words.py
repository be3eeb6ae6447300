"""Tokenize batches of text into words and hash word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pulselake.llm.arrays import (
    lengths_to_bounds,
    array_from_buffer,
    mix64,
    get_text_buffer,
)

# Byte translation tables that normalize text before it is split on ASCII whitespace.
PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_CASE)
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER_CASE)

# Any odd base has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` contains `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split non-null texts into words. Non-ASCII bytes are preserved and are never delimiters."""
    data, bounds = get_text_buffer(texts)
    token_lists = pc.ascii_split_whitespace(
        array_from_buffer(data.translate(translation_table), bounds, pa.string())
    )
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


class RollingHash:
    """Rabin-Karp hashing of n-grams as polynomials over their word hashes, modulo 2 ** 64.

    Prefix sums are computed once, so each n-gram costs one subtraction and one multiplication.
    """

    def __init__(self, words: Words) -> None:
        terms = words.vocabulary_hashes()[words.codes] * _powers(
            _HASH_BASE, len(words.codes)
        )
        self._prefixes = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self._prefixes[1:])
        self._rewind = _powers(pow(_HASH_BASE, -1, 1 << 64), len(terms))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams starting at the given indexes into `Words.codes`."""
        sums = self._prefixes[starts + lengths] - self._prefixes[starts]
        return mix64(sums * self._rewind[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
