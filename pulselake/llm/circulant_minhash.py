"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash").

Uses two permutations instead of one per signature coordinate. The first maps each shingle to a
position on a ring. The second ranks the positions and is circularly shifted by one for each
coordinate, so all ranks of a shingle form one contiguous slice of it.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pulselake.llm.arrays import concat_ranges, mix64
from pulselake.llm.words import LOWER_CASE, RollingHash, split_words

_RING_BITS = 20
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with Jaccard threshold `percent`.

    With 32 `bands` of 4 `rows`, the false negative rate (no band in common) is about 5e-6 for a
    pair at exactly 75% similarity and 5e-8 for a pair at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words = split_words(texts, LOWER_CASE)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - lengths + (lengths > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = RollingHash(words).of(starts, np.repeat(lengths, counts))
        return [
            _distinct(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum-rank shingle of a non-empty set for each signature coordinate.

        Storing the shingle instead of its rank avoids collisions between unrelated texts,
        regardless of ring size.
        """
        coordinates = self.bands * self.rows
        batch_size = max(_SHINGLE_BATCH_SIZE, 4 * coordinates)
        if len(shingles) > batch_size:
            batches = np.array_split(shingles, len(shingles) // batch_size + 1)
            return self.signature(
                _distinct(np.concatenate([self.signature(b) for b in batches]))
            )
        positions, shifted_ranks = _get_permutations(self.seed, coordinates)
        return shingles[
            shifted_ranks[positions[shingles >> 64 - _RING_BITS]].argmin(axis=0)
        ]

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH key per band for each shingle set. All sets must be non-empty."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in signatures.reshape(
            len(shingle_sets), self.bands, self.rows
        ).transpose(2, 0, 1):
            keys = mix64(keys + row)
        return keys


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@lru_cache(maxsize=1)
def _get_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    positions, ranks = (
        rng.permutation(1 << _RING_BITS).astype(np.int32) for _ in range(2)
    )
    return positions, sliding_window_view(
        np.append(ranks, ranks[: coordinates - 1]), coordinates
    )
