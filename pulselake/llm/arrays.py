"""Ragged array helpers: flat values plus offsets (`bounds`), shared between Arrow and NumPy.

Sequence `i` of a flat array is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the bounds of consecutive sequences with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and bounds of an array of non-null strings."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def array_from_buffer(
    data: bytes | np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from `data` and its bounds without copying `data`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Oversized items get their own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    return np.unique(keys, return_inverse=True)


def to_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each sequence of non-negative integers as a binary value of base-128 varints."""
    sizes = np.searchsorted(1 << np.arange(7, 63, 7), numbers, "right") + 1
    byte_positions = concat_ranges(np.zeros_like(sizes), sizes)
    byte_bounds = lengths_to_bounds(sizes)
    data = (np.repeat(numbers, sizes) >> 7 * byte_positions).astype(np.uint8) | 0x80
    data[byte_bounds[1:] - 1] &= 0x7F
    return array_from_buffer(data, byte_bounds[bounds], pa.binary())


def from_varints(encoded: pa.Array) -> np.ndarray:
    """Decode the output of `to_varints` into a flat array of integers."""
    data = np.frombuffer(get_text_buffer(encoded)[0], np.uint8)
    bounds = np.append(0, np.flatnonzero(data < 0x80) + 1)
    byte_positions = concat_ranges(np.zeros(len(bounds) - 1, int), np.diff(bounds))
    return segment_sums((data & 0x7F).astype(np.int64) << 7 * byte_positions, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with a bijective bit mixer."""
    # Shifts and multipliers from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
