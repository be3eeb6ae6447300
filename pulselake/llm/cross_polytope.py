"""Cross-polytope LSH for maximum inner product search (MIPS).

Each pseudo-random rotation applies three rounds of random sign flips and a fast Hadamard transform.
A rotated unit vector hashes to its nearest signed axis, so similar vectors tend to collide. Indexed
vectors are first divided by the maximum norm and augmented to unit length with an extra coordinate,
so a smaller angle to a query implies a larger inner product.
"""

from collections.abc import Iterator

import numpy as np

_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return each column's orthonormal Hadamard transform in O(d log d), for d a power of two."""
    result = np.ascontiguousarray(columns / len(columns) ** 0.5)
    stride = 1
    while stride < len(columns):
        pairs = result.reshape(len(columns) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


def axis_count(dimensions: int) -> int:
    """Return the number of signed axes after vectors are augmented and padded."""
    return 2 << dimensions.bit_length()


class CrossPolytopeHash:
    """LSH tables whose bucket IDs concatenate the hashes of `polytopes` independent rotations."""

    def __init__(
        self, dimensions: int, max_norm: float, tables: int, polytopes: int, seed: int
    ) -> None:
        self.dimensions = dimensions
        self._max_norm = max_norm
        self._axes = axis_count(dimensions)
        self.tables, self.buckets_per_table = tables, self._axes**polytopes
        shape = tables, polytopes, _ROUNDS, self._axes // 2, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each indexed vector in each table."""
        scaled = vectors / self._max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for projections in self._closeness(np.hstack([scaled, extra_coord]), table):
                buckets[:, table] = buckets[:, table] * self._axes + projections.argmax(
                    axis=1
                )
        return buckets

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each query's top `num_probes` buckets per table, by summed axis projection."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        table_probes = []
        for table in range(self.tables):
            buckets = np.full((len(queries), 1), table)
            scores = np.zeros((len(queries), 1))
            for projections in self._closeness(unit_queries, table):
                sums = (scores[:, :, None] + projections[:, None, :]).reshape(
                    len(queries), -1
                )
                top_indices = np.argsort(-sums, axis=1, kind="stable")[:, :num_probes]
                prefixes, axes = np.divmod(top_indices, self._axes)
                buckets = (
                    np.take_along_axis(buckets, prefixes, axis=1) * self._axes + axes
                )
                scores = np.take_along_axis(sums, top_indices, axis=1)
            table_probes.append(buckets)
        return np.hstack(table_probes)

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto every signed axis, for each rotation in `table`."""
        padded = np.zeros((self._axes // 2, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        for rotation_signs in self._signs[table]:
            rotated = padded
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.vstack([rotated, -rotated]).T
