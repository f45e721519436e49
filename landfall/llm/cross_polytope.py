"""Cross-polytope locality-sensitive hashing (LSH) for angular distance, with multiprobe.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", NeurIPS 2015.
"""

from collections.abc import Iterator

import numpy as np

_SIGN_FLIPS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    count, length = vectors.shape
    columns = np.array(vectors.T, order="C")
    for level in range(length.bit_length() - 1):
        upper, lower = columns.reshape(
            length >> (level + 1), 2, count << level
        ).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return columns.T / np.sqrt(length)


class CrossPolytopeHash:
    """Cross-polytope LSH with ``2 ** bits`` buckets per hash table.

    Alternating random sign flips and Hadamard transforms approximate a random rotation, after
    which a vector hashes to its nearest signed axis. A bucket ID combines the axes from as many
    rotations as are needed to fill ``bits``; the last rotation may use only some of its axes.
    """

    def __init__(self, dimension: int, bits: int, tables: int, seed: int) -> None:
        self.tables, self.buckets = tables, 1 << bits
        self._length = 1 << (dimension - 1).bit_length()
        full_rotations, extra_bits = divmod(bits, self._length.bit_length())
        self._axes = [self._length] * full_rotations + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (tables, len(self._axes), _SIGN_FLIPS, self._length)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def _alignments(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each vector's cosine similarity to each signed axis, per rotation of a table."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        padded = np.pad(
            unit_vectors, ((0, 0), (0, self._length - unit_vectors.shape[1]))
        )
        for num_axes, flips in zip(self._axes, self._signs[table]):
            rotated = padded
            for signs in flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])

    def assign(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket ID in the given hash table."""
        buckets = np.zeros(len(vectors), np.int64)
        for cosines in self._alignments(vectors, table):
            buckets = buckets * cosines.shape[1] + cosines.argmax(axis=1)
        return buckets

    def probe(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """Return each vector's ``count`` lowest-cost buckets in a table, its own bucket first.

        The cost of an axis is the squared gap between its cosine and the best cosine. Costs are
        additive across rotations, so pruning to the cheapest ``count`` after each one is exact.
        """
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for cosines in self._alignments(vectors, table):
            radix = cosines.shape[1]
            axis_costs = (cosines.max(axis=1, keepdims=True) - cosines) ** 2
            total_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            top_k = np.argsort(total_costs, axis=1, kind="stable")[:, :count]
            costs = np.take_along_axis(total_costs, top_k, axis=1)
            buckets = (
                np.take_along_axis(buckets, top_k // radix, axis=1) * radix
                + top_k % radix
            )
        return buckets
