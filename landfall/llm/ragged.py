"""Ragged arrays: variable-length rows stored in one flat array for vectorised numpy operations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
# Polynomial hash base. It must be odd to have an inverse modulo 2 ** 64.
BASE = 0x2545F4914F6CDD1D
_MAX_POLYNOMIAL_LENGTH = 128


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each integer."""
    bits = values.astype(np.uint64)
    bits += _INCREMENT
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@lru_cache(maxsize=16)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


class SliceHasher:
    """Computes 64-bit hashes of integer array slices. Equal slices hash equally across arrays.

    Uses a polynomial hash computed from two prefix sums. Collisions can be constructed for long
    slices, so those are hashed with BLAKE2b instead.
    """

    def __init__(self, values: np.ndarray) -> None:
        count = 1 << len(values).bit_length()
        self._values = values
        self._sums = lengths_to_offsets(values * _powers(BASE, count)[: len(values)])
        self._inverses = _powers(pow(BASE, -1, 1 << 64), count)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[
            starts
        ] * BASE + lengths
        for i in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            digest = hashlib.blake2b(self._values[starts[i] : ends[i]], digest_size=8)
            hashes[i] = int.from_bytes(digest.digest(), signed=True)
        return hash_int64(hashes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, possibly empty."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = lengths_to_offsets(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    @classmethod
    def cut(cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Build one row per slice of ``values``. Slices may overlap."""
        indices = cls.ranges(starts, ends - starts)
        return cls(values[indices.values], indices.offsets)

    @classmethod
    def from_arrow(cls, column: pa.ListArray | pa.ChunkedArray) -> Ragged:
        """Convert an Arrow list column, mapping NULL lists to empty rows and NULL values to NaN."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at the given indices."""
        return Ragged.cut(self.values, self.offsets[indices], self.offsets[indices + 1])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values with a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, integers: np.ndarray) -> np.ndarray:
        """Sum ``integers`` (one per value) by row, wrapping around on 64-bit overflow."""
        return np.diff(lengths_to_offsets(integers)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return an order-sensitive 64-bit hash of each row of integers."""
        return SliceHasher(self.values)(self.offsets[:-1], self.offsets[1:])

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def distinct(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        return self.tally()[0]
