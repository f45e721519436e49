"""Vectorised tokenisation and hashing of text batches stored as flat arrays of code points."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import regex

from landfall.llm.ragged import (
    BASE,
    Ragged,
    SliceHasher,
    lengths_to_offsets,
    run_starts,
    hash_int64,
)

LETTER, MARK, DIGIT, UPPER, SPACE = 1, 2, 4, 8, 16
_CLASS_PATTERNS = {
    LETTER: r"\p{L}+",
    MARK: r"\p{M}+",
    DIGIT: r"\p{Nd}+",
    UPPER: r"[\p{Lu}\p{Lt}]+",
    SPACE: r"\s+",
}


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the class flags and lower-case form of every code point."""
    lower = np.arange(0x110000, dtype="<u4")
    all_chars = lower.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(lower), np.uint8)
    for flag, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] |= flag
    for code in np.flatnonzero(classes & UPPER):
        lower[code] = ord(chr(code).lower()[0])
    return classes, lower


class Spans(NamedTuple):
    """Character spans in a batch. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return Ragged(self.starts, self.offsets).owners


class Texts:
    """Concatenated texts, each terminated by a newline so that words never span two texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    @cached_property
    def _classes(self) -> np.ndarray:
        return _unicode_tables()[0].take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lower-case code points, aligned one-to-one with ``codes``."""
        return _unicode_tables()[1].take(self.codes)

    @cached_property
    def _hasher(self) -> SliceHasher:
        return SliceHasher(self.lowered)

    def has(self, flags: int) -> np.ndarray:
        """Return a mask of the characters that belong to any class in ``flags``."""
        return (self._classes & flags) != 0

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the positions that match any of a small set of ``characters``."""
        return np.logical_or.reduce(
            [self.codes == ord(character) for character in characters]
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def runs(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of characters of the same class, excluding class 0 or False."""
        boundaries = np.append(np.flatnonzero(run_starts(classes)), len(classes))
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return Spans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash the lower-case text of each span."""
        return self._hasher(spans.starts, spans.ends)

    def spell(self, spans: Spans) -> Ragged:
        """Return the lower-case code points of each span."""
        return Ragged.cut(self.lowered, spans.starts, spans.ends)


def spell(words: Sequence[str]) -> Ragged:
    """Return the lower-case code points of each word."""
    batch = Texts(words)
    return Ragged.cut(batch.lowered, batch.offsets[:-1], batch.offsets[1:] - 1)


class WordCache:
    """A fixed-size, direct-mapped cache for an expensive per-word function.

    ``compute`` takes words and returns ``width`` numbers for each. Each word maps to a single
    bucket and evicts any entry already there.
    """

    _NUMBERS = 1 << 21

    def __init__(self, compute: Callable[[Ragged], np.ndarray], width: int = 1) -> None:
        capacity = self._NUMBERS >> (width - 1).bit_length()
        self._compute, self._width = compute, width
        self._known = np.zeros(capacity, np.int64)
        self._remembered = np.zeros((capacity, width))

    def __call__(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the result for each slice of ``codes``, computing it only on a cache miss."""
        cached_hashes = self._known
        cached_values = self._remembered
        hashes = SliceHasher(codes)(starts, ends)
        buckets = hashes & (len(cached_hashes) - 1)
        results = cached_values.take(buckets, axis=0)
        misses = np.flatnonzero(cached_hashes[buckets] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        computed = self._compute(Ragged.cut(codes, starts[new_idx], ends[new_idx]))
        results[misses] = computed.reshape(len(new_idx), self._width)[inverse]
        cached_hashes[buckets[new_idx]], cached_values[buckets[new_idx]] = (
            hashes[new_idx],
            results[new_idx],
        )
        return results


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` integers."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width << 32)
    for offset in range(width):
        hashes += values[offset : offset + num_windows]
        hashes *= BASE
    return hash_int64(hashes)
