"""The gap-weighted subsequence kernel between words, and its Nystroem approximation.

Two words are similar if they share subsequences, contiguous or not; each skipped letter applies a
decay factor (Lodhi et al., "Text classification using string kernels", JMLR 2, 2002). For example,
``idiiot`` and ``idxiot`` are both similar to ``idiot``.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from landfall.llm.ragged import Ragged, run_starts

SUBSEQUENCE_LENGTH = 3
MAX_SKIPS = 3
SKIP_FACTOR = 0.6
# Exponent applied to the normalised kernel. The result is still a valid kernel, but more local.
DEGREE = 3
_WORD_BOUNDARY = ord(" ")
_CODE_BITS = 20
_WORDS_PER_BATCH = 256
_SUBSEQUENCES_PER_BATCH = 512


@cache
def _subsequence_indices(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and skip count of each allowed subsequence of ``length`` symbols."""
    indices = np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH)))
    skips = indices[:, -1] - indices[:, 0] + 1 - SUBSEQUENCE_LENGTH
    return indices[skips <= MAX_SKIPS], skips[skips <= MAX_SKIPS]


def _iter_subsequences(
    words: Ragged,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, subsequence codes and normalised weights per equal-length word batch."""
    for length in np.unique(words.lengths):
        indices, skips = _subsequence_indices(length + 2)
        matching_rows = np.flatnonzero(words.lengths == length)
        for rows in np.array_split(
            matching_rows, -(-len(matching_rows) // _WORDS_PER_BATCH)
        ):
            symbols = np.full((len(rows), length + 2), _WORD_BOUNDARY)
            symbols[:, 1:-1] = words.take(rows).values.reshape(len(rows), length)
            codes = np.zeros((len(rows), len(indices)), np.int64)
            for positions in indices.T:
                codes = codes << _CODE_BITS | symbols[:, positions]
            yield rows, codes, SKIP_FACTOR**skips / _norms(codes, skips)[:, None]


def _norms(codes: np.ndarray, skips: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing weights of equal subsequences."""
    skip_bits = MAX_SKIPS.bit_length()
    sorted_keys = np.sort(codes << skip_bits | skips, axis=1).ravel()
    is_run_start = run_starts(sorted_keys >> skip_bits)
    is_run_start[:: len(skips)] = True
    decay_factors = SKIP_FACTOR ** np.arange(MAX_SKIPS + 1)
    run_ids = np.cumsum(is_run_start) - 1
    totals = np.bincount(
        run_ids, decay_factors.take(sorted_keys & ((1 << skip_bits) - 1))
    )
    return np.sqrt(np.add.reduceat(totals**2, run_ids[:: len(skips)]))


class Landmarks:
    """Non-empty landmark words that form the basis of the Nystroem approximation.

    ``similarities(words) @ whitening`` gives features whose dot products approximate the kernel.
    The result is exact if either word is a landmark (Williams and Seeger, NeurIPS 2000).
    """

    def __init__(self, words: Ragged) -> None:
        batches = list(_iter_subsequences(words))
        self._known = pd.Index(
            np.unique(np.concatenate([codes.ravel() for _, codes, _ in batches]))
        )
        # The last row stays zero and is used for subsequences not found in any landmark.
        self._profiles = np.zeros((len(self._known) + 1, len(words)), np.float32)
        for rows, codes, weights in batches:
            np.add.at(self._profiles, (self._look_up(codes), rows[:, None]), weights)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(words).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
        self.whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def _look_up(self, codes: np.ndarray) -> np.ndarray:
        return self._known.get_indexer(codes.ravel()).reshape(codes.shape)

    def _kernel_rows(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, codes, weights in _iter_subsequences(words):
            indices, factors = self._look_up(codes), weights[:, None].astype(np.float32)
            step = 1 + _SUBSEQUENCES_PER_BATCH // indices.shape[1]
            products = [
                factors[i : i + step]
                @ self._profiles.take(indices[i : i + step], axis=0)
                for i in range(0, len(rows), step)
            ]
            yield rows, math.prod([np.concatenate(products)[:, 0]] * DEGREE)

    def similarities(self, words: Ragged) -> np.ndarray:
        """Return the kernel matrix between the given non-empty words and the landmarks."""
        kernel = np.empty((len(words), self._profiles.shape[1]), np.float32)
        for rows, values in self._kernel_rows(words):
            kernel[rows] = values
        return kernel

    def weighted_sums(self, words: Ragged, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without materialising the full matrix."""
        sums = np.empty(len(words))
        for rows, values in self._kernel_rows(words):
            sums[rows] = (values * coefficients).sum(axis=1)
        return sums
