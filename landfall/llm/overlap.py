"""Pairwise set overlap counts via sparse binary matrix products, and connected components."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from landfall.llm.ragged import Ragged, lengths_to_offsets, run_starts

# Adding one pair to the counts costs about as much as this many dense multiplications.
_SPARSE_COST = 256
_DENSE_COLUMNS = 256
_PAIRS_PER_BATCH = 1 << 17


def _transpose(matrix: Ragged, columns: np.ndarray, width: int) -> Ragged:
    """Transpose a sparse matrix, returning the row indices in each column."""
    order = np.argsort(columns)
    return Ragged(
        matrix.owners[order], lengths_to_offsets(np.bincount(columns, minlength=width))
    )


def _to_dense(columns: Ragged, num_rows: int) -> np.ndarray:
    block = np.zeros((num_rows, len(columns)), np.float32)
    block[columns.values, columns.owners] = 1
    return block


def _split_by_cost(
    items: np.ndarray, costs: np.ndarray, budget: int
) -> Iterator[np.ndarray]:
    starts = np.flatnonzero(run_starts(np.cumsum(costs) // budget))
    return iter(np.split(items, starts)[1:])


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every ``left`` and ``right`` row pair. Rows must be sets.

    The matrix product is accumulated by column. Sparse columns add their pairs individually;
    columns shared by many rows, as with near-duplicates, are multiplied as dense blocks.
    """
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    left_t = _transpose(left, codes[: len(left.values)], len(uniques))
    right_t = _transpose(right, codes[len(left.values) :], len(uniques))
    pair_counts = left_t.lengths * right_t.lengths
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts * _SPARSE_COST > counts.size

    dense_cols = np.flatnonzero(is_dense)
    for batch in _split_by_cost(
        dense_cols, np.ones(len(dense_cols), np.int64), _DENSE_COLUMNS
    ):
        product = (
            _to_dense(left_t.take(batch), len(left))
            @ _to_dense(right_t.take(batch), len(right)).T
        )
        counts += product.astype(np.int64)
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in _split_by_cost(
        sparse_cols, pair_counts[sparse_cols], _PAIRS_PER_BATCH
    ):
        left_rows = left_t.take(batch)
        right_rows = right_t.take(batch[left_rows.owners])
        flat_idx = left_rows.values[right_rows.owners] * len(right) + right_rows.values
        np.add.at(counts.reshape(-1), flat_idx, 1)
    return counts


def connected_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node id in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
