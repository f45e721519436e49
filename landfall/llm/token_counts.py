"""Exact BPE token counts by rank-synchronous merging.

A batch's uncached pre-tokens are stored as one ragged array of symbols. Each vectorised pass merges
the lowest-ranked pair of every sequence and drops sequences with no merges left from the active
set. Only the remaining symbols are counted; token IDs are never materialised per text.
"""

from itertools import chain, filterfalse

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.llm.batches import SLICE_BYTES, annotate
from landfall.llm.ragged import Ragged, lengths_to_offsets
from landfall.llm.vocabulary import NO_MERGE, Vocabulary

_PRE_TOKEN_CACHE_SIZE = 300_000


def _initial_symbols(pre_tokens: list[bytes], vocabulary: Vocabulary) -> Ragged:
    raw_bytes = np.frombuffer(b"".join(pre_tokens), np.uint8)
    offsets = lengths_to_offsets(list(map(len, pre_tokens)))
    symbols = vocabulary.inner_symbols[raw_bytes]
    symbols[offsets[1:] - 1] = vocabulary.final_symbols[raw_bytes[offsets[1:] - 1]]
    return Ragged(symbols, offsets)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _count_symbols_after_merges(
    sequences: Ragged, vocabulary: Vocabulary
) -> np.ndarray:
    """Count the symbols left in each non-empty sequence after applying all BPE merges."""
    symbols = sequences.values.copy()
    lengths = sequences.lengths
    symbol_counts = lengths.copy()
    active_rows = np.arange(len(sequences))
    ranks = np.empty(len(symbols), np.int32)
    is_dirty = np.ones(len(symbols), bool)
    while len(active_rows):
        offsets = lengths_to_offsets(lengths)
        stale_pairs = np.flatnonzero(is_dirty[:-1] | is_dirty[1:])
        ranks[stale_pairs] = vocabulary.ranks(
            symbols[stale_pairs], symbols[stale_pairs + 1]
        )
        ranks[offsets[1:] - 1] = NO_MERGE

        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks < NO_MERGE
        target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
        merge_positions = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
        symbols[merge_positions] = vocabulary.merged[ranks[merge_positions]]
        lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
        symbol_counts[active_rows] = lengths

        is_dirty = np.zeros(len(symbols), bool)
        is_dirty[merge_positions] = True
        keep_mask = target_ranks >= 0
        keep_mask[merge_positions + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        is_dirty = is_dirty[keep_mask]
        active_rows = active_rows[can_merge]
        lengths = lengths[can_merge]
    return symbol_counts


class TokenCounter:
    """Counts tokens per text, caching the counts of recent pre-tokens across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        cache = self._known
        if len(cache) > _PRE_TOKEN_CACHE_SIZE:
            cache.clear()
        split_texts = [list(self._vocabulary.split(text)) for text in texts]
        misses = list(
            set(
                filterfalse(
                    cache.__contains__, chain.from_iterable(chain(*split_texts))
                )
            )
        )
        sequences = _initial_symbols(
            [pre_token.encode() for pre_token in misses], self._vocabulary
        )
        cache.update(
            zip(
                misses,
                _count_symbols_after_merges(sequences, self._vocabulary).tolist(),
            )
        )
        ordinary_counts = [
            sum(map(cache.__getitem__, chain(*segments))) for segments in split_texts
        ]
        special_counts = [len(segments) - 1 for segments in split_texts]
        return np.array([ordinary_counts, special_counts], np.int64).sum(axis=0)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's UTF-8 size as ``n_bytes`` and token count as ``n_tokens``, without a shuffle.

    No extra tokens, padding or truncation are applied, regardless of text length. A special token's
    string counts as one token. Both counts are 0 for NULL and empty texts. Duplicate rows are
    preserved, and existing columns with the two output names are overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))
    return annotate(
        docs.withColumn("n_bytes", expr("bigint(coalesce(octet_length(text), 0))")),
        lambda texts: {"n_tokens": counter.value(texts)},
        "n_tokens bigint",
        slice_bytes=2 * SLICE_BYTES,
    )
