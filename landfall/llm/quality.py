"""Document quality classifier using a factorisation machine over words, structure and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are dot products of those
vectors. The sum over all pairs is half of "square of the sum minus sum of the squares", so scoring
a document is linear in its number of features (Rendle, "Factorization machines", ICDM 2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, xxhash64

from landfall.llm.batches import Columns, annotate, iter_text_slices
from landfall.llm.linear import sigmoid
from landfall.llm.ragged import Ragged, lengths_to_offsets
from landfall.llm.sampling import SampleBound, labelled_sample, sample_weights
from landfall.llm.text import DIGIT, LETTER, MARK, SPACE, UPPER, Texts, window_hashes

_HASHED_SLOTS = 1 << 17
_STATISTIC_LIMIT = 4.0
_BATCH_DOCUMENTS = 64
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_INIT_SCALE = 0.03


class Features(NamedTuple):
    """Per-document ``statistics``, hashed feature indices (``slots``) and values (``amounts``)."""

    statistics: np.ndarray
    slots: Ragged
    amounts: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        """Return the features of the documents at the given indices."""
        values = Ragged(self.amounts, self.slots.offsets).take(indices).values
        return Features(self.statistics[indices], self.slots.take(indices), values)


def _compute_text_statistics(batch: Texts, words: Ragged) -> np.ndarray:
    """Compute length, character class, punctuation and repetition statistics for each text."""
    char_counts = np.diff(batch.offsets)
    word_counts = np.maximum(words.lengths, 1)
    letter_counts = batch.count(batch.has(LETTER))
    line_counts = batch.count(batch.among("\n"))
    vocabulary, term_counts = words.tally()
    max_repeats = np.zeros(len(words))
    np.maximum.at(max_repeats, vocabulary.owners, term_counts - 1)
    trigram_ends = np.maximum(words.offsets[1:] - 2, words.offsets[:-1])
    trigrams = Ragged.cut(
        window_hashes(words.values, 3), words.offsets[:-1], trigram_ends
    )
    is_symbol = ~batch.has(LETTER | MARK | DIGIT | SPACE) & ~batch.among(".,")
    return np.column_stack(
        [
            np.log(char_counts),
            1 / np.sqrt(word_counts),
            np.log1p(letter_counts / word_counts),
            np.log1p(words.lengths / line_counts),
            letter_counts / char_counts,
            batch.count(batch.has(UPPER)) / np.maximum(letter_counts, 1),
            batch.count(batch.has(DIGIT)) / char_counts,
            batch.count(batch.has(SPACE)) / char_counts,
            np.sqrt(batch.count(is_symbol) / char_counts),
            np.log1p(batch.count(batch.among(".")) / word_counts),
            np.log1p(batch.count(batch.among(",")) / word_counts),
            np.log1p(batch.count(batch.among("!?")) / word_counts),
            vocabulary.lengths / word_counts,
            max_repeats / word_counts,
            (trigrams.lengths - trigrams.distinct().lengths) / word_counts,
        ]
    )


def extract_features(texts: list[str], metadata: pa.Array) -> Features:
    """Extract features from texts and metadata hashes. Word features are L2-normalised per text."""
    batch = Texts(texts)
    spans = batch.runs(batch.has(LETTER | MARK | DIGIT))
    words = Ragged(batch.hashes(spans), spans.offsets)
    metadata_hashes = Ragged.from_arrow(metadata)
    slots, term_counts = Ragged(
        words.values & (_HASHED_SLOTS - 1), words.offsets
    ).tally()
    values = np.sqrt(term_counts / words.lengths[slots.owners])
    row_ends = slots.offsets[1:][metadata_hashes.owners]
    all_slots = np.insert(
        slots.values, row_ends, metadata_hashes.values & (_HASHED_SLOTS - 1)
    )
    return Features(
        _compute_text_statistics(batch, words),
        Ragged(all_slots.astype(np.int32), slots.offsets + metadata_hashes.offsets),
        np.insert(values, row_ends, 1).astype(np.float32),
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` column per feature: its weight, then its latent vector.

    The hashed features come first, then the statistics, standardised by ``centre`` and ``spread``,
    and finally a bias term. ``metadata`` holds the SQL expressions the model was trained with.
    """

    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def inputs(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features in COO format: document indices, columns and values."""
        standardised = (features.statistics - self.centre) / self.spread
        clipped = standardised.clip(-_STATISTIC_LIMIT, _STATISTIC_LIMIT)
        dense = np.column_stack([clipped, np.ones(len(clipped))])
        doc_idx, columns = np.indices(dense.shape).reshape(2, -1)
        return (
            np.concatenate([features.slots.owners, doc_idx]),
            np.concatenate([features.slots.values, columns + _HASHED_SLOTS]),
            np.concatenate([features.amounts, dense.ravel()]),
        )

    def evaluate(
        self, doc_idx: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-document log-odds and their parameter gradients for each ``inputs`` entry."""
        terms = self.parameters[:, columns] * values
        sums = np.stack([np.bincount(doc_idx, row) for row in terms])
        sum_of_squares = np.bincount(doc_idx, (terms[1:] ** 2).sum(axis=0))
        log_odds = sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
        return log_odds, np.vstack([values, (sums[1:, doc_idx] - terms[1:]) * values])


def _hash_metadata(expressions: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(sql), expr(sql).cast("string")) for sql in expressions)
    return array(*hashes).cast("array<bigint>")


def _extract_sample_features(sample: pa.Table) -> Features:
    slices = (part for batch in sample.to_batches() for part in iter_text_slices(batch))
    parts = [extract_features(texts, rows["metadata"]) for texts, rows in slices]
    parts.append(extract_features([], sample["metadata"][:0]))
    offsets = lengths_to_offsets(np.concatenate([part.slots.lengths for part in parts]))
    return Features(
        np.concatenate([part.statistics for part in parts]),
        Ragged(np.concatenate([part.slots.values for part in parts]), offsets),
        np.concatenate([part.amounts for part in parts]),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    bound: SampleBound = SampleBound(3000, 24 << 20),
    rank: int = 8,
    steps: int = 400,
) -> FactorisationMachine:
    """Minimise logistic loss with AdaGrad on a sample of labelled documents limited by ``bound``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. ``metadata`` lists SQL expressions over
    ``docs`` whose values, including NULL, are treated as categorical features. If there are no
    labelled documents, the model always scores 0.5.
    """
    input_df = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    sample = labelled_sample(input_df, labels, bound)
    features = _extract_sample_features(sample)
    targets = sample["label"].to_numpy()
    statistics = (
        features.statistics
        if len(sample)
        else np.zeros((1, features.statistics.shape[1]))
    )
    parameters = np.zeros(
        (1 + rank, _HASHED_SLOTS + statistics.shape[1] + 1), np.float32
    )
    std = np.maximum(statistics.std(axis=0), 0.02)
    model = FactorisationMachine(
        parameters, statistics.mean(axis=0), std, tuple(metadata)
    )
    if not len(sample):
        return model

    rng = np.random.default_rng(0)
    parameters[1:] = rng.normal(0, _INIT_SCALE, parameters[1:].shape)
    squared_grad_sums = np.ones_like(parameters)
    weights = sample_weights(sample)
    for _ in range(steps):
        batch_idx = rng.integers(len(sample), size=_BATCH_DOCUMENTS)
        doc_idx, columns, values = model.inputs(features.take(batch_idx))
        log_odds, log_odds_grads = model.evaluate(doc_idx, columns, values)
        errors = (sigmoid(log_odds) - targets[batch_idx]) * weights[batch_idx]
        active, inverse = np.unique(columns, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, row) for row in log_odds_grads * errors[doc_idx]]
        )
        gradient += _WEIGHT_DECAY * _BATCH_DOCUMENTS * parameters[:, active]
        squared_grad_sums[:, active] += gradient**2
        parameters[:, active] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[:, active])
        )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text and metadata. No shuffle.

    NULL and empty texts have no word features but are still scored on their statistics. Duplicate
    rows are preserved and get identical scores. An existing ``score`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str], metadata: pa.Array) -> Columns:
        local_model = broadcast_model.value
        log_odds, _ = local_model.evaluate(
            *local_model.inputs(extract_features(texts, metadata))
        )
        return {"score": sigmoid(log_odds)}

    return annotate(docs, score_batch, "score double", _hash_metadata(model.metadata))
