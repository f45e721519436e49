"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and per-language lexicon entries.
Learned transition scores link adjacent words, and forward-backward computes per-word marginals,
so code-switched text is labelled span by span (King and Abney, "Labeling the
languages of words in mixed-language documents using weakly supervised methods", NAACL 2013).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.batches import SLICE_BYTES, Columns, annotate, build_struct_list_array
from landfall.llm.crf import Posterior
from landfall.llm.ragged import Ragged, run_starts, hash_int64
from landfall.llm.sampling import SampleBound, collect_texts, stratified_sample
from landfall.llm.text import LETTER, MARK, Spans, Texts, WordCache, window_hashes

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"
_FEATURE_SLOTS = 1 << 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)
_LEXICON_WORDS = 2000
_EXCERPT_CHARS = 500
_MAX_FRAGMENT_WORDS = 48
_FRAGMENTS_PER_CHAIN = 3
_FRAGMENTS_PER_STEP = 384
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: hashed feature weights per language, and language transition weights.

    ``lexicon`` maps the hash of a frequent word to a code for the languages it is frequent in.
    """

    languages: tuple[str, ...]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and weight slot of every active feature."""
        all_indices = np.arange(len(words))
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        active = [
            (all_indices, self.lexicon.reindex(words.hashes(), fill_value=0).to_numpy())
        ]
        remaining = np.repeat(ends, words.lengths) - np.arange(len(words.values))
        for length in sorted({*_AFFIX_LENGTHS, *_NGRAM_LENGTHS}):
            ngrams = window_hashes(words.values, length)
            if length in _NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(remaining >= length)
                active.append((words.owners[valid_starts], ngrams[valid_starts]))
            if length in _AFFIX_LENGTHS:
                long_enough = all_indices[words.lengths >= length]
                active.append(
                    (long_enough, hash_int64(ngrams[starts[long_enough]] + 1))
                )
                active.append(
                    (long_enough, hash_int64(ngrams[ends[long_enough] - length] + 2))
                )
        word_indices, hashes = map(np.concatenate, zip(*active))
        return word_indices, hashes & (_FEATURE_SLOTS - 1)

    def emissions(self, word_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute each word's emission score per language from the output of ``features``."""
        return np.column_stack(
            [np.bincount(word_indices, row[slots]) for row in self.weights]
        )

    @cached_property
    def remembered_emissions(self) -> WordCache:
        """Cache of the trained ``emissions`` for text slices, computed once per distinct word."""
        return WordCache(
            lambda words: self.emissions(*self.features(words)), len(self.languages)
        )


def _find_words(batch: Texts) -> Spans:
    """Find runs of letters and combining marks, skipping texts that contain no letters."""
    text_has_letter = np.repeat(
        batch.count(batch.has(LETTER)) > 0, np.diff(batch.offsets)
    )
    return batch.runs(batch.has(LETTER | MARK) & text_has_letter)


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> pd.Series:
    counts = (
        pd.DataFrame({"word": hashes, "label": labels})
        .groupby(["label", "word"])
        .size()
    )
    frequent = counts[counts > 2].sort_values(ascending=False, kind="stable")
    top_words = frequent.groupby("label").head(_LEXICON_WORDS).reset_index()
    codes = pd.Series(
        hash_int64(top_words["label"].to_numpy()) >> 16, top_words["word"].to_numpy()
    )
    return codes.groupby(level=0).sum()


def _build_code_switched_chains(
    excerpt_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build code-switched chains from random fragments of the excerpts at the given word offsets.

    Returns the chains' word indices and a mask of chain starts. Many fragments are only one or two
    words long, so that the feature weights learn to classify a word without context.
    """
    sizes = np.diff(excerpt_offsets)
    sampled = rng.choice(np.flatnonzero(sizes), _FRAGMENTS_PER_STEP)
    target_lengths = (_MAX_FRAGMENT_WORDS ** rng.random(len(sampled))).astype(np.int64)
    lengths = np.minimum(target_lengths, sizes[sampled])
    relative_starts = rng.integers(sizes[sampled] - lengths + 1)
    fragments = Ragged.ranges(excerpt_offsets[sampled] + relative_starts, lengths)
    is_chain_start = np.zeros(len(fragments.values), bool)
    is_chain_start[fragments.offsets[:-1:_FRAGMENTS_PER_CHAIN]] = True
    return fragments.values, is_chain_start


def _compute_gradients(
    model: LanguageModel, words: Ragged, labels: np.ndarray, is_chain_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the chains' log-likelihood: observed minus expected counts."""
    word_idx, slots = model.features(words)
    posterior = Posterior(
        model.emissions(word_idx, slots), model.transitions, is_chain_start
    )
    one_hot = np.eye(len(model.languages))[labels]
    residuals = one_hot - posterior.marginals()
    non_start_idx = np.flatnonzero(~is_chain_start)
    return (
        np.stack(
            [
                np.bincount(slots, column[word_idx], _FEATURE_SLOTS)
                for column in residuals.T
            ]
        ),
        one_hot[non_start_idx - 1].T @ one_hot[non_start_idx]
        - posterior.transition_counts(),
    )


def _fit(texts: list[str], langs: list[str], steps: int) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched chains with AdaGrad."""
    languages, text_labels = np.unique(np.array(langs, object), return_inverse=True)
    batch = Texts(texts)
    spans = _find_words(batch)
    words = batch.spell(spans)
    labels = text_labels[spans.owners()]
    model = LanguageModel(
        tuple(languages),
        _build_lexicon(words.hashes(), labels),
        np.zeros((len(languages), _FEATURE_SLOTS), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
    rng = np.random.default_rng(0)
    for _ in range(steps if len(words) else 0):
        indices, is_chain_start = _build_code_switched_chains(spans.offsets, rng)
        gradients = _compute_gradients(
            model, words.take(indices), labels[indices], is_chain_start
        )
        for parameter, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def fit_language_model(
    docs: DataFrame, bound: SampleBound = SampleBound(1000, 4 << 20), steps: int = 100
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of mostly monolingual documents.

    Training uses a sample of excerpts taken at random offsets, limited by ``bound``. Rows with no
    language or no letters are ignored, and duplicates count once. If there are no usable rows,
    the model has no languages.
    """
    start_expr = (
        f"1 + pmod(xxhash64(text), greatest(length(text) - {_EXCERPT_CHARS}, 1))"
    )
    excerpts_df = docs.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "CAST(lang AS string) AS label",
        f"substr(text, {start_expr}, {_EXCERPT_CHARS}) AS text",
    )
    sample = collect_texts(
        stratified_sample(excerpts_df, "text", bound.rows_per_class), bound
    )
    return _fit(sample["text"].to_pylist(), sample["label"].to_pylist(), steps)


def _label_texts(texts: list[str], model: LanguageModel) -> Columns:
    batch = Texts(texts)
    spans = _find_words(batch)
    if not model.languages or not len(spans.starts):
        defaults = {"lang_pred": UNDETERMINED, "score": 0, "lang_spans": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    text_idx = spans.owners()
    is_chain_start = run_starts(text_idx)
    emissions = model.remembered_emissions(batch.lowered, spans.starts, spans.ends)
    marginals = Posterior(emissions, model.transitions, is_chain_start).marginals()

    word_counts = np.diff(spans.offsets)
    totals = np.column_stack(
        [np.bincount(text_idx, column, len(texts)) for column in marginals.T]
    )
    shares = np.round(totals / np.maximum(word_counts, 1)[:, None], 9)
    names = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=1)
    first_word_idx = np.flatnonzero(is_chain_start | run_starts(labels))
    last_word_idx = np.append(first_word_idx[1:], len(labels)) - 1
    text_offsets = batch.offsets[text_idx[first_word_idx]]
    return {
        "lang_pred": names.take(
            np.where(word_counts > 0, shares.argmax(axis=1), len(names) - 1)
        ),
        "score": shares.max(axis=1),
        "lang_spans": build_struct_list_array(
            np.searchsorted(first_word_idx, spans.offsets),
            start=spans.starts[first_word_idx] - text_offsets,
            end=spans.ends[last_word_idx] - text_offsets,
            lang=names.take(labels[first_word_idx]),
        ),
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's main language ``lang_pred``, ``score`` and ``lang_spans`` without a shuffle.

    The score is the expected fraction of words in the main language; ties are broken by language
    name. Each span is a run of words with the same most likely language. A text that is NULL or
    has no letters is labelled ``und`` with score 0 and no spans, as is every text if the model has
    no languages. Each text is a single chain, regardless of length. Duplicate rows are preserved,
    and input columns with these three names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: _label_texts(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        slice_bytes=32 * SLICE_BYTES // max(len(model.languages), 16),
    )
