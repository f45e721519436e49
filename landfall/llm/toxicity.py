"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The SVM is trained on labelled sentences. A sentence is scored by its highest-margin *token*: a
word, or letters separated by punctuation or spaces, as in ``id.i.ot`` and ``i d i o t``. An insult
therefore has the same weight regardless of text length, and the kernel tolerates inserted letters.
All tokens of a clean sentence must lie outside the margin, but only one token of a toxic sentence
(Andrews, Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning",
NeurIPS 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.batches import (
    SLICE_BYTES,
    Columns,
    annotate,
    build_struct_list_array,
    iter_text_slices,
)
from landfall.llm.linear import fit_logistic, fit_svm, sigmoid
from landfall.llm.ragged import Ragged, SliceHasher, lengths_to_offsets, run_starts
from landfall.llm.sampling import SampleBound, labelled_sample, sample_weights
from landfall.llm.string_kernel import Landmarks
from landfall.llm.text import LETTER, SPACE, Texts, WordCache, window_hashes

_RESULT_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, margin: double>>"
)
_MAX_SPELLING_LENGTH = 24
_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCES_PER_TEXT = 4
_FULL_EVIDENCE_OCCURRENCES = 4
_TOP_K_SPELLINGS = 3
_MINING_PASSES = 3
_NEGATIVES_PER_PASS = 3000
_SVM_COST = 10.0
_AUGMENTATION_COST = 1.0
_AUGMENTED_SAMPLES = 1000
_SINGLE_SENTENCE_WEIGHT = 0.25


def _find_group_bounds(is_group_start: np.ndarray, min_size: int) -> np.ndarray:
    """Return the start and exclusive end index of each group of at least ``min_size`` words."""
    boundaries = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    selected = np.flatnonzero(np.diff(boundaries) >= min_size)
    return np.stack([boundaries[selected], boundaries[selected + 1]])


class _Spellings:
    """A batch of texts split into ``sentences`` and lower-case, letter-only tokens.

    Token ``i`` is ``letters[starts[i]:ends[i]]``; ``sentence`` and ``text`` hold the indices of its
    sentence and text. Tokens over the maximum length are split into overlapping windows.
    """

    def __init__(self, texts: list[str]) -> None:
        batch = Texts(texts)
        is_letter = batch.has(LETTER)
        is_space = batch.has(SPACE)
        is_sentence_end = batch.among("\n") | (
            is_space & np.roll(batch.among(".!?"), 1)
        )
        self.sentences = batch.runs(~is_sentence_end)
        self.origins = batch.offsets
        words = batch.runs(is_letter)
        letters = batch.spell(words)
        sentence_ids = np.searchsorted(self.sentences.starts, words.starts, "right") - 1
        is_single = letters.lengths == 1
        group_starts, group_ends = np.hstack(
            [
                _find_group_bounds(np.ones(len(letters), bool), 1),
                # Words separated only by punctuation or digits.
                _find_group_bounds(run_starts(np.cumsum(is_space)[words.starts]), 2),
                # Consecutive single-letter words.
                _find_group_bounds(
                    run_starts(sentence_ids) | ~is_single | ~np.roll(is_single, 1), 3
                ),
            ]
        )
        starts = letters.offsets[group_starts]
        ends = letters.offsets[group_ends]
        stride = _MAX_SPELLING_LENGTH // 2
        window_counts = np.maximum((ends - starts - 1) // stride, 1)
        windows = Ragged.ranges(np.zeros_like(starts), window_counts)

        self.letters = letters.values
        self.starts = starts[windows.owners] + stride * windows.values
        self.ends = np.minimum(self.starts + _MAX_SPELLING_LENGTH, ends[windows.owners])
        self.sentence = sentence_ids[group_starts[windows.owners]]
        self.text = self.sentences.owners()[self.sentence]


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM that scores a token as a weighted sum of its landmark similarities plus a bias."""

    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None
    bias: float = -1.0

    def margins(self, tokens: Ragged) -> np.ndarray:
        """Return the decision value of each token. Positive values indicate toxicity."""
        if self.landmarks is None:
            return np.full(len(tokens), self.bias)
        return self.landmarks.weighted_sums(tokens, self.coefficients) + self.bias

    @cached_property
    def remembered_margins(self) -> WordCache:
        """Cached ``margins`` for slices of a text's letters, computed once per distinct token."""
        return WordCache(self.margins)


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM with a logistic calibration from a text's top-k margins to a probability."""

    machine: KernelMachine
    slopes: np.ndarray
    intercept: float


def _top_k_margins(text_ids: np.ndarray, margins: np.ndarray, count: int) -> np.ndarray:
    """Return the top-k token margins for each of ``count`` texts, plus 1 and clipped to [0, 2]."""
    candidates = np.flatnonzero(margins > -1)
    order = candidates[np.lexsort((-margins[candidates], text_ids[candidates]))]
    ranks = np.arange(len(order)) - np.searchsorted(text_ids[order], text_ids[order])
    in_top_k = ranks < _TOP_K_SPELLINGS
    top_margins = np.zeros((count, _TOP_K_SPELLINGS))
    top_margins[text_ids[order[in_top_k]], ranks[in_top_k]] = (
        np.minimum(margins[order[in_top_k]], 1) + 1
    )
    return top_margins


def _tokenize_sample(sample: pa.Table) -> tuple[Ragged, pd.DataFrame]:
    """Return distinct tokens and each occurrence's ``text``, ``sentence`` and token ``number``."""
    id_by_hash: dict[int, int] = {}
    letters = [np.empty(0, "<u4")]
    lengths = [np.empty(0, np.int64)]
    occurrences = [np.empty((0, 3), np.int32)]
    text_offset = 0
    sentence_offset = 0
    for texts, _ in (
        text_slice
        for batch in sample.to_batches()
        for text_slice in iter_text_slices(batch)
    ):
        tokenized = _Spellings(texts)
        hashes = SliceHasher(tokenized.letters)(tokenized.starts, tokenized.ends)
        unique_hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_new_id = len(id_by_hash)
        token_ids = np.array(
            [id_by_hash.setdefault(h, len(id_by_hash)) for h in unique_hashes.tolist()],
            int,
        )
        new_indices = first_indices[token_ids >= first_new_id]
        new_tokens = Ragged.cut(
            tokenized.letters,
            tokenized.starts[new_indices],
            tokenized.ends[new_indices],
        )
        letters.append(new_tokens.values)
        lengths.append(new_tokens.lengths)
        columns = [
            tokenized.text + text_offset,
            tokenized.sentence + sentence_offset,
            token_ids[inverse],
        ]
        occurrences.append(np.column_stack(columns).astype(np.int32))
        text_offset += len(texts)
        sentence_offset += len(tokenized.sentences.starts)
    tokens = Ragged(
        np.concatenate(letters), lengths_to_offsets(np.concatenate(lengths))
    )
    return tokens, pd.DataFrame(
        np.concatenate(occurrences), columns=["text", "sentence", "number"]
    )


def _iter_grouping_keys(tokens: Ragged) -> Iterator[np.ndarray]:
    """Yield keys that group potentially related tokens: by exact token, then by prefix."""
    starts = tokens.offsets[:-1]
    ends = tokens.offsets[1:]
    yield np.arange(len(tokens))
    hasher = SliceHasher(tokens.values)
    for length in _STEM_LENGTHS:
        yield pd.factorize(hasher(starts, np.minimum(starts + length, ends)))[0]


def _toxicity_log_likelihood_ratios(
    tokens: Ragged, occurrences: pd.DataFrame, labels: np.ndarray
) -> np.ndarray:
    """Return a log-likelihood ratio for how specific each token, or its stem, is to toxic texts.

    Occurrences in toxic texts are deduplicated by trigram context. Otherwise every rare word in a
    heavily duplicated toxic document would score highly. Distinct occurrences within one text do
    accumulate, up to a cap, because abusive words recur within a text and incidental ones don't.
    This separates the two even in a language with only one or two toxic texts.
    """
    max_ratios = np.zeros(len(tokens))
    base_rate = labels[occurrences["text"]].mean()
    contexts = window_hashes(np.pad(occurrences["number"], 1), 3)
    is_informative = ~pd.Series(contexts).duplicated() | (
        labels[occurrences["text"]] == 0
    )
    token_ids, text_ids = (
        occurrences.loc[is_informative, column].to_numpy()
        for column in ("number", "text")
    )
    for group_keys in _iter_grouping_keys(tokens):
        pairs, counts = np.unique(
            group_keys[token_ids] * len(labels) + text_ids, return_counts=True
        )
        pair_keys, pair_text_ids = np.divmod(pairs, len(labels))
        capped_counts = np.minimum(counts, _FULL_EVIDENCE_OCCURRENCES)
        toxic_counts = np.bincount(
            pair_keys, capped_counts * labels[pair_text_ids], len(group_keys)
        )
        clean_counts = (
            np.bincount(pair_keys, capped_counts, len(group_keys)) - toxic_counts
        )
        # Alternative hypothesis: the token or stem is at least 50 times less likely in clean text.
        alt_rate = base_rate / (base_rate + (1 - base_rate) / 50)
        ratios = toxic_counts * np.log(alt_rate / base_rate) + clean_counts * np.log(
            (1 - alt_rate) / (1 - base_rate)
        )
        max_ratios = np.maximum(max_ratios, ratios[group_keys])
    return max_ratios


def _select_toxic_sentences(
    occurrences: pd.DataFrame, token_scores: np.ndarray
) -> pd.DataFrame:
    """Propagate each toxic text's label to its top sentence and a few other high-scoring ones.

    Returns the highest-scoring token occurrence in each selected sentence. A single-sentence text
    keeps its label.
    """
    ranked = occurrences.assign(suspicion=token_scores[occurrences["number"]])
    ranked = ranked.sort_values("suspicion", ascending=False, kind="stable")
    candidates = (
        ranked.drop_duplicates("sentence").groupby("text").head(_SENTENCES_PER_TEXT)
    )
    return candidates[
        ~candidates.duplicated("text")
        | (candidates["suspicion"] > np.log(len(token_scores)))
    ]


def _insert_random_letter(tokens: Ragged, rng: np.random.Generator) -> Ragged:
    """Insert one letter, sampled from all tokens, at a random non-initial position in each."""
    positions = tokens.offsets[:-1] + 1 + rng.integers(tokens.lengths)
    letters = np.insert(
        tokens.values, positions, rng.choice(tokens.values, len(positions))
    )
    return Ragged(letters, lengths_to_offsets(tokens.lengths + 1))


def _fit_kernel_machine(
    tokens: Ragged, toxic_counts: pd.Series, clean_counts: pd.Series, num_landmarks: int
) -> KernelMachine:
    """Fit the SVM from token counts, indexed by token ID and ordered most informative first."""
    rng = np.random.default_rng(0)
    candidate_ids = pd.unique(
        np.concatenate(
            [toxic_counts.index[: 3 * num_landmarks // 4], clean_counts.index]
        )
    )
    basis = Landmarks(tokens.take(candidate_ids[:num_landmarks]))
    augment_ids = rng.choice(
        toxic_counts.index,
        min(_AUGMENTED_SAMPLES, 8 * toxic_counts.sum()),
        p=toxic_counts / toxic_counts.sum(),
    )
    groups = [
        (
            tokens.take(toxic_counts.index.to_numpy()),
            1,
            _SVM_COST * np.sqrt(toxic_counts),
        ),
        (
            _insert_random_letter(tokens.take(augment_ids), rng),
            1,
            np.full(len(augment_ids), _AUGMENTATION_COST),
        ),
        (
            tokens.take(clean_counts.index.to_numpy()),
            0,
            _SVM_COST * np.sqrt(clean_counts),
        ),
    ]
    weights, bias = fit_svm(
        np.concatenate(
            [basis.similarities(words) @ basis.whitening for words, _, _ in groups]
        ),
        np.concatenate([np.full(len(words), label) for words, label, _ in groups]),
        np.concatenate([costs for _, _, costs in groups]),
    )
    return KernelMachine(basis, basis.whitening @ weights, bias)


def _train_with_hard_negatives(
    tokens: Ragged, occurrences: pd.DataFrame, labels: np.ndarray, num_landmarks: int
) -> tuple[KernelMachine, np.ndarray]:
    """Return the fitted SVM and its margins, adding the top-scoring clean tokens on each pass."""
    in_toxic_text = labels[occurrences["text"]] == 1
    svm = KernelMachine()
    if in_toxic_text.all() or not in_toxic_text.any():
        return svm, svm.margins(tokens)
    positives = _select_toxic_sentences(
        occurrences[in_toxic_text],
        _toxicity_log_likelihood_ratios(tokens, occurrences, labels),
    )
    candidates = occurrences[occurrences["sentence"].isin(positives["sentence"])]
    clean_counts = occurrences["number"][~in_toxic_text].value_counts()
    negatives = clean_counts.head(_NEGATIVES_PER_PASS)
    for _ in range(_MINING_PASSES):
        svm = _fit_kernel_machine(
            tokens, positives["number"].value_counts(), negatives, num_landmarks
        )
        margins = svm.margins(tokens)
        descending_order = np.argsort(-margins[candidates["number"]], kind="stable")
        positives = candidates.iloc[descending_order].drop_duplicates("sentence")
        hard_negative_ids = clean_counts.index[
            np.argsort(-margins[clean_counts.index], kind="stable")
        ]
        negatives = clean_counts[
            hard_negative_ids[:_NEGATIVES_PER_PASS].union(negatives.index, sort=False)
        ]
    return svm, margins


def _calibrate(
    top_margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic calibration on the texts' top-k margins.

    Toxic texts with a positive margin are also included with only their top token, since that
    sentence is toxic by itself. Otherwise, if every toxic text contained several insults, the model
    would learn that a single insult is harmless.
    """
    is_true_positive = (labels == 1) & (top_margins[:, 0] > 1)
    top_margin_only = top_margins[is_true_positive] * (np.arange(_TOP_K_SPELLINGS) == 0)
    return fit_logistic(
        np.concatenate([top_margins, top_margin_only]),
        np.concatenate([labels, labels[is_true_positive]]),
        np.concatenate([weights, _SINGLE_SENTENCE_WEIGHT * weights[is_true_positive]]),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    bound: SampleBound = SampleBound(),
    landmarks: int = 256
) -> ToxicityModel:
    """Train on a sample, limited by ``bound``, of texts whose ``doc_id`` has a ``label`` of 0 or 1.

    The texts may be single sentences or whole documents. All sentences of a clean document are
    treated as clean; in a toxic document, the sentences with the tokens most specific to toxic
    texts are treated as toxic. If either class has no words, every text gets the same score.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, bound)
    sample_labels = sample["label"].to_numpy()
    tokens, occurrences = _tokenize_sample(sample)
    svm, margins = _train_with_hard_negatives(
        tokens, occurrences, sample_labels, landmarks
    )
    top_margins = _top_k_margins(
        occurrences["text"].to_numpy(), margins[occurrences["number"]], len(sample)
    )
    return ToxicityModel(
        svm, *_calibrate(top_margins, sample_labels, sample_weights(sample))
    )


def _score_texts(texts: list[str], model: ToxicityModel) -> Columns:
    tokenized = _Spellings(texts)
    (margins,) = model.machine.remembered_margins(
        tokenized.letters, tokenized.starts, tokenized.ends
    ).T
    top_margins = _top_k_margins(tokenized.text, margins, len(texts))
    sentence_margins = np.zeros(len(tokenized.sentences.starts))
    np.maximum.at(sentence_margins, tokenized.sentence, margins)
    toxic_indices = np.flatnonzero(sentence_margins)
    text_offsets = tokenized.origins[tokenized.sentences.owners()[toxic_indices]]
    return {
        "score": sigmoid((top_margins * model.slopes).sum(axis=1) + model.intercept),
        "toxic_sentences": build_struct_list_array(
            np.searchsorted(toxic_indices, tokenized.sentences.offsets),
            start=tokenized.sentences.starts[toxic_indices] - text_offsets,
            end=tokenized.sentences.ends[toxic_indices] - text_offsets,
            margin=sentence_margins[toxic_indices],
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``toxic_sentences`` without a shuffle.

    Every sentence is scored, regardless of text length. NULL and empty texts have no toxic
    sentences and get the score of a fully clean text. Identical texts get identical scores,
    duplicate rows are preserved, and input columns with these two names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: _score_texts(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        slice_bytes=2 * SLICE_BYTES,
    )
