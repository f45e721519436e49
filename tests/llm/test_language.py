"""Tests for language identification."""

from itertools import pairwise, product

import numpy as np
import pytest

from landfall.llm.crf import Posterior
from landfall.llm.language import fit_language_model, identify_languages
from landfall.llm.queries import document_languages
from landfall.llm.tables import read_corpus
from tests.llm.corpus import (
    SYLLABLES,
    check_operator_on_edge_cases,
    make_documents,
    prose,
    table,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(60, seed, lang), lang) for lang in SYLLABLES for seed in range(20)]
    invalid_rows = [(None, "ka"), ("123", "none"), (prose(60, 1, "vö"), None)]
    return fit_language_model(
        table(spark, rows + rows[:3] + invalid_rows, LABELLED_SCHEMA), steps=30
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([1, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=7):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(path), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            emissions[range(7), path].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[range(7), path] += weight
        for label_pair in label_pairs:
            transition_counts[label_pair] += weight
    posterior = Posterior(emissions, transitions, start_mask)
    assert posterior.marginals() == pytest.approx(marginals / marginals[0].sum())
    assert posterior.transition_counts() == pytest.approx(
        transition_counts / marginals[0].sum()
    )


def test_evidence_propagates_across_blocks():
    emissions = np.zeros((1000, 2))
    emissions[500] = [40, 0]
    marginals = Posterior(emissions, 8 * np.eye(2), np.arange(1000) == 0).marginals()
    expected = (1 + np.tanh(4) ** np.abs(np.arange(1000) - 500)) / 2
    assert marginals[:, 0] == pytest.approx(expected)


def test_learned_self_transitions_score_higher_than_language_switches(model):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (
        model.transitions.diagonal().min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_code_switched_text_is_labelled_per_span(spark, model):
    word_counts = {"ka": 30, "vö": 6, "лю": 4}
    segments = [(prose(count, 99, lang), lang) for lang, count in word_counts.items()]
    text = ", ".join(segment for segment, _ in segments)
    row = identify_languages(make_documents(spark, [text]), model).first()
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.75, abs=0.02))


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{prose(40_000, 1, 'ka')} {prose(60_000, 2, 'vö')}"
    row = identify_languages(make_documents(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("vö", pytest.approx(0.6, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    output_columns = ("lang_pred", "score", "lang_spans")
    rows = check_operator_on_edge_cases(
        spark, lambda docs: identify_languages(docs, model), *output_columns
    )
    for text, row in rows.items():
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("ka ki", "ka")], ("ka", 1))]
)
def test_fits_model_on_zero_or_one_language(spark, rows, expected):
    trivial_model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), steps=2)
    row = identify_languages(make_documents(spark, ["anything"]), trivial_model).first()
    assert (row.lang_pred, row.score) == expected


def test_breaks_ties_by_language_name(spark):
    untrained_model = fit_language_model(
        table(spark, [("x", "b"), ("y", "a")], LABELLED_SCHEMA), steps=0
    )
    row = identify_languages(make_documents(spark, ["z"]), untrained_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_held_out_accuracy(spark, larger_sample_dir):
    ground_truth_df = read_corpus(spark, larger_sample_dir, "documents")
    held_out_df = (
        document_languages(spark, larger_sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
