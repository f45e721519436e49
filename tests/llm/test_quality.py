"""Tests for the document quality classifier."""

from itertools import combinations

import numpy as np
import pytest

from landfall.llm.quality import FactorisationMachine, fit_quality_model, score_quality
from landfall.llm.queries import document_quality
from landfall.llm.tables import read_corpus
from tests.llm.corpus import (
    check_operator_on_edge_cases,
    collect_by_doc_id,
    make_documents,
    prose,
    table,
)


def _make_corrupted_prose(count, seed):
    """Generate low-quality text by inserting symbols between words."""
    return prose(count, seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(_make_corrupted_prose, prose)[i % 2](10 + i, i) for i in range(80)]
    )
    return fit_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), steps=60
    )


def test_linear_time_score_and_gradients_match_pairwise_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    values = rng.normal(size=6)

    def score_pairwise(p):
        pairs = combinations(range(6), 2)
        return p[0] @ values + sum(
            p[1:, i] @ p[1:, j] * values[i] * values[j] for i, j in pairs
        )

    fm = FactorisationMachine(parameters, np.zeros(0), np.zeros(0), ())
    log_odds, gradients = fm.evaluate(np.zeros(6, int), np.arange(6), values)
    assert log_odds == pytest.approx([score_pairwise(parameters)])
    deltas = np.eye(24).reshape(24, 4, 6)
    assert gradients.ravel() == pytest.approx(
        [score_pairwise(parameters + delta) - log_odds[0] for delta in deltas]
    )


def test_learns_word_metadata_interaction_that_linear_model_cannot(spark):
    rows = [(i, ("buy", "read")[i % 2], ("shop", None)[i // 2 % 2]) for i in range(40)]
    docs = table(spark, rows, "doc_id bigint, text string, site string")
    labels = docs.selectExpr("doc_id", "int((text = 'buy') = (site IS NULL)) AS label")

    def compute_accuracy(rank):
        scored_df = score_quality(
            docs, fit_quality_model(docs, labels, ["site"], rank=rank)
        )
        return scored_df.join(labels, "doc_id").where(
            "int(score >= 0.5) = label"
        ).count() / len(rows)

    assert compute_accuracy(rank=0) <= 0.75 and compute_accuracy(rank=4) == 1


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [
        f"{prose(2000, 1)} {_make_corrupted_prose(90_000, 2)}",
        f"{_make_corrupted_prose(2000, 1)} {prose(90_000, 2)}",
    ]
    rows = collect_by_doc_id(score_quality(make_documents(spark, texts), model))
    assert rows[0].score < 0.5 < rows[1].score


def test_handles_edge_case_rows(spark, model):
    rows = check_operator_on_edge_cases(
        spark, lambda docs: score_quality(docs, model), "score"
    )
    assert (
        all(0 <= row.score <= 1 for row in rows.values())
        and rows[None].score == rows[""].score
    )


def test_fits_model_on_empty_or_single_class_labels(spark):
    docs = make_documents(spark, ["some words", None])
    labels = docs.selectExpr("doc_id", "1 AS label")
    assert (
        score_quality(docs, fit_quality_model(docs, labels.limit(0))).first().score
        == 0.5
    )
    assert (
        score_quality(docs, fit_quality_model(docs, labels, steps=20)).first().score
        > 0.5
    )


def test_held_out_accuracy_in_both_classes(spark, larger_sample_dir):
    labels = read_corpus(spark, larger_sample_dir, "labels")
    held_out_df = (
        document_quality(spark, larger_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.95
