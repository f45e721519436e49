"""Tests for the toxicity classifier. The toxic sentences are synthetic test data."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landfall.llm.linear import fit_logistic, fit_svm, sigmoid
from landfall.llm.queries import document_toxicity
from landfall.llm.string_kernel import (
    DEGREE,
    MAX_SKIPS,
    SKIP_FACTOR,
    SUBSEQUENCE_LENGTH,
    Landmarks,
)
from landfall.llm.tables import read_corpus
from landfall.llm.text import spell
from landfall.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    check_operator_on_edge_cases,
    collect_by_doc_id,
    make_documents,
    prose,
)

INSULTS = ["idiot", "numbskull", "blockhead"]
NON_TOXIC_WORDS = ["pilot", "friend", "nurse", "blacksmith", "genius", "editor"]
SENTENCE_TEMPLATES = [
    "You are such a {}.",
    "What a {} you were today!",
    "Only a {} would say that",
    "Hi, {}",
]


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        template.format(word)
        for word in INSULTS + NON_TOXIC_WORDS
        for template in SENTENCE_TEMPLATES
    ]
    docs = make_documents(spark, sentences + [prose(20, seed) for seed in range(10)])
    num_toxic = len(INSULTS) * len(SENTENCE_TEMPLATES)
    return fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"int(doc_id < {num_toxic}) AS label")
    )


def _brute_force_kernel(first, second):
    def extract_features(word):
        features, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
            if (skips := indices[-1] - indices[0] + 1 - len(indices)) <= MAX_SKIPS:
                features["".join(padded[i] for i in indices)] += SKIP_FACTOR**skips
        return features

    a = extract_features(first)
    b = extract_features(second)
    cosine = (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    return cosine**DEGREE


def test_kernel_matches_brute_force_and_is_exact_at_landmarks():
    landmark_words = ["idiot", "banana", "aaaaaa", "i"]
    words = ["idxiot", "bananas", "a", "élan", "aaa"]
    landmarks = Landmarks(spell(landmark_words))
    expected = np.array(
        [
            [_brute_force_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.similarities(spell(words)) == pytest.approx(expected, abs=1e-5)
    left, right = (
        landmarks.similarities(spell(w)) @ landmarks.whitening
        for w in (words, landmark_words)
    )
    assert left @ right.T == pytest.approx(expected, abs=1e-5)


def test_solvers_converge_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    costs = rng.uniform(0.5, 20, 200)
    labels = (features[:, 0] + rng.normal(0, 0.3, 200) > 0.5).astype(int)
    design_matrix = np.column_stack([features, np.ones(200)])
    signs = 2 * labels - 1
    weights = np.append(*fit_svm(features, labels, costs))
    hinge_losses = (1 - signs * (design_matrix @ weights)).clip(0)
    assert weights == pytest.approx(design_matrix.T @ (costs * signs * hinge_losses))
    weights = np.append(*fit_logistic(features, labels, costs))
    assert weights == pytest.approx(
        design_matrix.T @ (costs * (labels - sigmoid(design_matrix @ weights)))
    )


def test_flags_obfuscated_insults_but_not_benign_words(spark, model):
    toxic = [
        "IDIOT",
        "i d i o t",
        "i.d.i.o.t",
        "num*bskull",
        "idiiot",
        "blockxhead",
        "nummbskull",
    ]
    benign = ["pilot", "idea", "number", "block of flats", "good person"]
    docs = make_documents(spark, [f"So, you {word} there." for word in toxic + benign])
    rows = collect_by_doc_id(score_toxicity(docs, model))
    assert [
        word for doc_id, word in enumerate(toxic + benign) if rows[doc_id].score >= 0.5
    ] == toxic


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = f"{prose(100_000, 1)}. Hi, friend!"
    texts = [f"{clean_text} What a blockhead you are.\nBye", clean_text]
    rows = collect_by_doc_id(score_toxicity(make_documents(spark, texts), model))
    assert rows[0].score > 0.5 > rows[1].score and rows[1].toxic_sentences == []
    (span,) = rows[0].toxic_sentences
    assert texts[0][span.start : span.end] == "What a blockhead you are."


def test_learns_recurring_stem_from_single_toxic_document(spark):
    toxic_text = ". ".join(
        f"{prose(12, seed)} {insult} {prose(12, seed + 10)}"
        for seed, insult in enumerate(["dimwit", "dimwits", "dimwitted", "dimwittery"])
    )
    docs = make_documents(
        spark,
        [f"Quince jelly. {toxic_text}", *(prose(80, seed) for seed in range(20, 30))],
    )
    fitted_model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id = 0) AS label")
    )
    rows = collect_by_doc_id(
        score_toxicity(
            make_documents(spark, ["You dimwit.", "Quince jelly."]), fitted_model
        )
    )
    assert [len(rows[doc_id].toxic_sentences) for doc_id in range(2)] == [1, 0]


def test_edge_case_documents_are_not_flagged(spark, model):
    rows = check_operator_on_edge_cases(
        spark, lambda df: score_toxicity(df, model), "score", "toxic_sentences"
    )
    assert all(
        0 <= row.score < 0.5 and not row.toxic_sentences for row in rows.values()
    )


@pytest.mark.parametrize("label", ["NULL", "0", "1", "int(text IS NULL)"])
def test_scores_are_constant_when_a_class_has_no_training_words(spark, label):
    docs = make_documents(spark, ["you idiot", "hello", None])
    constant_model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"{label} AS label")
    )
    assert (
        len({row.score for row in score_toxicity(docs, constant_model).collect()}) == 1
    )


def test_held_out_accuracy_from_document_labels(spark, larger_sample_dir):
    labels_df = read_corpus(spark, larger_sample_dir, "labels")
    held_out_df = (
        document_toxicity(spark, larger_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.05 and positive_rates[1] >= 0.6
