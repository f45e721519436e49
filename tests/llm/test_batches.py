"""Tests for ragged arrays, word segmentation and sampling of classifier training data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.batches import iter_text_slices
from landfall.llm.ragged import Ragged
from landfall.llm.sampling import (
    SampleBound,
    stratified_sample,
    labelled_sample,
    sample_weights,
)
from landfall.llm.text import LETTER, Texts
from tests.llm.corpus import make_documents, table


@given(st.lists(st.none() | st.lists(st.integers(0, 3), max_size=6), max_size=8))
@settings(deadline=None)
def test_ragged_rows_behave_like_lists(lists):
    ragged = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int64())))
    rows = [row or [] for row in lists]
    assert ragged.to_arrow().to_pylist() == rows
    assert ragged.sums(ragged.values).tolist() == list(map(sum, rows))
    distinct, counts = ragged.tally()
    assert distinct.to_arrow().to_pylist() == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        n for row in rows for _, n in sorted(Counter(row).items())
    ]
    hash_row_pairs = set(zip(ragged.hashes().tolist(), map(tuple, rows)))
    assert (
        len(hash_row_pairs) == len(set(ragged.hashes())) == len(set(map(tuple, rows)))
    )


@given(st.lists(st.text(max_size=20), max_size=5))
@settings(deadline=None)
def test_word_spans_match_regex(texts):
    batch = Texts(texts)
    spans = batch.runs(batch.has(LETTER))
    text_offsets = batch.offsets[spans.owners()]
    actual = list(
        zip(spans.owners(), spans.starts - text_offsets, spans.ends - text_offsets)
    )
    matches = [(i, regex.finditer(r"\p{L}+", text)) for i, text in enumerate(texts)]
    assert actual == [
        (i, *match.span()) for i, text_matches in matches for match in text_matches
    ]


def test_slices_split_on_row_boundaries_and_replace_invalid_utf8():
    # The last value is deliberately invalid UTF-8.
    raw = pa.array([b"aaaa", None, b"b" * 50, b"cc", b"\xff"]).view(pa.string())
    slices = [
        texts
        for texts, _ in iter_text_slices(pa.record_batch({"text": raw}), slice_bytes=10)
    ]
    assert len(slices) > 1 and sum(slices, []) == ["aaaa", "", "b" * 50, "cc", "�"]


def test_sample_is_bounded_deterministic_and_keeps_all_minority_class_rows(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 20) AS label")
    sample = labelled_sample(docs, labels, SampleBound(100))
    counts = Counter(sample["label"].to_pylist())
    assert counts[1] == 20 and 60 < counts[0] <= 180
    weighted_positive_rate = np.average(sample["label"], weights=sample_weights(sample))
    assert weighted_positive_rate == pytest.approx(1 / 150, 0.2)
    assert (
        labelled_sample(docs.repartition(5), labels.repartition(2), SampleBound(100))
        == sample
    )
    assert len(labelled_sample(docs, labels, SampleBound(100, text_bytes=1000))) == 10


def test_sample_drops_invalid_labels_and_duplicates(spark):
    docs = make_documents(spark, ["a", "b", "c", "d", None])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    labels = table(spark, label_rows, "doc_id bigint, label int")
    sample = labelled_sample(docs.union(docs), labels, SampleBound())
    assert sorted((row["text"], row["label"]) for row in sample.to_pylist()) == [
        ("", 0),
        ("a", 1),
    ]


def test_stratified_sample_rejects_too_many_classes(spark):
    with pytest.raises(ValueError, match="classes"):
        stratified_sample(spark.range(600).selectExpr("id", "id AS label"), "id", 1)
