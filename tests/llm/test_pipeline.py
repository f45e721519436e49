"""Tests for each corpus pipeline stage. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from landfall.llm.tables import DOCUMENT_COLUMNS
from landfall.sinks.scratch import stage_as_table
from tests.llm.corpus import prose, table, with_clashing_columns
from tests.support import assert_rows, collect_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = prose(30, 500)


def _make_row(doc_id, text, lang="ka", source="web"):
    return doc_id, text, lang, source, text and len(text) or None


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_rows_and_preserves_clean_documents(
    spark, data_dir
):
    clean = [_make_row(doc_id, prose(80, doc_id)) for doc_id in range(30)]
    clean += [
        _make_row(doc_id, prose(80, doc_id, "vö"), "vö", None)
        for doc_id in range(30, 38)
    ]
    clean += [_make_row(None, prose(80, 38)), _make_row(39, prose(60_000, 39))]
    unlabelled, labelled = (
        _make_row(40, prose(80, 40, "vö"), lang) for lang in (None, "vö")
    )
    non_alphabetic = [_make_row(50, None), _make_row(51, ""), _make_row(52, "12 34 !")]
    duplicates = [
        clean[0],
        _make_row(60, prose(80, 1)),
        _make_row(61, f"{prose(80, 2)} kaki"),
    ]
    contaminated = _make_row(70, f"{prose(40, 70)} {BENCHMARK_ITEM}")
    with_pii, masked = (
        _make_row(80, f"{prose(40, 80)} {suffix}")
        for suffix in ("ka@mail.example", "[EMAIL]")
    )
    expected_by_stage = [
        [*clean, labelled, *duplicates, contaminated, with_pii],
        [*clean, labelled, contaminated, with_pii],
        [*clean, labelled, with_pii],
        [*clean, labelled, masked],
    ]
    docs = table(
        spark,
        [*clean, unlabelled, *non_alphabetic, *duplicates, contaminated, with_pii],
        SCHEMA,
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [*expected_by_stage, None], strict=True
    ):
        input_df = with_clashing_columns(
            docs, "score", "position", "pii_spans", "leaks"
        )
        docs = stage_as_table(stage(spark, input_df, data_dir))
        if expected:
            assert docs.columns == list(DOCUMENT_COLUMNS)
            assert_rows(docs, expected)
    assert set(collect_multiset(docs, *DOCUMENT_COLUMNS)) == set(expected_by_stage[-1])
    assert_rows(docs, [(position,) for position in range(docs.count())], "position")
    for source, weight, count in docs.groupBy("source", "weight").count().collect():
        assert abs(count - weight * docs.count()) < 8, source


def test_drops_only_non_alphabetic_documents_when_corpus_has_no_language_labels(
    spark, data_dir
):
    docs = table(
        spark, [_make_row(1, "words", None), _make_row(2, "123", None)], SCHEMA
    )
    assert_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, data_dir),
        [(1,)],
        "doc_id",
    )


def test_empty_corpus_produces_empty_mix(spark, data_dir):
    table(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    mix_df = corpus_pipeline.run(spark, data_dir)
    assert (
        mix_df.columns == [*DOCUMENT_COLUMNS, "position", "epoch", "weight"]
        and mix_df.isEmpty()
    )
