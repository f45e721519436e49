"""Tests for token counting, using the ``tokenizers`` library as the reference."""

import json
import os
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.queries import TOKENIZER_FILE, document_token_counts
from landfall.llm.tables import read_corpus
from landfall.llm.token_counts import TokenCounter, count_tokens
from landfall.llm.vocabulary import Vocabulary
from tests.llm.corpus import check_operator_on_edge_cases
from tests.support import assert_rows, get_physical_plan

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    "a",
    "aa",
    "!",
    "'",
    "'s",
    "'LL",
    " ",
    "\n",
    "1",
    "É",
    "é",
    "Σ",
    "İ",
    "\x1c",
]
SPECIAL_TOKEN_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|endof",
]


@cache
def _load_counter_and_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return TokenCounter(Vocabulary.load(name)), Tokenizer.from_file(str(path))


def _reference_token_counts(texts, name=TOKENIZER_FILE):
    encodings = _load_counter_and_tokenizer(name)[1].encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def _assert_matches_reference(texts, name):
    assert _load_counter_and_tokenizer(name)[0](
        texts
    ).tolist() == _reference_token_counts(texts, name)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(FRAGMENTS + SPECIAL_TOKEN_FRAGMENTS)).map("".join)
    )
)
@settings(deadline=None)
def test_counts_match_reference_for_arbitrary_text(name, texts):
    _assert_matches_reference(texts, name)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_for_common_characters(name):
    _assert_matches_reference(
        [f"a{c}b {c}{c} !{c}' {c}1" for c in map(chr, range(0x2100))], name
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_for_overlapping_pairs_and_long_words(name):
    long_word = "".join(random.Random(0).choices("abcdeinst", k=20_000))
    _assert_matches_reference(
        [fragment * n for fragment in ("a", "!", "ha") for n in range(40)]
        + [long_word],
        name,
    )


def test_rejects_unsupported_pre_tokenizer():
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Vocabulary({**tokenizer_config, "pre_tokenizer": {"type": "Whitespace"}})


def test_handles_edge_case_rows(spark, vocabulary):
    output_columns = ("n_bytes", "n_tokens")
    rows = check_operator_on_edge_cases(
        spark, lambda docs: count_tokens(docs, vocabulary), *output_columns
    )
    assert [row.n_tokens for row in rows.values()] == _reference_token_counts(rows)
    assert all(row.n_bytes == len((text or "").encode()) for text, row in rows.items())


def test_counts_match_reference_for_sample_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents").collect()
    counts = _reference_token_counts([doc.text for doc in docs])
    expected = [
        (d.doc_id, len(d.text.encode()), n, n > 2048) for d, n in zip(docs, counts)
    ]
    assert_rows(document_token_counts(spark, sample_dir), expected)


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(
    spark, sample_dir, vocabulary
):
    counts_df = count_tokens(read_corpus(spark, sample_dir, "documents"), vocabulary)
    plan = get_physical_plan(
        counts_df.where("n_tokens > 5").select("doc_id", "n_tokens")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
