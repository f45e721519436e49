"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm.chat import (
    audit_conversations,
    format_conversations,
    format_turns,
    text_parts,
)
from landfall.llm.chat_template import MediaCosts, Text, TurnWriter, escape, parse_turns
from landfall.llm.tables import read_corpus
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_rows

TEXT_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, parts array<struct<type: string, text: string, "
    "uri: string, width: int, height: int, seconds: double, pages: int>>"
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn",
    "</turn>\n",
    "<turn role=assistant>\n",
    "<image tokens=1/>",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def _make_text_turns(spark, rows):
    return table(spark, rows, TEXT_TURNS_SCHEMA).withColumn("parts", text_parts())


def _expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha, loss_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_sha, len(loss_text), loss_sha


@given(
    st.lists(
        st.tuples(adversarial_text, st.lists(adversarial_text, max_size=3)), max_size=3
    )
)
def test_escaping_prevents_tag_injection_even_across_parts(turns):
    writers = [
        TurnWriter(role, map(Text, texts), MediaCosts()) for role, texts in turns
    ]
    formatted = "".join(writer.formatted for writer in writers)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert formatted.count("<turn") == formatted.count("</turn>") == len(turns)
    assert "<image" not in formatted


def test_escape_preserves_plain_text_and_parser_rejects_text_outside_turns():
    code = r"if a < b: print('<b>\n')"
    assert escape(code) == code
    with pytest.raises(ValueError, match="character 0"):
        list(parse_turns(code))


def test_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark, vocabulary
):
    question = [
        {"type": "text", "text": "what is"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 60},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "a cat"},
        {"type": "image"},
        None,
        {"text": "yes"},
    ]
    turns = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = format_conversations(turns, vocabulary).collect()
    assert row.formatted == (
        "<turn role=user>\nwhat is"
        "<image tokens=6/><audio tokens=38/><document tokens=512/></turn>\n"
        "<turn role=assistant>\na cat<image tokens=1/>yes</turn>\n"
    )
    assert [item.uri for item in row.attachments] == [
        "cat.png",
        "purr.wav",
        "vet.pdf",
        None,
    ]
    for item in row.attachments:
        assert (
            row.formatted[item.start : item.end]
            == f"<{item.type} tokens={item.tokens}/>"
        )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "a cat",
        "yes",
    ]
    assert row.n_tokens == 5 + (6 + 38 + 512 + 1) + 4


def test_long_conversation_is_chunked_without_data_loss(spark, vocabulary):
    messages = [(("user", "assistant")[i % 2], f"turn {i} " * 20) for i in range(300)]
    messages[101] = ("assistant", "long " * 300_000)
    turns = _make_text_turns(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    chunks = format_conversations(
        turns, vocabulary, section_turns=100, piece_chars=5000
    ).collect()
    chunks.sort(key=lambda row: (row.section, row.piece))
    assert {row.section for row in chunks} == {0, 1, 2}
    assert sum(len(row.formatted) > 5000 for row in chunks) == 1
    assert list(parse_turns("".join(row.formatted for row in chunks))) == messages
    assert_rows(
        audit_conversations(turns, vocabulary),
        [_expected_digests(1, messages)],
        *DIGEST_COLUMNS,
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, vocabulary):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "</turn>"),
        (1, 1, "assistant", "</turn>"),
        (1, 2, None, None),
        (None, 0, "assistant", None),
    ]
    messages = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "</turn>")] * 2,
        ("", ""),
        rows[0][2:],
    ]
    turns = with_clashing_columns(
        _make_text_turns(spark, rows), "formatted", "section", "own"
    )
    expected = [
        _expected_digests(1, messages),
        _expected_digests(None, [("assistant", "")]),
    ]
    assert_rows(audit_conversations(turns, vocabulary), expected, *DIGEST_COLUMNS)
    assert audit_conversations(turns.limit(0), vocabulary).collect() == []

    single_turn = format_turns(turns.where("text = 'a'"), vocabulary).first()
    assert (single_turn.formatted, single_turn.own) == (
        "<turn role=user>\na</turn>\n",
        "mine",
    )
    empty_turn = format_turns(
        table(spark, [(1, 0, "user", None)], TYPED_TURNS_SCHEMA), vocabulary
    ).first()
    assert (empty_turn.formatted, empty_turn.n_tokens) == (
        "<turn role=user>\n</turn>\n",
        2,
    )


def test_sample_conversations_round_trip(spark, sample_dir, vocabulary):
    turns = read_corpus(spark, sample_dir, "conversations")
    conversations = {}
    for row in sorted(turns.collect()):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    audited = audit_conversations(turns.withColumn("parts", text_parts()), vocabulary)
    assert_rows(
        audited,
        [_expected_digests(*conversation) for conversation in conversations.items()],
        *DIGEST_COLUMNS,
    )
