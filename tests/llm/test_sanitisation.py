"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.identifiers import KINDS, find_identifiers
from landfall.llm.queries import personal_data
from landfall.llm.sanitisation import sanitise
from landfall.llm.tables import read_corpus
from tests.llm.corpus import (
    check_operator_on_edge_cases,
    collect_by_doc_id,
    make_documents,
    prose,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (1é",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "555-0100",
]


def _is_valid_match(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _reference_pii_search(text):
    matches = [
        (k, m) for k, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if _is_valid_match(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == _reference_pii_search(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1(", "a@", "@a."):
        assert (
            find_identifiers(f"{fragment * 200_000} ! x@y.example")[-1].kind == "email"
        )
    assert time.process_time() - start_time < 20


def test_terms_that_disclose_an_entity_are_generalised_or_removed(spark):
    pii_texts = [
        f"Quillby {prose(60, seed)} write to ann@mail.example in Quillby near Zyxford"
        for seed in range(4)
    ]
    background_texts = [
        f"write to me in quiet hours near {prose(60, seed)}" for seed in range(60)
    ]
    no_entity_text = "a trip to Quillby"
    other_entity_text = "Quillby news from bob@mail.example in Oddplace"
    texts = [*pii_texts, no_entity_text, other_entity_text, *background_texts]
    rows = collect_by_doc_id(
        sanitise(make_documents(spark, texts), strictness=1.5, min_support=3)
    )
    assert (
        rows[0].sanitised_text
        == f"Qui* {prose(60, 0)} write to [EMAIL] in Qui* near [REMOVED]"
    )
    assert [
        (span.kind, texts[0][span.start : span.end]) for span in rows[0].pii_spans
    ] == [
        ("generalised", "Quillby"),
        ("email", "ann@mail.example"),
        ("generalised", "Quillby"),
        ("removed", "Zyxford"),
    ]
    assert rows[5].sanitised_text == "Quillby news from [EMAIL] in Oddplace"
    assert all(
        rows[doc_id].sanitised_text == texts[doc_id]
        for doc_id in (4, *range(6, len(texts)))
    )

    # Quillby appears in two other documents, so it discloses only 3.46 of the address's 4.04 bits.
    lenient_rows = collect_by_doc_id(
        sanitise(make_documents(spark, texts), strictness=1, min_support=3)
    )
    assert lenient_rows[0].sanitised_text.endswith("[EMAIL] in Quillby near [REMOVED]")


def test_redacts_named_entities_and_excludes_duplicates_from_support(spark):
    entity_texts = [
        f"{prose(5, seed)} has Blue Fever, takes zorbitol" for seed in range(3)
    ]
    duplicates = ["call +1 (555) 010-0000 or 10.0.0.1 about gizmos"] * 5
    overlapping_pii_text = "pay +4111 1111 1111 14 or 4111111111111111@bank.example"
    background_texts = [
        f"{prose(5, seed % 3)} has and takes {seed}" for seed in range(30)
    ]
    docs = make_documents(
        spark, [*entity_texts, *duplicates, overlapping_pii_text, *background_texts]
    )
    rows = collect_by_doc_id(sanitise(docs, ["blue fever"], min_support=3))
    assert rows[0].sanitised_text == f"{prose(5, 0)} has [PROTECTED], takes [REMOVED]"
    assert rows[3].sanitised_text == "call [PHONE] or [IP] about gizmos"
    assert not re.search("[0-9@]|bank", rows[8].sanitised_text)


@pytest.mark.parametrize("letters", [1, 10])
def test_redacts_disclosing_term_far_from_its_entity(spark, letters):
    bodies = [f"{prose(60, 0)} quite {i}" for i in range(letters)]
    pii_texts = [f"Quillby {body} ann@mail.example" for body in bodies]
    rows = collect_by_doc_id(sanitise(make_documents(spark, pii_texts + bodies * 5)))
    assert [rows[doc_id].sanitised_text for doc_id in range(letters)] == [
        f"Qui* {body} [EMAIL]" for body in bodies
    ]


def _reference_redaction_spans(texts, strictness, reach):
    """Return the expected (redaction kind, term) pairs for each text.

    Probabilities come from brute-force co-occurrence counts. Assumes plain,
    whitespace-separated words.
    """

    def get_term_forms(words):
        return {form for word in words for form in (word, f"{word[:3]}*")}

    docs = [text.split() for text in texts]
    term_counts = Counter(
        form for text in texts for form in get_term_forms(re.findall(r"\w+", text))
    )
    entity_counts = Counter()
    cooccurrences = Counter()
    for text, words in zip(texts, docs):
        for pos, entity in (
            (pos, word) for pos, word in enumerate(words) if "@" in word
        ):
            entity_counts[entity] += 1
            if (
                reach is None
                or sum(entity in other.split() for other in set(texts)) > 1
            ):
                context_words = re.findall(r"\w+", text)
            else:
                context_words = (
                    words[max(pos - reach, 0) : pos] + words[pos + 1 : pos + 1 + reach]
                )
            cooccurrences.update(
                (entity, form) for form in get_term_forms(context_words)
            )

    def discloses_entity(form, words):
        return any(
            strictness
            * math.log(
                cooccurrences[candidate, form] / term_counts[form] / (count / len(docs))
            )
            >= -math.log(count / len(docs))
            for candidate, count in entity_counts.items()
            if candidate in words and cooccurrences[candidate, form]
        )

    def get_redaction_kind(word, words):
        return (
            "removed"
            if len(word) <= 3 or discloses_entity(f"{word[:3]}*", words)
            else "generalised"
        )

    return [
        [(get_redaction_kind(w, words), w) for w in words if discloses_entity(w, words)]
        for words in docs
    ]


@pytest.mark.parametrize("reach", [None, 6])
def test_redacted_terms_match_reference(spark, reach):
    texts = [prose(30, seed) for seed in range(150)]
    for i in range(60):
        address = f"p{i * i % 41}@mail.example"
        texts.append(
            f"{prose(9, i % 7)} z{i % 4} {address} {prose(12, 200 + i)} z{i % 3}"
        )
    texts += texts[-5:]
    texts += [
        f"a@one.example {prose(40, 300)} b@one.example {prose(20, 301)} p1@mail.example"
    ] * 2
    expected = _reference_redaction_spans(texts, strictness=1.7, reach=reach)
    rows = collect_by_doc_id(
        sanitise(make_documents(spark, texts), strictness=1.7, context_words=reach)
    )
    actual = [
        [
            (s.kind, text[s.start : s.end])
            for s in rows[doc_id].pii_spans
            if s.kind != "email"
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert actual == expected and sum(map(len, expected)) > 100


def test_handles_edge_case_rows(spark):
    rows = check_operator_on_edge_cases(
        spark,
        lambda docs: sanitise(docs, ["twice", "no id"]),
        "pii_spans",
        "sanitised_text",
    )
    assert all(
        (row.sanitised_text, row.pii_spans) == (text, []) for text, row in rows.items()
    )


def test_rejects_strictness_below_one(spark):
    with pytest.raises(ValueError, match="strictness"):
        sanitise(make_documents(spark, []), strictness=0.5)


def test_sample_digests_match_reference_regexes(spark, larger_sample_dir):
    rows = collect_by_doc_id(personal_data(spark, larger_sample_dir))
    assert sum(bool(row.spans) for row in rows.values()) > 20
    for doc in read_corpus(spark, larger_sample_dir, "documents").collect():
        row, spans = rows[doc.doc_id], _reference_pii_search(doc.text)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == serialised_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in KINDS
        )
