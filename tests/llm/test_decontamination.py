"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest

from landfall.llm import decontamination
from landfall.llm.batches import map_batches
from landfall.llm.decontamination import drop_leaks, find_leaks, slot_consistency
from landfall.llm.queries import benchmark_leaks
from landfall.llm.tables import read_corpus
from landfall.llm.templates import Slot, Templates
from tests.llm.corpus import (
    check_operator_on_edge_cases,
    collect_by_doc_id,
    make_documents,
    prose,
    table,
)
from tests.support import LARGE_DATA_CONF, assert_rows, settings

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then meets {1} at the gate. If {0} carries {3} baskets "
    "and {1} takes half of them, how many does {0} bring back after another {2} {4} with {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 12, "miles")
SHORT_QUESTION = "which moon is made of cheese"
ITEMS_SCHEMA = "item_id bigint, text string"
CASES = {
    "plain": f"{prose(50, 1)} {ORIGINAL_QUESTION} {prose(50, 2)}",
    "other values": QUESTION_TEMPLATE.format("Priya", "Tomás", "4.5", "twenty", "km"),
    "longer name": QUESTION_TEMPLATE.format("Mary Ann", "Bob", 7, "1,200", "miles"),
    "shouted": ORIGINAL_QUESTION.upper().replace(" ", " \n"),
    "excerpt": " ".join(ORIGINAL_QUESTION.split()[5:22]),
    "far in": f"{prose(150_000, 3)} {ORIGINAL_QUESTION}",
    "short item": f"I wonder {SHORT_QUESTION}.",
    "inconsistent": (
        "Ann walks 3 miles to the market and then meets Ben at the gate. If Cem carries 12 baskets "
        "and Dora takes half of them, how many does Eli bring back after another 9 hours with Fay?"
    ),
    "common phrase": "She went to the market and then meets nobody, made of cheese.",
    "figures": "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
    "unrelated": f"yes {prose(300, 4)}",
}
CLEAN_CASES = ["inconsistent", "common phrase", "figures", "unrelated"]


@pytest.fixture(scope="module")
def benchmark(spark):
    numeric_text = " ".join(map(str, range(20, 40)))
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (4, numeric_text),
    ]
    return table(spark, [*rows, (5, None), (6, ""), (7, "yes")], ITEMS_SCHEMA)


def test_numbers_names_and_units_become_slots():
    slots = Templates(["The second time Zoë ran 1,500.5km in two hours"]).slots
    assert (
        "".join(Slot(slot).name[:2] + " " for slot in slots)
        == "FI FI FI NA FI NU UN FI NU UN "
    )


def test_slot_consistency_is_fraction_explained_by_single_substitution():
    assert slot_consistency([]) == 1
    assert (
        slot_consistency(
            [(Slot.NUMBER, 1, 5), (Slot.NUMBER, 2, 5), (Slot.NUMBER, 1, 5)]
        )
        == 1
    )
    assert slot_consistency([(Slot.NUMBER, 1, 5), (Slot.NUMBER, 1, 6)]) == 0.5
    assert slot_consistency([(Slot.NAME, 1, 5), (Slot.NAME, 2, 5)]) == 0.5


def test_flags_exact_matches_and_consistent_variants_as_leaks(spark, benchmark):
    rows = collect_by_doc_id(
        find_leaks(make_documents(spark, CASES.values()), benchmark)
    )
    leaks = {name: rows[doc_id].leaks for doc_id, name in enumerate(CASES)}
    assert [name for name in CASES if not leaks[name]] == CLEAN_CASES
    (exact,), (variant,) = leaks["plain"], leaks["other values"]
    assert CASES["plain"][exact.start : exact.end] == ORIGINAL_QUESTION.rstrip("?")
    assert (exact.item_id, exact.coverage, exact.changed_slots) == (1, 1, 0)
    assert (variant.coverage, variant.changed_slots, variant.slot_consistency) == (
        1,
        11,
        1,
    )
    assert leaks["excerpt"][0].matched_tokens == 17
    assert [leak.item_id for leak in leaks["short item"]] == [2, 3]


def test_detects_short_cjk_and_slot_heavy_items(spark):
    def format_numbers(start):
        return ", ".join(map(str, range(start, start + 12)))

    chinese = "如果月亮是用奶酪做的，那么一只老鼠需要多少年才能吃完"
    boilerplate = "次のうち正しいものはどれですか"
    japanese = f"{boilerplate}。月面の鼠は毎晩何個の団子を食べて暮らしているか"
    items = [
        "Define Zorbitol",
        "Why?",
        chinese,
        f"What is the mean of {format_numbers(10)}",
        japanese,
    ]
    contaminated = [f"{prose(9, 1)} define zorbitol now", "why", f"请问{chinese}呢"]
    contaminated += [
        f"{prose(9, 2)} What is the mean of {format_numbers(50)}?",
        f"では{japanese}な",
    ]
    clean = [
        "Define Quillby",
        "why not",
        f"{boilerplate}。空は青い",
        f"Scores: {format_numbers(50)}",
    ]
    clean += [f"What is the mean of 1 2 3 or {format_numbers(50)}"]
    result_df = find_leaks(
        make_documents(spark, contaminated + clean),
        table(spark, enumerate(items), ITEMS_SCHEMA),
    )
    expected = [(i, i, 1.0) for i in range(len(items))]
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert_rows(leaks_df, expected, "doc_id", "item_id", "coverage")


def test_variants_in_same_document_are_checked_independently(spark, benchmark):
    row = find_leaks(
        make_documents(spark, [f"{ORIGINAL_QUESTION} {CASES['other values']}"]),
        benchmark,
    ).first()
    assert [(leak.changed_slots, leak.slot_consistency) for leak in row.leaks] == [
        (0, 1),
        (11, 1),
    ]


def test_duplicate_excerpts_preserve_per_document_offsets(spark, benchmark):
    excerpts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.replace(" ", "  "),
        ORIGINAL_QUESTION.replace(" ", "\n"),
    ]
    texts = [
        f"{prose(10 * i, i)} {excerpt} {prose(5, i)}"
        for i, excerpt in enumerate(excerpts)
    ]
    rows = collect_by_doc_id(find_leaks(make_documents(spark, texts), benchmark))
    for doc_id, excerpt in enumerate(excerpts):
        (leak,) = rows[doc_id].leaks
        assert texts[doc_id][leak.start : leak.end] == excerpt.rstrip("?")


def test_boilerplate_is_checked_once_per_item_not_per_document(spark, monkeypatch):
    boilerplate = "pick the best of the following four answers below"
    items = [f"{boilerplate} {prose(30, i, 'vö')}" for i in range(40)]
    texts = [f"{prose(i, i)} {boilerplate} {prose(9, -i)}" for i in range(200)] + [
        items[7]
    ]
    pair_counts = []

    def map_batches_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return map_batches(pairs_df, *args)

    monkeypatch.setattr(decontamination, "map_batches", map_batches_spy)
    result_df = find_leaks(
        make_documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows(result_df.selectExpr("doc_id", "explode(leaks.item_id)"), [(200, 7)])
    assert pair_counts == [2 * len(items)]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_drops_only_contaminated_rows(spark, benchmark, session):
    docs = make_documents(spark, [*CASES.values(), None, None])
    with settings(spark, session):
        expected = [(CASES[name],) for name in CLEAN_CASES] + [(None,)] * 2
        assert_rows(drop_leaks(docs, benchmark), expected, "text")


def test_handles_edge_case_rows_and_empty_benchmark(spark, benchmark):
    rows = check_operator_on_edge_cases(
        spark, lambda docs: find_leaks(docs, benchmark), "leaks"
    )
    assert all(row.leaks == [] for row in rows.values())
    assert (
        find_leaks(make_documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0))
        .first()
        .leaks
        == []
    )


def test_sample_leaks_match_substring_search(spark, larger_sample_dir):
    def read_normalised_texts(table_name):
        rows = read_corpus(spark, larger_sample_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = sorted(read_normalised_texts("benchmark").items())
    expected = [
        (doc_id, ",".join(str(item_id) for item_id, item in items if item in text))
        for doc_id, text in read_normalised_texts("documents").items()
    ]
    assert sum(bool(leaked_items) for _, leaked_items in expected) > 10
    assert_rows(
        benchmark_leaks(spark, larger_sample_dir), expected, "doc_id", "leaked_items"
    )
