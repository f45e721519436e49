"""Tests for source mixing with Pfair scheduling."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import mixing
from landfall.llm.mixing import earliest_deadline_cycle, mix_sources, to_integer_weights
from landfall.llm.queries import source_mix
from tests.llm.corpus import table, with_clashing_columns
from tests.support import LARGE_DATA_CONF, collect_multiset, settings

SCHEMA = "doc_id bigint, source string"
WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2}


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, enumerate(["web"] * 200 + ["books"] * 30 + [None] * 7), SCHEMA)


def _collect_in_order(mix_df):
    rows = sorted(mix_df.collect())
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def _assert_proportional(schedule, weights):
    source_counts = Counter()
    for slot_count, source in enumerate(schedule, 1):
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - slot_count * weight) < 1
            for name, weight in weights.items()
        )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(int_weights):
    source_by_slot = {
        slot: i
        for i, slots in enumerate(earliest_deadline_cycle(int_weights))
        for slot in slots
    }
    weights = {
        i: Fraction(weight, sum(int_weights)) for i, weight in enumerate(int_weights)
    }
    _assert_proportional(
        [source_by_slot[slot] for slot in range(sum(int_weights))], weights
    )


def test_integer_weights_preserve_simple_ratios_exactly():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1 / 3, 2 / 3]) == [1, 2]
    assert to_integer_weights([22, 26]) == [11, 13]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_mix_is_proportional_and_includes_every_document(spark, docs, session):
    with settings(spark, session):
        rows = _collect_in_order(mix_sources(docs, WEIGHTS, block_size=4))
    _assert_proportional([row.source for row in rows[::4]], WEIGHTS)
    assert all(row.source == rows[row.slot * 4].source for row in rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(row.weight == WEIGHTS[row.source] for row in rows)
    for source, size in (("web", 200), ("books", 30), (None, 7)):
        source_rows = [row for row in rows if row.source == source]
        assert len({row.doc_id for row in source_rows[:size]}) == size
        assert [row.epoch for row in source_rows] == [
            i // size for i in range(len(source_rows))
        ]
    assert (rows[-1].source, rows[-1].epoch) == ("web", 0)


def test_mix_stops_before_first_repeat_or_at_slot_limit(docs):
    def collect_mix(slots):
        return _collect_in_order(mix_sources(docs, WEIGHTS, block_size=1, slots=slots))

    no_repeat_rows = collect_mix("no_repeats")
    extended_rows = collect_mix(len(no_repeat_rows) + 1)
    assert extended_rows[:-1] == no_repeat_rows and [
        row.epoch for row in extended_rows
    ] == [0] * len(no_repeat_rows) + [1]


def test_order_depends_on_seed_not_partitioning_duplicates_or_extra_columns(docs):
    baseline = collect_multiset(mix_sources(docs))
    perturbed_df = with_clashing_columns(
        docs.union(docs).repartition(5), "position", "lot", "size"
    )
    assert (
        collect_multiset(mix_sources(perturbed_df))
        == baseline
        != collect_multiset(mix_sources(docs, seed=1))
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    input_df = table(spark, [*enumerate(["a"] * 16 + ["b"] * 3), (None, "b")], SCHEMA)
    mix_df = mix_sources(input_df, block_size=2)
    assert set(collect_multiset(mix_df, "source", "weight")) == {
        ("a", round(2 / 3, 9)),
        ("b", round(1 / 3, 9)),
    }
    assert (None,) in collect_multiset(mix_df, "doc_id")


def test_integer_weights_preserve_highly_skewed_ratios():
    weights = [1e6, *(1 / rank for rank in range(1, 2000))]
    int_weights = to_integer_weights(weights)
    assert [1e6 * weight / int_weights[0] for weight in int_weights] == pytest.approx(
        weights, rel=1e-12
    )


@given(st.lists(st.floats(0.01, 30), min_size=1, max_size=12), st.integers(0, 2000))
def test_block_counts_before_slot_match_full_schedule(weights, slot):
    int_weights = to_integer_weights(weights)
    expected_counts = [
        len(source_slots)
        for source_slots in earliest_deadline_cycle(int_weights, end=slot)
    ]
    assert mixing._count_blocks_before(int_weights, slot) == expected_counts


def test_long_mix_stays_proportional_with_irrational_weights(docs):
    sqrt_sizes = {"web": 200**0.5, "books": 30**0.5, None: 7**0.5}
    target_weights = {
        source: sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    rows = _collect_in_order(mix_sources(docs, block_size=1, slots=70_000))
    _assert_proportional([row.source for row in rows], target_weights)
    assert {row.source: row.weight for row in rows} == pytest.approx(
        target_weights, rel=1e-12
    )


def test_handles_missing_sources_zero_weights_and_empty_input(docs):
    mix_df = mix_sources(
        docs, {"web": 0, "books": 1, None: 0, "absent": 3}, block_size=1
    )
    assert collect_multiset(mix_df, "source", "weight") == {("books", 1.0): 30}
    empty_df = mix_sources(docs.limit(0))
    assert empty_df.dtypes == mix_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("weights", [{"web": 1}, {**WEIGHTS, "web": -1}])
def test_rejects_missing_or_negative_weights(docs, weights):
    with pytest.raises(ValueError, match="(?i)weight"):
        mix_sources(docs, weights)


def test_sample_mix_includes_every_document(spark, sample_dir):
    rows = _collect_in_order(source_mix(spark, sample_dir))
    _assert_proportional(
        [row.source for row in rows[::8]], {row.source: row.weight for row in rows}
    )
    assert len({row.doc_id for row in rows}) == 200
