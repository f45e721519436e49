"""Test the relational operators against plain Python equivalents and on skewed keys."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from landfall.operators import bags
from landfall.operators.joins import (
    fits_broadcast,
    join_dimension,
    join_skewed,
    add_bloom_filter_flag,
)
from landfall.operators.ordered import (
    Aggregate,
    with_running_totals,
    aggregate_as_of,
    with_previous,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    collect_multiset,
    get_physical_plan,
    settings,
)

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "A", "", None]), st.sampled_from([0, 1, None]))
)


@example_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(source=ROWS, target=ROWS)
def test_differences_match_python_counters_and_sets(spark, source, target):
    left = spark.createDataFrame(source, "a string, b int").selectExpr(
        "'old' AS workspace", "*"
    )
    right = spark.createDataFrame([row[::-1] for row in target], "b int, a string")
    assert collect_multiset(bags.bag_difference(left, right)) == Counter(
        source
    ) - Counter(target)
    missing = [row for row in source if row not in target]
    assert_rows(bags.missing_members(left, right, ["a", "b"]), missing, "a", "b")


def test_select_workspace_ignores_only_one_trailing_slash(spark):
    inventory = spark.createDataFrame(
        [("w", 1), ("w/", 2), ("w//", 3)], "workspace string, n int"
    )
    assert_rows(bags.select_workspace(inventory, "w"), [(1,), (2,)])


def test_union_without_inputs_returns_empty_dataframe_with_schema(spark):
    empty_df = bags.union_inventories(spark, [], "name string, size bigint")
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("name", "string"),
        ("size", "bigint"),
    ]


def test_explode_by_count_numbers_rows_across_chunks(spark):
    counts = spark.range(-1, 8)
    expected = [(count, number) for count in range(8) for number in range(count)]
    assert_rows(bags.explode_by_count(counts, "id", "number", chunk=3), expected)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )


def _max_partition_fraction(df):
    sizes = collect_multiset(df.selectExpr("spark_partition_id()")).values()
    return max(sizes) / sum(sizes)


def test_dimension_too_large_to_broadcast_is_salted(spark, skewed):
    dimension = spark.range(20_000).toDF("key")
    with settings(spark, {**LARGE_DATA_CONF, "spark.landfall.salts": "32"}):
        with settings(spark, {"spark.landfall.broadcastRows": "20000"}):
            assert fits_broadcast(dimension) and not fits_broadcast(spark.range(20_001))
        joined = join_dimension(skewed, dimension, ["key"], small=False)
        assert joined.count() == 20_000
        assert (
            _max_partition_fraction(joined)
            < 0.4
            < _max_partition_fraction(skewed.join(dimension, "key"))
        )


def test_wide_rows_over_byte_limit_are_not_broadcast(spark):
    with settings(spark, {"spark.landfall.broadcastBytes": "10000"}):
        assert fits_broadcast(spark.range(100))
        for wide_expr in ("repeat('x', 100)", "array_repeat(id, 100)"):
            assert not fits_broadcast(spark.range(100).selectExpr(wide_expr))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = add_bloom_filter_flag(
        spark.range(20_000), spark.range(0, 20_000, 4), "known"
    ).where("known")
    assert filtered.where("id % 4 = 0").count() == 5000 and filtered.count() < 5010


def test_skew_join_splits_hot_key_when_other_side_is_aggregated_on_join_key(
    spark, skewed
):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_DATA_CONF | low_skew_thresholds):
        joined = join_skewed(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert len(joined.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined)


def test_running_totals_carry_across_partitions_of_hot_key(spark, skewed):
    aggregates = {"rows": Aggregate("sum", "1"), "lowest": Aggregate("min", "id")}
    expected = [(n, n, 1, n) if n % 2 else (n, 0, n // 2 + 1, 0) for n in range(20_000)]
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(with_running_totals(skewed, ["key"], ["id"], aggregates), expected)
        previous = with_previous(skewed, ["key"], ["id"]).select("id", "previous.id")
        assert_rows(
            previous, [(n, None if n % 2 or n == 0 else n - 2) for n in range(20_000)]
        )


def test_aggregate_as_of_matches_filtering_events_in_python(spark):
    rng = random.Random(5)
    keys = ["hot", "hot", "hot", "cold", None]
    events = [
        (rng.choice(keys), rng.randint(-20, 60), rng.randint(0, 99)) for _ in range(300)
    ]
    probes = [(rng.choice([*keys, "quiet"]), rng.randint(-30, 50)) for _ in range(80)]
    expected = []
    for key, as_of in set(probes):
        values = [
            value for k, event_time, value in events if k == key and event_time <= as_of
        ]
        expected.append((key, as_of, sum(values), max(values, default=None)))
    with settings(spark, LARGE_DATA_CONF):
        totals = aggregate_as_of(
            spark.createDataFrame(probes, "key string, at int"),
            spark.createDataFrame(events, "key string, at int, value int"),
            ["key"],
            {"total": Aggregate("sum", "value"), "top": Aggregate("max", "value")},
        )
        assert_rows(totals, expected)
