"""Tests that approximate jobs stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from landfall.plans.files.trees import approx_missing_objects
from landfall.plans.history import estimates
from landfall.plans.topology.workspaces import approx_similar_workspaces
from landfall.sources.tables import read_table
from tests.fleet import TARGET_URL, Fleet
from tests.support import (
    CODEGEN_CONF,
    assert_matches_definition,
    collect_multiset,
    get_definition_rows,
    settings,
)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Build a skewed commit history that exceeds the capacity of the sketches.

    One location has a third of all commits, while most locations have only one.
    """
    fleet = Fleet(tmp_path_factory.mktemp("busy"))
    for location in ("hot", "warm 1", "warm 4"):
        fleet.table("db.t", Provider="delta", Location=location)
    fleet.table("db.t", TARGET_URL, Provider="delta", Location="hot")
    data_dir = fleet.write()
    warm_location_sql = "'warm ' || int(pow(pmod(xxhash64(id), 1000) / 1000, 3) * 400)"
    spark.range(180_000, numPartitions=3).selectExpr(
        f"decode(id % 3, 0, 'hot', 1, {warm_location_sql}, 'cold ' || id) AS location",
        "id AS version",
        "timestamp_millis(1700000000000 + pmod(xxhash64(id, 1), 9000000000)) AS committed_at",
        "IF(id % 7 = 0, NULL, string(id % 20011)) AS user_name",
        "string(NULL) AS operation",
        "string(NULL) AS job_id",
        "named_struct('num_rows', 1L, 'num_files', 1L) AS metrics",
        "committed_at AS exported_at",
    ).write.mode("append").parquet(f"{data_dir}/table_history.parquet")
    return data_dir


@pytest.fixture(params=["messy_dir", "larger_sample_dir", "busy_dir"])
def history_dir(request, spark):
    with settings(spark, CODEGEN_CONF):
        yield request.getfixturevalue(request.param)


def test_active_table_counts_are_within_five_percent(spark, history_dir):
    exact = sorted(get_definition_rows("monthly_active_tables", history_dir))
    estimated = sorted(
        collect_multiset(estimates.approx_active_tables(spark, history_dir))
    )
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05, abs=2)


def test_gap_quantiles_are_within_one_percent_rank_error(spark, history_dir):
    gaps = defaultdict(list)
    for workspace, seconds in sorted(get_definition_rows("commit_gaps", history_dir)):
        gaps[workspace].append(seconds)
    rows = collect_multiset(estimates.approx_commit_gap_quantiles(spark, history_dir))
    assert {row[:2] for row in rows} == {
        (workspace, len(durations)) for workspace, durations in gaps.items()
    }
    for workspace, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert (
                gaps[workspace][min_rank - 1]
                <= estimate
                <= gaps[workspace][max_rank - 1]
            )


def test_all_busiest_tables_are_found_with_counts_within_tolerance(spark, history_dir):
    exact = collect_multiset(
        read_table(spark, history_dir, "table_history"), "location"
    )
    tolerance = 0.0005 * exact.total()
    estimated = dict(estimates.approx_busiest_tables(spark, history_dir).collect())
    heavy_hitters = {
        location for (location,), count in exact.items() if count >= 2 * tolerance
    }
    assert heavy_hitters <= set(estimated)
    for location, count in estimated.items():
        assert exact[location,] >= tolerance >= abs(count - exact[location,])


def test_approx_missing_objects_matches_exact_result(spark, messy_dir):
    assert_matches_definition(
        approx_missing_objects(spark, messy_dir), "missing_objects", messy_dir
    )


def test_similar_workspaces_are_found_without_false_positives(spark, larger_sample_dir):
    exact_pairs = get_definition_rows("workspace_similarities", larger_sample_dir)
    approx_pairs = set(
        collect_multiset(approx_similar_workspaces(spark, larger_sample_dir))
    )
    assert (
        approx_pairs
        and {pair for pair in exact_pairs if pair[2] >= 0.6} <= approx_pairs
    )
    assert approx_pairs <= {pair for pair in exact_pairs if pair[2] >= 0.5}
