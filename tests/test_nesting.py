"""Tests for views, groups and directories nested to arbitrary depth."""

import pytest

from landfall.operators import graph
from landfall.plans.catalog.recreate import catalog_recreate_plan
from landfall.plans.catalog.views import view_last_used
from landfall.plans.files.trees import directory_subtree_totals
from landfall.plans.workloads.memberships import lost_group_memberships
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_entry,
    make_group,
    make_user,
    parse_utc,
)
from tests.support import assert_matches_definition, assert_rows

DEPTH = 2000


def _add_view(fleet, name, *dependencies):
    return fleet.table(
        name,
        **{
            "View Text": " ".join(
                ["SELECT 1", *(f"JOIN {table}" for table in dependencies)]
            )
        },
    )


@pytest.fixture
def staged_rows(monkeypatch):
    """Record the number of rows materialized in each iteration of a graph operator."""
    row_counts, original_keep = [], graph._keep

    def stage_and_count(df, iteration):
        staged_df = original_keep(df, iteration)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(graph, "_keep", stage_and_count)
    return row_counts


def test_view_counts_each_upstream_table_once(spark, fleet):
    fleet.table("db.dated", Provider="delta", Location="s://t")
    fleet.table("db.twice", Provider="csv", Location="s://u")
    fleet.table("db.twice", Provider="csv")
    fleet.commit("s://t", 0, committed_at := parse_utc("2024-01-01"))
    fleet.commit("s://u", 0, parse_utc("2024-06-01"))
    expected = [
        (_add_view(fleet, "db.plain", "db.twice"), 2, None, False),
        (_add_view(fleet, "db.both", "db.twice", "db.dated"), 3, committed_at, False),
        (_add_view(fleet, "db.diamond", "db.plain", "db.both"), 3, committed_at, False),
        (_add_view(fleet, "db.hen", "db.egg", "db.dated"), 1, committed_at, True),
        (_add_view(fleet, "db.egg", "db.hen", "db.dropped"), 1, committed_at, True),
        (_add_view(fleet, "db.constant"), 0, None, False),
    ]
    assert_rows(view_last_used(spark, fleet.write()), expected)


def test_lost_memberships_resolve_nested_groups_and_report_cause(spark, fleet):
    fleet.migration()
    fleet.listing(
        SOURCE_URL,
        "users",
        [make_user("ann", "u1"), make_user("bob", "u2"), make_user("cy", "u3")],
    )
    nested_groups = [
        make_group("all", "g1", ["u1"], ["g2"]),
        make_group("ops", "g2", ["u2", "u3"], ["g1"]),
    ]
    fleet.listing(SOURCE_URL, "groups", nested_groups)
    fleet.listing(TARGET_URL, "users", [make_user("ann", "u7"), make_user("bob", "u8")])
    fleet.listing(TARGET_URL, "groups", [make_group("all", "g9", ["u7"])])
    assert_rows(
        lost_group_memberships(spark, fleet.write()).drop("migration_id"),
        [
            ("all", "bob", 2, "NO_LINK"),
            ("all", "cy", 2, "NO_USER"),
            ("ops", "ann", 2, "NO_GROUP"),
            ("ops", "bob", 1, "NO_GROUP"),
            ("ops", "cy", 1, "NO_GROUP"),
        ],
    )


def test_directory_chain_is_aggregated_in_linear_space(spark, fleet, staged_rows):
    paths = ["/Shared", *(f"/d{level}" for level in range(DEPTH))]
    for parent, child in zip(paths, paths[1:]):
        children = [make_entry(child, "DIRECTORY"), make_entry(f"{parent}/f", size=2)]
        fleet.listing(SOURCE_URL, "objects", children, parent)
    totals_df = directory_subtree_totals(spark, fleet.write()).where("files > 0")
    expected = [
        (path, height, 2 * height, height)
        for path, height in zip(paths, range(DEPTH, 0, -1))
    ]
    assert_rows(
        totals_df, expected, "directory", "files", "total_bytes", "subdirectories"
    )
    assert max(staged_rows) < 2 * DEPTH


def test_view_chain_is_aggregated_in_linear_space(spark, fleet, staged_rows):
    expected = []
    for level in range(DEPTH):
        fleet.table(f"db.t{level}", Provider="csv")
        view_id = _add_view(fleet, f"db.v{level}", f"db.v{level + 1}", f"db.t{level}")
        expected.append((view_id, DEPTH - level, None, True))
    assert_rows(view_last_used(spark, fleet.write()), expected)
    assert max(staged_rows) < 4 * DEPTH


def test_group_chain_is_traversed_in_linear_space(spark, fleet, staged_rows):
    fleet.migration()
    nested_groups = [
        make_group(str(level), level, groups=[level + 1]) for level in range(1, DEPTH)
    ]
    fleet.listing(
        SOURCE_URL, "groups", [*nested_groups, make_group(str(DEPTH), DEPTH, ["u"])]
    )
    fleet.listing(SOURCE_URL, "users", [make_user("ann", "u")])
    expected = [(str(level), DEPTH + 1 - level) for level in range(1, DEPTH + 1)]
    assert_rows(
        lost_group_memberships(spark, fleet.write()), expected, "group_name", "links"
    )
    assert max(staged_rows) < 2 * DEPTH


def test_views_are_recreated_in_dependency_order_or_skipped(spark, fleet):
    fleet.migration()
    fleet.table("db.arrived", TARGET_URL)
    external_table_id = fleet.table(
        "db.o`dd", Provider="csv", Location="s://it's", Type="EXTERNAL"
    )
    expected = [
        (external_table_id, "REGISTER", 0),
        (fleet.table("db.delta", Provider="delta", Location="s://d"), "CLONE", 0),
        (fleet.table("db.flat", Provider="csv", Location="s://f"), "COPY", 0),
        (fleet.table("db.unknown", Provider="csv"), "MANUAL", None),
        (_add_view(fleet, "db.free", "db.arrived"), "VIEW", 0),
        (_add_view(fleet, "db.low", "db.delta"), "VIEW", 1),
        (_add_view(fleet, "db.high", "db.low", "db.flat"), "VIEW", 2),
        (_add_view(fleet, "db.stuck", "db.low", "db.unknown"), "VIEW", None),
        (_add_view(fleet, "db.broken", "db.dropped"), "VIEW", None),
        (_add_view(fleet, "db.circular", "db.circular"), "VIEW", None),
    ]
    plan_df = catalog_recreate_plan(
        spark, fleet.write(), source=SOURCE_URL, target=TARGET_URL
    )
    assert_rows(plan_df, expected, "table_id", "action", "stage")
    statements = dict(plan_df.select("table_id", "statement").collect())
    assert all(
        (statements[table_id] is None) == (stage is None)
        for table_id, _, stage in expected
    )
    assert statements[external_table_id] == (
        r"CREATE TABLE `hive_metastore`.`db`.`o``dd` USING `csv` LOCATION 's://it\'s'"
    )


def test_catalog_plan_matches_its_definition(spark, messy_dir):
    plan_df = catalog_recreate_plan(spark, messy_dir).drop("statement")
    assert plan_df.where("stage > 0").count()
    assert_matches_definition(plan_df, "catalog_recreation_stages", messy_dir)
