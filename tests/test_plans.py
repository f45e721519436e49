"""Test physical plan properties that affect performance at scale but not results."""

import re

import pytest

from landfall.jobs import JOBS
from landfall.plans.checks import rules
from landfall.sources.catalog import read_tables
from landfall.sources.listings import read_capture, read_listings
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import INSTANCE_POOLS
from tests.fleet import TARGET_URL, SOURCE_URL
from tests.support import LARGE_DATA_CONF, get_physical_plan, settings


def _count_body_parses(plan):
    """Count response body parses in a plan by the HTTP status check that guards each one."""
    return plan.count("< 400)")


@pytest.mark.parametrize(
    "name",
    ["normalize_jobs", "listed_elements", "empty_listings", "two_way_difference"],
)
def test_bodies_are_parsed_once_and_retries_are_deduplicated_before_shuffle(
    spark, sample_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert _count_body_parses(plan) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "check_verdicts",
        "field_level_drift",
        "job_task_difference",
        "double_scheduled_jobs",
    ],
)
def test_source_and_target_share_one_parse(spark, sample_dir, name):
    result = JOBS[name](spark, sample_dir)
    result.collect()
    executed_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert _count_body_parses(executed_plan) == 1


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_bodies_are_filtered_to_home_directories_before_single_shuffle(
    spark, sample_dir, session
):
    with settings(spark, session):
        capture = rules.capture_for_checks(
            read_listings(spark, sample_dir), [rules.HOME_FILES]
        )
        plan = get_physical_plan(capture.entries)
    from_parse_to_scan = plan[plan.index("< 400)") : plan.index("FileScan")]
    operator_pattern = r"\b(Exchange|BroadcastHashJoin|Filter(?=.*(?:in_home|_bits)))"
    operators = re.findall(operator_pattern, from_parse_to_scan)
    assert operators == ["Exchange", "Filter", "BroadcastHashJoin"]


def test_workspace_filter_is_pushed_down(spark, sample_dir):
    pools = read_capture(
        spark, sample_dir, [INSTANCE_POOLS], workspace=SOURCE_URL
    ).entries
    for df in (pools, read_tables(spark, sample_dir, workspace=SOURCE_URL)):
        assert (
            "In(workspace"
            in re.search(r"PushedFilters: (.*), ReadSchema", get_physical_plan(df))[1]
        )


def test_workspace_pair_and_directory_filters_are_pushed_down(spark, sample_dir):
    migrations = read_migrations(spark, sample_dir, SOURCE_URL, TARGET_URL)
    listings = migrations.prefilter(read_listings(spark, sample_dir))
    plan = get_physical_plan(
        rules.capture_for_checks(listings, [rules.INIT_SCRIPTS]).entries
    )
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert (
        "In(workspace" in pushed_filters
        and "EqualTo(request_path,/FileStore/scripts)" in pushed_filters
    )


def test_audit_prunes_history_columns_and_pushes_down_col_name_filter(
    spark, sample_dir
):
    plan = get_physical_plan(JOBS["skipped_tables"](spark, sample_dir))
    assert "ReadSchema: struct<location:string,committed_at:timestamp>" in plan
    assert "In(col_name, [Location,Provider])" in plan
