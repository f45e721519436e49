"""Tests for source/target drift detection and matching, using hand-computed expected results."""

import pytest

from landfall.plans.drift.ids import resource_id_map
from landfall.plans.drift.records import two_way_difference
from landfall.plans.drift.resync import resync_plan
from tests.fleet import TARGET_URL, SOURCE_URL, make_job, make_user
from tests.support import LARGE_DATA_CONF, assert_rows, settings, count_shuffled_rows


def _make_jobs(*job_specs):
    return [
        make_job(name, job_id, timeout_seconds=timeout)
        for job_id, name, timeout in job_specs
    ]


def test_classifies_each_difference_type(spark, fleet):
    fleet.migration()
    source = _make_jobs((1, "same", 1), (2, "gone", 1), (3, "slow", 1), (4, "twin", 1))
    target = _make_jobs(
        (5, "same", 1), (6, "new", 1), (7, "slow", 2), (8, "twin", 1), (9, "twin", 1)
    )
    fleet.listing(SOURCE_URL, "jobs", source)
    fleet.listing(TARGET_URL, "jobs", target)
    assert_rows(
        two_way_difference(spark, fleet.write()).drop("migration_id", "resource"),
        [
            ("gone", "MISSING", 1, 0),
            ("new", "EXTRA", 0, 1),
            ("slow", "CHANGED", 1, 1),
            ("twin", "COPIES", 0, 1),
        ],
    )


def test_maps_ids_by_values_then_name_and_leaves_ambiguous_ids_unmapped(spark, fleet):
    fleet.migration()
    source = _make_jobs(
        (1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", 1), (5, "d", 1), (None, "e", 1)
    )
    fleet.listing(SOURCE_URL, "jobs", source)
    fleet.listing(
        TARGET_URL,
        "jobs",
        _make_jobs((91, "a", 1), (93, "b", 2), (94, "c", 1), (95, "c", 1)),
    )
    assert_rows(
        resource_id_map(spark, fleet.write()).drop("migration_id", "resource"),
        [
            ("1", "91", "SAME"),
            ("2", None, "AMBIGUOUS"),
            ("3", "93", "NAME"),
            ("4", None, "AMBIGUOUS"),
            ("5", None, "MISSING"),
        ],
    )


def test_resync_applies_source_changes_unless_target_also_changed(spark, fleet):
    fleet.migration()
    names = ["apply", "done", "clash", "old", "kept"]
    original_jobs = _make_jobs(
        *((job_id, name, 1) for job_id, name in enumerate(names, 1))
    )
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(workspace, "jobs", original_jobs)
    edited_jobs = _make_jobs(
        (1, "apply", 2), (2, "done", 2), (3, "clash", 2), (4, "renamed", 1)
    )
    fleet.listing(SOURCE_URL, "jobs", [*edited_jobs, {}], round_no=1)
    fleet.listing(
        TARGET_URL,
        "jobs",
        _make_jobs((1, "apply", 1), (2, "done", 2), (3, "clash", 3)),
        round_no=2,
    )
    assert_rows(
        resync_plan(spark, fleet.write(), source=SOURCE_URL, target=TARGET_URL).drop(
            "migration_id", "resource"
        ),
        [
            ("apply", "EDITED", "APPLY"),
            ("done", "EDITED", "NONE"),
            ("clash", "EDITED", "CONFLICT"),
            ("old", "REMOVED", "NONE"),
            ("renamed", "ADDED", "APPLY"),
        ],
    )


def test_resync_does_not_shuffle_listings_without_source_recapture(spark, fleet):
    fleet.migration()
    users = [make_user(f"user {user_id}", str(user_id)) for user_id in range(500)]
    for workspace, round_no in (
        (SOURCE_URL, 0),
        (TARGET_URL, 0),
        (TARGET_URL, 1),
        ("unrelated", 1),
    ):
        fleet.listing(workspace, "users", users, round_no=round_no)
    fleet.listing(SOURCE_URL, "jobs", _make_jobs((1, "added", 1)), round_no=1)
    data_dir = fleet.write()
    assert 0 < count_shuffled_rows(spark, lambda: resync_plan(spark, data_dir)) < 100


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_resync_compares_settings_as_sets_regardless_of_ids_and_workspace_pairs(
    spark, fleet, session
):
    for migration_id, pair in enumerate(
        [
            (SOURCE_URL, TARGET_URL),
            (SOURCE_URL, None),
            (TARGET_URL, "last"),
            (None, TARGET_URL),
        ],
        1,
    ):
        fleet.migration(*pair, migration_id)
    same_name_jobs = [(1, "twin", 1), (2, "twin", None)]
    before = [
        *same_name_jobs,
        (3, "copied", 1),
        (4, "shifted", 1),
        (5, "pair", 1),
        (6, "pair", 2),
    ]
    fleet.listing(SOURCE_URL, "jobs", _make_jobs(*before, (None, "no id", 1)))
    fleet.listing(SOURCE_URL, "jobs", _make_jobs((4, "shifted", 2)), page=1)
    equivalent_jobs = [
        (1, "twin", None),
        (2, "twin", 1),
        (3, "copied", 1),
        (7, "copied", 1),
    ]
    after = [*equivalent_jobs, (5, "pair", 1), (4, "shifted", 3)]
    for workspace in (SOURCE_URL, SOURCE_URL.rstrip("/"), None):
        fleet.listing(workspace, "jobs", _make_jobs(*after), round_no=1)
    fleet.listing(
        SOURCE_URL,
        "jobs",
        _make_jobs((4, "shifted", 4), (4, "shifted", 2)),
        page=1,
        round_no=1,
    )
    fleet.listing(
        TARGET_URL, "jobs", _make_jobs((8, "pair", 2), (9, "pair", 1), (10, "pair", 1))
    )
    fleet.listing(SOURCE_URL, "users", [make_user("of no crawl", "1")], round_no=1)
    fleet.rows["relistings"][-1]["round_no"] = None
    with settings(spark, session):
        plan_df = resync_plan(spark, fleet.write())
    assert_rows(
        plan_df.drop("resource"),
        [
            (1, "pair", "EDITED", "APPLY"),
            (2, "pair", "EDITED", "CONFLICT"),
            (1, "of no crawl", "ADDED", "APPLY"),
            (2, "of no crawl", "ADDED", "APPLY"),
        ],
    )
