"""Test that prefilters used to reduce shuffles preserve results despite false positives."""

import pytest

from landfall.operators import joins
from landfall.plans.checks.burndown import count_missing_by_crawl
from landfall.plans.drift.names import near_miss_names
from landfall.plans.files.homes import home_files
from landfall.sources.listings import read_all_crawls, read_capture
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import JOBS, USERS
from tests.fleet import TARGET_URL, SOURCE_URL, make_entry, make_job, make_user
from tests.support import assert_rows, settings


@pytest.fixture
def leaky_screen(monkeypatch):
    """Shrink the Bloom filter so that a few dozen keys make most other rows false positives."""
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 1)


@pytest.mark.parametrize("broadcast_rows", ["0", "20"])
def test_home_files_excludes_bloom_filter_false_positives(
    spark, fleet, leaky_screen, broadcast_rows
):
    home_dirs = [f"/Users/{number}" for number in range(80)]
    fleet.listing(
        SOURCE_URL,
        "objects",
        [make_entry(home_dir, "DIRECTORY") for home_dir in home_dirs],
        "/Users",
    )
    for folder in [
        *home_dirs[:2],
        *(f"{home_dir}/deeper" for home_dir in home_dirs[:10]),
    ]:
        fleet.listing(SOURCE_URL, "objects", [make_entry(f"{folder}/f")], folder)
    with settings(spark, {joins.BROADCAST_ROWS_SETTING: broadcast_rows}):
        files = home_files(spark, fleet.write())
        assert_rows(files, [("/Users/0/f",), ("/Users/1/f",)], "file_path")


def test_near_miss_names_excludes_bloom_filter_false_positives(
    spark, fleet, leaky_screen
):
    names = [f"etl {number}" for number in range(80)]
    fleet.migration()
    fleet.listing(
        SOURCE_URL, "jobs", [make_job(name) for name in [*names, "lost", "kept"]]
    )
    fleet.listing(
        TARGET_URL,
        "jobs",
        [make_job(name) for name in [*map(str.upper, names), "new", "kept"]],
    )
    expected = [(1, "jobs", name, name.upper(), 1) for name in names]
    assert_rows(near_miss_names(spark, fleet.write()), expected)


def test_only_requested_names_are_tracked_but_all_entries_affect_listing_validity(
    spark, fleet
):
    fleet.migration()
    fleet.migration(SOURCE_URL, "https://other.example/", 2)
    for workspace in (SOURCE_URL, "https://other.example/"):
        fleet.listing(workspace, "jobs", [make_job("asked"), make_job("other")])
    fleet.listing(TARGET_URL, "jobs", [])
    fleet.listing(TARGET_URL, "jobs", [make_job("asked"), {}], round_no=1)
    fleet.listing(TARGET_URL, "jobs", [make_job("asked")], round_no=2)
    data_dir = fleet.write()
    capture = read_all_crawls(spark, data_dir, [JOBS])
    migrations = read_migrations(spark, data_dir)
    names = spark.sql("SELECT 1L AS migration_id, 'jobs' AS resource, 'asked' AS name")
    missing_counts = count_missing_by_crawl(capture, migrations, [0, 1, 2], names)
    assert missing_counts.select("migration_id", "name", "missing").collect() == [
        (1, "asked", [1, 1, 0])
    ]


@pytest.mark.parametrize(
    "round_no, expected", [(1, [(0, "a"), (1, "b")]), (0, [(0, "b")])]
)
def test_parsed_first_crawl_can_replace_its_raw_responses(
    spark, fleet, round_no, expected
):
    fleet.listing(SOURCE_URL, "users", [make_user("u")])
    fleet.listing(SOURCE_URL, "jobs", [make_job("a")])
    fleet.listing(SOURCE_URL, "jobs", [make_job("b")], round_no=1)
    fleet.rows["relistings"][0]["round_no"] = round_no
    data_dir = fleet.write()
    crawls = read_all_crawls(
        spark, data_dir, [JOBS], read_capture(spark, data_dir, [JOBS, USERS])
    )
    assert_rows(crawls.records(), expected, "round_no", "name")
