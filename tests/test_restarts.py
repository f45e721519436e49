"""Streams and stored tables give the batch answer, despite stops and input in any order."""

import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from landfall.jobs import JOBS, JOBS_BY_SUBJECT
from landfall.sinks.keyed_table import KeyedTable
from landfall.streaming.crawl import stream_missing_jobs
from landfall.streaming.writes import stream_last_commit, stream_write_sessions
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    START_TIME,
    commit_file_path,
    make_job,
    parse_utc,
)
from tests.messy_fleet import build_messy_fleet
from tests.support import assert_matches_definition, assert_rows, settings

STREAMED_TABLES = (
    "listings",
    "relistings",
    "pool_creations",
    "table_history",
    "commit_logs",
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def stop_after_next_merge(monkeypatch):
    """Arms a stop that comes after a table was written, but before the job could record that."""
    merge = KeyedTable.merge

    def merge_and_stop(*arguments):
        monkeypatch.undo()
        merge(*arguments)
        raise InterruptedError("stopped on purpose")

    return lambda: monkeypatch.setattr(KeyedTable, "merge", merge_and_stop)


@pytest.mark.parametrize("stream", JOBS_BY_SUBJECT["Streams"])
def test_streams_survive_shuffled_input_and_a_stop(
    spark, tmp_path, state_dir, stop_after_next_merge, stream
):
    fleet = build_messy_fleet(tmp_path / "data", seed=2)
    rows = {table: fleet.rows[table] for table in STREAMED_TABLES}

    def land(third):
        fleet.rows.update({table: each[third::3] for table, each in rows.items()})
        return fleet.write()

    def run():
        return stream(spark, str(fleet.folder), state_dir=state_dir, files_per_batch=1)

    land(0)
    run()
    land(1)
    if stream.__name__ != "stream_writes_after_cutover":
        stop_after_next_merge()
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run()
    data_dir = land(2)
    assert_matches_definition(run(), stream.__name__, data_dir)
    assert_matches_definition(run(), stream.__name__, data_dir)


def test_a_finding_is_withdrawn_and_returns_when_its_match_is_replaced(
    spark, fleet, state_dir
):
    def findings():
        found = stream_missing_jobs(spark, fleet.write(), state_dir=state_dir)
        return found.select("job_name", "missing_count")

    fleet.migration()
    fleet.listing(SOURCE_URL, "jobs", [make_job("a"), make_job("b"), make_job("b")])
    assert_rows(findings(), [("a", 1), ("b", 2)])
    fleet.listing(TARGET_URL, "jobs", [make_job("a"), make_job("b")])
    assert_rows(findings(), [("b", 1)])
    fleet.listing(TARGET_URL, "jobs", None, status=503)
    fleet.listing(
        SOURCE_URL, "jobs", [make_job("late and outdated")], captured_at=START_TIME
    )
    assert_rows(findings(), [("a", 1), ("b", 2)])


def test_a_late_commit_joins_two_sessions(spark, fleet, state_dir):
    first, middle, last = (
        parse_utc(f"2024-01-01 {clock}") for clock in ("10:00", "10:30", "11:00")
    )
    fleet.commit("t", 0, first)
    fleet.commit("t", 2, last, metrics={"num_rows": 5})
    apart = stream_write_sessions(spark, fleet.write(), state_dir=state_dir)
    assert_rows(apart, [("t", first, first, 1, 0), ("t", last, last, 1, 5)])
    fleet.commit("t", 1, middle)
    fleet.commit("t", 0, first)
    joined = stream_write_sessions(spark, fleet.write(), state_dir=state_dir)
    assert_rows(joined, [("t", first, last, 3, 5)])


def test_a_stream_with_an_interval_picks_up_files_until_it_is_stopped(
    spark, fleet, tmp_path
):
    def land(version):
        fleet.add(
            "commit_logs",
            file_path=commit_file_path("t", version),
            modified_at=START_TIME,
        )
        return fleet.write()

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not (tmp_path / "checkpoint" / "commits" / str(number)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    def land_another_file_and_stop():
        try:
            wait_for_batch(0)
            land(1)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    data_dir = land(0)
    threading.Thread(target=land_another_file_and_stop).start()
    newest = stream_last_commit(
        spark, data_dir, state_dir=str(tmp_path), every="1 second"
    )
    assert_rows(newest, [("t", START_TIME, 1)])


@pytest.mark.parametrize(
    ("name", "table", "comes_first"),
    [
        ("job_inventory_upsert", "relistings", lambda row: row["round_no"] == 1),
        ("cluster_config_history", "relistings", lambda row: row["round_no"] == 1),
        (
            "last_used_incremental",
            "table_history",
            lambda r: r["exported_at"] < parse_utc("2024-11-01"),
        ),
        ("merge_history_sources", "table_history", lambda row: row["version"] % 2),
        (
            "merge_history_sources",
            "commit_logs",
            lambda row: row["file_path"] < "s://t/u",
        ),
    ],
)
def test_stored_tables_resume_and_then_merge_nothing_twice(
    spark, tmp_path, state_dir, stop_after_next_merge, name, table, comes_first
):
    fleet = build_messy_fleet(tmp_path / "data", seed=3)
    rows = fleet.rows[table]
    fleet.rows[table] = [row for row in rows if comes_first(row)]
    JOBS[name](spark, fleet.write(), state_dir=state_dir)

    fleet.rows[table] = rows
    data_dir = fleet.write()
    stop_after_next_merge()
    with pytest.raises(InterruptedError):
        JOBS[name](spark, data_dir, state_dir=state_dir)
    assert_matches_definition(
        JOBS[name](spark, data_dir, state_dir=state_dir), name, data_dir
    )

    files = set((tmp_path / "state").rglob("*"))
    assert_matches_definition(
        JOBS[name](spark, data_dir, state_dir=state_dir), name, data_dir
    )
    assert set((tmp_path / "state").rglob("*")) == files


@pytest.mark.parametrize("stored_table", JOBS_BY_SUBJECT["Stored tables"])
def test_stored_tables_take_in_rows_that_land_in_random_thirds(
    spark, tmp_path, state_dir, stop_after_next_merge, stored_table
):
    fleet = build_messy_fleet(tmp_path / "data", seed=4)
    rows = {table: fleet.rows[table] for table in STREAMED_TABLES}

    def land_and_run(third):
        fleet.rows.update({table: each[third::3] for table, each in rows.items()})
        return stored_table(spark, fleet.write(), state_dir=state_dir)

    land_and_run(0)
    stop_after_next_merge()
    with pytest.raises(InterruptedError):
        land_and_run(1)
    assert_matches_definition(land_and_run(2), stored_table.__name__, fleet.folder)

    files = set((tmp_path / "state").rglob("*"))
    stored_table(spark, fleet.write(), state_dir=state_dir)
    assert set((tmp_path / "state").rglob("*")) == files


def test_a_late_page_undoes_the_deletion_that_its_absence_suggested(
    spark, fleet, state_dir
):
    def inventory():
        stored = JOBS["job_inventory_upsert"](spark, fleet.write(), state_dir=state_dir)
        return stored.select("job_name", "first_round", "last_round", "deleted")

    fleet.listing(SOURCE_URL, "jobs", [make_job("a", 1), make_job("b", 2)])
    fleet.listing(SOURCE_URL, "jobs", [make_job("a", 1)], round_no=1)
    assert_rows(inventory(), [("a", 0, 1, False), ("b", 0, 0, True)])
    fleet.listing(SOURCE_URL, "jobs", [make_job("b", 2)], round_no=1, page=1)
    fleet.listing(TARGET_URL, "jobs", [make_job("c", 3)], round_no=1)
    assert_rows(
        inventory(), [("a", 0, 1, False), ("b", 0, 1, False), ("c", 1, 1, False)]
    )
