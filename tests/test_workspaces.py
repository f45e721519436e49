"""Tests for workspace-level and cutover jobs, with manually computed expected results."""

import pytest

from landfall.plans.catalog.compare import lagging_table_copies
from landfall.plans.catalog.last_used import table_last_used
from landfall.plans.history.cutover import tables_losing_writers
from landfall.plans.pools.configs import export_pool_configs
from landfall.plans.topology.assessment import workspace_assessment
from landfall.plans.topology.retirement import source_retirement_gate
from landfall.plans.topology.workspaces import (
    mistyped_workspaces,
    validate_final_destinations,
)
from landfall.sinks.report import read_report
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_entry,
    make_job,
    make_pool,
    make_schedule,
    make_user,
    parse_utc,
)
from tests.support import LARGE_DATA_CONF, assert_rows, count_scanned_rows, settings


def test_every_migration_chain_resolves_to_a_final_workspace(spark, fleet):
    migrations = [
        ("a", "b", 1),
        ("b", "c", 2),
        ("x", "y", 3),
        ("y", "x", 4),
        ("w", "y", 1),
    ]
    for migration_id, (source, target, month) in enumerate(migrations):
        fleet.migration(
            source, target, migration_id, cutover_at=parse_utc(f"2024-0{month}-01")
        )
    for workspace, names in {
        "a": "pq",
        "b": "p",
        "c": "p",
        "w": "p",
        "x": "q",
        "y": "pq",
    }.items():
        fleet.listing(workspace, "jobs", [make_job(name) for name in names])
    result_df = validate_final_destinations(spark, fleet.write()).where(
        "check_name = 'jobs'"
    )
    assert_rows(
        result_df.select(
            "source_workspace", "final_workspace", "hops", "missing_count"
        ),
        [
            ("a/", "c/", 2, 1),
            ("b/", "c/", 1, 0),
            ("w/", "x/", 2, 1),
            ("x/", "x/", 0, 0),
            ("y/", "x/", 1, 1),
        ],
    )


def test_suggests_closest_captured_url_within_threshold_for_uncaptured_workspace(
    spark, fleet
):
    fleet.migration("https://nowhere.invalid", "https://nwe.example")
    fleet.migration(migration_id=2)
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(workspace, "jobs", [])
    assert_rows(
        mistyped_workspaces(spark, fleet.write()),
        [
            (1, "source", "https://nowhere.invalid/", None, None),
            (1, "target", "https://nwe.example/", TARGET_URL, 2),
        ],
    )


def test_counts_only_unmigrated_jobs_with_writes_in_90_days_before_cutover(
    spark, fleet
):
    fleet.migration(cutover_at=parse_utc("2024-04-01"))
    fleet.listing(
        SOURCE_URL,
        "jobs",
        [make_job("lost", 1), make_job("arrived", 2), make_job("lost and idle", 3)],
    )
    fleet.listing(TARGET_URL, "jobs", [make_job("arrived", 9)])
    at_risk_table_id = fleet.table("db.t", Provider="delta", Location="s://t")
    fleet.table("db.safe", Provider="delta", Location="s://safe")
    writes = [
        ("01-01", "3"),
        ("01-02", "1"),
        ("02-01", "2"),
        ("03-01", None),
        ("04-01", "1"),
    ]
    for version, (day, job_id) in [*enumerate(writes)] * 2:
        fleet.commit("s://t", version, parse_utc(f"2024-{day}"), job_id=job_id)
    fleet.commit("s://safe", 0, parse_utc("2024-02-01"), job_id="2")
    assert_rows(
        tables_losing_writers(spark, fleet.write()), [(1, at_risk_table_id, 1, 1, 3)]
    )


def test_table_lag_counts_source_writes_since_last_target_data_change(spark, fleet):
    fleet.migration()
    source_table_id = fleet.table("db.t", Provider="delta", Location="s://old")
    target_table_id = fleet.table(
        "db.t", TARGET_URL, Provider="delta", Location="s://new"
    )
    for month, operation in enumerate(
        ["WRITE", "WRITE", "MERGE", "OPTIMIZE", "DELETE"], 1
    ):
        committed_at = parse_utc(f"2024-0{month}-01")
        fleet.commit(
            "s://old",
            month,
            committed_at,
            operation=operation,
            metrics={"num_rows": month},
        )
    fleet.commit("s://new", 0, parse_utc("2024-02-01"), operation="WRITE")
    fleet.commit("s://new", 1, parse_utc("2024-09-01"), operation="OPTIMIZE")
    lagging_df = lagging_table_copies(spark, fleet.write())
    assert_rows(
        lagging_df,
        [(1, source_table_id, target_table_id, parse_utc("2024-02-01"), 2, 8)],
    )


def test_source_is_ready_to_retire_only_without_blockers(spark, fleet, tmp_path):
    final_url = "https://last.example/"
    fleet.migration()
    fleet.migration(TARGET_URL, final_url, 2)
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.empty_workspace(workspace)
    fleet.listing(TARGET_URL, "objects", [], "/Shared")
    nightly = make_schedule("0 0 2 * * ?")
    paused = nightly | {"pause_status": "PAUSED"}
    jobs = [
        make_job("moved on", 1, schedule=nightly),
        make_job("sole", 2, schedule=paused),
    ]
    fleet.listing(SOURCE_URL, "jobs", jobs)
    fleet.listing(final_url, "jobs", [make_job("moved on")])
    fleet.table("db.managed", Type="MANAGED", Location="s://t")
    fleet.table("db.external", TARGET_URL, Type="EXTERNAL", Location="s://t_other")
    dependent_table_id = fleet.table("db.inside", final_url, Location="s://t/part")
    fleet.table("db.beside", final_url, Location="s://t_other")
    output_dir = str(tmp_path / "out")
    result_df = source_retirement_gate(spark, fleet.write(), output_dir=output_dir)
    assert_rows(
        result_df, [(SOURCE_URL, 1, 1, 1, 1, False), (TARGET_URL, 0, 0, 0, 0, True)]
    )
    expected_blockers = [("sole",), ("1",), (str(dependent_table_id),), ("/Shared",)]
    assert_rows(read_report(spark, output_dir, "blockers"), expected_blockers, "item")


def test_retirement_gate_scans_parsed_files_only_twice(spark, fleet):
    fleet.migration()
    files = [make_entry(f"/Shared/{i}") for i in range(500)]
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(workspace, "objects", files, "/Shared")
    data_dir = fleet.write()
    assert (
        1000
        <= count_scanned_rows(spark, lambda: source_retirement_gate(spark, data_dir))
        < 2100
    )


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_item_is_sole_copy_only_if_missing_from_all_successors(
    spark, fleet, tmp_path, session
):
    migrations = [
        ("a", "b"),
        ("a/", "b"),
        ("a", "c"),
        ("a", "a"),
        ("c", "d"),
        ("d", "c"),
    ]
    migrations += [
        ("self", "self"),
        ("lost", None),
        ("lost", None),
        ("typo", "unseen"),
        (None, "b"),
    ]
    for migration_id, (source, target) in enumerate(migrations):
        fleet.migration(source, target, migration_id)
    users_by_workspace = {
        "a": ["in b", "in c", "in d", "sole", "sole"],
        "b": ["in b", "in b"],
        "c": ["in c"],
        "d": ["in c", "in d"],
        **dict.fromkeys(["self", "lost", "typo", "unrelated", None], ["sole"]),
    }
    for workspace, names in users_by_workspace.items():
        fleet.listing(workspace, "users", [make_user(name) for name in names])
    fleet.listing("b", "jobs", [make_job("sole")])
    output_dir = str(tmp_path / "out")
    with settings(spark, session):
        source_retirement_gate(spark, fleet.write(), output_dir=output_dir)
    sole_copies_df = read_report(spark, output_dir, "blockers").where(
        "kind = 'sole_copies'"
    )
    expected = [(workspace, "sole") for workspace in ("a/", "self/", "lost/", "typo/")]
    assert_rows(sole_copies_df, [*expected, ("d/", "in d")], "workspace", "item")


def test_listing_errors_and_active_jobs_block_retirement_at_any_page_position(
    spark, fleet, tmp_path
):
    fleet.migration()
    fleet.empty_workspace(SOURCE_URL)
    folders = ["/sound", "/empty", "/invalid", "/gap", "/failed", "/unseen", "/unseen"]
    shared_entries = [
        make_entry("/file"),
        *(make_entry(path, "DIRECTORY") for path in folders),
    ]
    nightly = make_schedule("0 0 2 * * ?")
    jobs = [
        make_job("stopped", 1, schedule=nightly),
        make_job("stopped", 1),
        make_job("no id", schedule=nightly),
    ]
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(
            workspace, "jobs", [*jobs, *[make_job("live", 2, schedule=nightly)] * 2]
        )
        fleet.listing(workspace, "objects", shared_entries, "/Shared")
    for path, pages in (("/sound", (0, 1)), ("/gap", (0, 2))):
        for page in pages:
            fleet.listing(
                SOURCE_URL,
                "objects",
                [make_entry("/a"), make_entry("/b")],
                path,
                page=page,
            )
    fleet.listing(SOURCE_URL, "objects", [], "/empty")
    fleet.listing(SOURCE_URL, "objects", [make_entry("/a"), {}], "/invalid")
    fleet.listing(SOURCE_URL, "objects", None, "/failed", status=None)
    output_dir = str(tmp_path / "out")
    source_retirement_gate(spark, fleet.write(), output_dir=output_dir)
    blockers_df = read_report(spark, output_dir, "blockers").where(
        "kind != 'sole_copies'"
    )
    expected_items = ["2", "/invalid", "/gap", "/failed", "/unseen"]
    assert_rows(
        blockers_df,
        [(SOURCE_URL, item) for item in expected_items],
        "workspace",
        "item",
    )


@pytest.fixture
def unregistered(fleet):
    """Write two workspaces not referenced by any migration and return the data directory."""
    for workspace, name in ((SOURCE_URL.rstrip("/"), "old"), (TARGET_URL, "new")):
        fleet.listing(workspace, "instance_pools", [make_pool(name)])
        fleet.listing(workspace, "users", [make_user("ann"), make_user("ann"), {}])
        fleet.table(f"db.{name}", workspace, Provider="delta", Location="s://t")
        fleet.table("db.view", workspace)
    fleet.commit("s://t", 0, parse_utc("2024-01-01"))
    return fleet.write()


def test_pools_and_tables_can_be_filtered_by_workspace(spark, unregistered):
    assert_rows(
        export_pool_configs(spark, unregistered, workspace=SOURCE_URL),
        [("old",)],
        "pool_name",
    )
    assert_rows(
        table_last_used(spark, unregistered, workspace=TARGET_URL[:-1]),
        [("new",)],
        "table",
    )


def test_assessment_counts_items_to_migrate(spark, unregistered, tmp_path):
    output_dir = str(tmp_path / "out")
    assessment_df = workspace_assessment(
        spark, unregistered, workspace=SOURCE_URL, output_dir=output_dir
    )
    uncaptured_kinds = ["secret_scopes", "clusters", "jobs", "groups", "objects"]
    assert_rows(
        assessment_df,
        [
            (SOURCE_URL, "instance_pools", 1, 0, True, None),
            (SOURCE_URL, "users", 2, 1, False, None),
            (SOURCE_URL, "tables", 1, 1, True, parse_utc("2024-01-01")),
            *((SOURCE_URL, kind, 0, 0, False, None) for kind in uncaptured_kinds),
        ],
    )
    assert_rows(
        read_report(spark, output_dir, "pool_configs", "json"),
        [("old.json",)],
        "file_name",
    )
    assert_rows(
        read_report(spark, output_dir, "skipped"),
        [("view", "NO_PROVIDER")],
        "table",
        "reason",
    )


def test_assessment_accepts_show_table_extended_output(spark, unregistered):
    table_list_df = spark.sql("SHOW TABLE EXTENDED LIKE 'none'").union(
        spark.sql(
            r"VALUES ('db', 't', false, 'Provider: csv\n'), ('', 'temporary', true, '')"
        )
    )
    assessment_df = workspace_assessment(
        spark, unregistered, workspace="w", table_list=table_list_df
    )
    assert_rows(assessment_df.where("items > 0"), [("w/", "tables", 1, 0, True, None)])
    with pytest.raises(ValueError, match="workspace"):
        workspace_assessment(spark, unregistered, table_list=table_list_df)
