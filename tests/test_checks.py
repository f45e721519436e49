"""Tests for how the migration checks detect missing resources and write reports."""

import pytest

from landfall.plans.checks import validate
from landfall.plans.checks.burndown import remediation_burndown
from landfall.plans.checks.fleet import migration_report, migration_strict_run
from landfall.plans.checks.rules import ALL_CHECKS
from landfall.plans.checks.soundness import UnusableListingError
from landfall.plans.files.homes import home_directories, home_files
from landfall.sinks import folders
from landfall.sinks.report import ReportExistsError, read_report
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_cluster,
    make_entry,
    make_group,
    make_job,
    make_pool,
    make_user,
)
from tests.support import assert_matches_definition, assert_rows


def test_jobs_are_compared_as_multisets_of_exact_values_ignoring_ids(spark, fleet):
    fleet.migration(SOURCE_URL.rstrip("/"), TARGET_URL)
    duplicates = [make_job("thrice", job_id) for job_id in (1, 2, 3)]
    fleet.listing(
        SOURCE_URL,
        "jobs",
        [*duplicates, make_job("same", 4), make_job("Case"), make_job("no timeout")],
    )
    fleet.listing(
        TARGET_URL,
        "jobs",
        [make_job("thrice"), make_job("same", 9), make_job("case"), make_job("extra")],
    )
    fleet.listing(
        TARGET_URL, "jobs", [make_job("no timeout", timeout_seconds=0)], page=1
    )
    missing_df = validate.validate_jobs(spark, fleet.write())
    assert_rows(
        missing_df, [("thrice",), ("thrice",), ("Case",), ("no timeout",)], "job_name"
    )


def test_groups_are_missing_only_if_name_is_absent_from_target(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "groups", [make_group(name) for name in "aabb"])
    fleet.listing(TARGET_URL, "groups", [make_group("a", users=["someone else"])])
    assert_rows(validate.validate_groups(spark, fleet.write()), [(1, "b"), (1, "b")])


def test_scopes_are_compared_by_backend_and_by_vault_only_if_vault_backed(spark, fleet):
    def make_scope(name, backend, host="a.example"):
        vault = {"resource_id": "/vault", "dns_name": host}
        return {"name": name, "backend_type": backend, "keyvault_metadata": vault}

    fleet.migration()
    backends = {
        "own": "PLATFORM",
        "odd": "ONE",
        "vault": "AZURE_KEYVAULT",
        "moved": "PLATFORM",
    }
    fleet.listing(
        SOURCE_URL, "secret_scopes", [make_scope(*item) for item in backends.items()]
    )
    backends |= {"odd": "ANOTHER", "moved": "AZURE_KEYVAULT"}
    fleet.listing(
        TARGET_URL,
        "secret_scopes",
        [make_scope(*item, "b.example") for item in backends.items()],
    )
    assert_rows(
        validate.validate_secret_scopes(spark, fleet.write()),
        [
            (1, "vault", "false", "true", "/vault", "a.example"),
            (1, "moved", "true", "false", None, None),
        ],
    )


def test_pools_are_compared_by_their_six_portable_attributes(spark, fleet):
    fleet.migration()
    source_pools = [make_pool(name, "1") for name in ("same", "rigid", "two", "two")]
    fleet.listing(SOURCE_URL, "instance_pools", source_pools)
    target_pools = [
        make_pool("same", "9", state="x"),
        make_pool("rigid", enable_elastic_disk=False),
        make_pool("two"),
    ]
    fleet.listing(TARGET_URL, "instance_pools", target_pools)
    expected = [(1, name, 0, "small", 60, "SPOT", True) for name in ("rigid", "two")]
    assert_rows(validate.validate_instance_pools(spark, fleet.write()), expected)


def test_init_script_check_compares_direct_children_of_any_type(spark, fleet):
    folder = "/FileStore/scripts"
    fleet.migration()
    scripts = [make_entry(f"{folder}/a", size=1), make_entry(f"{folder}/b")]
    scripts.append(make_entry(f"{folder}/d", "DIRECTORY"))
    fleet.listing(SOURCE_URL, "objects", scripts, folder)
    fleet.listing(
        SOURCE_URL, "objects", [make_entry(f"{folder}/d/deep")], f"{folder}/d"
    )
    fleet.listing(
        TARGET_URL,
        "objects",
        [make_entry(f"{folder}/a"), make_entry(f"{folder}/b", "NOTEBOOK")],
        folder,
    )
    expected = [(1, "b", f"{folder}/b", "FILE"), (1, "d", f"{folder}/d", "DIRECTORY")]
    assert_rows(validate.validate_init_scripts(spark, fleet.write()), expected)


def test_file_checks_accept_custom_root_directory(spark, fleet):
    root = "/Ann's \\teams"
    fleet.migration()
    fleet.listing(SOURCE_URL, "objects", [make_entry(f"{root}/a", "DIRECTORY")], root)
    fleet.listing(SOURCE_URL, "objects", [make_entry(f"{root}/a/f")], f"{root}/a")
    fleet.listing(TARGET_URL, "objects", [], root)
    data_dir = fleet.write()
    scripts_df = validate.validate_init_scripts(spark, data_dir, path=root, strict=True)
    assert_rows(scripts_df, [(f"{root}/a",)], "file_path")
    files_df = validate.validate_home_files(spark, data_dir, root=root, strict=True)
    assert_rows(files_df, [(f"{root}/a/f",)], "file_path")
    assert_rows(home_files(spark, data_dir, root=root), [(f"{root}/a/f",)], "file_path")
    assert_rows(
        home_directories(spark, data_dir, root=root),
        [(SOURCE_URL, f"{root}/a", True, 1, 0)],
    )


def test_cluster_check_ignores_excluded_fields(spark, fleet):
    fleet.migration()
    fleet.listing(
        SOURCE_URL,
        "clusters",
        [make_cluster("a", "1", num_workers=2, cluster_source="UI")],
    )
    fleet.listing(
        TARGET_URL,
        "clusters",
        [make_cluster("a", "2", num_workers="many", cluster_source="JOB")],
    )
    assert validate.validate_clusters(spark, fleet.write()).isEmpty()


def test_only_top_level_files_in_home_directories_are_compared(spark, fleet):
    fleet.migration()
    home = make_entry("/Users/u", "DIRECTORY")
    non_home_entries = [make_entry("/Users/x"), make_entry("/Users/r", "REPO")]
    fleet.listing(SOURCE_URL, "objects", [home, home, *non_home_entries], "/Users")
    children = [
        make_entry("/Users/u/y"),
        make_entry("/Users/u/z/"),
        make_entry("/Users/u/d", "DIRECTORY"),
    ]
    fleet.listing(SOURCE_URL, "objects", children, "/Users/u")
    fleet.listing(SOURCE_URL, "objects", [make_entry("/Users/u/d/deep")], "/Users/u/d")
    fleet.listing(SOURCE_URL, "objects", [make_entry("/Users/r/in a repo")], "/Users/r")
    fleet.listing(TARGET_URL, "objects", children, "/Users/u")
    missing_df = validate.validate_home_files(spark, fleet.write())
    assert_rows(
        missing_df, [(1, "y", "/Users/u/y", "FILE"), (1, "", "/Users/u/z/", "FILE")]
    )


def test_validates_registered_or_unregistered_workspace_pair(spark, fleet):
    fleet.migration(migration_id=7)
    fleet.migration(SOURCE_URL, "https://third.example/", migration_id=8)
    fleet.listing(SOURCE_URL.rstrip("/"), "users", [make_user("old")])
    fleet.listing(TARGET_URL, "users", [make_user("new")])
    data_dir = fleet.write()
    forward_df = validate.validate_users(
        spark, data_dir, source=SOURCE_URL, target=TARGET_URL.rstrip("/")
    )
    reverse_df = validate.validate_users(
        spark, data_dir, source=TARGET_URL, target=SOURCE_URL
    )
    assert_rows(forward_df, [(7, "old")], "migration_id", "userName")
    assert_rows(reverse_df, [(0, "new")], "migration_id", "userName")
    with pytest.raises(ValueError, match="both"):
        validate.validate_users(spark, data_dir, source=SOURCE_URL)


def test_check_quarantines_bad_source_and_target_data_or_raises_when_strict(
    spark, fleet, tmp_path
):
    fleet.migration()
    fleet.listing(
        SOURCE_URL, "users", [make_user("ann"), make_user("bob", active="true")]
    )
    fleet.listing(TARGET_URL, "users", [make_user("ann")], status=429)
    fleet.listing("https://bystander.example/", "users", [{}])
    data_dir = fleet.write()
    output_dir = str(tmp_path / "out")
    assert_rows(
        validate.validate_users(spark, data_dir, output_dir=output_dir),
        [("ann",)],
        "userName",
    )
    quarantine_df = read_report(spark, output_dir, "quarantine")
    assert_rows(
        quarantine_df,
        [(SOURCE_URL, "MALFORMED"), (TARGET_URL, "BAD_STATUS")],
        "workspace",
        "reason",
    )
    with pytest.raises(UnusableListingError, match=f"users in {TARGET_URL}: PAGE_BAD"):
        validate.validate_users(spark, data_dir, strict=True)


def test_strict_run_aborts_each_migration_at_first_unusable_listing(spark, fleet):
    missing_job_url = "https://lacking.example/"
    uncaptured_home_url = "https://homeless.example/"
    for migration_id, target in enumerate(
        [TARGET_URL, missing_job_url, uncaptured_home_url, "https://mistyped.example/"]
    ):
        fleet.migration(SOURCE_URL, target, migration_id)
    for workspace in (SOURCE_URL, TARGET_URL, missing_job_url, uncaptured_home_url):
        fleet.empty_workspace(workspace)
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(workspace, "jobs", [make_job("a")])
    fleet.listing(
        uncaptured_home_url, "objects", [make_entry("/Users/u", "DIRECTORY")], "/Users"
    )
    data_dir = fleet.write()
    assert_rows(
        migration_strict_run(spark, data_dir),
        [
            (0, "PASSED", None, 0),
            (1, "MISMATCH", None, 1),
            (2, "ABORTED", "home_files", 1),
            (3, "ABORTED", "secret_scopes", 0),
        ],
    )
    with pytest.raises(
        UnusableListingError, match=f"/Users/u in {uncaptured_home_url}: NOT_CAPTURED"
    ):
        migration_strict_run(
            spark, data_dir, source=SOURCE_URL, target=uncaptured_home_url
        )


def test_report_warns_on_uncaptured_and_empty_listings(spark, fleet, tmp_path, caplog):
    fleet.empty_workspace(TARGET_URL)
    fleet.listing(TARGET_URL, "jobs", [make_job("a")])
    output_dir = str(tmp_path / "out")
    verdicts_df = migration_report(
        spark,
        fleet.write(),
        source=SOURCE_URL,
        target=TARGET_URL,
        output_dir=output_dir,
    )
    assert_rows(verdicts_df, [(0, check.name, 0, 0, True) for check in ALL_CHECKS])
    expected = [("source", check.name, "UNCAPTURED") for check in ALL_CHECKS]
    expected += [
        ("target", check.name, "EMPTY") for check in ALL_CHECKS if check.name != "jobs"
    ]
    assert_rows(
        read_report(spark, output_dir, "warnings"),
        expected,
        "side",
        "check_name",
        "warning",
    )
    assert "uncaptured or empty" in caplog.text


def test_rerun_completes_interrupted_report(spark, messy_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    original_write = folders.write_report

    def interrupt_missing_jobs_write(df, path, *options):
        if "missing_jobs" not in path:
            return original_write(df, path, *options)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_report", interrupt_missing_jobs_write)
        migration_report(spark, messy_dir, output_dir=output_dir)
    with pytest.raises(FileNotFoundError):
        read_report(spark, output_dir, "verdicts")

    verdicts_df = migration_report(spark, messy_dir, output_dir=output_dir)
    assert_matches_definition(verdicts_df, "check_verdicts", messy_dir)
    for check in ALL_CHECKS:
        missing_df = read_report(spark, output_dir, f"missing_{check.name}")
        assert_matches_definition(missing_df, f"validate_{check.name}", messy_dir)
    assert len(list((tmp_path / "out" / "parsed").iterdir())) == 1
    assert len(list(tmp_path.glob("out/compared/*/check_name=*"))) == len(ALL_CHECKS)
    with pytest.raises(ReportExistsError):
        migration_report(spark, messy_dir, output_dir=output_dir)


def test_burndown_ignores_invalid_recapture(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "jobs", [make_job("a"), make_job("b"), make_job("c")])
    fleet.listing(TARGET_URL, "jobs", [make_job("a")])
    fleet.listing(TARGET_URL, "jobs", [make_job("b"), {}], round_no=1)
    fleet.listing(TARGET_URL, "jobs", [make_job("b"), make_job("c")], round_no=3)
    burndown_df = remediation_burndown(spark, fleet.write()).where("resource = 'jobs'")
    expected = [(0, 2, 0, 2), (1, 2, 0, 0), (3, 1, 2, 1)]
    assert_rows(
        burndown_df, expected, "round_no", "missing_count", "resolved", "introduced"
    )
