"""Tests for the last-used audit. All log files, including the corrupted ones, are synthetic."""

import json
import os
from pathlib import Path

from landfall.plans.catalog.last_used import (
    table_last_used,
    table_last_used_first_databases,
    table_last_used_from_logs,
)
from landfall.plans.history.commits import (
    delta_table_history,
    history_anomalies,
    scan_commit_logs,
)
from landfall.sinks.report import read_report
from tests.fleet import commit_file_path, parse_utc
from tests.support import assert_rows


def test_audit_reports_delta_timestamps_and_marks_other_tables_unknown_or_skipped(
    spark, fleet, tmp_path
):
    fleet.table(
        "db.dated", columns=[("Provider", "string")], Provider="delta", Location="s://t"
    )
    fleet.table("db.upper", Provider="DELTA", Location="s://t")
    fleet.table("db.unwritten", Provider="delta", Location="s://t/")
    fleet.table("db.view", columns=[("Provider", "delta")])
    fleet.table("db.undescribed", described=False, Provider="delta", Location="s://t")
    fleet.commit("s://t", 1, parse_utc("2024-01-01 00:00:00.120"))
    fleet.commit("s://t", 2, parse_utc("2023-12-31"))
    output_dir = str(tmp_path / "out")
    assert_rows(
        table_last_used(spark, fleet.write(), output_dir=output_dir),
        [("dated", True, "2024-01-01 00:00:00.12"), ("upper", False, "UNKNOWN")],
        "table",
        "delta_format",
        "last_used_timestamp",
    )
    skipped = [
        ("unwritten", "NO_HISTORY"),
        ("view", "NO_PROVIDER"),
        ("undescribed", "NO_PROVIDER"),
    ]
    assert_rows(read_report(spark, output_dir, "skipped"), skipped, "table", "reason")


def test_database_limit_counts_databases_with_no_results(spark, fleet):
    fleet.table("A.only_a_view")
    for database in "bcdefg":
        fleet.table(f"{database}.t", Provider="csv")
    data_dir = fleet.write()
    assert_rows(
        table_last_used_first_databases(spark, data_dir), map(tuple, "bcde"), "database"
    )
    assert table_last_used(spark, data_dir, max_databases=2).count() == 1
    assert table_last_used(spark, data_dir, catalog="another").isEmpty()


def test_reads_on_disk_logs_using_commit_time_or_file_mtime(spark, fleet, tmp_path):
    table_dir = tmp_path / "lake" / "t"
    copied_at = parse_utc("2025-01-15")
    commit_info = json.dumps(
        {"commitInfo": {"timestamp": 1_700_000_000_000, "operation": "WRITE"}}
    )
    files = {
        commit_file_path(table_dir, 0): f'{{"add": {{}}}}\n{commit_info}\n',
        commit_file_path(table_dir, 1): commit_info[:-1],
        commit_file_path(table_dir, 2) + ".tmp": commit_info,
        f"{table_dir}/_delta_log/{1:020d}.{3:020d}.compacted.json": commit_info,
    }
    (table_dir / "_delta_log").mkdir(parents=True)
    for path, content in files.items():
        Path(path).write_text(content)
        os.utime(path, (copied_at.timestamp(),) * 2)
    fleet.table("db.t", Provider="delta", Location=f"file:{table_dir}")
    data_dir = fleet.write()
    log_dirs = [f"{tmp_path}/lake/*/_delta_log"]

    assert_rows(
        scan_commit_logs(spark, data_dir, log_dirs=log_dirs).drop(
            "location", "user_name"
        ),
        [
            (0, parse_utc("2023-11-14 22:13:20"), "commit", "WRITE"),
            (1, copied_at, "file", None),
        ],
    )
    file_time_df = scan_commit_logs(
        spark, data_dir, log_dirs=log_dirs, time_source="file"
    )
    assert_rows(file_time_df, [(copied_at,)] * 2, "committed_at")
    audit_df = table_last_used_from_logs(spark, data_dir, log_dirs=log_dirs)
    assert_rows(audit_df, [("2025-01-15 00:00:00",)], "last_used_timestamp")


def test_on_disk_logs_match_tables_regardless_of_location_format(
    spark, fleet, tmp_path
):
    written_at = parse_utc("2025-01-15")
    uri_prefixes = {"bare": "", "short": "file:", "long 100%+é": "file://"}
    locations = [f"{prefix}{tmp_path}/{name}" for name, prefix in uri_prefixes.items()]
    for name, location in zip(uri_prefixes, locations):
        (tmp_path / name / "_delta_log").mkdir(parents=True)
        for version, content in enumerate(['{"commitInfo": {"timestamp": 0}}', ""]):
            Path(commit_file_path(tmp_path / name, version)).write_text(content)
            os.utime(
                commit_file_path(tmp_path / name, version),
                (written_at.timestamp(),) * 2,
            )
        fleet.table(f"db.{name}", Provider="delta", Location=location)
    data_dir = fleet.write()

    commits_df = scan_commit_logs(
        spark, data_dir, log_dirs=[f"{path}/_delta_log" for path in locations]
    )
    commits = [(0, parse_utc("1970-01-01")), (1, written_at)]
    expected = [(location, *commit) for location in locations for commit in commits]
    assert_rows(commits_df, expected, "location", "version", "committed_at")
    log_dirs = [f"file://{tmp_path}/*/_delta_log"]
    output_dir = str(tmp_path / "out")
    audit_df = table_last_used_from_logs(
        spark, data_dir, log_dirs=log_dirs, output_dir=output_dir
    )
    assert_rows(audit_df, [("2025-01-15 00:00:00",)] * 3, "last_used_timestamp")
    assert delta_table_history(spark, data_dir, log_dirs=log_dirs).count() == 6


def test_detects_history_anomalies_across_version_block_boundaries(spark, fleet):
    seconds_by_version = {7: "05", 8: "05", 4095: "06", 4096: "04.5", 2**40: "07"}
    for version, second in seconds_by_version.items():
        fleet.commit("s://t", version, parse_utc(f"2024-01-01 00:00:{second}"))
    assert_rows(
        history_anomalies(spark, fleet.write()).drop("location"),
        [(4095, 8, 4086, 0), (4096, 4095, 0, 1500), (2**40, 4096, 2**40 - 4097, 0)],
    )
