"""Commit history per storage location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.times import format_timestamp
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import pair_consecutive_rows
from landfall.sinks.report import Report
from landfall.sources.catalog import IS_DELTA, TABLE_NAME_COLUMNS, read_tables
from landfall.sources.commits import TimeSource, read_commits, read_logged_commits
from landfall.sources.log_folders import with_resolved_location
from landfall.sources.tables import read_table


def scan_commit_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dirs: Sequence[str] = (),
    time_source: TimeSource = "commit",
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the commit ``history`` from ``log_dirs`` if given, otherwise from copied log files."""
    inputs = {"reads": ["commit_logs"], "other_inputs": log_dirs}
    report = Report(spark, data_dir, output_dir, replace, [time_source], **inputs)
    return report.publish(
        "history", read_logged_commits(spark, data_dir, log_dirs, time_source)
    )


def delta_table_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    log_dirs: Sequence[str] = (),
    time_source: TimeSource = "commit",
) -> DataFrame:
    """Return each Delta table's name and logged commits, in one scan instead of a query per table."""
    tables = read_tables(spark, data_dir, catalog).where(IS_DELTA)
    commits = read_logged_commits(spark, data_dir, log_dirs, time_source)
    if log_dirs:
        tables = with_resolved_location(tables)
        commits = with_resolved_location(commits).distinct()
    return join_skewed(commits, tables, ["location"]).select(
        "table_id",
        "workspace",
        *TABLE_NAME_COLUMNS,
        "version",
        "committed_at",
        "operation",
        "user_name",
    )


def last_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest commit and its author, breaking timestamp ties by version."""
    latest_commit_sql = (
        "max(struct(committed_at, version, operation, user_name)) AS newest"
    )
    return (
        read_table(spark, data_dir, "table_history")
        .groupBy("location")
        .agg(expr(latest_commit_sql))
        .select(
            "location",
            format_timestamp("newest.committed_at").alias("last_used_timestamp"),
            "newest.version",
            "newest.operation",
            "newest.user_name",
        )
    )


def history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that follow a version gap or are timestamped before the previous version."""
    commit_pairs = pair_consecutive_rows(
        read_commits(spark, data_dir), ["location"], "version", "committed_at"
    )
    backwards_micros_sql = (
        "unix_micros(previous_committed_at) - unix_micros(committed_at)"
    )
    return commit_pairs.where(
        f"version - 1 > previous_version OR {backwards_micros_sql} > 0"
    ).selectExpr(
        "location",
        "version",
        "previous_version",
        "version - previous_version - 1 AS missing_versions",
        f"greatest({backwards_micros_sql}, 0) DIV 1000 AS backwards_ms",
    )
