"""Audit when each table was last used.

"Last used" means last modified: the time of a table's latest commit, regardless of operation. Reads
are not tracked, so a table with no recent commits may still be in use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from landfall.functions.times import format_timestamp
from landfall.operators.joins import join_skewed
from landfall.plans.catalog.snapshot import TRIAL_DATABASE_LIMIT, limit_databases
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.catalog import (
    DEFAULT_CATALOG,
    IS_DELTA,
    parse_described_storage,
    read_tables,
)
from landfall.sources.commits import (
    TimeSource,
    get_last_commit_times,
    read_logged_commits,
)
from landfall.sources.log_folders import with_resolved_location
from landfall.sources.tables import read_table

_TABLE_ID_COLUMNS = ("table_id", "workspace", "database", "table")


def attach_last_used(tables: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``last_commit_at``. Non-Delta tables get NULL, even if their location has commits."""
    joined = join_skewed(tables, get_last_commit_times(history), ["location"], "left")
    return joined.withColumn(
        "last_commit_at", expr(f"IF({IS_DELTA}, last_commit_at, NULL)")
    )


def dated_tables(
    spark: SparkSession, data_dir: str, *, catalog: str | None = None
) -> DataFrame:
    """Return each persistent table with its last exported commit time, or NULL if it has none."""
    tables = read_tables(spark, data_dir, catalog).drop("is_temporary")
    return attach_last_used(tables, read_table(spark, data_dir, "table_history"))


def audit_tables(tables: DataFrame, history: DataFrame) -> DataFrame:
    """Return each table with its last-used timestamp or the ``reason`` it must be skipped."""
    skip_reason_sql = f"""
        CASE WHEN provider IS NULL THEN 'NO_PROVIDER'
             WHEN {IS_DELTA} AND last_commit_at IS NULL THEN 'NO_HISTORY'
        END"""
    return attach_last_used(tables, history).select(
        *_TABLE_ID_COLUMNS,
        "last_commit_at",
        expr(f"{IS_DELTA} AS delta_format"),
        coalesce(format_timestamp("last_commit_at"), lit("UNKNOWN")).alias(
            "last_used_timestamp"
        ),
        expr(f"{skip_reason_sql} AS reason"),
    )


def _audit_described_tables(
    spark: SparkSession, data_dir: str, tables: DataFrame
) -> DataFrame:
    storage = parse_described_storage(read_table(spark, data_dir, "table_descriptions"))
    tables_with_storage = tables.select(*_TABLE_ID_COLUMNS).join(
        storage, "table_id", "left"
    )
    return audit_tables(
        tables_with_storage, read_table(spark, data_dir, "table_history")
    )


def get_audited_tables(audit: DataFrame) -> DataFrame:
    """Return the tables that have a last-used timestamp or use a format with no commit history."""
    return audit.where("reason IS NULL").drop("reason", "last_commit_at")


def get_skipped_tables(audit: DataFrame) -> DataFrame:
    """Return the tables skipped by the audit, each with its ``reason``."""
    return audit.where("reason IS NOT NULL").select(*_TABLE_ID_COLUMNS, "reason")


def _publish_audit(report: Report, audit: DataFrame) -> DataFrame:
    audit = stage(audit)
    return report.publish(
        "last_used", get_audited_tables(audit), skipped=get_skipped_tables(audit)
    )


def table_last_used(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = DEFAULT_CATALOG,
    workspace: str | None = None,
    max_databases: int | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the format and last-modified time of a catalog's persistent tables as ``last_used``.

    Non-Delta formats have no history and are reported as UNKNOWN. Tables that cannot be audited are
    written to ``skipped`` with a reason instead of failing the job. Pass a ``workspace`` URL to
    limit the audit to that workspace.
    """
    options = (catalog, workspace, max_databases)
    input_tables = ["table_info", "table_descriptions", "table_history"]
    report = Report(spark, data_dir, output_dir, replace, options, reads=input_tables)
    tables = read_tables(spark, data_dir, catalog, workspace)
    if max_databases is not None:
        tables = limit_databases(tables, max_databases)
    return _publish_audit(report, _audit_described_tables(spark, data_dir, tables))


def table_last_used_first_databases(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = DEFAULT_CATALOG,
    max_databases: int = TRIAL_DATABASE_LIMIT,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run a trial audit on each workspace's first ``max_databases`` databases, ordered by name."""
    return table_last_used(
        spark,
        data_dir,
        catalog=catalog,
        max_databases=max_databases,
        output_dir=output_dir,
        replace=replace,
    )


def table_last_used_from_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = DEFAULT_CATALOG,
    log_dirs: Sequence[str] = (),
    time_source: TimeSource = "commit",
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run the audit from Delta logs in ``log_dirs`` or copied log files, without a history export.

    Log directories are matched to tables by resolved Location, so equivalent paths match.
    """
    inputs = {"reads": ["table_info", "commit_logs"], "other_inputs": log_dirs}
    report = Report(
        spark, data_dir, output_dir, replace, (catalog, time_source), **inputs
    )
    tables = read_tables(spark, data_dir, catalog)
    commits = read_logged_commits(spark, data_dir, log_dirs, time_source)
    if log_dirs:
        tables = with_resolved_location(tables)
        commits = with_resolved_location(commits)
    return _publish_audit(report, audit_tables(tables, commits))


def skipped_tables(
    spark: SparkSession, data_dir: str, *, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Return the tables that the audit skips as NO_PROVIDER (e.g. views) or NO_HISTORY."""
    return get_skipped_tables(
        _audit_described_tables(spark, data_dir, read_tables(spark, data_dir, catalog))
    )
