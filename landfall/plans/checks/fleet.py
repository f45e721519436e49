"""Run all eight checks across migrations, sharing a single parse and a single comparison."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.plans.checks import rules
from landfall.plans.checks.rules import ALL_CHECKS
from landfall.plans.checks.soundness import (
    require_usable_listings,
    find_listing_warnings,
    find_unusable_listings,
)
from landfall.sinks.folders import FileFormat
from landfall.sinks.report import Report
from landfall.sources.listings import Capture, read_listings, settings_json
from landfall.sources.migrations import Migrations, read_migrations

_log = logging.getLogger(__name__)


def _read_check_capture(
    spark: SparkSession, data_dir: str, migrations: Migrations
) -> Capture:
    listings = migrations.prefilter(read_listings(spark, data_dir))
    return rules.capture_for_checks(listings, ALL_CHECKS)


def _evaluate_checks(capture: Capture, migrations: Migrations) -> DataFrame:
    return rules.compute_verdicts(
        rules.compare_records(capture, migrations, ALL_CHECKS), migrations, ALL_CHECKS
    )


def migration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run all checks, publish their differences, and return eight verdicts per migration.

    The report contains ``verdicts``, a ``missing_<check>`` table per check, a ``quarantine`` of
    unusable input, and ``warnings`` for uncaptured or empty sides. The parsed pages and the
    comparison are persisted alongside them, so neither is recomputed on restart.
    """
    report = Report(spark, data_dir, output_dir, replace, (source, target))
    migrations = read_migrations(spark, data_dir, source, target)
    entries = _read_check_capture(spark, data_dir, migrations).entries.drop("record_id")
    capture = Capture(report.write("parsed", entries))
    # Matched records are only counted, so collapse them into one row per migration and check.
    detail_cols = [
        expr(f"IF(missing_count > 0, {c}, NULL) AS {c}") for c in ("name", "settings")
    ]
    count_aggs = [
        expr(f"sum({name}) AS {name}") for name in ("source_count", "missing_count")
    ]
    record_counts = rules.compare_records(capture, migrations, ALL_CHECKS)
    written_tables = report.write_all(
        {
            "compared": record_counts.groupBy(
                "migration_id", "check_name", *detail_cols
            ).agg(*count_aggs),
            "quarantine": migrations.involved(capture.rejected()),
            "warnings": find_listing_warnings(capture, migrations, ALL_CHECKS),
        },
        compared=["check_name"],
    )
    if warning_count := written_tables["warnings"].count():
        _log.warning(
            "%d checks ran on an uncaptured or empty side; see 'warnings'",
            warning_count,
        )
    comparison = written_tables["compared"]
    missing_tables = {
        f"missing_{check.name}": rules.get_missing_records(comparison, check)
        for check in ALL_CHECKS
    }
    return report.publish(
        "verdicts",
        rules.compute_verdicts(comparison, migrations, ALL_CHECKS),
        **missing_tables,
    )


def run_all_checks(
    spark: SparkSession, data_dir: str, migrations: Migrations
) -> DataFrame:
    """Return the eight verdicts for each given workspace pair, registered or not."""
    return _evaluate_checks(
        _read_check_capture(spark, data_dir, migrations), migrations
    )


def check_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the eight verdicts for each migration without publishing a report."""
    return run_all_checks(
        spark, data_dir, read_migrations(spark, data_dir, source, target)
    )


def export_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    file_format: FileFormat = "json",
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the results of all checks as a single ``differences`` table for non-Spark tools.

    The table is partitioned by check and has one row per distinct missing record, with its
    ``missing_count``.
    """
    report = Report(spark, data_dir, output_dir, replace, [file_format])
    migrations = read_migrations(spark, data_dir)
    differences = (
        rules.compare_records(
            _read_check_capture(spark, data_dir, migrations), migrations, ALL_CHECKS
        )
        .where("missing_count > 0")
        .selectExpr("*", rules.check_resource_sql())
        .selectExpr(
            "migration_id", "check_name", "name", settings_json(), "missing_count"
        )
    )
    written_table = report.write(
        "differences", differences, file_format, partition_by=["check_name"]
    )
    report.finish()
    return written_table


def migration_strict_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Validate each migration for cutover, so that a bad capture cannot produce a false pass.

    Checks run in order until one reads an unusable listing. The ``outcome`` is then ABORTED, with
    that check as ``stopped_at``; otherwise it is MISMATCH or PASSED. In a fleet run, an aborted
    migration doesn't affect the others; for a single workspace pair, an unusable listing raises
    ``UnusableListingError``.
    """
    migrations = read_migrations(spark, data_dir, source, target)
    capture = _read_check_capture(spark, data_dir, migrations).staged()
    unusable_listings = find_unusable_listings(capture, migrations, ALL_CHECKS)
    if source is not None:
        require_usable_listings(unusable_listings, migrations)
    first_unusable_steps = unusable_listings.groupBy("workspace").agg(
        expr("min(step) AS step")
    )
    steps_by_migration = migrations.of_both_sides(first_unusable_steps).groupBy(
        "migration_id"
    )
    check_names_sql = f"array({', '.join(repr(check.name) for check in ALL_CHECKS)})"
    # Steps are 0-based and array_position is 1-based, so this matches only checks before the stop.
    was_run_sql = (
        f"(stop IS NULL OR array_position({check_names_sql}, check_name) <= stop)"
    )
    outcome_sql = """
        CASE WHEN stop IS NOT NULL THEN 'ABORTED'
             WHEN failed_checks > 0 THEN 'MISMATCH'
             ELSE 'PASSED'
        END"""
    return (
        _evaluate_checks(capture, migrations)
        .join(steps_by_migration.agg(expr("min(step) AS stop")), "migration_id", "left")
        .groupBy("migration_id", "stop")
        .agg(expr(f"int(count_if({was_run_sql} AND NOT matches)) AS failed_checks"))
        .selectExpr(
            "migration_id",
            f"{outcome_sql} AS outcome",
            f"get({check_names_sql}, stop) AS stopped_at",
            "failed_checks",
        )
    )


def completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate migration progress by wave and check, with subtotals for each and a fleet total.

    ``passed`` counts the migrations with no missing records in a row's checks, and
    ``completeness`` is the fraction of source records found in the target.
    """
    migrations = read_migrations(spark, data_dir)
    waves = migrations.rows.selectExpr("migration_id", "coalesce(wave, 'none') AS wave")
    count_aggs = [
        expr(f"sum({name}) AS {name}") for name in ("source_count", "missing_count")
    ]
    migration_counts = (
        run_all_checks(spark, data_dir, migrations)
        .withColumn("check_name", expr("explode(array(check_name, 'ALL'))"))
        .groupBy("migration_id", "check_name")
        .agg(*count_aggs)
        .join(waves, "migration_id")
    )
    level_sql = """
        IF(grouping(wave) = 1,
           IF(check_name = 'ALL', 'fleet', 'check'),
           IF(check_name = 'ALL', 'wave', 'detail'))"""
    return (
        migration_counts.groupingSets(
            [("wave", "check_name"), ("check_name",)], "wave", "check_name"
        )
        .agg(
            expr(f"{level_sql} AS level"),
            expr("count(*) AS migrations"),
            expr("count_if(missing_count = 0) AS passed"),
            *count_aggs,
        )
        .selectExpr(
            "level",
            "coalesce(wave, 'ALL') AS wave",
            "* EXCEPT (level, wave)",
            "1 - try_divide(missing_count, source_count) AS completeness",
        )
    )
