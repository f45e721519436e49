"""Find scheduled jobs that run twice, or not at all, after a migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.times import MICROS_PER_DAY
from landfall.operators.bags import missing_members
from landfall.operators.joins import join_skewed
from landfall.operators.schedule import SCHEDULE_KEY, count_scheduled_runs
from landfall.plans.sides import count_in_target
from landfall.sinks.scratch import stage
from landfall.sources.listings import Capture, read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import JOBS

_CRON_SQL = JOBS.value("cron_schedule")
_TIMEZONE_SQL = JOBS.value("timezone")

HAS_ACTIVE_SCHEDULE = f"{_CRON_SQL} IS NOT NULL AND NOT pause_status <=> 'PAUSED'"


def lost_jobs(capture: Capture, migrations: Migrations) -> DataFrame:
    """Return each migration's keyed source jobs with no target name match, with ``cutover_at``."""
    expected_df = migrations.expected_in_target(capture.keyed_records(), "cutover_at")
    missing_df = missing_members(expected_df, capture.records(), ["workspace", "name"])
    return missing_df.selectExpr(
        "migration_id", "cutover_at", "record_id AS job_id", "name", "settings"
    )


def double_scheduled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job names with an active schedule in both source and target, causing duplicate runs.

    ``same_schedule`` is true if a source and a target job share a cron expression and time zone.
    """
    active_df = (
        read_capture(spark, data_dir, [JOBS], ["pause_status"])
        .keyed_records()
        .where(HAS_ACTIVE_SCHEDULE)
    )
    # Count each job under its own schedule and under an empty array that acts as a wildcard.
    schedules_sql = f"array(array({_CRON_SQL}, {_TIMEZONE_SQL}), array())"
    scheduled_df = active_df.selectExpr("*", f"explode({schedules_sql}) AS schedule")
    return (
        count_in_target(
            scheduled_df, read_migrations(spark, data_dir), ["name", "schedule"]
        )
        .where("target_count > 0")
        .groupBy("migration_id", expr("name AS job_name"))
        .agg(
            expr("max(source_count) AS source_jobs"),
            expr("max(target_count) AS target_jobs"),
            expr("bool_or(array_size(schedule) > 0) AS same_schedule"),
        )
    )


def missed_job_runs(spark: SparkSession, data_dir: str, *, days: int = 30) -> DataFrame:
    """Count missed runs per unmigrated scheduled job for ``days`` after cutover, to size backfills.

    Both metrics are NULL if the schedule uses unsupported syntax or an unknown time zone.
    """
    migrations = read_migrations(spark, data_dir).with_cutover()
    scheduled_df = stage(
        lost_jobs(read_capture(spark, data_dir, [JOBS]).staged(), migrations)
        .selectExpr(
            "migration_id",
            "job_id",
            "name AS job_name",
            f"{_CRON_SQL} AS cron_schedule",
            f"{_TIMEZONE_SQL} AS timezone",
            "unix_micros(cutover_at) AS since",
        )
        .where("cron_schedule IS NOT NULL")
    )
    run_counts_df = count_scheduled_runs(scheduled_df, days * MICROS_PER_DAY)
    joined_df = join_skewed(scheduled_df, run_counts_df, SCHEDULE_KEY, "left")
    return joined_df.drop(*SCHEDULE_KEY).withColumnRenamed("runs", "missed_runs")
