"""Source table state around the migration cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.times import MICROS_PER_DAY
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import Aggregate, aggregate_as_of
from landfall.plans.workloads.schedules import lost_jobs
from landfall.sinks.scratch import stage
from landfall.sources.catalog import IS_DELTA, read_tables
from landfall.sources.commits import deduplicate_commits, read_commits
from landfall.sources.listings import read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import JOBS
from landfall.sources.tables import read_table

# Emits each row once for its job and once for NULL, the rollup key for all writers.
_WRITER_ROLLUP_SQL = "explode(array_distinct(array(job_id, NULL))) AS writer"


def _read_source_tables(
    spark: SparkSession, data_dir: str, migrations: Migrations
) -> DataFrame:
    """Read each migration's source Delta tables, with ``cutover`` in epoch microseconds."""
    tables = migrations.of_source(
        read_tables(spark, data_dir).where(IS_DELTA), "cutover_at"
    )
    cutover_sql = "unix_micros(cutover_at) AS cutover"
    return stage(
        tables.selectExpr(
            "migration_id", "workspace", "table_id", "location", cutover_sql
        )
    )


def table_version_at_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's version as of cutover: the version to copy from or roll back to.

    This is the latest commit by timestamp, which is not always the highest version.
    ``later_commits`` is the number of commits after cutover.
    """
    migrations = read_migrations(spark, data_dir).with_cutover()
    tables = _read_source_tables(spark, data_dir, migrations).withColumnRenamed(
        "cutover", "at"
    )
    commits = read_commits(spark, data_dir)
    as_of_cutover = aggregate_as_of(
        tables,
        commits.selectExpr("*", "unix_micros(committed_at) AS at"),
        ["location"],
        {
            "newest": Aggregate("max", "struct(committed_at, version)"),
            "so_far": Aggregate("sum", "1L"),
        },
    )
    commit_totals = commits.groupBy("location").agg(expr("count(*) AS ever"))
    cutover_states = join_skewed(as_of_cutover, commit_totals, ["location"], "left")
    return join_skewed(tables, cutover_states, ["location", "at"]).selectExpr(
        "migration_id",
        "table_id",
        "newest.version",
        "newest.committed_at",
        "coalesce(ever, 0) - so_far AS later_commits",
    )


def _count_recent_commits(
    at_risk_locations: DataFrame, history: DataFrame, days: int
) -> DataFrame:
    """Count ``commits`` in the ``days`` before cutover, per migration, location and ``writer``.

    Each count is the difference between the running counts at the end and start of that period.
    """
    location_key = ["migration_id", "location"]
    writer_key = ["location", "writer"]
    boundaries_sql = f"""
        stack(2, cutover - 1, 1,
                 cutover - 1 - {days * MICROS_PER_DAY}, -1) AS (at, sign)"""
    writers = at_risk_locations.selectExpr(
        *location_key, "cutover", _WRITER_ROLLUP_SQL
    ).distinct()
    boundaries = stage(writers.selectExpr(*location_key, "writer", boundaries_sql))
    relevant_history = join_skewed(
        history, boundaries.select("location").distinct(), ["location"], "left_semi"
    )
    events = deduplicate_commits(relevant_history, "job_id").selectExpr(
        "location", _WRITER_ROLLUP_SQL, "unix_micros(committed_at) AS at"
    )
    running_counts = aggregate_as_of(
        boundaries, events, writer_key, {"so_far": Aggregate("sum", "1L")}
    )
    boundary_counts = join_skewed(boundaries, running_counts, [*writer_key, "at"])
    return boundary_counts.groupBy(*location_key, "writer").agg(
        expr("sum(sign * so_far) AS commits")
    )


def tables_losing_writers(
    spark: SparkSession, data_dir: str, *, days: int = 90
) -> DataFrame:
    """Find tables that will go stale because a recent writer job is missing in the target.

    The counts of missing jobs, their commits and total commits cover the ``days`` before cutover.
    """
    migrations = read_migrations(spark, data_dir).with_cutover()
    tables = _read_source_tables(spark, data_dir, migrations)
    history = read_table(spark, data_dir, "table_history")
    missing_jobs = lost_jobs(read_capture(spark, data_dir, [JOBS]).staged(), migrations)

    location_key = ["migration_id", "location"]
    writers = (
        history.where("job_id IS NOT NULL").select("location", "job_id").distinct()
    )
    source_writers = join_skewed(
        writers, tables.select(*location_key, "cutover").distinct(), ["location"]
    )
    at_risk_locations = join_skewed(
        source_writers, missing_jobs, ["migration_id", "job_id"], "left_semi"
    )
    recent_activity = (
        _count_recent_commits(at_risk_locations, history, days)
        .where("commits > 0")
        .groupBy(*location_key)
        .agg(
            expr("count(writer) AS lost_jobs"),
            expr("sum(commits) FILTER (WHERE writer IS NOT NULL) AS lost_commits"),
            expr("sum(commits) FILTER (WHERE writer IS NULL) AS recent_commits"),
        )
        .where("lost_jobs > 0")
    )
    return join_skewed(tables, recent_activity, location_key).drop(
        "workspace", "location", "cutover"
    )
