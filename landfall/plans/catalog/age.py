"""Identify stale tables that could be excluded from a migration."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit, when

from landfall.functions.times import start_of_day, utc_date
from landfall.operators.joins import join_skewed
from landfall.plans.catalog.last_used import dated_tables
from landfall.sources.catalog import DEFAULT_CATALOG, IS_DELTA, read_tables
from landfall.sources.commits import IS_DATA_CHANGE, DEFAULT_AS_OF
from landfall.sources.tables import read_table

FRESH_DAYS = 30
OLD_DAYS = 365


def stale_tables(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Return Delta tables with no data changes for ``days``, regardless of maintenance commits.

    Commits on or after ``as_of`` are ignored, as are tables with no commits.
    """
    stale_cutoff = start_of_day(as_of - timedelta(days))
    stale_locations = (
        read_table(spark, data_dir, "table_history")
        .where(col("committed_at") < start_of_day(as_of))
        .groupBy("location")
        .agg(
            expr("max(committed_at) AS last_commit_at"),
            expr(
                f"max(committed_at) FILTER (WHERE {IS_DATA_CHANGE}) AS last_change_at"
            ),
        )
        .where(col("last_change_at").isNull() | (col("last_change_at") < stale_cutoff))
    )
    return join_skewed(
        read_tables(spark, data_dir).where(IS_DELTA), stale_locations, ["location"]
    ).select(
        "table_id",
        "workspace",
        "last_commit_at",
        "last_change_at",
        datediff(lit(as_of), utc_date("last_change_at")).alias("idle_days"),
        "size_bytes",
    )


def table_age_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = DEFAULT_CATALOG,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Roll up table counts by age, and old tables' bytes, per database, per workspace and overall.

    A table is fresh for 30 days after its last commit, old after 365 days and aging in between.
    Tables with no history are classified as unknown.
    """
    last_commit_at = col("last_commit_at")
    age_bucket = (
        when(last_commit_at.isNull(), "unknown")
        .when(last_commit_at >= start_of_day(as_of - timedelta(FRESH_DAYS)), "fresh")
        .when(last_commit_at < start_of_day(as_of - timedelta(OLD_DAYS)), "old")
        .otherwise("aging")
    )
    levels_sql = """
        stack(3, 'database', workspace, database,
                 'workspace', workspace, 'ALL',
                 'fleet', 'ALL', 'ALL') AS (level, workspace, database)"""
    tables = dated_tables(spark, data_dir, catalog=catalog).where(
        "provider IS NOT NULL"
    )
    default_total_row = spark.sql(
        "SELECT 'fleet' AS level, 'ALL' AS workspace, 'ALL' AS database"
    )
    return (
        tables.select(expr(levels_sql), age_bucket.alias("age"), "size_bytes")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("level", "workspace", "database")
        .agg(
            *(
                expr(f"count_if(age = '{bucket}') AS {bucket}_tables")
                for bucket in ("fresh", "aging", "old", "unknown")
            ),
            expr(
                "coalesce(sum(size_bytes) FILTER (WHERE age = 'old'), 0) AS old_bytes"
            ),
        )
    )
