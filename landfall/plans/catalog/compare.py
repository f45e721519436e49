"""Validate that source tables exist in the target with the same format and schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.joins import join_skewed
from landfall.operators.ordered import Aggregate, get_latest_per_key, aggregate_as_of
from landfall.plans.catalog.last_used import attach_last_used
from landfall.sinks.scratch import stage
from landfall.sources.catalog import (
    IS_DELTA,
    TABLE_NAME_COLUMNS,
    parse_described_columns,
    read_tables,
)
from landfall.sources.commits import (
    IS_DATA_CHANGE,
    ROWS_WRITTEN_SQL,
    deduplicate_commits,
    get_last_commit_times,
)
from landfall.sources.migrations import read_migrations
from landfall.sources.tables import read_table

_MAX_LONG = 2**63 - 1


def _join_target_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each migration's source tables by name to the target's ID, provider and location.

    Tables with the same name are deduplicated, treating the highest ID as the latest.
    """
    join_keys = ["workspace", *TABLE_NAME_COLUMNS]
    tables = stage(
        get_latest_per_key(read_tables(spark, data_dir), join_keys, ["table_id"])
    )
    targets = tables.selectExpr(
        *join_keys,
        "table_id AS target_id",
        "provider AS target_provider",
        "location AS target_location",
    )
    return (
        read_migrations(spark, data_dir)
        .expected_in_target(tables)
        .join(targets, join_keys, "left")
    )


def validate_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source tables flagged as MISSING or PROVIDER_CHANGED in the target.

    The last commit time is included to help distinguish real data loss from unused tables.
    """
    mismatches = _join_target_tables_by_name(spark, data_dir).where(
        "target_id IS NULL OR NOT provider <=> target_provider"
    )
    return attach_last_used(
        mismatches, read_table(spark, data_dir, "table_history")
    ).selectExpr(
        "migration_id",
        "table_id",
        "IF(target_id IS NULL, 'MISSING', 'PROVIDER_CHANGED') AS problem",
        "provider AS source_provider",
        "target_provider",
        "last_commit_at",
    )


def lagging_table_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return migrated Delta tables whose source has newer data changes than the target copy.

    ``commits_behind`` and ``rows_behind`` measure the lag. A copy with no data changes has a NULL
    ``copy_changed_at`` and lags by all of the source's data changes.
    """
    table_pairs = _join_target_tables_by_name(spark, data_dir).where(
        f"{IS_DELTA} AND target_provider = provider AND target_location != location"
    )
    data_changes = read_table(spark, data_dir, "table_history").where(IS_DATA_CHANGE)
    last_changes = get_last_commit_times(data_changes).toDF(
        "target_location", "copy_changed_at"
    )
    # Negate timestamps so the as-of aggregation sums commits strictly after the copy's last change.
    commits = deduplicate_commits(
        data_changes, ROWS_WRITTEN_SQL, "-unix_micros(committed_at) AS at"
    )
    cutoffs = stage(
        join_skewed(table_pairs, last_changes, ["target_location"], "left").selectExpr(
            "*", f"coalesce(-unix_micros(copy_changed_at) - 1, {_MAX_LONG}) AS at"
        )
    )
    aggregates = {
        "commits_behind": Aggregate("sum", "1L"),
        "rows_behind": Aggregate("sum", "rows_written"),
    }
    lag_metrics = aggregate_as_of(cutoffs, commits, ["location"], aggregates).where(
        "commits_behind > 0"
    )
    return join_skewed(cutoffs, lag_metrics, ["location", "at"]).selectExpr(
        "migration_id",
        "table_id",
        "target_id AS target_table_id",
        "copy_changed_at",
        *aggregates,
    )


def table_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that were REMOVED, ADDED or RETYPED in each migrated table.

    Columns are matched by name, ignoring case and order. Tables without a description in either
    the source or the target are skipped because their schemas cannot be compared.
    """
    columns = stage(
        parse_described_columns(read_table(spark, data_dir, "table_descriptions"))
    )
    described_ids = columns.select("table_id").distinct()
    table_pairs = _join_target_tables_by_name(spark, data_dir)
    for id_column in ("table_id", "target_id"):
        table_pairs = join_skewed(
            table_pairs, described_ids.toDF(id_column), [id_column], "left_semi"
        )
    unpivoted = table_pairs.selectExpr(
        "migration_id",
        "table_id",
        "stack(2, table_id, true, target_id, false) AS (side_id, is_source)",
    )
    change_sql = """
        CASE WHEN target_type IS NULL THEN 'REMOVED'
             WHEN source_type IS NULL THEN 'ADDED'
             ELSE 'RETYPED'
        END"""
    return (
        join_skewed(
            unpivoted, columns.withColumnRenamed("table_id", "side_id"), ["side_id"]
        )
        .groupBy("migration_id", "table_id", "column_name")
        .agg(
            expr("max(data_type) FILTER (WHERE is_source) AS source_type"),
            expr("max(data_type) FILTER (WHERE NOT is_source) AS target_type"),
        )
        .where("NOT source_type <=> target_type")
        .selectExpr(
            "migration_id",
            "table_id",
            "column_name",
            f"{change_sql} AS change",
            "source_type",
            "target_type",
        )
    )
