"""Record-level differences between source and target across all resource types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.bags import missing_members, repeat_rows, select_workspace
from landfall.plans.sides import count_in_target, count_on_both_sides
from landfall.sinks.scratch import stage
from landfall.sources.listings import read_capture, settings_json
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import NUMBERED_RESOURCES


def side_inventories(
    spark: SparkSession, data_dir: str, *, workspace: str | None = None
) -> DataFrame:
    """Return each migration's source and target records, or those of a single ``workspace`` URL.

    The URL is dropped so that identical source and target records compare equal.
    """
    columns = ["workspace", "resource", "name", settings_json()]
    records = read_capture(spark, data_dir).records().selectExpr(*columns)
    if workspace is not None:
        return select_workspace(records, workspace)
    return (
        read_migrations(spark, data_dir)
        .of_both_sides(records)
        .selectExpr(
            "migration_id",
            "IF(is_source, 'source', 'target') AS side",
            "* EXCEPT (migration_id, is_source, workspace)",
        )
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source record with no exact target match, for all resources and directories."""
    records = read_capture(spark, data_dir).records()
    migrations = read_migrations(spark, data_dir)
    missing_counts = (
        count_in_target(records, migrations, ["resource", "name", "settings"])
        .selectExpr("*", "source_count - target_count AS surplus")
        .where("surplus > 0")
        .selectExpr("migration_id", "resource", "name", settings_json(), "surplus")
    )
    return repeat_rows(stage(missing_counts), "surplus")


def missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source records whose name is absent from the target, ignoring changed settings."""
    join_keys = ["workspace", "resource", "name"]
    records = stage(
        read_capture(spark, data_dir).records().select(*join_keys, "record_id")
    )
    expected = read_migrations(spark, data_dir).expected_in_target(records)
    missing = missing_members(expected, records, join_keys)
    return missing.selectExpr(
        "migration_id", "resource", "name", "record_id AS source_id"
    )


def classify_differences(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_on_both_sides`` output by name and classify the names that differ."""
    kind_sql = """
        CASE WHEN in_target = 0 THEN 'MISSING'
             WHEN in_source = 0 THEN 'EXTRA'
             WHEN source_only > 0 AND target_only > 0 THEN 'CHANGED'
             ELSE 'COPIES'
        END"""
    return (
        counts.groupBy("migration_id", "resource", "name")
        .agg(
            expr("sum(source_count) AS in_source"),
            expr("sum(target_count) AS in_target"),
            expr("sum(greatest(source_count - target_count, 0)) AS source_only"),
            expr("sum(greatest(target_count - source_count, 0)) AS target_only"),
        )
        .where("source_only > 0 OR target_only > 0")
        .selectExpr(
            "migration_id",
            "resource",
            "name",
            f"{kind_sql} AS kind",
            "source_only",
            "target_only",
        )
    )


def two_way_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names whose records differ between source and target, in either direction.

    ``kind`` is MISSING (source only), EXTRA (target only), CHANGED (different settings) or COPIES
    (only the record counts differ).
    """
    records = read_capture(spark, data_dir).records()
    migrations = read_migrations(spark, data_dir)
    counts = count_on_both_sides(records, migrations, ["resource", "name", "settings"])
    return classify_differences(counts)


def duplicate_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple ids in a workspace, such as duplicates from repeated copy runs.

    ``variants`` is 1 if the duplicates are identical, and ``keep_id`` is their minimum id.
    """
    return (
        read_capture(spark, data_dir, NUMBERED_RESOURCES)
        .keyed_records()
        .groupBy("workspace", "resource", "name")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT settings) AS variants"),
            expr("min(record_id) AS keep_id"),
        )
        .where("copies > 1")
    )
