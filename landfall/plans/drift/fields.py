"""Field-level drift between resources with the same name in the source and target.

Only names that are unique on each side are matched, since duplicates make the match ambiguous.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.ordered import get_top_n_per_key
from landfall.plans.sides import find_unique_matches
from landfall.sources.listings import Capture, case_by_resource_sql, read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES, JOBS

_RESOURCES_WITH_SETTINGS = tuple(
    resource for resource in FLAT_RESOURCES if resource.settings
)

# SQL expression for the array of column names in a record's settings.
SETTING_NAMES_SQL = case_by_resource_sql(
    _RESOURCES_WITH_SETTINGS,
    lambda resource: f"array({', '.join(repr(s.column) for s in resource.settings)})",
)


def changed_fields(capture: Capture, migrations: Migrations) -> DataFrame:
    """Match records by name and return one row per changed field, with both values as strings."""
    return (
        find_unique_matches(
            capture.keyed_records(), migrations, ["resource", "name"], "settings"
        )
        .where("source != target")
        .selectExpr("*", f"posexplode({SETTING_NAMES_SQL}) AS (place, field)")
        .selectExpr(
            "migration_id",
            "resource",
            "name",
            "field",
            "source[place] AS source_value",
            "target[place] AS target_value",
        )
        .where("NOT source_value <=> target_value")
    )


def field_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that changed during migration, with their source and target values."""
    capture = read_capture(spark, data_dir, _RESOURCES_WITH_SETTINGS)
    return changed_fields(capture, read_migrations(spark, data_dir))


def top_drift_patterns(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each field's most frequent changes across migrations, to reveal systematic errors."""
    patterns = (
        field_level_drift(spark, data_dir)
        .groupBy("resource", "field", "source_value", "target_value")
        .agg(
            expr("count(*) AS occurrences"),
            expr("count(DISTINCT migration_id) AS migrations"),
        )
    )
    order_by = ["occurrences DESC", "source_value", "target_value"]
    return get_top_n_per_key(patterns, ["resource", "field"], order_by, top).select(
        "resource",
        "field",
        "rank",
        "source_value",
        "target_value",
        "occurrences",
        "migrations",
    )


def job_task_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job tasks that were REMOVED, ADDED, or CHANGED to run a different notebook.

    Tasks are matched by task key. For duplicate keys the first task is used, and tasks without a
    key are ignored.
    """
    tasks_sql = "transform(tasks, task -> struct(task.task_key, task.notebook_task.notebook_path))"
    jobs = read_capture(spark, data_dir, [JOBS], ["tasks"]).keyed_records()
    first_task_sql = "min(struct(place, task.notebook_path))"
    change_sql = """
        CASE WHEN target IS NULL THEN 'REMOVED'
             WHEN source IS NULL THEN 'ADDED'
             WHEN NOT source.notebook_path <=> target.notebook_path THEN 'CHANGED'
        END"""
    return (
        find_unique_matches(jobs, read_migrations(spark, data_dir), ["name"], tasks_sql)
        .where("NOT source <=> target")
        .selectExpr("*", "stack(2, true, source, false, target) AS (is_source, tasks)")
        .selectExpr("*", "posexplode(tasks) AS (place, task)")
        .where("task.task_key IS NOT NULL")
        .groupBy("migration_id", "name", "task.task_key")
        .agg(
            expr(f"{first_task_sql} FILTER (WHERE is_source) AS source"),
            expr(f"{first_task_sql} FILTER (WHERE NOT is_source) AS target"),
        )
        .selectExpr(
            "migration_id",
            "name AS job_name",
            "task_key",
            f"{change_sql} AS change",
            "source.notebook_path AS source_notebook",
            "target.notebook_path AS target_notebook",
        )
        .where("change IS NOT NULL")
    )
