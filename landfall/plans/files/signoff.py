"""Recursive validation of folders for migration sign-off."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from landfall.functions.text import parent_path, path_prefixes
from landfall.plans.checks import rules
from landfall.plans.sides import find_missing_in_target
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage, stage_as_table
from landfall.sources import tree
from landfall.sources.listings import Capture, clean_responses, read_listings
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import OBJECTS


def _count_descendants(
    df: DataFrame, group_col: str, path_col: str, count_col: str
) -> DataFrame:
    """Count the paths under each ``folder`` per group, pre-aggregating by parent path."""
    return (
        df.groupBy(group_col, parent_path(path_col).alias("parent"))
        .count()
        .withColumn("folder", explode(path_prefixes("parent")))
        .groupBy(group_col, "folder")
        .agg(F.sum("count").alias(count_col))
    )


def _is_within_folder(path_col: str, folder: str | None) -> Column:
    return (
        lit(True)
        if folder is None
        else concat(path_col, lit("/")).startswith(f"{folder}/")
    )


def _compute_folder_verdicts(
    capture: Capture, migrations: Migrations, folder: str | None
) -> DataFrame:
    entries = tree.select_tree_entries(capture.records()).where(
        _is_within_folder("file_path", folder)
    )
    distinct_entries = stage_as_table(entries.drop("request_path").distinct())
    listed_folders = capture.listings().selectExpr(
        "workspace", "request_path AS folder", "flaw IS NULL AS sound"
    )
    child_folders = distinct_entries.where(tree.IS_DIRECTORY).selectExpr(
        "workspace", "file_path", "false"
    )
    roots = migrations.workspaces().select(
        "*", explode(lit(list(tree.ROOTS))), lit(False)
    )
    folders = stage(
        listed_folders.union(child_folders)
        .union(roots)
        .where(col("folder").isNotNull() & _is_within_folder("folder", folder))
        .groupBy("workspace", "folder")
        .agg(expr("bool_or(sound) AS sound"))
    )
    missing_entries = find_missing_in_target(
        distinct_entries, migrations, ["file_path", "file_type"]
    )
    entry_counts = _count_descendants(
        distinct_entries, "workspace", "file_path", "entries"
    )
    invalid_counts = _count_descendants(
        folders.where("NOT sound"), "workspace", "folder", "unsound_below"
    )
    missing_counts = _count_descendants(
        missing_entries, "migration_id", "file_path", "missing_entries"
    )
    selected_folders = (
        folders if folder is None else folders.where(col("folder") == folder)
    )
    join_keys = ["workspace", "folder"]
    outcome_sql = """
        CASE WHEN missing_entries > 0 THEN 'MISMATCH'
             WHEN unsound_folders > 0 THEN 'UNPROVEN'
             ELSE 'PASSED'
        END"""
    return (
        migrations.of_source(
            selected_folders.join(entry_counts, join_keys, "left").join(
                invalid_counts, join_keys, "left"
            )
        )
        .join(missing_counts, ["migration_id", "folder"], "left")
        .fillna(0, ["entries", "missing_entries", "unsound_below"])
        .selectExpr(
            "migration_id",
            "folder",
            "entries",
            "missing_entries",
            "unsound_below + int(NOT sound) AS unsound_folders",
            f"{outcome_sql} AS outcome",
        )
    )


def folder_signoff(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    folder: str | None = None,
    script_folder: str | None = None,
    home_root: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Recursively validate every source folder, or a single ``folder``, and publish ``verdicts``.

    The ``outcome`` is MISMATCH if an entry at any depth is missing in the target, UNPROVEN if a
    folder in the subtree has no valid source listing, and PASSED otherwise. Descendants are matched
    by path prefix. If ``script_folder`` or ``home_root`` is set, the report also includes the
    results of the init script check or home file check for that path, as ``missing_<check>``.
    """
    options = (source, target, folder, script_folder, home_root)
    report = Report(spark, data_dir, output_dir, replace, options)
    migrations = read_migrations(spark, data_dir, source, target)
    responses = clean_responses(
        migrations.prefilter(read_listings(spark, data_dir)), [OBJECTS]
    )
    capture = Capture.parse(responses, [OBJECTS]).staged()
    optional_checks = (
        (rules.init_scripts_check, script_folder),
        (rules.home_files_check, home_root),
    )
    differences = {}
    for check in (
        build_check(path) for build_check, path in optional_checks if path is not None
    ):
        check_capture = rules.capture_for_checks(capture.entries, [check])
        comparison = rules.compare_records(check_capture, migrations, [check])
        differences[f"missing_{check.name}"] = rules.get_missing_records(
            comparison, check
        )
    return report.publish(
        "verdicts", _compute_folder_verdicts(capture, migrations, folder), **differences
    )
