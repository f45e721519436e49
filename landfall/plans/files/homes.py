"""Inventory and compare user home directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, regexp_extract

from landfall.functions.text import base_name, parent_path, path_prefixes
from landfall.operators.joins import join_skewed
from landfall.plans.files.trees import list_files
from landfall.plans.sides import find_removed_and_added
from landfall.sinks.scratch import stage_as_table
from landfall.sources import tree
from landfall.sources.listings import (
    Capture,
    clean_responses,
    read_capture,
    read_listings,
)
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import OBJECTS, USERS


def _capture_homes(listings: DataFrame, homes: DataFrame) -> Capture:
    """Parse the top-level listing of each home directory, without recursing."""
    return tree.parse_homes(clean_responses(listings, [OBJECTS]), homes, [OBJECTS])


def home_directories(
    spark: SparkSession, data_dir: str, *, root: str = tree.USERS_ROOT
) -> DataFrame:
    """Return each home directory with a ``captured`` flag and counts of its direct children."""
    listings = read_listings(spark, data_dir)
    homes = tree.read_home_directories(listings, root)
    capture = _capture_homes(listings, homes)
    file_type_sql = f"IF(problem IS NULL, {OBJECTS.value('file_type')}, NULL)"
    child_counts = capture.entries.groupBy(
        "workspace", expr("request_path AS home")
    ).agg(
        expr(f"count_if({file_type_sql} != 'DIRECTORY') AS files"),
        expr(f"count_if({file_type_sql} = 'DIRECTORY') AS directories"),
    )
    return homes.join(child_counts, ["workspace", "home"], "left").selectExpr(
        "workspace",
        "home AS file_path",
        "files IS NOT NULL AS captured",
        "coalesce(files, 0) AS files",
        "coalesce(directories, 0) AS directories",
    )


def home_files(
    spark: SparkSession, data_dir: str, *, root: str = tree.USERS_ROOT
) -> DataFrame:
    """Return the top-level files of each home directory, as compared by the home files check."""
    listings = read_listings(spark, data_dir)
    capture = _capture_homes(listings, tree.read_home_directories(listings, root))
    children = tree.select_tree_entries(capture.records())
    return tree.filter_files(children).select(
        "workspace",
        expr("request_path AS home"),
        base_name("file_path").alias("file_name"),
        "file_path",
        "file_type",
    )


def missing_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home directories missing from the target, with recursive file counts and sizes.

    Empty directories are included. ``owner_in_target`` distinguishes an accidentally omitted
    directory from one whose owner was intentionally not migrated.
    """
    migrations = read_migrations(spark, data_dir)
    homes = tree.read_home_directories(read_listings(spark, data_dir))
    total_aggs = [expr("sum(files) AS files"), expr("sum(total_bytes) AS total_bytes")]
    subtree_totals = (
        list_files(spark, data_dir)
        .groupBy("workspace", "file_path")
        .agg(expr("1L AS files"), expr("max(coalesce(size, 0)) AS total_bytes"))
        .groupBy("workspace", parent_path("file_path").alias("folder"))
        .agg(*total_aggs)
        .withColumn("home", explode(path_prefixes("folder")))
        .groupBy("workspace", "home")
        .agg(*total_aggs)
    )
    expected = migrations.expected_in_target(
        homes.join(subtree_totals, ["workspace", "home"], "left")
    )
    missing = expected.join(homes, ["workspace", "home"], "left_anti")
    missing_with_owner = missing.withColumn("owner", base_name("home"))
    users = read_capture(spark, data_dir, [USERS]).records()
    usernames = users.selectExpr(
        "workspace", "name AS owner", "true AS known"
    ).distinct()
    return join_skewed(
        missing_with_owner, usernames, ["workspace", "owner"], "left"
    ).selectExpr(
        "migration_id",
        "home AS home_path",
        "coalesce(files, 0) AS files",
        "coalesce(total_bytes, 0) AS total_bytes",
        "known IS NOT NULL AS owner_in_target",
    )


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that moved to a different folder within the same home directory.

    A move is reported only when the home directory has exactly one source-only and one
    target-only file with the same name and type.
    """
    entries = tree.select_tree_entries(
        read_capture(spark, data_dir, [OBJECTS]).records()
    )
    user_entries = entries.where(col("file_path").startswith(f"{tree.USERS_ROOT}/"))
    paths = stage_as_table(user_entries.drop("request_path"))
    home_entries = paths.select(
        "workspace",
        "file_path",
        "file_type",
        regexp_extract("file_path", f"^{tree.USERS_ROOT}/[^/]+/", 0).alias("home"),
        base_name("file_path").alias("file_name"),
    ).where("home != '' AND file_name != ''")
    match_keys = ["home", "file_name"]
    source_only, target_only = find_removed_and_added(
        home_entries, read_migrations(spark, data_dir), ["file_path"], match_keys
    )
    move_candidates = source_only.withColumnRenamed(
        "file_path", "source_path"
    ).unionByName(
        target_only.withColumnRenamed("file_path", "target_path"),
        allowMissingColumns=True,
    )
    return (
        tree.filter_files(move_candidates)
        .groupBy("migration_id", *match_keys, "file_type")
        .agg(
            expr("count(source_path) = 1 AND count(target_path) = 1 AS unambiguous"),
            expr("min(source_path) AS source_path"),
            expr("min(target_path) AS target_path"),
        )
        .where("unambiguous")
        .select("migration_id", "source_path", "file_type", "target_path")
    )
