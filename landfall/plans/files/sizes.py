"""Detect file size mismatches between source and target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.plans.files.trees import list_files
from landfall.sinks.scratch import stage, stage_as_table
from landfall.sources import tree
from landfall.sources.listings import Capture, clean_responses
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import OBJECTS
from landfall.sources.tables import read_table


def _read_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each directory's files from its second capture if valid, falling back to the first."""
    directory_key = ["workspace", "request_path"]
    responses = clean_responses(
        read_table(spark, data_dir, "folder_relistings"), [OBJECTS]
    )
    recapture = Capture.parse(responses, [OBJECTS], ["size"]).staged()
    valid_dirs = broadcast_if_small(
        stage(recapture.listings().where("flaw IS NULL").select(directory_key))
    )
    relisted_files = tree.filter_files(
        tree.select_tree_entries(recapture.records(), "size")
    )
    fallback_files = join_skewed(
        list_files(spark, data_dir), valid_dirs, directory_key, "left_anti"
    )
    return fallback_files.unionByName(
        join_skewed(relisted_files, valid_dirs, directory_key, "left_semi")
    )


def resized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that have the same path and type in the target but a different size.

    The migration checks don't detect these mismatches. Missing or non-integer sizes are treated as
    unknown. If a file has multiple sizes, the largest is used.
    """
    file_key = ["workspace", "file_path", "file_type"]
    max_sizes = (
        _read_latest_files(spark, data_dir)
        .groupBy(*file_key)
        .agg(expr("max(size) AS target_size"))
    )
    sizes = stage_as_table(max_sizes.where("target_size IS NOT NULL"))
    return (
        read_migrations(spark, data_dir)
        .expected_in_target(sizes.withColumnRenamed("target_size", "source_size"))
        .join(sizes, file_key)
        .where("source_size != target_size")
        .select("migration_id", "file_path", "file_type", "source_size", "target_size")
    )
