"""Fuzzy matching for resources reported missing but migrated under a slightly different name.

Names found only in the source are matched against names found only in the target.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.text import normalise_name
from landfall.operators.edit_distance import find_nearest_matches
from landfall.operators.joins import join_skewed, apply_bloom_filter
from landfall.plans.sides import count_on_both_sides, find_removed_and_added
from landfall.sinks.scratch import stage_as_table
from landfall.sources.listings import Capture, read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import JOBS


def match_normalized_names(
    capture: Capture, migrations: Migrations, requested_names: DataFrame | None = None
) -> DataFrame:
    """Match each source-only name to the minimum target-only name with the same normalized form.

    If ``requested_names`` is given, other (``resource``, ``name``) pairs may be filtered out.
    """
    names = capture.records().select("workspace", "resource", "name")
    normalized_col = normalise_name("name").alias("folded")
    if requested_names is not None:
        names = apply_bloom_filter(
            names.select("*", normalized_col),
            requested_names.select("resource", normalized_col),
        ).drop("folded")
    normalized_names = stage_as_table(names).select("*", normalized_col)
    source_only, target_only = find_removed_and_added(
        normalized_names, migrations, ["resource", "name"], ["resource", "folded"]
    )
    join_keys = ["migration_id", "resource", "folded"]
    candidates = target_only.groupBy(*join_keys).agg(
        expr("min(name) AS target_name"), expr("count(*) AS candidates")
    )
    return join_skewed(source_only, candidates, join_keys).selectExpr(
        "migration_id", "resource", "name AS source_name", "target_name", "candidates"
    )


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match source-only to target-only names, ignoring case, outer spaces and Unicode form."""
    return match_normalized_names(
        read_capture(spark, data_dir), read_migrations(spark, data_dir)
    )


def renamed_job_candidates(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Match each source-only job name to the nearest target-only name by edit distance.

    Only names within ``max_distance`` character edits are considered.
    """
    jobs = read_capture(spark, data_dir, [JOBS]).records()
    unmatched_names = (
        count_on_both_sides(jobs, read_migrations(spark, data_dir), ["name"])
        .where("source_count = 0 OR target_count = 0")
        .selectExpr("migration_id", "name AS text", "target_count = 0 AS is_query")
    )
    return find_nearest_matches(
        unmatched_names, ["migration_id"], max_distance
    ).withColumnsRenamed({"text": "source_name", "nearest": "target_name"})
