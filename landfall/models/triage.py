"""Distinguish accidental differences from deliberate ones.

Differences are unlabelled, so fixes serve as implicit labels: a difference that is resolved in a
later crawl of the target was accidental, and one that persists probably wasn't. Each difference is
classified using evidence from the first crawl. Each class starts with a prior probability, which
moves towards the class's observed fix rate as examples accumulate across migrations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from landfall.functions.text import parent_path
from landfall.operators.joins import join_skewed, apply_bloom_filter
from landfall.operators.ordered import Aggregate, with_running_totals
from landfall.plans.checks import rules
from landfall.plans.checks.burndown import count_missing_by_crawl
from landfall.plans.drift.fields import SETTING_NAMES_SQL
from landfall.plans.drift.names import match_normalized_names
from landfall.plans.files.homes import moved_files
from landfall.sinks.scratch import stage, stage_as_table
from landfall.sources import tree
from landfall.sources.listings import (
    LISTING_KEY,
    Capture,
    read_crawl_numbers,
    resource_in_sql,
    read_all_crawls,
    read_listings,
)
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES, USERS

_NAME_KEY_COLUMNS = ["migration_id", "resource", "name"]

# Each rule is (evidence type, SQL condition, prior probability that the difference is accidental).
# The first matching rule applies.
_EVIDENCE_RULES = (
    ("RESPELLED_NAME", "respelled", 0.9),
    ("SPARE_COPY", "partly_there", 0.2),
    ("CHANGED_TYPE", "resource = 'objects' AND target_settings IS NOT NULL", 0.85),
    ("MOVED_FILE", "moved", 0.25),
    ("LOST_HOME", "home_is_lost", 0.65),
    ("SWEEPING_CHANGE", "array_size(changes) > 0 AND changed_alike >= 3", 0.2),
    ("LONE_CHANGE", "target_settings IS NOT NULL", 0.7),
    ("BAD_CAPTURE", "first_is_sound IS NOT TRUE", 0.8),
    (
        "INACTIVE_USER",
        f"IF(resource = 'users', NOT {USERS.value('active')}, false)",
        0.3,
    ),
    ("ABSENT", "true", 0.6),
)
# Strength of the prior, as a pseudo-count of observed differences.
_PRIOR_WEIGHT = 50


def _get_reported_names(capture: Capture, migrations: Migrations) -> DataFrame:
    """Return the names reported by the eight checks. ``workspace`` is the target workspace."""
    return (
        rules.compare_records(capture, migrations, rules.ALL_CHECKS)
        .where("missing_count > 0")
        .groupBy("migration_id", "check_name", "name")
        .agg(
            expr("bool_and(missing_count < source_count) AS partly_there"),
            expr("sum(missing_count) AS missing_count"),
            expr("min(settings) AS settings"),
        )
        .transform(
            join_skewed, migrations.sides().where("NOT is_source"), ["migration_id"]
        )
        .selectExpr("* EXCEPT (is_source)", rules.check_resource_sql())
        .withColumn(
            "request_path", when(expr("resource = 'objects'"), parent_path("name"))
        )
    )


def _with_context(
    reported_df: DataFrame, capture: Capture, migrations: Migrations
) -> DataFrame:
    """Enrich each difference with context from the first crawl of the target."""
    name_matches = match_normalized_names(capture, migrations, reported_df).selectExpr(
        "migration_id", "resource", "source_name AS name", "true AS respelled"
    )
    join_keys = ["workspace", "resource", "name"]
    target_settings = (
        apply_bloom_filter(capture.records(), reported_df.select(join_keys))
        .groupBy(*join_keys)
        .agg(expr("min(settings) AS target_settings"))
    )
    valid_listings = stage(
        capture.listings()
        .where("flaw IS NULL")
        .selectExpr(*LISTING_KEY, "true AS first_is_sound")
    )
    valid_root_listings = tree.list_children(
        valid_listings, [tree.USERS_ROOT]
    ).selectExpr("workspace", "true AS homes_are_known")
    home_dirs = tree.get_home_directories(
        tree.select_tree_entries(capture.records())
    ).selectExpr("workspace", "home AS request_path", "true AS has_home")
    changes_sql = f"""
        filter(transform(target_settings,
                         (value, place) -> struct(get({SETTING_NAMES_SQL}, place) AS field, value)),
               (change, place) -> NOT change.value <=> settings[place])"""
    return (
        join_skewed(reported_df, target_settings, join_keys, "left")
        .transform(join_skewed, valid_listings, LISTING_KEY, "left")
        .transform(join_skewed, valid_root_listings, ["workspace"], "left")
        .transform(join_skewed, home_dirs, ["workspace", "request_path"], "left")
        .join(name_matches, _NAME_KEY_COLUMNS, "left")
        .selectExpr(
            "*",
            f"{changes_sql} AS changes",
            "check_name = 'home_files' AND homes_are_known AND has_home IS NULL AS home_is_lost",
        )
    )


def _get_fix_outcomes(
    spark: SparkSession,
    data_dir: str,
    reported_df: DataFrame,
    first_capture: Capture,
    migrations: Migrations,
) -> DataFrame:
    """Return whether each reported name was ``fixed``, for targets with a valid later crawl."""
    capture = read_all_crawls(spark, data_dir, FLAT_RESOURCES, first_capture)
    names = reported_df.where(resource_in_sql(FLAT_RESOURCES)).select(_NAME_KEY_COLUMNS)
    valid_recrawls = capture.listings().where("round_no > 0 AND flaw IS NULL")
    return (
        count_missing_by_crawl(
            capture, migrations, read_crawl_numbers(spark, data_dir), names
        )
        .where("missing[0] > 0")
        .transform(join_skewed, valid_recrawls, ["workspace", "resource"], "left_semi")
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(expr("sum(element_at(missing, -1)) < sum(missing[0]) AS fixed"))
    )


def difference_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each migration's differences for review, with the most likely accidental ones first.

    Covers all eight checks. ``evidence`` and ``changed_fields`` explain the ``score``, which
    excludes the difference's own outcome (leave-one-out). ``fixed`` is the observed outcome if the
    target has a valid later crawl. Otherwise it is NULL, as is always the case for files.
    """
    migrations = read_migrations(spark, data_dir)
    capture = rules.capture_for_checks(
        read_listings(spark, data_dir), rules.ALL_CHECKS
    ).staged()
    file_moves = moved_files(spark, data_dir).selectExpr(
        "migration_id", "'objects' AS resource", "source_path AS name", "true AS moved"
    )
    reported_df = stage_as_table(_get_reported_names(capture, migrations))
    differences = stage(
        _with_context(reported_df, capture, migrations)
        .join(file_moves.distinct(), _NAME_KEY_COLUMNS, "left")
        .join(
            _get_fix_outcomes(spark, data_dir, reported_df, capture, migrations),
            _NAME_KEY_COLUMNS,
            "left",
        )
    )
    change_keys = ["migration_id", "check_name", "changes"]
    change_counts = differences.groupBy(*change_keys).agg(
        expr("count(*) AS changed_alike")
    )
    when_clauses = [
        f"WHEN {condition} THEN struct('{name}', {prior}D)"
        for name, condition, prior in _EVIDENCE_RULES
    ]
    classified_df = stage(
        join_skewed(differences, change_counts, change_keys).selectExpr(
            "migration_id",
            "check_name",
            "name",
            "missing_count",
            f"inline(array(CASE {' '.join(when_clauses)} END)) AS (evidence, prior)",
            "nullif(array_join(changes.field, ', '), '') AS changed_fields",
            "fixed",
        )
    )
    class_keys = ["check_name", "evidence", "changed_fields"]
    outcome_counts = classified_df.groupBy(*class_keys).agg(
        expr("count_if(fixed) AS fixes"), expr("count(fixed) AS outcomes")
    )
    smoothed_fixes_sql = f"fixes - int(fixed IS TRUE) + {_PRIOR_WEIGHT} * prior"
    smoothed_total_sql = f"outcomes - int(fixed IS NOT NULL) + {_PRIOR_WEIGHT}"
    scored_df = join_skewed(classified_df, outcome_counts, class_keys).selectExpr(
        "* EXCEPT (prior, fixes, outcomes)",
        f"({smoothed_fixes_sql}) / ({smoothed_total_sql}) AS score",
        "-score AS falling",
    )
    order_by = ["falling", "check_name", "name"]
    return with_running_totals(
        scored_df, ["migration_id"], order_by, {"rank": Aggregate("sum", "1L")}
    ).drop("falling")
