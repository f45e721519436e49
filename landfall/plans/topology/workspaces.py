"""Workspace-level lineage, consolidation and similarity analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.edit_distance import find_nearest_matches
from landfall.operators.graph import (
    aggregate_reachable_nodes,
    find_reachable_pairs,
    find_reachable_marked_nodes,
)
from landfall.operators.joins import join_skewed
from landfall.operators.set_similarity import find_similar_sets
from landfall.plans.checks.fleet import run_all_checks
from landfall.sinks.scratch import stage
from landfall.sources.listings import clean_responses, read_capture, read_listings
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES, JOBS


def migration_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workspace reachable from each source through a chain of migrations.

    ``is_final`` marks workspaces with no onward migration; validate the source against these.
    """
    edges_df = (
        read_migrations(spark, data_dir)
        .rows.selectExpr("source_workspace AS tail", "target_workspace AS head")
        .where("tail != head")
    )
    non_terminal_df = edges_df.selectExpr("tail AS head", "true AS moved_on").distinct()
    return join_skewed(
        find_reachable_pairs(edges_df), non_terminal_df, ["head"], "left"
    ).selectExpr(
        "tail AS workspace",
        "head AS reached_workspace",
        "hops",
        "moved_on IS NULL AS is_final",
    )


def _find_final_targets(migrations: Migrations) -> DataFrame:
    """Return every final ``target_workspace`` of each source, with its distance in ``hops``."""
    column_mapping = {"source_workspace": "tail", "target_workspace": "head"}
    edges_df = stage(migrations.rows.withColumnsRenamed(column_mapping))
    outgoing_df = edges_df.selectExpr(
        "tail AS node", "struct(cutover_at, migration_id, head) AS move"
    )
    workspaces_df = stage(
        outgoing_df.unionByName(
            edges_df.selectExpr("head AS node"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            expr("count_if(move.head != node) = 0 AS dead_end"),
            expr("max(move) AS last_move"),
        )
    )
    downstream_summary_df = aggregate_reachable_nodes(
        edges_df, workspaces_df, {"dead_end": "max", "last_move": "max"}
    )
    sources_df = stage(
        downstream_summary_df.join(
            workspaces_df.dropna(), "node", "left_semi"
        ).selectExpr("node", "IF(dead_end, NULL, last_move.head) AS last_target")
    )
    terminal_df = workspaces_df.where("dead_end").select("node", "dead_end")
    candidates_df = terminal_df.select("node").union(
        sources_df.select("last_target").dropna()
    )
    return (
        join_skewed(
            find_reachable_marked_nodes(edges_df, candidates_df), sources_df, ["node"]
        )
        .transform(
            join_skewed, terminal_df.withColumnRenamed("node", "mark"), ["mark"], "left"
        )
        .where("IF(last_target IS NULL, dead_end, mark = last_target)")
        .selectExpr("node AS source_workspace", "mark AS target_workspace", "hops")
    )


def validate_final_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight checks for each source against the final targets of its migration chains.

    This catches records lost in an earlier migration, which checks of a later one cannot detect.
    A chain ends at a workspace with no onward migration. If all of a source's chains lead into
    cycles, as after a rollback, they end at the target of their latest cutover, which can be the
    source itself.
    """
    # Validate each chain as a single migration. It has no ID, so use a composite key instead.
    chain_key_sql = (
        "struct(source_workspace, target_workspace AS final_workspace, hops)"
    )
    chains_df = _find_final_targets(read_migrations(spark, data_dir)).selectExpr(
        "*", f"{chain_key_sql} AS migration_id"
    )
    verdicts_df = run_all_checks(spark, data_dir, Migrations(stage(chains_df)))
    return verdicts_df.selectExpr("migration_id.*", "* EXCEPT (migration_id)")


def mistyped_workspaces(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Find migration sources and targets that were never captured, and suggest corrected URLs.

    The suggestion is the nearest captured URL within ``max_distance`` edits, or NULL if none is.
    """
    responses_df = clean_responses(read_listings(spark, data_dir))
    captured_df = stage(responses_df.select("workspace").distinct())
    sides_df = read_migrations(spark, data_dir).sides()
    unmatched_df = join_skewed(sides_df, captured_df, ["workspace"], "left_anti")
    urls_df = (
        unmatched_df.selectExpr("workspace AS text", "true AS is_query")
        .distinct()
        .union(captured_df.selectExpr("workspace", "false"))
    )
    matches_df = find_nearest_matches(urls_df, [], max_distance).withColumnRenamed(
        "text", "workspace"
    )
    return join_skewed(unmatched_df, matches_df, ["workspace"], "left").selectExpr(
        "migration_id",
        "IF(is_source, 'source', 'target') AS side",
        "workspace",
        "nearest AS likely_workspace",
        "distance",
    )


def consolidation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by sources of one target, flagging a ``conflict`` if settings differ."""
    pairs_df = (
        read_migrations(spark, data_dir)
        .rows.groupBy("source_workspace", "target_workspace")
        .agg(expr("min(migration_id) AS migration_id"))
    )
    shared_targets_df = pairs_df.groupBy("target_workspace").count().where("count > 1")
    consolidations_df = stage(
        join_skewed(pairs_df, shared_targets_df, ["target_workspace"], "left_semi")
    )
    records_df = read_capture(spark, data_dir, FLAT_RESOURCES).records()
    return (
        Migrations(consolidations_df)
        .of_source(records_df, "target_workspace")
        .groupBy("target_workspace", "resource", "name")
        .agg(
            expr("count(DISTINCT workspace) AS sources"),
            expr("count(DISTINCT settings) AS variants"),
        )
        .where("sources > 1")
        .selectExpr("*", "variants > 1 AS conflict")
    )


def approx_similar_workspaces(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Pair workspaces that share most job names, to detect unregistered or mistyped migrations."""
    jobs_df = read_capture(spark, data_dir, [JOBS]).records()
    names_df = jobs_df.selectExpr("workspace AS set_id", "name AS item").distinct()
    return find_similar_sets(names_df, threshold).toDF(
        "workspace_a", "workspace_b", "similarity"
    )
