"""Compare and aggregate file trees of arbitrary depth.

A directory is *reachable* if it is a root or is listed in a reachable directory. Traversal follows
listings rather than path prefixes, so orphaned listings are ignored and links are handled correctly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.bags import missing_members
from landfall.operators.graph import compute_depths, aggregate_reachable_nodes
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.operators.ordered import with_previous
from landfall.sinks.scratch import stage, stage_as_table
from landfall.sources import tree
from landfall.sources.listings import (
    Capture,
    clean_responses,
    read_capture,
    read_listings,
)
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import OBJECTS

_DIRECTORY_KEY = ["workspace", "request_path"]
_ROOTS_SQL = ", ".join(map(repr, tree.ROOTS))
# Distinguishes directory nodes from file nodes in the graph.
_FOLDER_NODE_PREFIX = "folder "


def directory_children(
    spark: SparkSession, data_dir: str, *, paths: Sequence[str] = tree.ROOTS
) -> DataFrame:
    """Return the direct children of ``paths`` (the roots by default) in every workspace."""
    responses = clean_responses(read_listings(spark, data_dir), [OBJECTS])
    capture = Capture.parse(tree.list_children(responses, paths), [OBJECTS])
    return tree.select_tree_entries(capture.records())


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-directory entries of all captured directories, with their sizes."""
    records = read_capture(spark, data_dir, [OBJECTS], ["size"]).records()
    return tree.filter_files(tree.select_tree_entries(records, "size"))


def deep_tree_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries of reachable source directories that are missing from reachable target ones.

    ``depth`` is the number of listings traversed to reach an entry. An entry is ``topmost`` if its
    parent directory is reachable in the target, so copying the topmost entries restores everything.
    """
    parsed_entries = tree.select_tree_entries(
        read_capture(spark, data_dir, [OBJECTS]).records()
    )
    entries = stage_as_table(
        parsed_entries.withColumn("is_directory", expr(tree.IS_DIRECTORY)),
        partition_by=["is_directory"],
    )
    directory_edges = tree.build_directory_edges(entries.where("is_directory"))
    depths = compute_depths(directory_edges, tree.ROOTS, ["workspace"])

    def with_directory_depth(df: DataFrame, depth_col: str) -> DataFrame:
        directory_depths = depths.toDF(*_DIRECTORY_KEY, depth_col)
        depth = expr(f"IF(request_path IN ({_ROOTS_SQL}), 0, {depth_col})")
        return join_skewed(df, directory_depths, _DIRECTORY_KEY, "left").withColumn(
            depth_col, depth
        )

    reachable_entries = with_directory_depth(entries, "own_depth").where(
        "own_depth IS NOT NULL"
    )
    expected = read_migrations(spark, data_dir).expected_in_target(reachable_entries)
    missing_entries = missing_members(
        expected, reachable_entries, ["workspace", "file_path", "file_type"]
    )
    return (
        with_directory_depth(missing_entries, "target_depth")
        .groupBy("migration_id", "file_path", "file_type")
        .agg(
            expr("min(own_depth) + 1 AS depth"),
            expr("count(target_depth) > 0 AS topmost"),
        )
    )


def _build_shared_file_graph(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build edges and nodes for paths that appear in multiple listings, to avoid double counting.

    Each distinct size of a path becomes a node with an edge to the next smaller size, and the
    node's weight is the difference between the two. Any subtree containing the path therefore
    counts it as one file, with the largest size listed in that subtree.
    """

    def node_id_sql(size_col: str) -> str:
        return f"'file ' || {size_col} || ' ' || file_path"

    path_key = ["workspace", "file_path"]
    sizes = stage(
        with_previous(files.select(*path_key, "size").distinct(), path_key, ["size"])
    )
    listing_edges = files.selectExpr(
        "workspace", f"'{_FOLDER_NODE_PREFIX}' || request_path", node_id_sql("size")
    )
    size_edges = sizes.dropna().selectExpr(
        "workspace", node_id_sql("size"), node_id_sql("previous.size")
    )
    return listing_edges.union(size_edges), sizes.selectExpr(
        "workspace",
        f"{node_id_sql('size')} AS node",
        "bigint(previous IS NULL) AS files",
        "size - coalesce(previous.size, 0) AS total_bytes",
    )


def _build_weighted_tree(
    capture: Capture, directory_edges: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the file trees' edges and nodes, weighting each directory by its direct contents."""
    path_key = ["workspace", "file_path"]
    files = stage(
        tree.filter_files(tree.select_tree_entries(capture.records(), "size"))
        .where("request_path IS NOT NULL")
        .groupBy(*path_key, "request_path")
        .agg(expr("max(coalesce(size, 0)) AS size"))
    )
    shared_paths = stage(
        files.groupBy(*path_key).count().where("count > 1").select(path_key)
    )
    listing_validity = (
        capture.listings()
        .where("request_path IS NOT NULL")
        .selectExpr(*_DIRECTORY_KEY, "flaw IS NULL AS sound")
    )
    edges = directory_edges.withColumns(
        {
            column: expr(f"'{_FOLDER_NODE_PREFIX}' || {column}")
            for column in ("tail", "head")
        }
    )
    nodes = (
        roots.union(directory_edges.select("workspace", "head"))
        .unionByName(listing_validity, allowMissingColumns=True)
        .unionByName(
            join_skewed(files, shared_paths, path_key, "left_anti"),
            allowMissingColumns=True,
        )
        .groupBy("workspace", expr(f"'{_FOLDER_NODE_PREFIX}' || request_path AS node"))
        .agg(
            expr("count(size) AS files"),
            expr("coalesce(sum(size), 0) AS total_bytes"),
            expr("1L AS directories"),
            expr("1 - count_if(sound) AS unsound"),
        )
    )
    if shared_paths.isEmpty():
        return edges, nodes
    file_edges, file_nodes = _build_shared_file_graph(
        join_skewed(files, shared_paths, path_key, "left_semi")
    )
    return edges.union(file_edges), nodes.unionByName(
        file_nodes, allowMissingColumns=True
    )


def directory_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and subdirectories under each reachable directory, to size and split a copy.

    The totals are ``complete`` if every listing in the subtree is valid. Files are aggregated per
    listing and then rolled up the tree in O(log depth) passes.
    """
    capture = read_capture(spark, data_dir, [OBJECTS], ["size"]).staged()
    directory_edges = stage(
        tree.build_directory_edges(tree.select_tree_entries(capture.records()))
    )
    workspaces = capture.entries.select("workspace").distinct()
    roots = workspaces.selectExpr(
        "workspace", f"explode(array({_ROOTS_SQL})) AS request_path"
    )
    reachable_dirs = roots.union(
        compute_depths(directory_edges, tree.ROOTS, ["workspace"]).drop("depth")
    )
    aggregations = dict.fromkeys(
        ["files", "total_bytes", "directories", "unsound"], "sum"
    )
    totals = aggregate_reachable_nodes(
        *_build_weighted_tree(capture, directory_edges, roots),
        aggregations,
        ["workspace"],
    )
    return (
        reachable_dirs.withColumn(
            "node", expr(f"'{_FOLDER_NODE_PREFIX}' || request_path")
        )
        .join(totals, ["workspace", "node"])
        .selectExpr(
            "workspace",
            "request_path AS directory",
            "files",
            "total_bytes",
            "directories - 1 AS subdirectories",
            "unsound = 0 AS complete",
        )
    )


def approx_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fast, approximate check of all captured directories for entries missing in the target.

    Source and target are compared using one 64-bit hash per entry, and paths are fetched only for
    missing hashes. Hash collisions can cause false negatives, but never false positives.
    """
    records = read_capture(spark, data_dir, [OBJECTS]).records()
    entries = stage_as_table(tree.select_tree_entries(records).drop("request_path"))
    digest_sql = "xxhash64(workspace, file_path, file_type) AS digest"
    expected = (
        read_migrations(spark, data_dir)
        .expected_in_target(entries)
        .selectExpr("*", digest_sql)
    )
    actual_digests = entries.selectExpr(digest_sql)
    missing_digests = stage(
        missing_members(
            expected.select("digest"), actual_digests, ["digest"]
        ).distinct()
    )
    missing_entries = join_skewed(
        expected, broadcast_if_small(missing_digests), ["digest"], "left_semi"
    )
    return missing_entries.select("migration_id", "file_path", "file_type").distinct()
