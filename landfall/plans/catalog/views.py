"""Derive last-used times for views from their base tables, since views have no commit history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.text import qualified_name
from landfall.operators.graph import aggregate_reachable_nodes
from landfall.plans.catalog.last_used import attach_last_used
from landfall.sinks.scratch import stage
from landfall.sources.catalog import (
    extract_table_references,
    filter_persistent_tables,
    scan_catalog,
)
from landfall.sources.tables import read_table

_SCOPE_COLUMNS = ("workspace", "catalog")


def view_last_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's transitive base table count, their last commit time and a ``broken`` flag.

    A reference in a view definition resolves to all tables with that name in the same workspace and
    catalog. The dependency graph links views to the names they reference, and each name to the
    views with that name. Base tables are counted per name instead of having their own nodes.
    """
    entries = scan_catalog(
        read_table(spark, data_dir, "table_info"), view_text="View Text"
    )
    history = read_table(spark, data_dir, "table_history")
    tables = stage(
        attach_last_used(filter_persistent_tables(entries), history).select(
            *_SCOPE_COLUMNS,
            "table_id",
            "last_commit_at",
            qualified_name("database", "table").alias("name"),
            extract_table_references("view_text").alias("mentions"),
        )
    )
    views = tables.where("mentions IS NOT NULL").selectExpr(
        "*", "string(table_id) AS node"
    )
    references = views.selectExpr(
        *_SCOPE_COLUMNS, "node AS tail", "explode(mentions) AS head"
    )
    edges = references.union(views.select(*_SCOPE_COLUMNS, "name", "node"))
    node_metrics = (
        tables.selectExpr(
            *_SCOPE_COLUMNS,
            "name AS node",
            "mentions IS NULL AS is_base",
            "last_commit_at",
        )
        .union(views.selectExpr(*_SCOPE_COLUMNS, "node", "false", "NULL"))
        .union(references.selectExpr(*_SCOPE_COLUMNS, "head", "NULL", "NULL"))
        .groupBy(*_SCOPE_COLUMNS, "node")
        .agg(
            expr("count_if(is_base) AS base_tables"),
            expr("max(last_commit_at) AS last_commit_at"),
            expr("count(is_base) = 0 AS broken"),
        )
    )
    aggregates = {"base_tables": "sum", "last_commit_at": "max", "broken": "max"}
    totals = aggregate_reachable_nodes(edges, node_metrics, aggregates, _SCOPE_COLUMNS)
    view_nodes = views.select(*_SCOPE_COLUMNS, "node", "table_id")
    return view_nodes.join(totals, [*_SCOPE_COLUMNS, "node"]).select(
        "table_id", *aggregates
    )
