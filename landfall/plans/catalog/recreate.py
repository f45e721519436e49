"""Generate DDL to recreate the tables and views that are missing from the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from landfall.functions.text import qualified_name
from landfall.operators.graph import longest_paths
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import get_latest_per_key
from landfall.plans.sides import find_missing_in_target
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage, stage_as_table
from landfall.sources.catalog import (
    IS_DELTA,
    TABLE_NAME_COLUMNS,
    extract_table_references,
    filter_persistent_tables,
    scan_catalog,
)
from landfall.sources.migrations import read_migrations
from landfall.sources.tables import read_table

_ACTION_SQL = f"""
    CASE WHEN view_text IS NOT NULL THEN 'VIEW'
         WHEN provider IS NULL OR location IS NULL THEN 'MANUAL'
         WHEN table_type = 'EXTERNAL' THEN 'REGISTER'
         WHEN {IS_DELTA} THEN 'CLONE'
         ELSE 'COPY'
    END"""


def _quoted_identifier_sql(*columns: str) -> str:
    """Return SQL that builds a multipart identifier from columns, quoted to prevent injection."""
    return " || '.' || ".join(
        f"'`' || replace({column}, '`', '``') || '`'" for column in columns
    )


def _create_statement_sql() -> str:
    name_sql = _quoted_identifier_sql(*TABLE_NAME_COLUMNS)
    source_sql = _quoted_identifier_sql("provider", "location")
    using_sql = f"' USING ' || {_quoted_identifier_sql('provider')}"
    location_sql = r"""'\'' || regexp_replace(location, r"['\\]", r'\\$0') || '\''"""
    return f"""
        IF(action = 'VIEW', 'CREATE VIEW ', 'CREATE TABLE ') || {name_sql} || decode(
            action,
            'VIEW', ' AS ' || view_text,
            'REGISTER', {using_sql} || ' LOCATION ' || {location_sql},
            'CLONE', ' DEEP CLONE ' || {source_sql},
            'COPY', {using_sql} || ' AS SELECT * FROM ' || {source_sql})"""


def _build_dependency_edges(missing: DataFrame, tables: DataFrame) -> DataFrame:
    """Build edges from each table to its dependencies, with a self-loop if it cannot be created."""
    references = missing.select(
        "migration_id",
        "workspace",
        "catalog",
        expr("node AS tail"),
        explode(extract_table_references("view_text")).alias("name"),
    )
    unresolved = join_skewed(
        references, tables, ["workspace", "catalog", "name"], "left_anti"
    )
    join_keys = ["migration_id", "catalog", "name"]
    view_edges = join_skewed(
        unresolved, missing.select(*join_keys, "node"), join_keys, "left"
    ).selectExpr("migration_id", "tail", "coalesce(node, tail) AS head")
    return view_edges.union(
        missing.where("action = 'MANUAL'").select("migration_id", "node", "node")
    )


def catalog_recreate_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish a ``plan`` to recreate tables and views missing from the target. No DDL is executed.

    The action is REGISTER for external tables, CLONE for managed Delta tables and COPY for other
    managed tables. A VIEW is assigned a later ``stage`` than all of its dependencies. ``stage`` and
    ``statement`` are NULL for tables with unknown storage (MANUAL) and for views that depend on a
    MANUAL table, a name missing from the source, or a cycle.
    """
    input_tables = ["migrations", "table_info"]
    report = Report(
        spark, data_dir, output_dir, replace, (source, target), reads=input_tables
    )
    migrations = read_migrations(spark, data_dir, source, target)
    table_info = migrations.prefilter(read_table(spark, data_dir, "table_info"))
    entries = filter_persistent_tables(
        scan_catalog(table_info, view_text="View Text", table_type="Type")
    )
    latest_entries = get_latest_per_key(
        entries, ["workspace", *TABLE_NAME_COLUMNS], ["table_id"]
    )
    tables = stage_as_table(
        latest_entries.withColumn("name", qualified_name("database", "table"))
    )
    missing = stage(
        find_missing_in_target(tables, migrations, TABLE_NAME_COLUMNS).selectExpr(
            "*", "string(table_id) AS node", f"{_ACTION_SQL} AS action"
        )
    )
    path_lengths = longest_paths(
        _build_dependency_edges(missing, tables), ["migration_id"]
    )
    dependency_depths = path_lengths.selectExpr("*", "true AS linked")
    plan = missing.join(dependency_depths, ["migration_id", "node"], "left").selectExpr(
        "migration_id",
        "table_id",
        "action",
        "IF(linked, length, 0) AS stage",
        f"IF(stage IS NULL, NULL, {_create_statement_sql()}) AS statement",
    )
    return report.publish("plan", plan)
