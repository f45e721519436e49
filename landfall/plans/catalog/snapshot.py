"""Report catalog contents using only the extended table listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from landfall.functions.text import parent_path, path_prefixes, qualified_name
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import get_top_n_per_key
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.catalog import (
    DEFAULT_CATALOG,
    IS_DELTA,
    TABLE_NAME_COLUMNS,
    classify_table_format,
    read_tables,
    scan_catalog,
)
from landfall.sources.tables import read_table

TRIAL_DATABASE_LIMIT = 5


def limit_databases(tables: DataFrame, count: int) -> DataFrame:
    """Filter tables to the first ``count`` databases in each workspace, ordered by name."""
    if count < 0:
        raise ValueError(f"The number of databases can't be negative: {count}")
    join_keys = ["workspace", "database"]
    databases = get_top_n_per_key(
        tables.select(join_keys).distinct(), ["workspace"], ["database"], count
    )
    return join_skewed(tables, databases, join_keys, "left_semi")


def catalog_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish all catalog entries, including temporary ones, as the typed ``catalog`` table."""
    report = Report(spark, data_dir, output_dir, replace, reads=["table_info"])
    snapshot = scan_catalog(read_table(spark, data_dir, "table_info")).select(
        "table_id",
        "workspace",
        *TABLE_NAME_COLUMNS,
        qualified_name("database", "table").alias("full_name"),
        "is_temporary",
        "provider",
        "location",
        expr(f"{IS_DELTA} AS delta_format"),
    )
    return report.publish("catalog", snapshot)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List persistent tables and views in all catalogs, with their provider, location and size."""
    return read_tables(spark, data_dir).drop("is_temporary")


def table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all persistent tables that have a provider, with a Delta format flag."""
    tables = classify_table_format(read_tables(spark, data_dir))
    return tables.select(
        "table_id", "workspace", *TABLE_NAME_COLUMNS, "provider", "delta_format"
    )


def trial_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = DEFAULT_CATALOG,
    max_databases: int = TRIAL_DATABASE_LIMIT,
) -> DataFrame:
    """List the tables a trial audit covers: those in each workspace's first databases by name."""
    tables = limit_databases(read_tables(spark, data_dir, catalog), max_databases)
    return tables.select("table_id", "workspace", "database", "table")


def list_databases(
    spark: SparkSession, data_dir: str, *, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """List a catalog's databases with total, Delta, non-Delta and no-provider table counts."""
    return (
        read_tables(spark, data_dir, catalog)
        .groupBy("workspace", "database")
        .agg(
            expr("count(*) AS tables"),
            expr(f"count_if({IS_DELTA}) AS delta_tables"),
            expr(f"count_if(NOT {IS_DELTA}) AS other_tables"),
            expr("count_if(provider IS NULL) AS no_provider"),
        )
    )


def overlapping_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables stored at or under another's location, where deleting either risks data loss.

    To avoid pairwise comparisons, the path prefixes of each distinct parent directory are joined to
    the table locations. The longest match is the enclosing location for that directory's tables.
    """
    with_location = read_tables(spark, data_dir).where("location IS NOT NULL")
    tables = stage(
        with_location.select(
            "table_id", "location", parent_path("location").alias("parent")
        )
    )
    locations = tables.groupBy("location").agg(expr("count(*) - 1 AS sharing_tables"))
    parents = tables.select("parent").dropna().distinct()
    prefixes = parents.select(
        "parent", explode(path_prefixes("parent")).alias("location")
    )
    enclosing_locations = (
        join_skewed(prefixes, locations, ["location"], "left_semi")
        .groupBy("parent")
        .agg(expr("max(location) AS enclosing_location"))
    )
    with_counts = join_skewed(
        tables, locations.where("sharing_tables > 0"), ["location"], "left"
    )
    return (
        join_skewed(with_counts, enclosing_locations, ["parent"], "left")
        .where("sharing_tables IS NOT NULL OR enclosing_location IS NOT NULL")
        .fillna(0, "sharing_tables")
        .drop("parent")
    )
