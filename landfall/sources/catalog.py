"""Parse extended table listings and descriptions into typed catalog DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    xxhash64,
)

from landfall.functions.text import workspace_id
from landfall.operators.joins import join_skewed
from landfall.sources.tables import filter_by_workspaces, read_table

DEFAULT_CATALOG = "hive_metastore"
TABLE_NAME_COLUMNS = ("catalog", "database", "table")

# The match is case-sensitive: a provider of DELTA is treated as a different format.
IS_DELTA = "provider = 'delta'"

_DETAILS_HEADING = "# Detailed Table Information"


def extract_table_property(name: str) -> Column:
    """Extract the value from the first ``<name>: <value>`` line in ``information``."""
    return expr(f"nullif(regexp_extract(information, '(?dm)^{name}: (.*)$', 1), '')")


def extract_table_references(view_text_column: str) -> Column:
    """Extract each ``database.table`` that follows FROM or JOIN in a column of view definitions."""
    return regexp_extract_all(
        view_text_column, lit(r"(?i)(?<!\w)(?:FROM|JOIN)\s+(\w+\.\w+)")
    )


def as_table_info(
    show_tables_df: DataFrame, workspace: str, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Convert the output of Spark's ``SHOW TABLE EXTENDED`` to the ``table_info`` schema.

    That output has no ids, so ``table_id`` is a hash of the fully qualified table name.
    """
    renamed_df = show_tables_df.select(
        workspace_id(lit(workspace)).alias("workspace"),
        lit(catalog).alias("catalog_name"),
        expr("namespace AS database_name"),
        expr("tableName AS table_name"),
        expr("isTemporary AS is_temporary"),
        "information",
    )
    return renamed_df.select(xxhash64(*renamed_df.columns[:-1]).alias("table_id"), "*")


def scan_catalog(table_info_df: DataFrame, **properties: str) -> DataFrame:
    """Return one typed row per catalog entry. Keyword arguments map extra columns to properties."""
    size_bytes = regexp_extract(
        extract_table_property("Statistics"), "^[0-9]+", 0
    ).try_cast("bigint")
    return table_info_df.select(
        "table_id",
        workspace_id("workspace").alias("workspace"),
        expr("catalog_name AS catalog"),
        expr("database_name AS database"),
        expr("table_name AS table"),
        "is_temporary",
        extract_table_property("Provider").alias("provider"),
        extract_table_property("Location").alias("location"),
        size_bytes.alias("size_bytes"),
        *(
            extract_table_property(name).alias(column)
            for column, name in properties.items()
        ),
    ).distinct()


def filter_persistent_tables(tables_df: DataFrame) -> DataFrame:
    """Return the non-temporary catalog entries, including views."""
    return tables_df.where("NOT is_temporary")


def classify_table_format(tables_df: DataFrame) -> DataFrame:
    """Return the tables that have a provider, with a ``delta_format`` flag for Delta tables."""
    return tables_df.where("provider IS NOT NULL").withColumn(
        "delta_format", expr(IS_DELTA)
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Read persistent table metadata, optionally filtered by ``catalog`` and ``workspace`` URL."""
    table_info_df = filter_by_workspaces(
        read_table(spark, data_dir, "table_info"), workspace
    )
    tables_df = filter_persistent_tables(scan_catalog(table_info_df))
    return tables_df if catalog is None else tables_df.where(col("catalog") == catalog)


def read_delta_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``workspace`` and ``location`` pairs of all Delta tables."""
    delta_tables_df = read_tables(spark, data_dir).where(
        f"{IS_DELTA} AND location IS NOT NULL"
    )
    return delta_tables_df.select("workspace", "location").distinct()


def parse_described_storage(descriptions_df: DataFrame) -> DataFrame:
    """Parse each table's ``provider`` and ``location`` from its description.

    Only lines below the details heading are used, so a data column named Provider is not mistaken
    for the table's format.
    """
    headings_df = (
        descriptions_df.where(f"col_name = '{_DETAILS_HEADING}'")
        .groupBy("table_id")
        .agg(expr("min(line_no) AS heading_line"))
    )
    candidates_df = descriptions_df.where("col_name IN ('Provider', 'Location')")
    return (
        join_skewed(candidates_df, headings_df, ["table_id"])
        .where("line_no > heading_line")
        .groupBy("table_id")
        .agg(
            expr(
                "min_by(data_type, line_no) FILTER (WHERE col_name = 'Provider') AS provider"
            ),
            expr(
                "min_by(data_type, line_no) FILTER (WHERE col_name = 'Location') AS location"
            ),
        )
    )


def parse_described_columns(descriptions_df: DataFrame) -> DataFrame:
    """Parse each table's columns into a lowercase ``column_name`` and its first ``data_type``.

    The column list ends at the first blank line or heading.
    """
    end_lines_df = (
        descriptions_df.where("col_name = '' OR startswith(col_name, '#')")
        .groupBy("table_id")
        .agg(expr("min(line_no) AS end_line"))
    )
    return (
        join_skewed(descriptions_df, end_lines_df, ["table_id"], "left")
        .where("end_line IS NULL OR line_no < end_line")
        .groupBy("table_id", expr("lower(col_name) AS column_name"))
        .agg(expr("min_by(data_type, line_no) AS data_type"))
    )
