"""Raw input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.sinks.folders import Folder

_RESPONSE_SCHEMA = (
    "response_id bigint, workspace string, resource string, request_path string, page int, "
    "status int, body string, captured_at timestamp"
)

SCHEMAS = {
    "migrations": (
        "migration_id bigint, source_workspace string, target_workspace string, wave string, "
        "cutover_at timestamp"
    ),
    "listings": _RESPONSE_SCHEMA,
    "relistings": f"{_RESPONSE_SCHEMA}, round_no int",
    "folder_relistings": _RESPONSE_SCHEMA,
    "pool_creations": (
        "request_id bigint, migration_id bigint, source_pool_id string, sent_at timestamp, "
        "status int, body string"
    ),
    "job_reviews": (
        "review_id bigint, migration_id bigint, source_job_id string, target_job_id string, "
        "same_job boolean, reviewed_at timestamp"
    ),
    "table_info": (
        "table_id bigint, workspace string, catalog_name string, database_name string, "
        "table_name string, is_temporary boolean, information string"
    ),
    "table_descriptions": (
        "table_id bigint, line_no int, col_name string, data_type string, col_comment string"
    ),
    "table_history": (
        "location string, version bigint, committed_at timestamp, operation string, "
        "user_name string, job_id string, metrics struct<num_rows: bigint, num_files: bigint>, "
        "exported_at timestamp"
    ),
    "commit_logs": "file_path string, modified_at timestamp, content string",
}


def get_table_location(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    """Return the storage location of a raw table."""
    return Folder(spark, str(data_dir)) / f"{table_name}.parquet"


def get_existing_table_paths(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> list[str]:
    """Return the paths of the given raw tables, skipping any that don't exist."""
    locations = [get_table_location(spark, data_dir, name) for name in table_names]
    return [location.path for location in locations if location.exists()]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_location(spark, data_dir, table_name).path
    )


def filter_by_workspaces(raw_df: DataFrame, *urls: str | None) -> DataFrame:
    """Filter a raw table by workspace using predicate pushdown. With no URLs, return all rows."""
    canonical_urls = [
        url if url.endswith("/") else f"{url}/" for url in urls if url is not None
    ]
    stripped_urls = [url[:-1] for url in canonical_urls if not url.endswith("//")]
    return (
        raw_df.where(col("workspace").isin(*canonical_urls, *stripped_urls))
        if canonical_urls
        else raw_df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    location = get_table_location(spark, data_dir, table_name)
    # The file source requires a directory or glob pattern, so use a glob to match a single file.
    path = (
        f"{data_dir}/{{{table_name}}}.parquet" if location.is_file() else location.path
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
