"""Read commit history from nightly exports or directly from Delta transaction logs."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract

from landfall.functions.json import strict_cast_bigint, parse_object
from landfall.sources.log_folders import read_log_folders
from landfall.sources.tables import read_table

TimeSource = Literal["commit", "file"]

# Default as-of date (UTC) for lookback windows over the commit history.
DEFAULT_AS_OF = date(2025, 1, 1)

# Maintenance operations don't modify table data. Unknown operations count as data changes.
IS_DATA_CHANGE = (
    "coalesce(operation NOT IN ('OPTIMIZE', 'VACUUM END', 'SET TBLPROPERTIES'), true)"
)
ROWS_WRITTEN_SQL = "coalesce(metrics.num_rows, 0) AS rows_written"

_COMMIT_FILE_PATTERN = r"(?s)^(.*)/_delta_log/([0-9]{20})\.json\z"
_LOG_LINE_FIELDS = {
    "commitInfo.timestamp": "variant",
    "commitInfo.operation": "string",
    "commitInfo.userName": "string",
}
# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_VALID_MILLIS_RANGE_SQL = "BETWEEN -62135596800000 AND 253402300799999"


def deduplicate_commits(history_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return distinct rows of location, version, committed_at and any extra SQL expressions."""
    return history_df.selectExpr(
        "location", "version", "committed_at", *extra_exprs
    ).distinct()


def read_commits(spark: SparkSession, data_dir: str, *extra_exprs: str) -> DataFrame:
    """Read the full exported history and apply ``deduplicate_commits``."""
    return deduplicate_commits(
        read_table(spark, data_dir, "table_history"), *extra_exprs
    )


def get_last_commit_times(history_df: DataFrame) -> DataFrame:
    """Return ``last_commit_at`` per location, which may not belong to the highest version."""
    return history_df.groupBy("location").agg(
        expr("max(committed_at) AS last_commit_at")
    )


def parse_commit_files(
    files_df: DataFrame, time_source: TimeSource = "commit"
) -> DataFrame:
    """A commit for every row that is a commit file, ``<location>/_delta_log/<version>.json``.

    The commit info is taken from the first line that is valid JSON and has one. Its timestamp is
    the commit time; without one, or with ``time_source="file"``, the file's own time is. Works
    row by row, so ``files`` may be a stream, and a file delivered twice gives two rows.
    """
    if time_source not in ("commit", "file"):
        raise ValueError(f"time_source is 'commit' or 'file', not {time_source!r}")
    # Most lines are add or remove actions. Skip parsing lines that can't contain the commitInfo key.
    may_have_info = r"contains(text, 'commitInfo') OR contains(text, r'\u')"
    lines_sql = rf"filter(split(content, '\n'), text -> {may_have_info})"
    commit_infos_sql = f"transform({lines_sql}, text -> {parse_object('text', _LOG_LINE_FIELDS)}.commitInfo)"
    millis_sql = (
        strict_cast_bigint("info.timestamp") if time_source == "commit" else "NULL"
    )
    return (
        files_df.withColumns(
            {
                "location": regexp_extract("file_path", _COMMIT_FILE_PATTERN, 1),
                "version": regexp_extract(
                    "file_path", _COMMIT_FILE_PATTERN, 2
                ).try_cast("bigint"),
            }
        )
        .where("version IS NOT NULL")
        .selectExpr("*", f"get(array_compact({commit_infos_sql}), 0) AS info")
        .selectExpr("*", f"CAST({millis_sql} AS bigint) AS millis")
        .selectExpr(
            "location",
            "version",
            f"IF(millis {_VALID_MILLIS_RANGE_SQL}, timestamp_millis(millis), modified_at) AS committed_at",
            f"IF(millis {_VALID_MILLIS_RANGE_SQL}, 'commit', 'file') AS time_source",
            "info.operation AS operation",
            "info.userName AS user_name",
        )
    )


def scan_table_history(
    spark: SparkSession, log_dirs: Sequence[str], time_source: TimeSource = "commit"
) -> DataFrame:
    """Read commits directly from ``_delta_log`` directories, given as paths or glob patterns.

    Output locations keep the scheme and host, if any, exactly as written in ``log_dirs``.
    """
    return parse_commit_files(read_log_folders(spark, log_dirs), time_source).distinct()


def read_logged_commits(
    spark: SparkSession,
    data_dir: str,
    log_dirs: Sequence[str] = (),
    time_source: TimeSource = "commit",
) -> DataFrame:
    """Read distinct commits from ``log_dirs`` if given, otherwise from the ``commit_logs`` table."""
    if log_dirs:
        return scan_table_history(spark, log_dirs, time_source)
    return parse_commit_files(
        read_table(spark, data_dir, "commit_logs"), time_source
    ).distinct()
