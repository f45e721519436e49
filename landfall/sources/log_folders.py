"""Read Delta log directories into the schema of the ``commit_logs`` table."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, when

from landfall.sinks.folders import Folder

_SCHEME_AND_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:(?://[^/]*)?(?=/))?"


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists but skips during a scan.

    They are found by anti-joining the input file list with the scanned paths. Modification times
    are fetched only for these files, which are rare leftovers from failed writers.
    """
    spark = files_df.sparkSession
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    normalized_path_sql = (
        r"regexp_replace(url_decode(replace(uri, '+', '%2B')), '^([^:]+):///', '$1:/')"
    )
    listed_df = uris_df.selectExpr(f"{normalized_path_sql} AS path")
    skipped_df = listed_df.join(files_df.select("path"), "path", "left_anti")
    paths = skipped_df.toArrow()["path"]
    mtimes = [Folder(spark, path).modified_millis() for path in paths.to_pylist()]
    empty_files_df = spark.createDataFrame(
        pa.table({"path": paths, "millis": pa.array(mtimes, pa.int64())})
    )
    return empty_files_df.selectExpr(
        "path", "timestamp_millis(millis) AS modificationTime"
    )


def read_log_folders(spark: SparkSession, log_dirs: Sequence[str]) -> DataFrame:
    """Read all JSON files, including empty ones, from the given directories or glob patterns.

    ``file_path`` keeps the scheme and host as written by the caller. One scan runs per distinct
    URI prefix, regardless of the number of tables.
    """

    def get_uri_prefix(path: str) -> str:
        return re.match(_SCHEME_AND_HOST_PATTERN, path)[0]

    scans = []
    for prefix, folders in groupby(
        sorted(log_dirs, key=get_uri_prefix), get_uri_prefix
    ):
        reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
        files_df = reader.load(list(folders))
        path = concat(lit(prefix), regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""))
        scans.append(
            files_df.unionByName(
                _find_empty_files(files_df), allowMissingColumns=True
            ).select(
                path.alias("file_path"),
                expr("modificationTime AS modified_at"),
                expr("make_valid_utf8(CAST(content AS string)) AS content"),
            )
        )
    return reduce(DataFrame.union, scans)


def with_resolved_location(df: DataFrame) -> DataFrame:
    """Normalize ``location`` so that equivalent paths compare equal.

    Paths without a scheme resolve against the default file system, and empty hosts and trailing
    slashes are removed. On a local disk, ``/x``, ``file:/x/`` and ``file:///x`` are equivalent.
    """
    default_fs = Folder(df.sparkSession, "/").uri().removesuffix("/")
    location = col("location")
    qualified_uri = when(location.startswith("/"), concat(lit(default_fs), location))
    normalized_uri = regexp_replace(
        qualified_uri.otherwise(location), "^([^:/]+):///", "$1:/"
    )
    return df.withColumn("location", regexp_replace(normalized_uri, r"/+\z", ""))
