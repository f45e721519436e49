"""Write-once folders on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FileFormat = Literal["parquet", "orc", "json", "csv"]

_MICROSECOND_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# These options preserve microseconds, leading and trailing whitespace, and empty strings in text
# formats. CSV encodes NULL as \N.
FORMAT_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMPS,
    "csv": {
        **_MICROSECOND_TIMESTAMPS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_report(
    rows: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a table to a path that must not exist yet, and add a ``_SUCCESS`` marker."""
    (
        rows.write.format(file_format)
        .options(**FORMAT_OPTIONS.get(file_format, {}))
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .save(path)
    )


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system.

    A write with label ``L`` goes to the subfolder ``L.<random>``. An interrupted attempt has no
    ``_SUCCESS`` marker and is never read, so writes need no rename and are safe on object stores.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._open()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self._open()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def modified_millis(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        file_system, path = self._open()
        return file_system.getFileStatus(path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        escaped_path = "".join(f"\\{c}" if c in "\\{}[]*?" else c for c in self.path)
        file_system, path = (Folder(self.spark, escaped_path) / pattern)._open()
        return sorted(
            match.getPath().toString() for match in file_system.globStatus(path) or ()
        )

    def create(self, content: bytes = b"") -> str:
        """Create a small file at this path and return its full URI. Fail if it already exists."""
        file_system, path = self._open()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)
        return self.uri()

    def publish(self, content: bytes) -> None:
        """Atomically create a small file at this path. Fail if it already exists."""
        temp_file = Folder(self.spark, f"{self.path}.{uuid.uuid4().hex[:12]}.draft")
        temp_file.create(content)
        file_system, path = self._open()
        if file_system.exists(path) or not file_system.rename(
            temp_file._open()[1], path
        ):
            raise FileExistsError(self.path)

    def read(self) -> bytes:
        """Read the small file at this path into memory."""
        file_system, path = self._open()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def finished_writes(self) -> dict[str, str]:
        """Return the path of each completed write, keyed by label."""
        paths = [
            marker.removesuffix("/_SUCCESS") for marker in self.glob("*.*/_SUCCESS")
        ]
        return {path.rpartition("/")[2].rpartition(".")[0]: path for path in paths}

    def write(
        self,
        label: str,
        rows: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write the rows to a new subfolder for ``label`` and return its path."""
        path = (self / f"{label}.{uuid.uuid4().hex[:12]}").path
        write_report(rows, path, file_format, partition_by)
        return path


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of the data files under ``paths``."""
    if not paths:
        return "none"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    checksum_sql = "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38)))"
    return files_df.selectExpr(f"concat_ws(':', count(*), {checksum_sql})").first()[0]


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_written_table(
    written_df: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read back the table at ``path`` with the schema and column order of ``written_df``."""
    reader = written_df.sparkSession.read.format(file_format).schema(written_df.schema)
    df = reader.options(**FORMAT_OPTIONS.get(file_format, {})).load(path)
    return df if df.columns == written_df.columns else df.select(written_df.columns)
