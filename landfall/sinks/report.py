"""Reports: sets of tables that are published atomically.

Layout under the output folder::

    <table>/<edition>.<attempt>/   the table's data files
    _finished/<edition>            commit marker, created once all the edition's tables are written
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.sinks.folders import (
    FORMAT_OPTIONS,
    FileFormat,
    Folder,
    fingerprint,
    read_written_table,
)
from landfall.sinks.scratch import resolve_output_folder
from landfall.sources.tables import get_existing_table_paths

_FINISHED_DIR = "_finished"

_log = logging.getLogger(__name__)


class ReportExistsError(FileExistsError):
    """The output folder holds a finished report, and replacing it was not asked for."""


class Report:
    """One edition (version) of a job's output.

    A finished report is only superseded when ``replace`` is set, and stays readable until the new
    edition is complete. A restarted run reuses the tables completed by the interrupted run,
    provided that ``options`` are the same and no file has changed in the raw tables listed in
    ``reads`` or under ``other_inputs``. Without ``output_dir`` the report is written to scratch
    space; the path is logged either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        replace: bool = False,
        options: Sequence[object] = (),
        *,
        reads: Sequence[str] = ("migrations", "listings"),
        other_inputs: Sequence[str] = (),
    ) -> None:
        self.folder = resolve_output_folder(spark, output_dir)
        editions, input_signature = [], None
        if output_dir is not None:
            editions = _list_finished_editions(self.folder)
            if editions and not replace:
                raise ReportExistsError(
                    f"{output_dir} holds a finished report; ask to replace it"
                )
            input_paths = [
                *get_existing_table_paths(spark, data_dir, reads),
                *other_inputs,
            ]
            input_signature = (
                input_paths,
                fingerprint(spark, input_paths),
                tuple(options),
            )
        digest = hashlib.sha256(repr(input_signature).encode()).hexdigest()[:8]
        self._edition = f"{len(editions) + 1:06d}-{digest}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table unless it already exists in this edition, then read it back."""
        table_dir = self.folder / name
        path = table_dir.finished_writes().get(self._edition)
        if path is None:
            path = table_dir.write(self._edition, rows, file_format, partition_by)
        return read_written_table(rows, path, file_format)

    def write_all(
        self, tables: Mapping[str, DataFrame], **partition_by: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, so that small ones don't leave the cluster idle.

        Keyword arguments map table names to their partition columns.
        """
        inherit_job_group = inheritable_thread_target(self.folder.spark)
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inherit_job_group(self.write),
                    name,
                    df,
                    partition_by=partition_by.get(name, ()),
                )
                for name, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def finish(self) -> None:
        """Commit this edition, making it visible to readers."""
        (self.folder / _FINISHED_DIR / self._edition).create()
        _log.info("Published a report in %s", self.folder.path)

    def publish(
        self, name: str, rows: DataFrame, **extra_tables: DataFrame
    ) -> DataFrame:
        """Write the main and extra tables, commit the edition, and read back the main table."""
        written_tables = self.write_all({name: rows, **extra_tables})
        self.finish()
        return written_tables[name]


def _list_finished_editions(folder: Folder) -> list[str]:
    return [path.rpartition("/")[2] for path in folder.glob(f"{_FINISHED_DIR}/*")]


def read_report(
    spark: SparkSession, output_dir: str, name: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read a table from the latest finished report in ``output_dir``."""
    folder = Folder(spark, str(output_dir))
    editions = _list_finished_editions(folder)
    path = (folder / name).finished_writes().get(editions[-1]) if editions else None
    if path is None:
        raise FileNotFoundError(
            f"{output_dir} holds no finished report with a table {name!r}"
        )
    return spark.read.options(**FORMAT_OPTIONS.get(file_format, {})).load(
        path, file_format
    )
