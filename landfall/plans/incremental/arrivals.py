"""Track which files of a raw table have not yet been merged into a persisted table."""

from pyspark.sql import DataFrame

from landfall.operators.joins import fits_broadcast, join_dimension
from landfall.sinks.folders import Folder
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.scratch import stage
from landfall.sources.tables import read_table

_FILE_METADATA_COLUMNS = {
    "landed_path": "_metadata.file_path",
    "landed_bytes": "_metadata.file_size",
    "landed_at": "_metadata.file_modification_time",
}
_FILE_METADATA_SCHEMA = "landed_path string, landed_bytes bigint, landed_at timestamp"


class IncrementalFileSource:
    """A source of the files added or modified since a job last acknowledged its input.

    Progress is tracked per file rather than by event time, so late and out-of-order rows are
    supported. A job that stops before ``acknowledge`` receives the same files again, so its merges
    must be idempotent.
    """

    def __init__(self, state: Folder, data_dir: str, name: str) -> None:
        self.table = read_table(state.spark, data_dir, name)
        self._merged = KeyedTable(
            state / f"merged_{name}",
            _FILE_METADATA_SCHEMA,
            list(_FILE_METADATA_COLUMNS),
        )
        self._labelled = self.table.selectExpr(
            "*", *(f"{v} AS {k}" for k, v in _FILE_METADATA_COLUMNS.items())
        )
        source_files = self._labelled.select(*_FILE_METADATA_COLUMNS).distinct()
        self._files = stage(
            source_files.join(
                self._merged.read(), list(_FILE_METADATA_COLUMNS), "left_anti"
            )
        )
        self._since = self._files.selectExpr("unix_micros(min(landed_at))").first()[0]

    def __bool__(self) -> bool:
        return self._since is not None

    def rows(self) -> DataFrame:
        """Return the rows of the new files. Files older than the earliest new file are pruned."""
        recent_rows = self._labelled.where(
            f"landed_at >= timestamp_micros({self._since}L)"
        )
        can_broadcast = fits_broadcast(self._files)
        return join_dimension(
            recent_rows,
            self._files,
            list(_FILE_METADATA_COLUMNS),
            "left_semi",
            small=can_broadcast,
        ).drop(*_FILE_METADATA_COLUMNS)

    def acknowledge(self) -> None:
        """Record the new files as merged."""
        self._merged.merge_next(self._files)
