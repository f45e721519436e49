"""Start, checkpoint and resume streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landfall.session import apply_defaults
from landfall.sinks.folders import create_empty_df
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.scratch import resolve_output_folder, stage
from landfall.sources.tables import stream_table

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, unless the session configures its own.

    Without watermarks, state grows with the data and won't fit on the heap. A query copies the
    session config when it starts, so the config can be restored immediately afterwards.
    """
    applied_keys = apply_defaults(spark, _ROCKSDB_STATE_CONFIG)
    try:
        yield
    finally:
        for config_key in applied_keys:
            spark.conf.unset(config_key)


class StreamOptions(TypedDict, total=False):
    """The keyword arguments of ``StreamRun``."""

    state_dir: str | None
    files_per_batch: int
    every: str | None


class StreamRun:
    """A single run of a streaming job.

    By default it processes all available files and exits, which suits scheduled jobs. If ``every``
    is set to a trigger interval, such as ``"1 minute"``, it polls for new files until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        state_dir: str | None = None,
        files_per_batch: int = 1000,
        every: str | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = resolve_output_folder(spark, state_dir)
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def source(self, name: str) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return stream_table(self._spark, self._data_dir, name, self._files_per_batch)

    def table(
        self, name: str, schema: str, key: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a keyed table stored in this job's state directory."""
        return KeyedTable(self._folder / name, schema, key, bucket_by)

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. Interrupted batches are replayed."""
        # AQE is disabled in a streaming query's session. Union each batch onto an empty DataFrame
        # from the caller's session to plan the handler's joins there, where AQE handles skew.
        empty_df = create_empty_df(self._spark, stream.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(empty_df.unionByName(stage(batch_df)), batch_id)

        self._run(stream.writeStream.outputMode("update").foreachBatch(process_batch))

    def upsert(self, stream: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into a keyed table, and return that table."""
        schema = ", ".join(f"{column} {dtype}" for column, dtype in stream.dtypes)
        table = self.table(name, schema, key)
        self.each_batch(
            stream, lambda batch_df, batch_id: table.merge(batch_id, batch_df)
        )
        return table.read()

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append a stream's rows to a Parquet table exactly once, and return that table."""
        path = (self._folder / name).path
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self._spark.read.schema(stream.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        checkpoint = (self._folder / "checkpoint").path
        with _use_rocksdb_state_store(self._spark):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
