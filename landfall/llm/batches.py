"""Helpers for running vectorised code on executors over small slices of Arrow text batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.ragged import lengths_to_offsets, run_starts
from landfall.session import apply_defaults
from landfall.sinks.scratch import resolve_output_folder

# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 17

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Limit the batch size, as both the JVM and Python hold several copies of each transferred batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_OUTPUT_BATCH_BYTES = 1 << 20
_ARCHIVE_NAME = "landfall-code.zip"
_SHIP_CODE_LOCK = threading.Lock()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _ship_code(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application."""
    with _SHIP_CODE_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, source in _iter_source_files(
                resources.files("landfall"), "landfall"
            ):
                archive.writestr(path, source)
        archive_path = resolve_output_folder(spark) / _ARCHIVE_NAME
        spark.sparkContext.addPyFile(archive_path.create(buffer.getvalue()))


def _prepare_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Prepare the executors and return a function that builds record batches with ``schema``."""
    _ship_code(spark)
    apply_defaults(spark, _ARROW_BATCH_CONF)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(
        values: Sequence | np.ndarray | pa.Array, dtype: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [to_array(columns[f.name], f.type) for f in fields], fields
        )

    return build_batch


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``_OUTPUT_BATCH_BYTES``."""
    pending, size = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        size += batch.nbytes
        if size >= _OUTPUT_BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_key() -> Column:
    """Return a 128-bit hash of ``text`` to identify documents even with NULL or duplicate ids."""
    return expr("unhex(md5(coalesce(text, '')))")


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Yield ``(texts, rows)`` slices of about ``slice_bytes`` of text, split at row boundaries."""
    raw = batch["text"].fill_null("").cast(pa.large_binary())
    ends = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)[1:]
    boundaries = [*np.flatnonzero(run_starts(ends // slice_bytes)).tolist(), len(batch)]
    for start, end in pairwise(boundaries):
        texts = [text.decode(errors="replace") for text in raw[start:end].to_pylist()]
        yield texts, batch[start:end]


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns returned by ``func(texts, *extra_columns)``, with one value per text.

    Only ``text`` and ``extra_columns`` are sent to Python, so other columns may be of any type.
    """
    build_batch = _prepare_batch_builder(docs.sparkSession, schema)

    @arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = iter_text_slices(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            )
            outputs = (
                build_batch(func(texts, *rows.columns[1:])) for texts, rows in slices
            )
            yield from (
                coalesced.to_struct_array() for coalesced in _coalesce_batches(outputs)
            )

    inputs = struct(
        col("text").cast("string").alias("text"),
        *(column.alias(f"other_{i}") for i, column in enumerate(extra_columns)),
    )
    temp_col = unique_column_name(docs, "result")
    # Mark the UDF nondeterministic so that a filter on a result column doesn't evaluate it again.
    annotated = docs.withColumn(temp_col, annotate_udf.asNondeterministic()(inputs))
    names = StructType.fromDDL(schema).names
    return annotated.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    build_batch = _prepare_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _coalesce_batches(map(build_batch, func(batches))), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[list[str], pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func(texts, rows)`` to each slice of a DataFrame with a ``text`` column."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for texts, batch_slice in iter_text_slices(batch):
                yield from func(texts, batch_slice)

    return map_batches(df, map_slices, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The grouping keys must keep the group size bounded."""
    build_batch = _prepare_batch_builder(df.sparkSession, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(group))])

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list-of-structs array from list offsets and the flat values of each field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
