"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from landfall.sinks.folders import Folder, read_written_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_folder(spark: SparkSession) -> Folder:
    """The folder in ``spark.checkpoint.dir``; only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="landfall-")
    if checkpoint_dir is None or urlparse(path).path.rstrip("/") not in checkpoint_dir:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a new folder in the shared scratch space."""
    if path is not None:
        return Folder(spark, str(path))
    return _get_scratch_folder(spark) / f"landfall-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to avoid recomputing it in plans that read it repeatedly."""
    _get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``stage``, but materialize as Parquet to enable pruning and accurate size statistics."""
    path = resolve_output_folder(df.sparkSession).write(
        "staged", df, partition_by=partition_by
    )
    return read_written_table(df, path)
