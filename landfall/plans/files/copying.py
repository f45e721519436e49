"""Plan copy batches for files missing from the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.ordered import Aggregate, with_running_totals
from landfall.plans.files.trees import list_files
from landfall.plans.sides import find_missing_in_target
from landfall.sinks.scratch import stage
from landfall.sources.migrations import read_migrations

# Fixed copy cost added to each file's size, which bounds the number of small files in a batch.
FILE_OVERHEAD_BYTES = 1 << 20


def file_copy_batches(
    spark: SparkSession, data_dir: str, *, batch_megabytes: int = 64
) -> DataFrame:
    """Split each migration's missing files into batches of similar cost for parallel copy workers.

    Files are sorted by path, so a batch spans few directories. Each file is assigned by its
    starting offset in the cumulative cost, so an oversized file can leave gaps in batch numbers.
    """
    if batch_megabytes < 1:
        raise ValueError(f"A batch has at least a megabyte, not {batch_megabytes}")
    key_cols = ["file_path", "file_type"]
    grouped_files = list_files(spark, data_dir).groupBy("workspace", *key_cols)
    file_sizes = stage(grouped_files.agg(expr("greatest(max(size), 0) AS bytes")))
    missing = find_missing_in_target(
        file_sizes, read_migrations(spark, data_dir), key_cols
    )
    cost_aggs = {"cost_before": Aggregate("sum", f"bytes + {FILE_OVERHEAD_BYTES}")}
    return with_running_totals(
        missing, ["migration_id"], key_cols, cost_aggs, include_current=False
    ).selectExpr(
        "migration_id",
        f"cost_before DIV {batch_megabytes << 20} AS batch_no",
        *key_cols,
        "bytes",
    )
