"""Corpus table helpers. Each table is a Parquet file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.sources.tables import get_table_location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(get_table_location(spark, data_dir, table_name).path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if ``df`` would use at most half of the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. NULL IDs are in no fold."""
    return expr(f"crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold}")
