"""Bounded, deterministic sampling of labelled rows for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

MAX_CLASSES = 512


@dataclass(frozen=True)
class SampleBound:
    """Training sample limits: approximate rows per class and total text size in bytes."""

    rows_per_class: int = 2000
    text_bytes: int = 16 << 20


def stratified_sample(df: DataFrame, key: str, rows_per_class: int) -> DataFrame:
    """Sample on average at most ``rows_per_class`` distinct rows per ``label`` by hashing ``key``.

    Small classes are kept in full. Adds ``turn``, the row's estimated rank within its class, and
    ``class_size``, the class's approximate distinct key count. Only sampled rows are shuffled.
    """
    sizes_df = df.groupBy("label").agg(approx_count_distinct(key).alias("class_size"))
    class_sizes = sizes_df.limit(MAX_CLASSES + 1).toArrow()
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
    return (
        df.join(
            broadcast(df.sparkSession.createDataFrame(class_sizes, sizes_df.schema)),
            "label",
        )
        .withColumn("turn", expr(f"(xxhash64({key}) / pow(2, 64) + 0.5) * class_size"))
        .where(f"turn < {rows_per_class}")
        .distinct()
        .orderBy("turn", "label")
        .limit(rows_per_class * len(class_sizes))
    )


def collect_texts(sample_df: DataFrame, bound: SampleBound) -> pa.Table:
    """Collect rows in ``turn`` order up to the byte limit, skipping texts larger than 1/8 of it."""
    order_by = ", ".join(
        ["turn", *(name for name in sample_df.columns if name != "turn")]
    )
    return (
        sample_df.where(f"octet_length(text) <= {bound.text_bytes // 8}")
        .selectExpr(
            "*", f"sum(octet_length(text)) OVER (ORDER BY {order_by}) AS bytes_so_far"
        )
        .where(f"bytes_so_far <= {bound.text_bytes}")
        .toArrow()
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, bound: SampleBound) -> pa.Table:
    """Return a sample of ``docs`` with a binary ``label`` joined from ``labels`` on ``doc_id``.

    IDs are sampled first and then broadcast, so the corpus is scanned once and never shuffled.
    Labels other than 0 or 1, NULL IDs and IDs with conflicting labels are ignored.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "try_cast(label AS int) AS label")
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where("label = greatest")
        .drop("greatest")
    )
    sampled_labels = stratified_sample(valid_labels, "doc_id", bound.rows_per_class)
    labelled_docs = (
        docs.fillna({"text": ""}).join(broadcast(sampled_labels), "doc_id").distinct()
    )
    sample_df = labelled_docs.orderBy("turn", *docs.columns).limit(
        2 * bound.rows_per_class
    )
    return collect_texts(sample_df, bound)


def sample_weights(sample: pa.Table) -> np.ndarray:
    """Return weights (mean 1) that restore the true class proportions of a ``labelled_sample``."""
    labels = sample["label"].to_numpy()
    weights = sample["class_size"].to_numpy() / np.bincount(labels)[labels]
    return weights * len(weights) / max(weights.sum(), 1)
