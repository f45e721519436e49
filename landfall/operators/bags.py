"""Bag (multiset) operations: values compare exactly, NULL equals NULL, and duplicates count."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from landfall.functions.text import workspace_id
from landfall.operators.joins import join_skewed, spread
from landfall.sinks.folders import create_empty_df


def select_workspace(inventory: DataFrame, url: str) -> DataFrame:
    """Filter to one workspace and drop the ``workspace`` column so rows can be compared."""
    return inventory.where(workspace_id("workspace") == workspace_id(lit(url))).drop(
        "workspace"
    )


def union_inventories(
    spark: SparkSession, inventories: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union inventories by column name, keeping duplicates. No input gives an empty DataFrame."""
    empty_df = create_empty_df(spark, schema)
    return reduce(
        DataFrame.unionByName,
        (df.select(empty_df.columns) for df in inventories),
        empty_df,
    )


def explode_by_count(
    df: DataFrame, count: str, index_col: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row ``count`` times (a SQL expression), with a zero-based index in ``index_col``.

    Counts above ``chunk`` are split into chunks and repartitioned first, to avoid building a huge
    array or emitting all copies from a single task. Other rows are not shuffled.
    """
    counted_df = df.selectExpr("*", f"CAST({count} AS bigint) AS _copies")
    unchunked_df = counted_df.where(f"_copies BETWEEN 1 AND {chunk}").selectExpr(
        "*", "0L AS _first"
    )
    chunked_df = counted_df.where(f"_copies > {chunk}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {chunk}L)) AS _first"
    )
    index_sql = f"explode(sequence(_first, least(_first + {chunk}, _copies) - 1)) AS {index_col}"
    combined_df = unchunked_df.union(spread(chunked_df, chunked_df.columns))
    return combined_df.selectExpr("* EXCEPT (_copies, _first)", index_sql)


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value of its ``count`` column, then drop that column."""
    return explode_by_count(df, count, "_copy").drop(count, "_copy")


def bag_difference(
    source: DataFrame, target: DataFrame, ignore_cols: Sequence[str] = ("workspace",)
) -> DataFrame:
    """Return max(m - n, 0) copies of a row found m times in the source and n times in the target.

    Columns are matched by name. Unlike ``exceptAll``, no single task must emit all copies of a row.
    """
    columns = [name for name in source.columns if name not in ignore_cols]
    signed_df = source.select(*columns, lit(1).alias("_sign")).unionByName(
        target.select(*columns, lit(-1).alias("_sign"))
    )
    return repeat_rows(
        signed_df.groupBy(columns).agg(F.sum("_sign").alias("_surplus")), "_surplus"
    )


def missing_members(
    source: DataFrame, target: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all source rows whose key is absent from the target, regardless of row counts."""
    return join_skewed(source, target.select(*on).distinct(), on, "left_anti")


def summarise_matches(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``source_count`` and ``missing_count`` per key; set ``matches`` if nothing is missing."""
    return counts.groupBy(*keys).agg(
        expr("coalesce(sum(source_count), 0) AS source_count"),
        expr("coalesce(sum(missing_count), 0) AS missing_count"),
        expr("coalesce(sum(missing_count), 0) = 0 AS matches"),
    )


def bag_digests(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the row count (``size``) and an order-independent ``digest`` of the values per key.

    Each row is hashed with SHA-256, and three 60-bit words of the hash are summed. Sums are
    computed map-side, and unlike XOR they don't cancel out duplicates.
    """
    row_json_sql = f"to_json(struct({', '.join(columns)}))"
    hash_words = [
        f"CAST(conv(substr(_hash, {1 + 15 * i}, 15), 16, 10) AS bigint)"
        for i in range(3)
    ]
    sums_sql = ", ".join(f"sum(CAST({word} AS decimal(28, 0)))" for word in hash_words)
    return (
        df.selectExpr(*keys, f"sha2({row_json_sql}, 256) AS _hash")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS size"),
            expr(f"sha2(concat_ws(':', count(*), {sums_sql}), 256) AS digest"),
        )
    )
