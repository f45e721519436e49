"""Approximate commit feed statistics, computed with sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from landfall.functions.times import MICROS_PER_SECOND, utc_date
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import with_previous
from landfall.sources.catalog import read_delta_locations
from landfall.sources.commits import read_commits
from landfall.sources.tables import read_table

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# KLL quantile sketches of this size have a maximum rank error of about 0.15%.
_KLL_SIZE = 2000
# Number of tasks that merge the frequent-item sketches of the input partitions.
_MERGE_BUCKETS = 256


def approx_active_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active tables and writers per UTC month, plus cumulative active tables.

    A single pass builds a HyperLogLog sketch per month, and the cumulative count is a running union
    of the sketches. The unpartitioned window only processes one row per calendar month.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_HLL_BITS})"
        )

    return (
        read_table(spark, data_dir, "table_history")
        .groupBy(trunc(utc_date("committed_at"), "month").alias("month"))
        .agg(
            build_hll_sketch("location").alias("locations"),
            build_hll_sketch("user_name").alias("users"),
        )
        .selectExpr(
            "month",
            "hll_sketch_estimate(locations) AS active_locations",
            "hll_sketch_estimate(users) AS active_writers",
            "hll_sketch_estimate(hll_union_agg(locations) OVER (ORDER BY month))"
            " AS locations_to_date",
        )
    )


def approx_commit_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between commits per workspace, to set a staleness threshold.

    One sketch of the gaps is built per location, and the sketches are merged per workspace, so a
    high-volume location adds little extra cost when many workspaces share it.
    """
    commits = read_commits(spark, data_dir)
    gap_micros_sql = "unix_micros(committed_at) - unix_micros(previous.committed_at)"
    location_sketches = (
        with_previous(commits, ["location"], ["committed_at", "version"])
        .where("previous IS NOT NULL")
        .groupBy("location")
        .agg(expr(f"kll_sketch_agg_bigint({gap_micros_sql}, {_KLL_SIZE}) AS sketch"))
    )
    return (
        join_skewed(
            read_delta_locations(spark, data_dir), location_sketches, ["location"]
        )
        .groupBy("workspace")
        .agg(expr(f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"))
        .selectExpr(
            "workspace",
            "kll_sketch_get_n_bigint(sketch) AS gaps",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}) / {MICROS_PER_SECOND}"
                f" AS p{percentile}_seconds"
                for percentile in (50, 90, 99)
            ),
        )
    )


def approx_busiest_tables(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find locations with at least ``share`` of the feed's rows, which need continuous replication.

    Rows are counted without deduplication. Only frequent-item sketches are shuffled, regardless of
    the number of locations. They are sized to keep the error below a quarter of ``share``, so every
    location that meets the threshold is returned and none below half of it is.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1, not {share}")
    history = read_table(spark, data_dir, "table_history")
    top_k = math.ceil(8 / share)
    max_items_tracked = math.ceil(32 / share)
    total_rows = history.selectExpr("count(*)").scalar()
    return (
        history.selectExpr(
            "location", f"spark_partition_id() % {_MERGE_BUCKETS} AS lane"
        )
        .groupBy("lane")
        .agg(expr(f"approx_top_k(location, {top_k}, {max_items_tracked}) AS busiest"))
        .selectExpr("inline(busiest) AS (location, rows)")
        .groupBy("location")
        .agg(expr("sum(rows) AS estimated_rows"))
        .where(col("estimated_rows") >= total_rows * (0.75 * share))
    )
