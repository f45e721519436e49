"""Compare the source and target of each migration, given rows with a ``workspace`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, xxhash64

from landfall.operators.joins import join_skewed, apply_bloom_filter
from landfall.sinks.scratch import stage
from landfall.sources.migrations import Migrations


def _group_by_workspace(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by workspace and the given non-NULL columns, in preparation for a self-join.

    Spark infers IS NOT NULL filters for only one side of a join. Adding them explicitly keeps both
    sides identical up to the shuffle, so the exchange is reused and its input is computed once.
    """
    group_key = ["workspace", *columns]
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in group_key)).groupBy(
        *group_key
    )


def tally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per workspace and combination of column values, as ``copies``.

    The columns must not be NULL, although array columns may contain NULL elements.
    """
    return _group_by_workspace(df, columns).agg(expr("count(*) AS copies"))


def count_in_target(
    df: DataFrame, migrations: Migrations, columns: Sequence[str]
) -> DataFrame:
    """Return source and target row counts for each value combination in a migration's source."""
    counts_df = tally(df, columns)
    expected_df = migrations.expected_in_target(
        counts_df.withColumnRenamed("copies", "source_count")
    )
    return expected_df.join(counts_df, ["workspace", *columns], "left").selectExpr(
        "migration_id", *columns, "source_count", "coalesce(copies, 0) AS target_count"
    )


def count_on_both_sides(
    df: DataFrame, migrations: Migrations, columns: Sequence[str]
) -> DataFrame:
    """Count rows like ``count_in_target``, also including combinations found only in the target."""
    return (
        migrations.of_both_sides(tally(df, columns))
        .groupBy("migration_id", *columns)
        .agg(
            expr("sum(IF(is_source, copies, 0)) AS source_count"),
            expr("sum(IF(is_source, 0, copies)) AS target_count"),
        )
    )


def find_missing_in_target(
    df: DataFrame, migrations: Migrations, match_key: Sequence[str], *columns: str
) -> DataFrame:
    """Return each migration's source rows whose ``match_key`` is missing from the target.

    ``workspace`` is set to the target, and the given migration columns are added. ``df`` is read
    twice, so it should already be reduced to about one row per workspace and match key.
    """
    expected_df = migrations.expected_in_target(df, *columns)
    return expected_df.join(df, ["workspace", *match_key], "left_anti")


def find_removed_and_added(
    df: DataFrame,
    migrations: Migrations,
    match_key: Sequence[str],
    blocking_key: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return each migration's distinct removed source rows and candidate target replacements.

    A row is removed or added if the other side has no row with its ``match_key``. An added row may
    replace a removed row with the same ``blocking_key``, which must be functionally dependent on
    the match key. Most blocking keys have a single match key across all workspaces and cannot yield
    a replacement, so nearly all of those are filtered out first. Only hashes are shuffled to find
    them; blocking keys with hash collisions are retained.
    ``df`` is read twice, so it should come from a staged table.
    """
    df = df.withColumn("_likeness", xxhash64(*blocking_key))
    hash_sql = f"xxhash64({', '.join(match_key)})"
    blocks_df = df.groupBy("_likeness").agg(
        expr(f"min({hash_sql}) < max({hash_sql}) AS varied")
    )
    filtered_df = apply_bloom_filter(
        df, stage(blocks_df.where("varied").select("_likeness"))
    )
    distinct_df = stage(filtered_df.drop("_likeness").distinct())
    join_key = ["workspace", *match_key]
    removed_df = stage(
        find_missing_in_target(distinct_df, migrations, match_key, "source_workspace")
    )
    removed_keys_df = removed_df.select(
        "migration_id", "source_workspace", "workspace", *blocking_key
    ).distinct()
    candidates_df = join_skewed(
        distinct_df, removed_keys_df, ["workspace", *blocking_key]
    ).drop("workspace")
    added_df = candidates_df.withColumnRenamed("source_workspace", "workspace").join(
        distinct_df, join_key, "left_anti"
    )
    return removed_df.drop("workspace", "source_workspace"), added_df.drop("workspace")


def find_unique_matches(
    df: DataFrame, migrations: Migrations, match_key: Sequence[str], value_sql: str
) -> DataFrame:
    """Pair the records whose ``match_key`` occurs exactly once on each side of a migration.

    ``value_sql`` is evaluated for both records and returned as ``source`` and ``target``.
    """
    counts_df = _group_by_workspace(df, match_key).agg(
        expr("count(*) AS copies"), expr(f"any_value({value_sql}) AS target")
    )
    unique_df = counts_df.where("copies = 1").drop("copies")
    expected_df = migrations.expected_in_target(
        unique_df.withColumnRenamed("target", "source")
    )
    return expected_df.join(unique_df, ["workspace", *match_key]).drop("workspace")
