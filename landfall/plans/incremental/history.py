"""Commit history tables, updated incrementally as exports and log files arrive."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from landfall.functions.times import utc_date
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.plans.incremental.arrivals import IncrementalFileSource
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.scratch import resolve_output_folder, stage, stage_as_table
from landfall.sources.commits import deduplicate_commits, parse_commit_files

LAST_USED_SCHEMA = (
    "location string, last_commit_at timestamp, commits bigint, advanced_in date, "
    "quarters array<struct<quarter: date, newest: timestamp, commits: bigint>>"
)
HISTORY_SCHEMA = (
    "location string, version bigint, committed_at timestamp, operation string, "
    "user_name string, origin string"
)


def _recompute_affected_summaries(exports: IncrementalFileSource) -> DataFrame:
    """Recompute the summary for each location and quarter that appears in the new exports.

    A redelivered commit has the same export time, so deduplicating within the quarter is enough.
    """
    quarter = trunc(utc_date("exported_at"), "quarter")
    affected_keys = stage(
        exports.rows().select("location", quarter.alias("quarter")).distinct()
    )
    start_sql = (
        f"TIMESTAMP '{affected_keys.selectExpr('min(quarter)').first()[0]} 00:00:00Z'"
    )
    recent_rows = exports.table.where(f"exported_at >= {start_sql}").withColumn(
        "quarter", quarter
    )
    affected_rows = join_skewed(
        recent_rows,
        broadcast_if_small(affected_keys),
        affected_keys.columns,
        "left_semi",
    )
    return (
        deduplicate_commits(affected_rows, "quarter")
        .groupBy(*affected_keys.columns)
        .agg(expr("max(committed_at) AS newest"), expr("count(*) AS commits"))
    )


def _merge_quarter(table: KeyedTable, summaries: DataFrame) -> None:
    """Upsert one quarter's summaries, overwriting the stored ones so that replays are idempotent."""
    stored = table.read(matching=summaries.select("location")).select(
        "location", "quarters"
    )
    other_quarters_sql = (
        "filter(coalesce(quarters, array()), stored -> stored.quarter != quarter)"
    )
    updates = (
        summaries.join(stored, "location", "left")
        .selectExpr(
            "*",
            f"array_sort(array_append({other_quarters_sql}, struct(quarter, newest, commits))) AS revised",
        )
        .where("NOT revised <=> quarters")
        .selectExpr("location", "revised AS quarters")
        .selectExpr("*", "array_max(quarters.newest) AS last_commit_at")
    )
    table.merge_next(
        updates.selectExpr(
            "*",
            "aggregate(quarters.commits, 0L, (total, more) -> total + more) AS commits",
            "filter(quarters, each -> each.newest = last_commit_at)[0].quarter AS advanced_in",
        )
    )


def last_used_incremental(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Maintain each location's last commit time and commit count without a full history scan.

    Exports are merged one UTC quarter at a time, and ``advanced_in`` is the export quarter of the
    last commit. The table stores a summary per location and quarter, and each run recomputes only
    those affected by new files. This handles late and duplicate rows without double counting.
    """
    state_folder = resolve_output_folder(spark, state_dir) / "last_used"
    table = KeyedTable(state_folder, LAST_USED_SCHEMA, ["location"])
    if exports := IncrementalFileSource(state_folder, data_dir, "table_history"):
        summaries = stage_as_table(
            _recompute_affected_summaries(exports), partition_by=["quarter"]
        )
        for (quarter,) in sorted(summaries.select("quarter").distinct().collect()):
            _merge_quarter(table, summaries.where(col("quarter") == quarter))
        exports.acknowledge()
    return table.read().drop("quarters")


def _merge_commits(
    table: KeyedTable, commits: DataFrame, origin: Literal["HISTORY", "LOG"]
) -> None:
    """Upsert commits from one origin. Exported values take precedence, and log values fill NULLs."""
    columns = ("committed_at", "operation", "user_name", "origin")
    incoming = stage(commits).selectExpr(
        *table.key,
        f"struct(committed_at, operation, user_name, '{origin}' AS origin) AS incoming",
    )
    stored = table.read(matching=incoming.select("location")).selectExpr(
        *table.key, f"struct({', '.join(columns)}) AS stored"
    )
    preferred, fallback = (
        ("incoming", "stored") if origin == "HISTORY" else ("stored", "incoming")
    )
    merged = incoming.join(stored, list(table.key), "left").selectExpr(
        *table.key,
        *(
            f"coalesce({preferred}.{name}, {fallback}.{name}) AS {name}"
            for name in columns[:-1]
        ),
        f"IF(stored.origin != '{origin}', 'BOTH', '{origin}') AS origin",
        "stored",
    )
    table.merge_next(
        merged.where(f"NOT stored <=> struct({', '.join(columns)})").drop("stored")
    )


def merge_history_sources(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Merge the exported history with the commits found in log files.

    ``origin`` indicates whether a commit came from the HISTORY, a LOG or BOTH. Each run reads only
    the files that arrived since the previous run.
    """
    state_folder = resolve_output_folder(spark, state_dir) / "history"
    table = KeyedTable(
        state_folder, HISTORY_SCHEMA, ["location", "version"], bucket_by=["location"]
    )
    if exports := IncrementalFileSource(state_folder, data_dir, "table_history"):
        _merge_commits(
            table,
            deduplicate_commits(exports.rows(), "operation", "user_name"),
            "HISTORY",
        )
        exports.acknowledge()
    if logs := IncrementalFileSource(state_folder, data_dir, "commit_logs"):
        _merge_commits(table, parse_commit_files(logs.rows()).distinct(), "LOG")
        logs.acknowledge()
    return table.read()
