"""Streaming jobs that monitor table commits."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.times import MICROS_PER_MINUTE, period_number
from landfall.operators.bags import missing_members
from landfall.operators.joins import fits_broadcast, join_dimension, join_skewed
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.scratch import stage
from landfall.sources.catalog import read_delta_locations, read_tables
from landfall.sources.commits import (
    IS_DATA_CHANGE,
    ROWS_WRITTEN_SQL,
    parse_commit_files,
)
from landfall.sources.migrations import read_migrations
from landfall.streaming.runner import StreamOptions, StreamRun

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
SESSION_SCHEMA = (
    "location string, session_start timestamp, session_end timestamp, commits bigint, "
    "rows_written bigint"
)


def stream_last_commit(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain the latest commit per location. Late log files never overwrite a newer commit."""
    run = StreamRun(spark, data_dir, **options)
    latest_commits = (
        parse_commit_files(run.source("commit_logs"))
        .groupBy("location")
        .agg(expr("max(struct(committed_at AS last_commit_at, version)) AS newest"))
    )
    return run.upsert(
        latest_commits.select("location", "newest.*"), "last_used", ["location"]
    )


def _merge_sessions(sessions: KeyedTable, commits: DataFrame, batch_id: int) -> None:
    """Merge new commits into the stored sessions, extending or combining sessions as needed.

    Commits in the same 30-minute bucket always share a session, so they are pre-aggregated, and
    only sessions within the session gap of the batch's time range are included. The window thus
    processes at most two rows per bucket that the batch spans, regardless of the location's commit
    rate or history length.
    """
    buckets = commits.groupBy(
        "location", period_number("committed_at", SESSION_GAP_MICROS)
    ).agg(
        expr("min(committed_at) AS session_start"),
        expr("max(committed_at) AS session_end"),
        expr("count(*) AS commits"),
        expr("sum(rows_written) AS rows_written"),
    )
    time_bounds = commits.groupBy("location").agg(
        expr(f"unix_micros(min(committed_at)) - {SESSION_GAP_MICROS} AS earliest"),
        expr(f"unix_micros(max(committed_at)) + {SESSION_GAP_MICROS} AS latest"),
    )
    stored_sessions = (
        sessions.read(before=batch_id, matching=commits.select("location"))
        .transform(join_skewed, time_bounds, ["location"])
        .where(
            "unix_micros(session_end) >= earliest AND unix_micros(session_start) <= latest"
        )
        .drop("earliest", "latest")
    )
    window_spec = "PARTITION BY location ORDER BY session_start, is_new"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_end_sql = f"max(unix_micros(session_end)) OVER ({preceding_window})"
    within_gap = f"unix_micros(session_start) - reach <= {SESSION_GAP_MICROS}"
    intervals = stage(
        buckets.selectExpr(*stored_sessions.columns, "true AS is_new")
        .unionByName(stored_sessions.selectExpr("*", "false AS is_new"))
        .selectExpr("*", f"{previous_end_sql} AS reach")
        .selectExpr(
            "* EXCEPT (reach)",
            f"max(IF({within_gap}, NULL, session_start)) OVER ({window_spec}) AS start",
        )
    )
    merged = intervals.groupBy("location", expr("start AS session_start")).agg(
        expr("max(session_end) AS session_end"),
        expr("sum(commits) AS commits"),
        expr("sum(rows_written) AS rows_written"),
        expr("bool_or(is_new) AS changed"),
    )
    superseded_sessions = intervals.where("NOT is_new AND session_start != start")
    sessions.merge(
        batch_id, merged.where("changed").drop("changed"), superseded_sessions
    )


def stream_write_sessions(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Sessionize commits per location, starting a new session after a gap of over 30 minutes.

    The sessions show when a table is being written to and when it is safe to copy.
    """
    run = StreamRun(spark, data_dir, **options)
    sessions = run.table(
        "sessions", SESSION_SCHEMA, ["location", "session_start"], ["location"]
    )
    commits = (
        run.source("table_history")
        .selectExpr("location", "version", "committed_at", ROWS_WRITTEN_SQL)
        .dropDuplicates(["location", "version"])
    )
    run.each_batch(
        commits,
        lambda batch_df, batch_id: _merge_sessions(sessions, batch_df, batch_id),
    )
    return sessions.read()


def stream_writes_after_cutover(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Append an alert for each post-cutover write to a source table that the target won't see.

    Maintenance operations and locations shared by the source and target are excluded.
    """
    run = StreamRun(spark, data_dir, **options)
    migrations = read_migrations(spark, data_dir).with_cutover()
    source_locations = migrations.expected_in_target(
        read_delta_locations(spark, data_dir), "cutover_at"
    )
    source_only = missing_members(
        source_locations, read_tables(spark, data_dir), ["workspace", "location"]
    )
    monitored_locations = stage(source_only.drop("workspace"))
    writes = run.source("table_history").where(IS_DATA_CHANGE)
    alerts = (
        join_dimension(
            writes,
            monitored_locations,
            ["location"],
            small=fits_broadcast(monitored_locations),
        )
        .where("committed_at > cutover_at")
        .select(
            "migration_id", "location", "version", "committed_at", "user_name", "job_id"
        )
        .dropDuplicates(["migration_id", "location", "version"])
    )
    return run.append(alerts, "alerts")
