"""Derive the order and grouping of job migrations from the job dependency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.graph import connected_components, longest_paths
from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage
from landfall.sources.listings import read_capture
from landfall.sources.resources import JOBS
from landfall.sources.tables import read_table

_CALLED_JOB_IDS_SQL = "array_distinct(array_compact(tasks.run_job_task.job_id))"


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each keyed job as a graph ``node``, with the IDs of the jobs it ``calls``."""
    jobs_df = read_capture(spark, data_dir, [JOBS], ["tasks"]).keyed_records()
    return stage(
        jobs_df.selectExpr(
            "workspace", "record_id AS node", f"{_CALLED_JOB_IDS_SQL} AS calls"
        )
    )


def _build_call_edges(jobs_df: DataFrame) -> DataFrame:
    """Build caller-to-callee edges, dropping calls to jobs that are not in the workspace."""
    calls_df = jobs_df.selectExpr("workspace", "node AS tail", "explode(calls) AS head")
    callees_df = jobs_df.withColumnRenamed("node", "head")
    return join_skewed(calls_df, callees_df, ["workspace", "head"], "left_semi")


def job_recreate_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job a stage in topological order, so the jobs it calls are recreated first.

    A job whose calls lead into a cycle is ``blocked`` and has no stage.
    """
    jobs_df = _read_jobs(spark, data_dir)
    path_lengths_df = longest_paths(
        _build_call_edges(jobs_df), ["workspace"]
    ).selectExpr("*", "true AS linked")
    return join_skewed(
        jobs_df, path_lengths_df, ["workspace", "node"], "left"
    ).selectExpr(
        "workspace",
        "node AS job_id",
        "IF(linked, length, 0) AS stage",
        "stage IS NULL AS blocked",
    )


def job_migration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that call each other or write to the same tables into units to cut over together.

    Jobs that write to the same location are linked to the one with the lowest ID rather than
    pairwise. Each unit is identified by its lowest job ID.
    """
    jobs_df = _read_jobs(spark, data_dir)
    job_key = ["workspace", "node"]
    location_key = ["workspace", "location"]
    unit_key = ["workspace", "component"]
    history_df = read_table(spark, data_dir, "table_history").where(
        "job_id IS NOT NULL"
    )
    writes_df = history_df.selectExpr("location", "job_id AS node").distinct()
    writers_df = join_skewed(writes_df, jobs_df.select(job_key), ["node"])
    min_writers_df = writers_df.groupBy(*location_key).agg(expr("min(node) AS head"))
    writer_edges_df = join_skewed(writers_df, min_writers_df, location_key).selectExpr(
        "workspace", "node", "head"
    )
    edges_df = _build_call_edges(jobs_df).union(writer_edges_df)
    members_df = stage(connected_components(edges_df, ["workspace"]))
    units_df = members_df.groupBy(*unit_key).agg(
        expr("min(node) AS least"), expr("count(*) AS size")
    )
    return jobs_df.join(
        join_skewed(members_df, units_df, unit_key), job_key, "left"
    ).selectExpr(
        "workspace",
        "node AS job_id",
        "coalesce(least, node) AS unit_id",
        "coalesce(size, 1) AS unit_size",
    )
