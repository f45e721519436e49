"""Detect orphaned resources and broken references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landfall.functions.text import base_name
from landfall.operators.bags import missing_members
from landfall.operators.joins import join_skewed
from landfall.plans.files.trees import list_files
from landfall.plans.sides import find_missing_in_target
from landfall.sinks.scratch import stage
from landfall.sources import tree
from landfall.sources.listings import read_capture, read_listings
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import CLUSTERS, INSTANCE_POOLS, JOBS, USERS


def orphaned_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs, clusters and home directories without an active owner.

    The ``reason`` is NO_OWNER, INACTIVE_USER or UNKNOWN_USER.
    """
    capture = read_capture(spark, data_dir, [JOBS, CLUSTERS, USERS], ["owner"]).staged()
    home_dirs_df = tree.read_home_directories(read_listings(spark, data_dir))
    resources_df = (
        capture.only(JOBS, CLUSTERS)
        .keyed_records()
        .selectExpr(
            "workspace",
            "IF(resource = 'jobs', 'job', 'cluster') AS kind",
            "record_id AS item",
            "owner",
        )
        .union(home_dirs_df.select("workspace", lit("home"), "home", base_name("home")))
    )
    users_df = (
        capture.only(USERS)
        .records()
        .groupBy("workspace", expr("name AS owner"))
        .agg(expr(f"bool_or({USERS.value('active')}) AS active"))
    )
    reason_sql = """
        CASE WHEN owner IS NULL THEN 'NO_OWNER'
             WHEN active IS NULL THEN 'UNKNOWN_USER'
             ELSE 'INACTIVE_USER'
        END"""
    return (
        join_skewed(resources_df, users_df, ["workspace", "owner"], "left")
        .where("active IS NOT TRUE")
        .selectExpr("* EXCEPT (active)", f"{reason_sql} AS reason")
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to clusters, pools, jobs and notebooks that do not exist in the workspace."""
    resources = [JOBS, CLUSTERS, INSTANCE_POOLS]
    capture = read_capture(spark, data_dir, resources, ["tasks", "pool_id"]).staged()
    unpivot_sql = """
        stack(4, 'pool', pool_id,
                 'cluster', task.existing_cluster_id,
                 'job', task.run_job_task.job_id,
                 'notebook', task.notebook_task.notebook_path) AS (ref_kind, ref_value)"""
    references_df = (
        capture.only(JOBS, CLUSTERS)
        .keyed_records()
        .selectExpr("*", "explode_outer(tasks) AS task")
        .selectExpr("workspace", "resource", "record_id", unpivot_sql)
        .where("ref_value IS NOT NULL")
    )
    kind_sql = "decode(resource, 'instance_pools', 'pool', 'clusters', 'cluster', 'jobs', 'job')"
    ids_df = capture.records().selectExpr(
        "workspace", f"{kind_sql} AS ref_kind", "record_id AS ref_value"
    )
    notebooks_df = list_files(spark, data_dir).where("file_type = 'NOTEBOOK'")
    existing_df = ids_df.union(
        notebooks_df.selectExpr("workspace", "'notebook'", "file_path")
    )
    return missing_members(references_df, existing_df, existing_df.columns).distinct()


def init_script_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target clusters and jobs affected by each init script missing from the target."""
    capture = read_capture(
        spark, data_dir, [CLUSTERS, JOBS], ["init_scripts", "tasks"]
    ).staged()
    cluster_key = ["workspace", "cluster_id"]
    script_refs_df = stage(
        capture.only(CLUSTERS)
        .keyed_records()
        .selectExpr(
            "workspace",
            "record_id AS cluster_id",
            "explode(array_distinct(array_compact(init_scripts.destination))) AS file_path",
        )
    )
    job_clusters_df = (
        capture.only(JOBS)
        .keyed_records()
        .selectExpr(
            "workspace",
            "record_id AS job_id",
            "explode(array_distinct(array_compact(tasks.existing_cluster_id))) AS cluster_id",
        )
    )
    files_df = list_files(spark, data_dir)
    scripts_df = join_skewed(
        files_df,
        script_refs_df.select("file_path").distinct(),
        ["file_path"],
        "left_semi",
    )
    script_key = ["workspace", "file_path"]
    existing_df = stage(scripts_df.select(script_key).distinct())
    missing_df = stage(
        find_missing_in_target(
            existing_df, read_migrations(spark, data_dir), ["file_path"]
        )
    )
    broken_refs_df = join_skewed(
        script_refs_df,
        missing_df.select(script_key).distinct(),
        script_key,
        "left_semi",
    )
    impact_df = (
        join_skewed(broken_refs_df, job_clusters_df, cluster_key)
        .unionByName(broken_refs_df, allowMissingColumns=True)
        .groupBy(*script_key)
        .agg(
            expr("count_if(job_id IS NULL) AS clusters"),
            expr("count(DISTINCT job_id) AS jobs"),
        )
    )
    return join_skewed(missing_df, impact_df, script_key).selectExpr(
        "migration_id", "file_path AS script_path", "clusters", "jobs"
    )
