"""Export instance pool configurations as create-request payloads for another workspace."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landfall.functions.text import config_file_name, workspace_id
from landfall.sinks.report import Report
from landfall.sources.listings import Capture, read_capture
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import INSTANCE_POOLS

_log = logging.getLogger(__name__)

# Serializes a parsed pool record as a create-request payload, with keys in request order.
POOL_CONFIG_SQL = f"""
    to_json(named_struct(
        'instance_pool_name', name,
        'node_type_id', {INSTANCE_POOLS.value("node_type_id")},
        'min_idle_instances', {INSTANCE_POOLS.value("min_idle_instances")},
        'idle_instance_autotermination_minutes', {INSTANCE_POOLS.value("autotermination_minutes")},
        'azure_attributes',
            named_struct('availability', {INSTANCE_POOLS.value("instance_availability")}),
        'enable_elastic_disk', {INSTANCE_POOLS.value("elastic_disk_enabled")}
    ))"""


def build_config_documents(pools_df: DataFrame) -> DataFrame:
    """Build a JSON config document and file name for each pool record."""
    return pools_df.select(
        "workspace",
        expr("name AS pool_name"),
        config_file_name("name").alias("file_name"),
        expr(f"{POOL_CONFIG_SQL} AS config_json"),
    )


def pool_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool configurations of all workspaces, including targets."""
    return build_config_documents(
        read_capture(spark, data_dir, [INSTANCE_POOLS]).records()
    )


def export_pool_configs(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the pool configurations of all source workspaces to ``configs`` as JSON records.

    If a ``workspace`` URL is given, only its pools are exported and no migration is required. The
    file name is stored as a column because pool names are not unique and may contain slashes. The
    report also includes ``quarantine`` and ``sources_without_pools``.
    """
    report = Report(spark, data_dir, output_dir, replace, [workspace])
    capture = read_capture(spark, data_dir, [INSTANCE_POOLS], workspace=workspace)
    if workspace is None:
        migrations = read_migrations(spark, data_dir)
        capture = Capture(migrations.involved(capture.entries, sources_only=True))
        sources_df = migrations.rows.selectExpr("source_workspace AS workspace")
    else:
        sources_df = spark.range(1).select(
            workspace_id(lit(workspace)).alias("workspace")
        )
    capture = capture.staged()
    pools_df = capture.records()
    configs_df = report.write("configs", build_config_documents(pools_df), "json")
    outputs = report.write_all(
        {
            "quarantine": capture.rejected(),
            "sources_without_pools": sources_df.subtract(
                pools_df.select("workspace").distinct()
            ),
        }
    )
    if num_sources_without_pools := outputs["sources_without_pools"].count():
        _log.warning(
            "%d source workspaces have no instance pools", num_sources_without_pools
        )
    report.finish()
    return configs_df
