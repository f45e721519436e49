"""Pre-migration inventory of a workspace, before a target is assigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from landfall.functions.text import workspace_id
from landfall.plans.catalog.last_used import (
    audit_tables,
    get_audited_tables,
    get_skipped_tables,
)
from landfall.plans.pools.configs import build_config_documents
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.catalog import (
    DEFAULT_CATALOG,
    as_table_info,
    filter_persistent_tables,
    scan_catalog,
)
from landfall.sources.listings import Capture, read_capture
from landfall.sources.resources import ALL_RESOURCES, INSTANCE_POOLS
from landfall.sources.tables import filter_by_workspaces, read_table

_KINDS = [*(resource.kind for resource in ALL_RESOURCES), "tables"]


def _summarise_inventory(
    capture: Capture, table_info_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Aggregate listings, elements and tables into eight rows per workspace, one per kind."""
    inventory_df = capture.listings().selectExpr(
        "workspace", "resource AS kind", "elements AS listed", "flaw IS NULL AS whole"
    )
    invalid_df = capture.rejected().where("position >= 0")
    catalog_entries_df = table_info_df.select(
        workspace_id("workspace").alias("workspace"),
        expr("'tables' AS kind"),
        expr("information IS NOT NULL AS whole"),
    )
    tables_df = audit_df.selectExpr(
        "workspace", "'tables' AS kind", "1L AS listed", "reason", "last_commit_at"
    )
    for df in (
        invalid_df.selectExpr("workspace", "resource AS kind", "reason"),
        catalog_entries_df,
        tables_df,
    ):
        inventory_df = inventory_df.unionByName(df, allowMissingColumns=True)
    summary_df = stage(
        inventory_df.groupBy("workspace", "kind").agg(
            expr("sum(listed) - count(reason) AS items"),
            expr("count(reason) AS left_out"),
            expr("every(whole) AS complete"),
            expr("max(last_commit_at) AS last_used_at"),
        )
    )
    all_kinds_df = (
        summary_df.select("workspace")
        .distinct()
        .withColumn("kind", explode(lit(_KINDS)))
    )
    defaults = {"items": 0, "left_out": 0, "complete": False}
    return all_kinds_df.join(summary_df, ["workspace", "kind"], "left").fillna(defaults)


def workspace_assessment(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: str | None = None,
    catalog: str = DEFAULT_CATALOG,
    table_list: DataFrame | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish an inventory ``assessment`` for one or all workspaces. No migration is required.

    For each resource kind and for the catalog's tables, it reports the number of ``items``, the
    number ``left_out`` as invalid or lacking a last-used date, and whether the capture is
    ``complete``. The report also includes ``pool_configs`` as JSON records, the table audit as
    ``last_used`` and ``skipped``, and ``quarantine``. For a single ``workspace``, tables may be
    passed as a ``table_list`` with the schema of Spark's ``SHOW TABLE EXTENDED`` output.
    """
    if table_list is None:
        table_info_df = filter_by_workspaces(
            read_table(spark, data_dir, "table_info"), workspace
        )
        table_list_hash = None
    elif workspace is None:
        raise ValueError(
            "A table list names no workspace, so give the one that it comes from"
        )
    else:
        table_info_df = stage(as_table_info(table_list, workspace, catalog))
        table_list_hash = table_info_df.selectExpr("bit_xor(xxhash64(*))").first()[0]
    input_tables = ["listings", "table_info", "table_history"]
    report = Report(
        spark,
        data_dir,
        output_dir,
        replace,
        (workspace, catalog, table_list_hash),
        reads=input_tables,
    )
    capture = read_capture(spark, data_dir, workspace=workspace).staged()
    tables_df = filter_persistent_tables(scan_catalog(table_info_df)).where(
        col("catalog") == catalog
    )
    audit_df = stage(
        audit_tables(tables_df, read_table(spark, data_dir, "table_history"))
    )
    report.write(
        "pool_configs",
        build_config_documents(capture.only(INSTANCE_POOLS).records()),
        "json",
    )
    return report.publish(
        "assessment",
        _summarise_inventory(capture, table_info_df, audit_df),
        last_used=get_audited_tables(audit_df),
        skipped=get_skipped_tables(audit_df),
        quarantine=capture.rejected(),
    )
