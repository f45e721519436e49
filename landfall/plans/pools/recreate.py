"""Plan the recreation of source pools in target workspaces and track the outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.plans.pools.configs import POOL_CONFIG_SQL
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.report import Report
from landfall.sinks.scratch import resolve_output_folder, stage
from landfall.sources.listings import (
    Capture,
    clean_responses,
    read_capture,
    read_listings,
)
from landfall.sources.migrations import read_migrations
from landfall.sources.pool_creations import parse_creations
from landfall.sources.resources import INSTANCE_POOLS
from landfall.sources.tables import read_table

POOL_KEY = ("migration_id", "source_pool_id")
PLAN_SCHEMA = (
    "migration_id bigint, source_pool_id string, pool_name string, attempts bigint, "
    "last_status int, config_json string, created_pool_id string"
)


def pool_recreate_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish a ``plan`` with a create request per source pool, ignoring existing target pools."""
    report = Report(spark, data_dir, output_dir, replace, (source, target))
    migrations = read_migrations(spark, data_dir, source, target)
    listings_df = migrations.prefilter(read_listings(spark, data_dir))
    capture = Capture.parse(
        clean_responses(listings_df, [INSTANCE_POOLS]), [INSTANCE_POOLS]
    ).staged()
    plan_df = migrations.of_source(capture.records(), "target_workspace").selectExpr(
        "migration_id",
        "target_workspace",
        "name AS pool_name",
        f"{POOL_CONFIG_SQL} AS config_json",
    )
    quarantine_df = migrations.involved(capture.rejected(), sources_only=True)
    return report.publish("plan", plan_df, quarantine=quarantine_df)


def pool_sync_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish a ``plan`` with one action per source pool name, avoiding duplicate pools.

    CONFLICT means that source pools with that name have different settings and need manual
    resolution. Otherwise KEEP an identical target pool, EDIT one with the same name, or CREATE one.
    """
    report = Report(spark, data_dir, output_dir, replace)
    pools_df = read_capture(spark, data_dir, [INSTANCE_POOLS]).keyed_records()
    variants_df = stage(
        pools_df.groupBy("workspace", "name", "settings").agg(
            expr("min(record_id) AS equal_id")
        )
    )
    by_name = variants_df.groupBy("workspace", "name")
    desired_df = by_name.agg(
        expr("count(*) AS variants"), expr("min(settings) AS settings")
    )
    action_sql = """
        CASE WHEN variants > 1 THEN 'CONFLICT'
             WHEN equal_id IS NOT NULL THEN 'KEEP'
             WHEN namesake_id IS NOT NULL THEN 'EDIT'
             ELSE 'CREATE'
        END"""
    plan_df = (
        read_migrations(spark, data_dir)
        .expected_in_target(desired_df)
        .join(variants_df, ["workspace", "name", "settings"], "left")
        .join(
            by_name.agg(expr("min(equal_id) AS namesake_id")),
            ["workspace", "name"],
            "left",
        )
        .selectExpr(
            "migration_id",
            "name AS pool_name",
            f"{action_sql} AS action",
            "decode(action, 'KEEP', equal_id, 'EDIT', namesake_id) AS target_pool_id",
            f"IF(action IN ('EDIT', 'CREATE'), {POOL_CONFIG_SQL}, NULL) AS config_json",
        )
    )
    return report.publish("plan", plan_df)


def _summarise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, latest status and earliest successful request for each pool."""
    requests_df = parse_creations(
        read_table(spark, data_dir, "pool_creations")
    ).distinct()
    earliest_sql = "min(struct(sent_at, request_id, created_pool_id))"
    return requests_df.groupBy(*POOL_KEY).agg(
        expr("count(*) AS attempts"),
        expr("count(DISTINCT created_pool_id) AS pools_created"),
        expr("max_by(status, struct(sent_at, request_id)) AS last_status"),
        expr(
            f"{earliest_sql} FILTER (WHERE created_pool_id IS NOT NULL) AS first_success"
        ),
    )


def pool_creation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new ID and outcome (FAILED, CREATED or DUPLICATED) of each requested pool."""
    return _summarise_requests(spark, data_dir).selectExpr(
        *POOL_KEY,
        "attempts",
        "pools_created",
        "first_success.created_pool_id",
        "first_success.sent_at AS created_at",
        "decode(pools_created, 0, 'FAILED', 1, 'CREATED', 'DUPLICATED') AS outcome",
    )


def pool_recreate_resume(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Return the source pools still pending creation, so an interrupted run can resume.

    The plan stored in ``state_dir`` tracks every source pool and its request outcomes to date.
    Only changed rows are merged, so rerunning on the same input writes nothing.
    """
    plan_table = KeyedTable(
        resolve_output_folder(spark, state_dir) / "plan", PLAN_SCHEMA, POOL_KEY
    )
    pools_df = read_capture(spark, data_dir, [INSTANCE_POOLS]).keyed_records()
    plan_table.synchronize(
        read_migrations(spark, data_dir)
        .of_source(pools_df.withColumnRenamed("record_id", "source_pool_id"))
        .join(_summarise_requests(spark, data_dir), list(POOL_KEY), "left")
        .selectExpr(
            *POOL_KEY,
            "name AS pool_name",
            "coalesce(attempts, 0) AS attempts",
            "last_status",
            f"{POOL_CONFIG_SQL} AS config_json",
            "first_success.created_pool_id",
        )
    )
    return plan_table.read().where("created_pool_id IS NULL").drop("created_pool_id")
