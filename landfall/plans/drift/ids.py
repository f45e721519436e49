"""Map source record ids to the ids of their copies in the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.joins import join_skewed
from landfall.plans.sides import find_unique_matches
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.listings import read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import NUMBERED_RESOURCES

_NAME_KEY = ["resource", "name"]


def match_ids(records: DataFrame, migrations: Migrations) -> DataFrame:
    """Return the ``target_id`` and ``match_rule`` for each migration's keyed source records.

    A record matches as SAME if its compared values are unique on both sides, falling back to NAME
    if its name is. Otherwise it is AMBIGUOUS, or MISSING if the name is absent from the target.
    ``records`` is read twice.
    """
    exact_matches = find_unique_matches(
        records, migrations, [*_NAME_KEY, "settings"], "record_id"
    ).selectExpr(
        "migration_id", "resource", "source AS source_id", "target AS equal_id"
    )
    ids_by_name = stage(
        records.groupBy("workspace", *_NAME_KEY).agg(
            expr("IF(count(*) = 1, min(record_id), NULL) AS only_id")
        )
    )
    name_matches = (
        migrations.expected_in_target(
            ids_by_name.withColumnRenamed("only_id", "only_source_id")
        )
        .join(ids_by_name, ["workspace", *_NAME_KEY])
        .selectExpr(
            "migration_id",
            *_NAME_KEY,
            "true AS name_arrived",
            "nvl2(only_source_id, only_id, NULL) AS namesake_id",
        )
    )
    source_records = migrations.of_source(
        records.withColumnRenamed("record_id", "source_id")
    )
    with_exact_matches = source_records.join(
        exact_matches, ["migration_id", "resource", "source_id"], "left"
    )
    match_rule_sql = """
        CASE WHEN equal_id IS NOT NULL THEN 'SAME'
             WHEN namesake_id IS NOT NULL THEN 'NAME'
             WHEN name_arrived THEN 'AMBIGUOUS'
             ELSE 'MISSING'
        END"""
    return join_skewed(
        with_exact_matches, name_matches, ["migration_id", *_NAME_KEY], "left"
    ).selectExpr(
        "migration_id",
        "resource",
        "source_id",
        "coalesce(equal_id, namesake_id) AS target_id",
        f"{match_rule_sql} AS match_rule",
    )


def resource_id_map(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the ``id_map`` from source to target ids, for rewriting references and grants."""
    report = Report(spark, data_dir, output_dir, replace)
    records = stage(read_capture(spark, data_dir, NUMBERED_RESOURCES).keyed_records())
    return report.publish(
        "id_map", match_ids(records, read_migrations(spark, data_dir))
    )
