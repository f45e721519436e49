"""Validate group memberships, which the group name check does not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.graph import find_reachable_marked_nodes
from landfall.operators.joins import join_skewed
from landfall.plans.sides import find_missing_in_target
from landfall.sinks.scratch import stage
from landfall.sources.listings import read_capture
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import GROUPS, USERS


def _resolve_memberships(principals_df: DataFrame) -> DataFrame:
    """Return direct and transitive group-user pairs, with the shortest path length as ``links``.

    Nesting is resolved on the group graph alone, propagating only groups with direct users to their
    ancestors. Users far outnumber groups, so they are joined once afterwards.
    """
    groups_df = principals_df.where("resource = 'groups'")
    users_df = principals_df.where("resource = 'users'")
    edges_df = groups_df.selectExpr(
        "workspace", "record_id AS tail", "inline(members) AS (head, type)"
    )
    direct_members_df = stage(
        join_skewed(
            edges_df.where("type = 'User'"),
            users_df.selectExpr("workspace", "record_id AS head", "name AS user_name"),
            ["workspace", "head"],
        ).select("workspace", "tail", "user_name")
    )
    groups_with_users_df = direct_members_df.selectExpr("workspace", "tail AS node")
    reachable_df = find_reachable_marked_nodes(
        edges_df.where("type = 'Group'"), groups_with_users_df, ["workspace"]
    )
    group_names_df = groups_df.selectExpr(
        "workspace", "record_id AS node", "name AS group_name"
    )
    subgroups_df = (
        join_skewed(reachable_df, group_names_df, ["workspace", "node"])
        .groupBy("workspace", "group_name", expr("mark AS tail"))
        .agg(expr("min(hops) AS hops"))
    )
    return (
        join_skewed(direct_members_df, subgroups_df, ["workspace", "tail"])
        .groupBy("workspace", "group_name", "user_name")
        .agg(expr("min(hops) + 1 AS links"))
    )


def lost_group_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct or nested group memberships that exist in the source but not in the target.

    The ``cause`` is NO_GROUP or NO_USER if that name is missing from the target, otherwise NO_LINK.
    """
    principals_df = stage(
        read_capture(spark, data_dir, [GROUPS, USERS], ["members"]).keyed_records()
    )
    memberships_df = stage(_resolve_memberships(principals_df))
    migrations = read_migrations(spark, data_dir)
    missing_df = find_missing_in_target(
        memberships_df, migrations, ["group_name", "user_name"]
    )
    for kind in ("group", "user"):
        existing_df = principals_df.where(f"resource = '{kind}s'").selectExpr(
            "workspace", f"name AS {kind}_name", f"true AS has_{kind}"
        )
        missing_df = join_skewed(
            missing_df, existing_df.distinct(), ["workspace", f"{kind}_name"], "left"
        )
    cause_sql = """
        CASE WHEN has_group IS NULL THEN 'NO_GROUP'
             WHEN has_user IS NULL THEN 'NO_USER'
             ELSE 'NO_LINK'
        END"""
    return missing_df.selectExpr(
        "migration_id", "group_name", "user_name", "links", f"{cause_sql} AS cause"
    )
