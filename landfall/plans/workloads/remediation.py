"""Generate API requests that create or update resources missing from the target workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.graph import compute_depths, longest_paths
from landfall.operators.joins import join_skewed
from landfall.operators.ordered import Aggregate, with_running_totals
from landfall.plans.drift.ids import match_ids
from landfall.plans.pools.configs import POOL_CONFIG_SQL
from landfall.plans.sides import tally
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.listings import (
    Capture,
    case_by_resource_sql,
    resource_in_sql,
    read_capture,
)
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import (
    CLUSTERS,
    FLAT_RESOURCES,
    GROUPS,
    INSTANCE_POOLS,
    JOBS,
    SECRET_SCOPES,
    USERS,
)

_RECORD_KEY = ["migration_id", "resource", "source_id"]
_DETAIL_COLUMNS = sorted(
    {detail.column for resource in FLAT_RESOURCES for detail in resource.details}
)
_FIRST_JOB_STEP = 2
_NODE_ID_SQL = "resource || ':' || source_id"
# Names of these resource types must be unique within a workspace.
_NAME_IS_UNIQUE = resource_in_sql([SECRET_SCOPES, GROUPS, USERS])
_SURROGATE_ID_PREFIX = "#"

_MEMBERS_SQL = (
    "filter(members, each -> each.type IN ('User', 'Group') AND each.value IS NOT NULL)"
)
_TASKS_SQL = "array_compact(tasks)"

# A record's references, each formatted as <resource>:<source id>. Request bodies look up the
# replacement id at the same index in the ``new_ids`` array.
_REFERENCES_SQL_BY_RESOURCE = {
    GROUPS: f"transform({_MEMBERS_SQL}, member -> lower(member.type) || 's:' || member.value)",
    CLUSTERS: "array('instance_pools:' || pool_id)",
    JOBS: f"""
        flatten(transform({_TASKS_SQL}, task -> array('clusters:' || task.existing_cluster_id,
                                                  'jobs:' || task.run_job_task.job_id)))""",
}

_MEMBERS_BODY_SQL = f"""
    to_json(named_struct('members', transform({_MEMBERS_SQL}, (member, n) -> named_struct(
        'value', new_ids[n],
        'type', member.type))))"""
# Job ids are numeric, but their placeholders are strings.
_CALLED_JOB_ID_SQL = """
    coalesce(CAST(try_cast(new_ids[2 * n + 1] AS bigint) AS variant),
             CAST(new_ids[2 * n + 1] AS variant))"""
_BODY_SQL_BY_RESOURCE = {
    INSTANCE_POOLS: POOL_CONFIG_SQL,
    GROUPS: "to_json(named_struct('displayName', name))",
    USERS: f"""
        to_json(named_struct(
            'userName', name,
            'displayName', {USERS.value("displayName")},
            'active', {USERS.value("active")}))""",
    SECRET_SCOPES: f"""
        to_json(named_struct(
            'name', name,
            'backend_type', backend_type,
            'keyvault_metadata', IF(backend_type = 'AZURE_KEYVAULT', named_struct(
                'resource_id', {SECRET_SCOPES.value("keyvault_resource_id")},
                'dns_name', {SECRET_SCOPES.value("keyvault_dns_name")}), NULL)))""",
    CLUSTERS: f"""
        to_json(named_struct(
            'cluster_name', name,
            'spark_version', {CLUSTERS.value("dbr_version")},
            'node_type_id', {CLUSTERS.value("instance_type")},
            'azure_attributes', named_struct(
                'first_on_demand', {CLUSTERS.value("first_on_demand")},
                'availability', {CLUSTERS.value("availability")}),
            'autotermination_minutes', {CLUSTERS.value("autotermination_minutes")},
            'num_workers', num_workers,
            'instance_pool_id', new_ids[0],
            'init_scripts', filter(init_scripts, script -> script.destination IS NOT NULL)))""",
    JOBS: f"""
        to_json(named_struct(
            'job_type', {JOBS.value("job_type")},
            'settings', named_struct(
                'name', name,
                'format', {JOBS.value("job_format")},
                'timeout_seconds', {JOBS.value("timeout_seconds")},
                'schedule', IF({JOBS.value("cron_schedule")} IS NULL, NULL, named_struct(
                    'quartz_cron_expression', {JOBS.value("cron_schedule")},
                    'timezone_id', {JOBS.value("timezone")},
                    'pause_status', pause_status)),
                'tasks', transform({_TASKS_SQL}, (task, n) -> named_struct(
                    'task_key', task.task_key,
                    'notebook_task', task.notebook_task,
                    'existing_cluster_id', new_ids[2 * n],
                    'run_job_task', IF(task.run_job_task.job_id IS NULL, NULL,
                                       named_struct('job_id', {_CALLED_JOB_ID_SQL})))))))""",
}


def _assign_record_ids(capture: Capture) -> DataFrame:
    """Return the keyed records plus those without an id, using page and position as a surrogate."""
    surrogate_id = expr(f"'{_SURROGATE_ID_PREFIX}' || page || '.' || position")
    unkeyed_df = (
        capture.records()
        .where("record_id IS NULL")
        .withColumn("record_id", surrogate_id)
    )
    return capture.keyed_records().unionByName(unkeyed_df.drop("page", "position"))


def _determine_actions(records_df: DataFrame, migrations: Migrations) -> DataFrame:
    """Return each migration's source records with the required ``action`` and their ``new_id``.

    Duplicate records are numbered, and those numbered above the target's count are missing. For
    resources with unique names, all records sharing a name are duplicates and only the first gets
    an action.
    """
    duplicate_key = ["workspace", "resource", "name", "likeness"]
    numbered_df = with_running_totals(
        records_df.selectExpr(
            "*", f"IF({_NAME_IS_UNIQUE}, array(), settings) AS likeness"
        ),
        duplicate_key,
        ["record_id"],
        {"copy_no": Aggregate("sum", "1L"), "first_id": Aggregate("min", "record_id")},
    )
    name_key = ["workspace", "resource", "name"]
    counts_df = tally(records_df, ["resource", "name", "settings"])
    real_id_sql = (
        f"IF(startswith(record_id, '{_SURROGATE_ID_PREFIX}'), NULL, record_id)"
    )
    ids_by_name_df = records_df.groupBy(*name_key).agg(
        expr(f"min({real_id_sql}) AS namesake_id")
    )
    action_sql = f"""
        CASE WHEN copy_no <= copies OR (copy_no > 1 AND {_NAME_IS_UNIQUE}) THEN NULL
             WHEN match_rule = 'NAME' OR (match_rule != 'MISSING' AND {_NAME_IS_UNIQUE})
                 THEN 'UPDATE'
             ELSE 'CREATE'
        END"""
    new_id_sql = f"""
        CASE WHEN {_NAME_IS_UNIQUE} AND match_rule != 'MISSING' THEN namesake_id
             WHEN {_NAME_IS_UNIQUE} THEN '<' || resource || ':' || first_id || '>'
             WHEN action = 'CREATE' THEN '<' || {_NODE_ID_SQL} || '>'
             WHEN NOT startswith(target_id, '{_SURROGATE_ID_PREFIX}') THEN target_id
        END"""
    return (
        migrations.expected_in_target(
            numbered_df.withColumnRenamed("record_id", "source_id")
        )
        .join(match_ids(records_df, migrations), _RECORD_KEY)
        .transform(join_skewed, counts_df, [*name_key, "settings"], "left")
        .transform(join_skewed, ids_by_name_df, name_key, "left")
        .selectExpr(
            *_RECORD_KEY,
            "name",
            "settings",
            *_DETAIL_COLUMNS,
            f"{action_sql} AS action",
            f"{new_id_sql} AS new_id",
        )
    )


def _resolve_references(pending_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Map each reference (``link``, at index ``place``) to an id or placeholder (``becomes``)."""
    references_sql = case_by_resource_sql(
        FLAT_RESOURCES, _REFERENCES_SQL_BY_RESOURCE.get
    )
    references_df = pending_df.selectExpr(
        *_RECORD_KEY, f"posexplode({references_sql}) AS (place, link)"
    )
    id_lookup_df = actions_df.selectExpr(
        "migration_id", f"{_NODE_ID_SQL} AS link", "new_id AS becomes"
    )
    return join_skewed(references_df, id_lookup_df, ["migration_id", "link"], "left")


def _compute_dependency_chains(references_df: DataFrame) -> DataFrame:
    """Return each dependent ``node`` with its longest chain ``length`` and a ``blocked`` flag.

    Only jobs can form long dependency chains. Members are added after all groups are created, so no
    request depends on group membership.
    """
    scope_columns = ["migration_id"]
    dependency_sql = (
        "IF(becomes IS NULL, 'nothing', substr(becomes, 2, length(becomes) - 2))"
    )
    edges_df = stage(
        references_df.where("resource != 'groups' AND link IS NOT NULL")
        .where("becomes IS NULL OR startswith(becomes, '<')")
        .selectExpr(
            *scope_columns, f"{_NODE_ID_SQL} AS tail", f"{dependency_sql} AS head"
        )
    )
    chains_df = longest_paths(
        edges_df.where("startswith(head, 'jobs:')"), scope_columns
    )
    blocked_df = compute_depths(
        edges_df.toDF(*scope_columns, "head", "tail"), ["nothing"], scope_columns
    )
    return chains_df.selectExpr("*", "length IS NULL AS in_cycle").join(
        blocked_df.selectExpr(*scope_columns, "node", "true AS blocked"),
        [*scope_columns, "node"],
        "full",
    )


def remediation_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the ``requests`` needed to migrate each source record missing from the target.

    A record that exists under the same name with different settings gets an UPDATE of
    ``target_id``; any other gets a CREATE. Users, groups and scopes are created once per name. Send
    requests in ascending ``step`` order: users, groups, scopes and pools, then clusters and members
    of new groups, then jobs, each after the jobs it calls. Members are added separately because
    groups can be nested. References are rewritten to target ids. A reference to a resource created
    in an earlier step becomes a ``<resource:source id>`` placeholder for the sender to fill in. A
    record without an id gets a surrogate ``source_id``: ``#`` followed by its page and position.

    A request is READY unless it is part of a CYCLE of job calls, in which case it has no step, or
    is UNRESOLVED: it has references, listed in ``unresolved``, that are dangling in the source or
    ambiguous. A request that depends on such a request, directly or transitively, is BLOCKED.
    """
    report = Report(spark, data_dir, output_dir, replace)
    capture = read_capture(spark, data_dir, FLAT_RESOURCES, _DETAIL_COLUMNS).staged()
    actions_df = stage(
        _determine_actions(
            stage(_assign_record_ids(capture)), read_migrations(spark, data_dir)
        )
    )
    pending_df = actions_df.where(
        "action IS NOT NULL OR (resource = 'groups' AND startswith(new_id, '<'))"
    )
    references_df = stage(_resolve_references(pending_df, actions_df))
    # References are collected per record, so each list is bounded by the size of its source page.
    indexed_id_sql = "struct(place, coalesce(becomes, '<' || link || '>') AS id)"
    new_ids_df = references_df.groupBy(*_RECORD_KEY).agg(
        expr(f"sort_array(collect_list({indexed_id_sql})).id AS new_ids"),
        expr(
            "sort_array(collect_set(link) FILTER (WHERE becomes IS NULL)) AS unresolved"
        ),
    )
    job_step_sql = f"IF(in_cycle, NULL, {_FIRST_JOB_STEP} + coalesce(length, 0))"
    stack_requests_sql = f"""
        stack(2,
              decode(resource, 'jobs', {job_step_sql}, 'clusters', 1, 0), action,
              {case_by_resource_sql(FLAT_RESOURCES, _BODY_SQL_BY_RESOURCE.get)}, IF(resource = 'groups', NULL, unresolved),
              1, IF(array_size({_MEMBERS_SQL}) > 0, 'ADD_MEMBERS', NULL),
              {_MEMBERS_BODY_SQL}, unresolved
        ) AS (step, request, request_json, dangling)"""
    status_sql = """
        CASE WHEN step IS NULL THEN 'CYCLE'
             WHEN array_size(dangling) > 0 THEN 'UNRESOLVED'
             WHEN request = 'UPDATE' AND new_id IS NULL THEN 'UNRESOLVED'
             WHEN blocked THEN 'BLOCKED'
             ELSE 'READY'
        END"""
    requests_df = (
        pending_df.join(new_ids_df, _RECORD_KEY, "left")
        .withColumn("node", expr(_NODE_ID_SQL))
        .join(
            _compute_dependency_chains(references_df), ["migration_id", "node"], "left"
        )
        .selectExpr("*", stack_requests_sql)
        .where("request IS NOT NULL")
        .selectExpr(
            "migration_id",
            "step",
            "request AS action",
            "resource",
            "source_id",
            "IF(request = 'CREATE', NULL, new_id) AS target_id",
            "name",
            "request_json",
            f"{status_sql} AS status",
            "nullif(array_join(dangling, ', '), '') AS unresolved",
        )
    )
    return report.publish("requests", requests_df)
