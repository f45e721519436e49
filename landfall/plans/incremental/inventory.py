"""Inventory tables, updated incrementally from successive crawls.

A missing record is treated as deleted only if the listing is valid, so a bad capture never causes
false deletions. Each merge checkpoints the last merged crawl and the location of the response
digests, one per workspace and crawl. Late responses for an already merged crawl change their
workspace's digest, which triggers a replay of that workspace's crawls from the beginning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.bags import bag_digests
from landfall.operators.joins import fits_broadcast, join_dimension
from landfall.sinks.folders import create_empty_df, read_written_table
from landfall.sinks.keyed_table import KeyedTable, apply_upserts
from landfall.sinks.scratch import resolve_output_folder, stage, stage_as_table
from landfall.sources.listings import Capture, read_crawl_responses
from landfall.sources.resources import CLUSTERS, JOBS, Resource

JOB_INVENTORY_SCHEMA = (
    "workspace string, job_id string, job_name string, job_type string, job_format string, "
    "cron_schedule string, timezone string, timeout_seconds bigint, first_round int, "
    "last_round int, deleted boolean"
)
CLUSTER_HISTORY_SCHEMA = (
    "workspace string, cluster_id string, from_round int, to_round int, cluster_name string, "
    "dbr_version string, first_on_demand bigint, availability string, "
    "autotermination_minutes bigint, instance_type string"
)


@dataclass(frozen=True)
class _Crawl:
    """One crawl of a resource: typed ``records`` and workspaces with a valid listing (``sound``)."""

    number: int
    records: DataFrame
    sound: DataFrame
    few_workspaces: bool

    def line_up(self, stored: DataFrame, join_keys: list[str]) -> DataFrame:
        """Full outer join stored and crawled records as the structs ``stored`` and ``seen``.

        ``stored`` is NULL for a new record, and ``seen`` is NULL for a record missing from a valid
        listing. Unmatched stored rows are dropped if their workspace has no valid listing.
        """
        joined = stored.selectExpr(*join_keys, "struct(*) AS stored").join(
            self.records.selectExpr(*join_keys, "struct(*) AS seen"), join_keys, "full"
        )
        flagged = join_dimension(
            joined, self.sound, ["workspace"], "left", small=self.few_workspaces
        )
        return flagged.where("seen IS NOT NULL OR sound")


def _iter_crawls(responses: DataFrame, resource: Resource) -> Iterator[_Crawl]:
    """Yield crawls in order, parsing all responses once and reading one partition per crawl."""
    entries = Capture.parse(responses, [resource]).entries
    capture = Capture(stage_as_table(entries, partition_by=["round_no"]))
    listings = stage(capture.listings())
    can_broadcast = fits_broadcast(listings.select("workspace"))
    columns = [
        "workspace",
        expr(f"record_id AS {resource.id_path}"),
        *resource.columns(),
    ]
    for (round_no,) in sorted(listings.select("round_no").distinct().collect()):
        valid_listings = listings.where(f"round_no = {round_no} AND flaw IS NULL")
        yield _Crawl(
            round_no,
            capture.keyed_records().where(f"round_no = {round_no}").select(columns),
            valid_listings.selectExpr("workspace", "true AS sound"),
            can_broadcast,
        )


def _merge_new_crawls(
    spark: SparkSession,
    data_dir: str,
    resource: Resource,
    table: KeyedTable,
    build_upserts: Callable[[DataFrame, _Crawl], DataFrame],
) -> DataFrame:
    """Replay the workspaces with late responses, merge each new crawl, and return the table."""
    responses = read_crawl_responses(spark, data_dir, [resource])
    response_ids = responses.select("workspace", "round_no", "response_id").distinct()
    digests = stage(
        bag_digests(response_ids, ["workspace", "round_no"], ["response_id"])
    )
    pending_digests, is_merged_sql = digests, "false"
    if checkpoint := table.note():
        is_merged_sql = f"round_no <= {checkpoint['crawl']}"
        stored_digests = read_written_table(
            digests, (table.folder / checkpoint["digests"]).path
        )
        pending_digests = digests.subtract(stored_digests.where(is_merged_sql))
    has_late_responses, has_new_crawls = pending_digests.selectExpr(
        f"bool_or({is_merged_sql})", f"bool_or(NOT {is_merged_sql})"
    ).first()
    if not (has_late_responses or has_new_crawls):
        return table.read()
    digests_dir_name = table.folder.write("digests", digests).rpartition("/")[2]

    if has_late_responses:
        affected_workspaces = stage(
            pending_digests.where(is_merged_sql).select("workspace").distinct()
        )
        can_broadcast = fits_broadcast(affected_workspaces)
        affected_responses = join_dimension(
            responses,
            affected_workspaces,
            ["workspace"],
            "left_semi",
            small=can_broadcast,
        )
        rebuilt = create_empty_df(spark, table.schema)
        for crawl in _iter_crawls(affected_responses.where(is_merged_sql), resource):
            rebuilt = stage(
                apply_upserts(rebuilt, stage(build_upserts(rebuilt, crawl)), table.key)
            )
        table.synchronize(
            rebuilt,
            matching=affected_workspaces,
            note={**checkpoint, "digests": digests_dir_name},
        )
    if has_new_crawls:
        for crawl in _iter_crawls(responses.where(f"NOT {is_merged_sql}"), resource):
            next_checkpoint = {"crawl": crawl.number, "digests": digests_dir_name}
            table.merge_next(build_upserts(table.read(), crawl), note=next_checkpoint)
    return table.read()


def _build_job_upserts(stored: DataFrame, crawl: _Crawl) -> DataFrame:
    setting_exprs = [
        f"IF(seen IS NULL, stored.{c}, seen.{c}) AS {c}" for c in crawl.records.columns
    ]
    return (
        crawl.line_up(stored, ["workspace", "job_id"])
        .where("seen IS NOT NULL OR NOT stored.deleted")
        .selectExpr(
            *setting_exprs,
            f"coalesce(stored.first_round, {crawl.number}) AS first_round",
            f"IF(seen IS NULL, stored.last_round, {crawl.number}) AS last_round",
            "seen IS NULL AS deleted",
        )
    )


def job_inventory_upsert(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Maintain an inventory of all jobs seen, with their latest settings and first and last crawl.

    A job missing from a later valid listing is soft-deleted (marked ``deleted``) until it reappears.
    """
    state_folder = resolve_output_folder(spark, state_dir) / "jobs"
    table = KeyedTable(state_folder, JOB_INVENTORY_SCHEMA, ["workspace", "job_id"])
    return _merge_new_crawls(spark, data_dir, JOBS, table, _build_job_upserts)


def _build_cluster_version_upserts(stored: DataFrame, crawl: _Crawl) -> DataFrame:
    current_values_sql = (
        f"struct({', '.join(f'stored.{name}' for name in crawl.records.columns)})"
    )
    version_rows_sql = f"""
        stack(2, nvl2(stored, {current_values_sql}, NULL), stored.from_round, {crawl.number},
                 seen, {crawl.number}, NULL) AS (version, from_round, to_round)"""
    return (
        crawl.line_up(stored.where("to_round IS NULL"), ["workspace", "cluster_id"])
        .where(f"NOT seen <=> {current_values_sql}")
        .selectExpr(version_rows_sql)
        .where("version IS NOT NULL")
        .select("version.*", "from_round", "to_round")
    )


def cluster_config_history(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of cluster settings, with crawl numbers as validity bounds.

    A version is closed when the settings change or the cluster is missing from a valid listing.
    """
    state_folder = resolve_output_folder(spark, state_dir) / "clusters"
    table = KeyedTable(
        state_folder, CLUSTER_HISTORY_SCHEMA, ["workspace", "cluster_id", "from_round"]
    )
    return _merge_new_crawls(
        spark, data_dir, CLUSTERS, table, _build_cluster_version_upserts
    )
