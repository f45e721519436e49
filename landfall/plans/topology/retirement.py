"""Check whether a source workspace can be deleted without data loss or broken dependencies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from landfall.functions.text import path_prefixes
from landfall.operators.graph import find_reachable_pairs
from landfall.operators.joins import fits_broadcast, join_dimension, join_skewed
from landfall.plans.captures.quality import get_expected_listings
from landfall.plans.workloads.schedules import HAS_ACTIVE_SCHEDULE
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage
from landfall.sources.catalog import filter_persistent_tables, scan_catalog
from landfall.sources.listings import LISTING_KEY, Capture, read_capture
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import JOBS, OBJECTS
from landfall.sources.tables import read_table


def _find_successors(migrations: Migrations) -> DataFrame:
    """Pair each source ``workspace`` with every successor ``head``, with an ``is_direct`` flag.

    ``heads`` is the row count per source and ``is_direct`` value. A migration with a missing target
    or a self-loop gets a NULL head, which matches no names, so every source has a direct row.
    """
    edges_df = migrations.rows.selectExpr(
        "source_workspace AS tail", "target_workspace AS head"
    )
    no_successor_df = edges_df.where("head IS NULL OR head = tail").selectExpr(
        "tail", "string(NULL)", "1"
    )
    pairs_df = find_reachable_pairs(edges_df).union(no_successor_df.distinct())
    count_sql = "count(*) OVER (PARTITION BY tail, hops = 1) AS heads"
    return stage(
        pairs_df.selectExpr(
            "tail AS workspace", "head", "hops = 1 AS is_direct", count_sql
        )
    )


def _find_unmigrated_names(capture: Capture, migrations: Migrations) -> DataFrame:
    """Return the source resource names that are missing from every successor workspace.

    Direct targets are checked first, which eliminates most names. Each pass keeps the names missing
    from all of its successors and reads its input only once, so both passes form one query plan and
    share the scan and shuffle of the successors' names.
    """
    record_key = ["workspace", "resource", "item"]
    names_df = (
        capture.records()
        .select("workspace", "resource", "name")
        .distinct()
        .toDF(*record_key)
    )
    successors_df = _find_successors(migrations)
    can_broadcast = fits_broadcast(successors_df)
    targets_df = successors_df.selectExpr("head AS workspace").distinct()
    target_names_df = join_dimension(
        names_df, targets_df, ["workspace"], small=can_broadcast
    )
    target_names_df = target_names_df.withColumnRenamed("workspace", "head")
    running_count_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(record_key)} ORDER BY head)"
    )
    unmigrated_df = names_df
    # The inner join keeps only sources; the left join preserves those with no indirect successor.
    for condition, join_type in (("is_direct", "inner"), ("NOT is_direct", "left")):
        expected_df = join_dimension(
            unmigrated_df,
            successors_df.where(condition),
            ["workspace"],
            join_type,
            small=can_broadcast,
        )
        missing_df = join_skewed(
            expected_df, target_names_df, target_names_df.columns, "left_anti"
        )
        counts_df = missing_df.selectExpr(
            *record_key, "heads", f"{running_count_sql} AS lacked_by"
        )
        unmigrated_df = counts_df.where("heads IS NULL OR lacked_by = heads").select(
            record_key
        )
    return unmigrated_df


def _build_source_outline_capture(capture: Capture, migrations: Migrations) -> Capture:
    """Filter the capture to source jobs, directories and the entries needed to validate listings.

    Validation needs each page's first entry and every entry with a problem. Selecting them all in
    one scan avoids rereading the full capture for each of the job, directory and error views.
    """
    filter_sql = f"""
        resource = 'jobs' OR (resource = 'objects' AND {OBJECTS.value("file_type")} = 'DIRECTORY')
        OR coalesce(position, 0) = 0 OR problem IS NOT NULL"""
    entries_df = capture.entries.where(filter_sql).drop("response_id", "rejected_text")
    return Capture(migrations.involved(entries_df, sources_only=True)).staged()


def _find_dependent_tables(
    table_info_df: DataFrame, migrations: Migrations
) -> DataFrame:
    """Return the IDs of other workspaces' tables located in each source's managed storage."""
    tables_df = filter_persistent_tables(scan_catalog(table_info_df, table_type="Type"))
    with_location_df = tables_df.where("location IS NOT NULL")
    locations_df = stage(
        with_location_df.select("table_id", "workspace", "location", "table_type")
    )
    managed_df = (
        locations_df.where("table_type = 'MANAGED'")
        .select("workspace", "location")
        .distinct()
    )
    prefixes_df = locations_df.select(
        "table_id",
        expr("workspace AS owner"),
        explode(path_prefixes("location")).alias("location"),
    )
    return (
        join_skewed(
            prefixes_df,
            migrations.involved(managed_df, sources_only=True),
            ["location"],
        )
        .where("owner != workspace")
        .selectExpr("workspace", "'tables' AS resource", "string(table_id) AS item")
        .distinct()
    )


def source_retirement_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish ``verdicts`` on whether each source is ``ready`` to be deleted, and the ``blockers``.

    Deletion is blocked by resource names missing from every successor, jobs still scheduled in the
    source, other workspaces' tables in its managed storage, and missing or invalid listings that
    prevent these checks.
    """
    input_tables = ["migrations", "listings", "table_info"]
    report = Report(spark, data_dir, output_dir, replace, reads=input_tables)
    migrations = read_migrations(spark, data_dir)
    capture = read_capture(spark, data_dir, details=["pause_status"]).staged()
    source_capture = _build_source_outline_capture(capture, migrations)
    expected_df = get_expected_listings(source_capture, migrations)
    expected_df = migrations.involved(expected_df, sources_only=True).distinct()
    valid_listings_df = source_capture.listings().where("flaw IS NULL")
    scheduled_jobs_df = (
        source_capture.only(JOBS).keyed_records().where(HAS_ACTIVE_SCHEDULE)
    )
    table_info_df = read_table(spark, data_dir, "table_info")
    blockers_by_kind = {
        "sole_copies": _find_unmigrated_names(capture, migrations),
        "live_jobs": scheduled_jobs_df.select("workspace", "resource", "record_id"),
        "dependent_tables": _find_dependent_tables(table_info_df, migrations),
        "unsound_listings": join_skewed(
            expected_df, valid_listings_df, LISTING_KEY, "left_anti"
        ),
    }
    labelled_dfs = (
        df.withColumn("kind", lit(kind)) for kind, df in blockers_by_kind.items()
    )
    blockers_df = report.write("blockers", reduce(DataFrame.union, labelled_dfs))
    sources_df = migrations.rows.selectExpr("source_workspace AS workspace")
    count_exprs = [
        expr(f"count_if(kind = '{kind}') AS {kind}") for kind in blockers_by_kind
    ]
    by_source = blockers_df.unionByName(sources_df, allowMissingColumns=True).groupBy(
        "workspace"
    )
    return report.publish(
        "verdicts", by_source.agg(*count_exprs, expr("count(kind) = 0 AS ready"))
    )
