"""Data quality checks for a crawl: empty responses, rejected input, gaps and unexpected fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.functions.json import member_types
from landfall.operators.bags import explode_by_count
from landfall.operators.joins import join_skewed
from landfall.sinks.report import Report
from landfall.sources import tree
from landfall.sources.listings import (
    LISTING_KEY,
    Capture,
    clean_responses,
    read_capture,
    scan_listing,
)
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES
from landfall.sources.tables import read_table


def empty_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that succeeded but have no elements. An empty source passes every check."""
    listings = read_capture(spark, data_dir).listings()
    return listings.where("elements = 0 AND NOT flaw <=> 'PAGE_BAD'").select(
        *LISTING_KEY
    )


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish invalid pages and elements from the latest responses to ``quarantine``, with reasons.

    Pages are rejected as BAD_STATUS or MALFORMED. Elements are rejected as MISSING_FIELD, or as
    MALFORMED if the element or a compared field has the wrong JSON type.
    """
    report = Report(spark, data_dir, output_dir, replace)
    return report.publish("quarantine", read_capture(spark, data_dir).rejected())


def element_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the elements' top-level fields and JSON types to detect API schema drift."""
    elements = scan_listing(clean_responses(read_table(spark, data_dir, "listings")))
    return (
        elements.where("startswith(element, '{')")
        .selectExpr("workspace", "resource", f"inline_outer({member_types('element')})")
        .where("key IS NOT NULL")
        .groupBy("resource", expr("key AS field"), "json_type")
        .agg(
            expr("count(*) AS elements"),
            expr("count(DISTINCT workspace) AS workspaces"),
        )
    )


def get_expected_listings(capture: Capture, migrations: Migrations) -> DataFrame:
    """Return a listing key per resource, root and known directory in each source and target."""
    required_rows = [f"'{resource.kind}', string(NULL)" for resource in FLAT_RESOURCES]
    required_rows += [f"'objects', '{root}'" for root in tree.ROOTS]
    required_listings = migrations.workspaces().selectExpr(
        "workspace",
        f"stack({len(required_rows)}, {', '.join(required_rows)}) AS (resource, request_path)",
    )
    directories = tree.select_tree_entries(capture.records()).where(tree.IS_DIRECTORY)
    directory_listings = migrations.involved(directories).selectExpr(
        "workspace", "'objects' AS resource", "file_path AS request_path"
    )
    return required_listings.unionByName(directory_listings)


def capture_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish a ``gaps`` table of the requests to retry before the checks are reliable.

    ``problem`` is NOT_CAPTURED for an expected listing with no response, PAGE_MISSING for a skipped
    page number, and PAGE_BAD for a page whose latest response failed or is malformed.
    """
    report = Report(spark, data_dir, output_dir, replace)
    capture = read_capture(spark, data_dir).staged()
    expected_listings = get_expected_listings(capture, read_migrations(spark, data_dir))
    listing_stats = (
        expected_listings.selectExpr("*", "true AS expected")
        .unionByName(capture.pages(), allowMissingColumns=True)
        .groupBy(*LISTING_KEY)
        .agg(
            expr("bool_or(expected) AS expected"),
            expr("max(page) AS last_page"),
            expr("count_if(page >= 0 AND NOT is_bad) AS good_pages"),
        )
    )
    incomplete = listing_stats.where("expected AND NOT good_pages - 1 <=> last_page")
    expected_pages = explode_by_count(
        incomplete, "coalesce(last_page, 0) + 1L", "page"
    ).withColumn("page", col("page").cast("int"))
    problem_sql = """
        CASE WHEN last_page IS NULL THEN 'NOT_CAPTURED'
             WHEN is_bad IS NULL THEN 'PAGE_MISSING'
             WHEN is_bad THEN 'PAGE_BAD'
        END"""
    gaps = (
        join_skewed(expected_pages, capture.pages(), [*LISTING_KEY, "page"], "left")
        .selectExpr(*LISTING_KEY, "page", f"{problem_sql} AS problem")
        .where("problem IS NOT NULL")
    )
    return report.publish("gaps", gaps)
