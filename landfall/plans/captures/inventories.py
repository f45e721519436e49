"""Build typed resource inventories for all workspaces from the captured API pages."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import bags
from landfall.sinks.report import Report
from landfall.sources import resources
from landfall.sources.listings import (
    LISTING_KEY,
    Capture,
    clean_responses,
    read_capture,
    scan_listing,
)
from landfall.sources.resources import Resource
from landfall.sources.tables import read_table

COMBINED_INVENTORY_SCHEMA = (
    "round_no int, workspace string, resource string, record_id string, name string"
)


def build_inventory(capture: Capture, resource: Resource) -> DataFrame:
    """Return each record's workspace, comparison columns and, for objects, parent directory."""
    path_columns = ["request_path"] if resource is resources.OBJECTS else []
    return (
        capture.only(resource)
        .records()
        .select("workspace", *resource.columns(), *path_columns)
    )


def _read_inventory(
    spark: SparkSession, data_dir: str, resource: Resource
) -> DataFrame:
    return build_inventory(read_capture(spark, data_dir, [resource]), resource)


def normalize_secret_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret scopes with two backend flags and, if vault-backed, their vault fields."""
    return _read_inventory(spark, data_dir, resources.SECRET_SCOPES)


def normalize_instance_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all instance pools with their six portable attributes."""
    return _read_inventory(spark, data_dir, resources.INSTANCE_POOLS)


def normalize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clusters with their runtime, node type, availability and idle timeout."""
    return _read_inventory(spark, data_dir, resources.CLUSTERS)


def normalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs with their type, format, schedule and timeout."""
    return _read_inventory(spark, data_dir, resources.JOBS)


def normalize_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all group names, including duplicates."""
    return _read_inventory(spark, data_dir, resources.GROUPS)


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with their display name, login and active flag."""
    return _read_inventory(spark, data_dir, resources.USERS)


def normalize_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all files and directories with their base name, type and parent directory."""
    return _read_inventory(spark, data_dir, resources.OBJECTS)


def listed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all elements of the latest pages, valid or not, as raw JSON for ad hoc queries."""
    elements = scan_listing(clean_responses(read_table(spark, data_dir, "listings")))
    return elements.select(*LISTING_KEY, "page", "position", "element")


def union_inventories(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    replace: bool = False
) -> DataFrame:
    """Publish the record IDs and names from all crawls as one searchable ``inventory`` table."""
    report = Report(
        spark, data_dir, output_dir, replace, reads=["listings", "relistings"]
    )
    initial = read_capture(spark, data_dir).records().selectExpr("*", "0 AS round_no")
    recrawled = Capture.parse(
        clean_responses(read_table(spark, data_dir, "relistings"))
    ).records()
    combined = bags.union_inventories(
        spark, [initial, recrawled], COMBINED_INVENTORY_SCHEMA
    )
    return report.publish("inventory", combined)


def inventory_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per workspace and resource, to compare inventories without sharing rows.

    Digests match when the compared values and their counts match. They are independent of record
    IDs, row order and pagination.
    """
    records = read_capture(spark, data_dir).records()
    digests = bags.bag_digests(records, ["workspace", "resource"], ["name", "settings"])
    return digests.withColumnsRenamed({"size": "record_count", "digest": "fingerprint"})
