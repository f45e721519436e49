"""Ingest a crawl from JSON Lines files into typed inventory tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landfall.plans.captures.inventories import build_inventory
from landfall.sinks.folders import fingerprint
from landfall.sinks.report import Report
from landfall.sources.listings import (
    INGEST_ORIGIN_TABLE,
    INGESTED_TABLE,
    Capture,
    clean_responses,
    compute_listings_fingerprint,
)
from landfall.sources.resources import ALL_DETAILS, ALL_RESOURCES
from landfall.sources.tables import SCHEMAS, read_table


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read crawler responses from JSON Lines files, failing fast on a malformed line."""
    return spark.read.schema(SCHEMAS["listings"]).option("mode", "FAILFAST").json(path)


def ingest_listing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish one inventory table per resource, with audit counts of all pages and elements.

    Reads JSON Lines files from ``landing_dir``. If it is omitted, the listings table is exported to
    JSON Lines first. Invalid pages and elements go to the ``quarantine`` table. The returned counts
    are computed from the written tables. Downstream jobs can reuse the parsed ``entries``; see
    ``with_ingest``. Files from ``landing_dir`` can substitute for the listings table only if the
    data directory does not contain one.
    """
    landing_paths = [landing_dir] if landing_dir else []
    report = Report(
        spark,
        data_dir,
        output_dir,
        replace,
        reads=["listings"],
        other_inputs=landing_paths,
    )
    if landing_dir is None:
        source_fingerprint = compute_listings_fingerprint(spark, data_dir)
        responses = report.write(
            "landed", read_table(spark, data_dir, "listings"), "json"
        )
    else:
        source_fingerprint = fingerprint(spark, [])
        responses = read_response_files(spark, landing_dir)
    entries = Capture.parse(clean_responses(responses), details=ALL_DETAILS).entries
    # Partitioning by resource already requires a sort. Clustering rejected entries at the end of
    # each file lets the quarantine scan skip valid rows using Parquet column indexes.
    sorted_entries = entries.sortWithinPartitions("resource", "problem")
    capture = Capture(
        report.write(INGESTED_TABLE, sorted_entries, partition_by=["resource"])
    )
    inventories = {
        resource.kind: build_inventory(capture, resource) for resource in ALL_RESOURCES
    }
    outputs = report.write_all({**inventories, "quarantine": capture.rejected()})

    def label_rows(df: DataFrame, resource_sql: str, item_sql: str) -> DataFrame:
        return df.selectExpr(
            "workspace", f"{resource_sql} AS resource", f"{item_sql} AS item"
        )

    labeled_dfs = [
        label_rows(capture.pages(), "resource", "'page'"),
        label_rows(
            outputs["quarantine"],
            "resource",
            "IF(position < 0, 'bad page', 'bad element')",
        ),
        *(label_rows(outputs[kind], f"'{kind}'", "'record'") for kind in inventories),
    ]
    counts = (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("workspace", "resource")
        .agg(
            expr("count_if(item = 'page') AS current_pages"),
            expr("count_if(item = 'bad page') AS bad_pages"),
            expr("count_if(item = 'record') AS records"),
            expr("count_if(item = 'bad element') AS bad_elements"),
        )
    )
    lineage = spark.range(1, numPartitions=1).select(
        lit(source_fingerprint).alias("listings")
    )
    return report.publish("counts", counts, **{INGEST_ORIGIN_TABLE: lineage})
