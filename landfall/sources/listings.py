"""Parse captured list API responses into validated records.

A *listing* is the list API result for one workspace, one resource and, for objects, one directory.
Listings are paginated and pages can be retried. Only the latest response for a page is used, even
if it failed and an earlier one succeeded. The *elements* of a good page are the items of its JSON
array, and the elements that pass validation are *records*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from landfall.functions.json import (
    parse_array_at_path,
    value_or_default,
    parse_raw_array_at_path,
)
from landfall.functions.text import workspace_id
from landfall.operators.ordered import get_latest_per_key
from landfall.sinks.folders import fingerprint
from landfall.sinks.report import read_report
from landfall.sinks.scratch import stage_as_table
from landfall.sources.resources import ALL_DETAILS, ALL_RESOURCES, OBJECTS, Resource
from landfall.sources.tables import (
    filter_by_workspaces,
    read_table,
    get_existing_table_paths,
)

INGESTED_TABLE = "entries"
INGEST_ORIGIN_TABLE = "origin"

LISTING_KEY = ("workspace", "resource", "request_path")
RECENCY_COLUMNS = ("captured_at", "response_id")
_RESPONSE_ONLY_COLUMNS = ("status", "body", "captured_at")

# A nonexistent directory returns 404, which is treated as a valid empty response.
_IS_DIRECTORY_NOT_FOUND = "(resource = 'objects' AND status <=> 404)"
IS_FAILED = f"((status IS NULL OR status >= 400) AND NOT {_IS_DIRECTORY_NOT_FOUND})"


def case_by_resource_sql(
    resources: Sequence[Resource], build_sql: Callable[[Resource], str | None]
) -> str:
    """Build SQL that selects an expression by ``resource``, or NULL if there is none."""
    if len(resources) == 1:
        return build_sql(resources[0])
    branches = [
        f"WHEN '{r.kind}' THEN {build_sql(r)}" for r in resources if build_sql(r)
    ]
    return f"CASE resource {' '.join(branches)} END"


def settings_json(resources: Sequence[Resource] = ALL_RESOURCES) -> str:
    """Build SQL for the ``settings_json`` column: a record's compared values except its name."""
    return (
        f"{case_by_resource_sql(resources, lambda r: r.settings_json)} AS settings_json"
    )


def resource_in_sql(resources: Sequence[Resource]) -> str:
    """Build a SQL predicate that matches rows whose ``resource`` is in ``resources``."""
    return f"resource IN ({', '.join(repr(r.kind) for r in resources)})"


def clean_responses(
    raw_df: DataFrame, resources: Sequence[Resource] = ALL_RESOURCES
) -> DataFrame:
    """Filter responses to the given resources and normalize the listing key columns."""
    path_sql = case_by_resource_sql(
        resources, lambda r: "request_path" if r is OBJECTS else "NULL"
    )
    return raw_df.where(resource_in_sql(resources)).withColumns(
        {
            "workspace": workspace_id("workspace"),
            "request_path": expr(f"string({path_sql})"),
        }
    )


def _get_listing_key(df: DataFrame) -> tuple[str, ...]:
    """Return the listing key columns, including ``round_no`` if present to keep crawls separate."""
    return ("round_no", *LISTING_KEY) if "round_no" in df.columns else LISTING_KEY


def get_latest_pages(responses_df: DataFrame) -> DataFrame:
    """Return the latest response for each page of each listing."""
    return get_latest_per_key(
        responses_df, [*_get_listing_key(responses_df), "page"], RECENCY_COLUMNS
    )


def parse_page_elements(pages_df: DataFrame, elements_sql: str) -> DataFrame:
    """Add the ``elements`` and ``state`` columns to each page.

    ``elements_sql`` extracts the elements from ``body``. It must evaluate to NULL unless the body
    is a JSON object whose envelope key is absent, null or an array. Such pages are GOOD, other
    pages are MALFORMED, and pages with a bad status are FAILED.
    """
    state_sql = f"""
        CASE WHEN {IS_FAILED} THEN 'FAILED'
             WHEN {_IS_DIRECTORY_NOT_FOUND} OR elements IS NOT NULL THEN 'GOOD'
             ELSE 'MALFORMED'
        END"""
    parsed_df = pages_df.selectExpr(
        "*", f"{value_or_default('status < 400', elements_sql)} AS elements"
    )
    return parsed_df.selectExpr("*", f"{state_sql} AS state")


def raw_elements_sql(resources: Sequence[Resource]) -> str:
    """Build SQL for ``parse_page_elements`` that extracts unvalidated elements for counting only."""
    return case_by_resource_sql(
        resources, lambda r: parse_array_at_path("body", r.envelope, "string")
    )


def element_texts_sql(resources: Sequence[Resource]) -> str:
    """Build SQL for ``parse_page_elements`` that extracts unvalidated elements as JSON strings."""
    return case_by_resource_sql(
        resources, lambda r: parse_raw_array_at_path("body", r.envelope)
    )


def scan_listing(
    responses_df: DataFrame, resources: Sequence[Resource] = ALL_RESOURCES
) -> DataFrame:
    """Explode the latest pages into one row per ``element`` (a JSON string) with its ``position``."""
    pages_df = parse_page_elements(
        get_latest_pages(responses_df), element_texts_sql(resources)
    )
    # A plain posexplode makes Spark filter out empty arrays first, which parses each body twice.
    explode_sql = "posexplode_outer(elements) AS (position, element)"
    return pages_df.selectExpr(*_get_listing_key(pages_df), "page", explode_sql).dropna(
        subset="position"
    )


@dataclass(frozen=True)
class Capture:
    """The parsed latest pages of a crawl, with derived views for jobs.

    ``entries`` has one row per element and one row per page without elements. Each view re-parses
    the pages, so jobs that use several views should call ``staged`` first.
    """

    entries: DataFrame

    @classmethod
    def parse(
        cls,
        responses_df: DataFrame,
        resources: Sequence[Resource] = ALL_RESOURCES,
        details: Sequence[str] = (),
    ) -> Capture:
        """Parse the output of ``clean_responses``, including the optional fields in ``details``.

        Rows already parsed by an earlier ingest (see ``read_listings``) are not parsed again.
        """
        if "body" not in responses_df.columns:
            return cls(
                responses_df.drop(
                    *(name for name in ALL_DETAILS if name not in details)
                )
            )
        entries_sql = case_by_resource_sql(
            resources, lambda r: r.entries("body", details)
        )
        # Re-parse pages with invalid elements without a schema to get raw JSON for the quarantine.
        has_invalid = "exists(elements, each -> each.problem IS NOT NULL)"
        raw_json_sql = f"coalesce({value_or_default(has_invalid, element_texts_sql(resources))}, array())"
        page_error_sql = (
            "decode(state, 'FAILED', 'BAD_STATUS', 'MALFORMED', 'MALFORMED')"
        )
        return cls(
            parse_page_elements(get_latest_pages(responses_df), entries_sql)
            .selectExpr("*", "elements AS parsed", f"{raw_json_sql} AS original")
            .selectExpr(
                "*",
                "posexplode_outer(arrays_zip(parsed, original)) AS (position, entry)",
            )
            .selectExpr(
                *(
                    name
                    for name in responses_df.columns
                    if name not in _RESPONSE_ONLY_COLUMNS
                ),
                "position",
                f"coalesce(entry.parsed.problem, {page_error_sql}) AS problem",
                "nvl2(entry.parsed.problem, entry.original, NULL) AS rejected_text",
                "entry.parsed.* EXCEPT (problem)",
            )
        )

    def staged(self) -> Capture:
        """Materialize the capture so that it is parsed once and supports column pruning."""
        return Capture(stage_as_table(self.entries))

    def only(self, *resources: Resource) -> Capture:
        """Filter the capture to the given resources."""
        return Capture(self.entries.where(resource_in_sql(resources)))

    def records(self) -> DataFrame:
        """Return the valid elements without deduplicating them."""
        valid_df = self.entries.where("position IS NOT NULL AND problem IS NULL")
        return valid_df.drop("response_id", "problem", "rejected_text")

    def keyed_records(self) -> DataFrame:
        """Return the last record per listing and id, since pages overlap when a list changes."""
        with_id_df = self.records().where("record_id IS NOT NULL")
        key_columns = [*_get_listing_key(with_id_df), "record_id"]
        return get_latest_per_key(with_id_df, key_columns, ["page", "position"]).drop(
            "page", "position"
        )

    def rejected(self) -> DataFrame:
        """Return quarantined rows with a reason: bad pages (position -1) and invalid elements."""
        return self.entries.where("problem IS NOT NULL").selectExpr(
            "response_id",
            "coalesce(position, -1) AS position",
            *LISTING_KEY,
            "page",
            "problem AS reason",
            "rejected_text AS element",
        )

    def pages(self) -> DataFrame:
        """Return one row per page, with ``is_bad`` set if it failed or is malformed."""
        return self.entries.where("coalesce(position, 0) = 0").selectExpr(
            *_get_listing_key(self.entries),
            "page",
            "position IS NULL AND problem IS NOT NULL AS is_bad",
        )

    def listings(self) -> DataFrame:
        """Return one row per captured listing, with its ``elements`` count and ``flaw``.

        A listing is complete if it has no flaw: no PAGE_BAD, no PAGE_MISSING between page 0 and
        the last page, and no INVALID_ELEMENT. Only a complete listing proves a record is absent.
        """
        flaw_sql = """
            CASE WHEN bool_or(position IS NULL AND problem IS NOT NULL) THEN 'PAGE_BAD'
                 WHEN min(page) != 0 OR count_if(coalesce(position, 0) = 0) - 1 != max(page)
                     THEN 'PAGE_MISSING'
                 WHEN bool_or(problem IS NOT NULL) THEN 'INVALID_ELEMENT'
            END"""
        return self.entries.groupBy(*_get_listing_key(self.entries)).agg(
            expr("count(position) AS elements"), expr(f"{flaw_sql} AS flaw")
        )


def compute_listings_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Compute a fingerprint of the first crawl's files in ``data_dir``."""
    return fingerprint(spark, get_existing_table_paths(spark, data_dir, ["listings"]))


class _IngestedFolder(str):
    """A data directory path that also carries the path of its first crawl's ingest output."""

    ingest_dir: str


class IngestMismatchError(ValueError):
    """Raised when ingest output was not built from the listings it is meant to replace."""


def with_ingest(spark: SparkSession, data_dir: str, ingest_dir: str) -> str:
    """Return a ``data_dir`` that makes jobs read the first crawl from the ingest job's output.

    Parsing is the most expensive step of a job, and this lets it run only once. The ingest must
    have been built from exactly the listings files currently in ``data_dir``.
    """
    (stored_fingerprint,) = read_report(spark, ingest_dir, INGEST_ORIGIN_TABLE).first()
    if stored_fingerprint != compute_listings_fingerprint(spark, data_dir):
        raise IngestMismatchError(
            f"{ingest_dir} was not made from the listings in {data_dir}"
        )
    folder = _IngestedFolder(data_dir)
    folder.ingest_dir = ingest_dir
    return folder


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first crawl, to be filtered by workspace, resource or directory before parsing.

    If ``data_dir`` comes from ``with_ingest``, return typed, columnar entries instead of responses.
    """
    if isinstance(data_dir, _IngestedFolder):
        return read_report(spark, data_dir.ingest_dir, INGESTED_TABLE)
    return read_table(spark, data_dir, "listings")


def read_capture(
    spark: SparkSession,
    data_dir: str,
    resources: Sequence[Resource] = ALL_RESOURCES,
    details: Sequence[str] = (),
    *,
    workspace: str | None = None,
) -> Capture:
    """Read and parse the first crawl for all workspaces, or for one ``workspace`` URL."""
    listings_df = filter_by_workspaces(read_listings(spark, data_dir), workspace)
    responses_df = clean_responses(listings_df, resources)
    return Capture.parse(responses_df, resources, details)


def read_crawl_responses(
    spark: SparkSession, data_dir: str, resources: Sequence[Resource], *urls: str | None
) -> DataFrame:
    """Read the cleaned responses of all crawls, tagged with ``round_no`` (0 for the first crawl).

    If ``urls`` are given, only those workspaces are read.
    """
    first_crawl_df = read_table(spark, data_dir, "listings").selectExpr(
        "*", "0 AS round_no"
    )
    crawls_df = first_crawl_df.unionByName(read_table(spark, data_dir, "relistings"))
    return clean_responses(filter_by_workspaces(crawls_df, *urls), resources)


def read_all_crawls(
    spark: SparkSession,
    data_dir: str,
    resources: Sequence[Resource],
    first_crawl: Capture | None = None,
) -> Capture:
    """Read and parse all crawls.

    If the staged ``first_crawl`` for these resources is given, the result is also staged. Only the
    later crawls are then parsed, unless some relistings have round 0 and could replace its pages.
    """
    if first_crawl is None:
        return Capture.parse(
            read_crawl_responses(spark, data_dir, resources), resources
        )
    relistings_df = read_table(spark, data_dir, "relistings")
    if not relistings_df.where("round_no = 0").isEmpty():
        return read_all_crawls(spark, data_dir, resources).staged()
    later_crawls_df = (
        Capture.parse(clean_responses(relistings_df, resources), resources)
        .staged()
        .entries
    )
    first_crawl_df = first_crawl.only(*resources).entries.withColumn("round_no", lit(0))
    return Capture(
        first_crawl_df.select(later_crawls_df.columns).union(later_crawls_df)
    )


def read_crawl_numbers(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the sorted ``round_no`` values. Collects one row per crawl, regardless of its size."""
    rounds_df = (
        clean_responses(read_table(spark, data_dir, "relistings"))
        .select("round_no")
        .distinct()
    )
    return sorted({0, *(row.round_no for row in rounds_df.collect())})
