"""Streaming jobs that ingest crawl responses, including retries and redeliveries."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage
from landfall.sources.listings import (
    IS_FAILED,
    LISTING_KEY,
    RECENCY_COLUMNS,
    clean_responses,
    get_latest_pages,
    parse_page_elements,
    raw_elements_sql,
)
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import ALL_RESOURCES, JOBS
from landfall.streaming.runner import StreamOptions, StreamRun

_PAGE_KEY = [*LISTING_KEY, "page"]
_JOB_KEY = ["name", "settings"]
_JOB_SCHEMA = "name string, settings array<string>"
_PAGE_SCHEMA = (
    "workspace string, resource string, request_path string, page int, captured_at timestamp, "
    f"response_id bigint, jobs array<struct<{_JOB_SCHEMA}>>"
)


def stream_listing_ingest(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain a table of the latest response per page, with its state and element count.

    Bodies are parsed before aggregating, so only a few bytes per page are shuffled and stored.
    """
    run = StreamRun(spark, data_dir, **options)
    latest_pages = (
        parse_page_elements(
            clean_responses(run.source("listings")), raw_elements_sql(ALL_RESOURCES)
        )
        .withColumn("elements", expr("coalesce(array_size(elements), 0L)"))
        .groupBy(*_PAGE_KEY)
        .agg(
            expr(
                f"max(struct({', '.join(RECENCY_COLUMNS)}, state, elements)) AS newest"
            )
        )
        .select(*_PAGE_KEY, "newest.*")
        .select("response_id", *_PAGE_KEY, "captured_at", "state", "elements")
    )
    return run.upsert(latest_pages, "current_pages", _PAGE_KEY)


def stream_capture_health(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Count failed and throttled responses per resource in 1-hour windows sliding by 15 minutes."""
    run = StreamRun(spark, data_dir, **options)
    health = (
        clean_responses(run.source("listings"))
        .select("response_id", "resource", "status", "captured_at")
        .dropDuplicates(["response_id"])
        .groupBy(window("captured_at", "1 hour", "15 minutes"), "resource")
        .agg(
            expr("count(*) AS responses"),
            expr(f"count_if({IS_FAILED}) AS failed"),
            expr("count_if(status = 429) AS throttled"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "failed / responses AS failure_rate",
        )
    )
    return run.upsert(health, "health", ["window_start", "resource"])


class _MissingJobsState:
    """Three state tables, each derived from the previous one: pages, job counts and findings.

    Each micro-batch reads their pre-batch snapshots, so if it is interrupted between writes, the
    replay computes the same changes and completes the remaining writes.
    """

    def __init__(self, run: StreamRun, migrations: Migrations) -> None:
        self.migrations = migrations
        self.pages = run.table("pages", _PAGE_SCHEMA, _PAGE_KEY)
        self.counts = run.table(
            "counts",
            f"workspace string, {_JOB_SCHEMA}, copies bigint",
            ["workspace", *_JOB_KEY],
            bucket_by=_JOB_KEY,
        )
        self.findings = run.table(
            "findings",
            f"migration_id bigint, {_JOB_SCHEMA}, missing_count bigint",
            ["migration_id", *_JOB_KEY],
            bucket_by=_JOB_KEY,
        )

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        count_deltas = self._replace_pages(responses, batch_id)
        self._update_counts(count_deltas, batch_id)
        self._update_findings(count_deltas.select(_JOB_KEY), batch_id)

    def _replace_pages(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Upsert pages that are new or have a newer response, and return the job count deltas."""
        recency_sql = f"struct({', '.join(RECENCY_COLUMNS)})"
        stored_pages = self.pages.read(
            before=batch_id, matching=responses.select(_PAGE_KEY)
        )
        stored_recency = stored_pages.selectExpr(
            *_PAGE_KEY, f"{recency_sql} AS to_beat"
        )
        newer_responses = join_skewed(
            get_latest_pages(responses), stored_recency, _PAGE_KEY, "left"
        ).where(f"to_beat IS NULL OR {recency_sql} > to_beat")
        valid_records_sql = "filter(elements, each -> each.problem IS NULL)"
        job_sql = "struct(j.name AS name, j.settings AS settings)"
        updated_pages = stage(
            parse_page_elements(
                newer_responses, JOBS.entries("body", details=())
            ).selectExpr(
                *_PAGE_KEY,
                *RECENCY_COLUMNS,
                f"transform({valid_records_sql}, j -> {job_sql}) AS jobs",
            )
        )
        self.pages.merge(batch_id, updated_pages)

        def explode_jobs(pages: DataFrame, sign: int) -> DataFrame:
            return pages.selectExpr("workspace", "inline(jobs)", f"{sign} AS sign")

        retracted = explode_jobs(
            join_skewed(stored_pages, updated_pages, _PAGE_KEY, "left_semi"), -1
        )
        grouped = (
            explode_jobs(updated_pages, 1)
            .unionByName(retracted)
            .groupBy("workspace", *_JOB_KEY)
        )
        return stage(grouped.agg(expr("sum(sign) AS change")).where("change != 0"))

    def _update_counts(self, count_deltas: DataFrame, batch_id: int) -> None:
        stored_counts = self.counts.read(
            before=batch_id, matching=count_deltas.select(self.counts.key)
        )
        joined = count_deltas.join(stored_counts, self.counts.key, "left")
        counts = joined.selectExpr(
            *self.counts.key, "coalesce(copies, 0) + change AS copies"
        )
        self.counts.merge(
            batch_id, counts.where("copies > 0"), counts.where("copies = 0")
        )

    def _update_findings(self, changed_keys: DataFrame, batch_id: int) -> None:
        """Recompute findings only for jobs whose count changed in at least one workspace."""
        counts = self.counts.read(matching=changed_keys)
        findings = stage(
            self.migrations.expected_in_target(
                counts.withColumnRenamed("copies", "wanted")
            )
            .join(counts, self.counts.key, "left")
            .selectExpr(
                *self.findings.key, "wanted - coalesce(copies, 0) AS missing_count"
            )
            .where("missing_count > 0")
        )
        stored_findings = self.findings.read(before=batch_id, matching=changed_keys)
        self.findings.merge(
            batch_id,
            findings,
            stored_findings.join(findings, self.findings.key, "left_anti"),
        )


def stream_missing_jobs(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain a table of missing jobs, deleting a finding as soon as the matching job arrives."""
    run = StreamRun(spark, data_dir, **options)
    state = _MissingJobsState(run, read_migrations(spark, data_dir))
    run.each_batch(clean_responses(run.source("listings"), [JOBS]), state)
    return state.findings.read().select(
        "migration_id", *JOBS.columns(), "missing_count"
    )
