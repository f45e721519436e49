"""Streaming job that confirms created pools appear in their target workspace."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.times import MICROS_PER_DAY
from landfall.operators.joins import fits_broadcast, join_dimension, join_skewed
from landfall.operators.ordered import Aggregate, aggregate_as_of
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.scratch import stage
from landfall.sources.listings import clean_responses, parse_page_elements
from landfall.sources.migrations import read_migrations
from landfall.sources.pool_creations import parse_creations
from landfall.sources.resources import INSTANCE_POOLS
from landfall.streaming.runner import StreamOptions, StreamRun

CONFIRMATION_MICROS = 7 * MICROS_PER_DAY

_POOL = ["workspace", "pool_id"]
_EVENT_SCHEMA = "workspace string, pool_id string, micros bigint"
_REQUEST_SCHEMA = (
    f"{_EVENT_SCHEMA}, request_id bigint, migration_id bigint, confirmed_at timestamp"
)


def _extract_pool_observations(responses: DataFrame) -> DataFrame:
    """Extract pool IDs from all valid responses, including superseded ones and invalid entries."""
    entries = INSTANCE_POOLS.entries("body", details=())
    pages = parse_page_elements(clean_responses(responses, [INSTANCE_POOLS]), entries)
    return pages.selectExpr(
        "workspace",
        "explode_outer(elements.record_id) AS pool_id",
        "unix_micros(captured_at) AS micros",
    ).dropna()


def _confirm_requests(
    requests: KeyedTable, observations: KeyedTable, events: DataFrame, batch_id: int
) -> None:
    """Rematch requests to observations for every pool that appears in the micro-batch."""
    observations.merge(
        batch_id, events.where("request_id IS NULL").select(observations.key).distinct()
    )
    pool_keys = events.select(_POOL)
    stored_requests = requests.read(before=batch_id, matching=pool_keys)
    all_requests = events.where("request_id IS NOT NULL").unionByName(
        stored_requests.drop("confirmed_at")
    )
    # Negate timestamps so the as-of minimum is the first observation at or after each request.
    probes = stage(all_requests.distinct().selectExpr("*", "-micros AS at"))
    pool_observations = observations.read(matching=pool_keys).selectExpr(
        "*", "-micros AS at"
    )
    first_seen = aggregate_as_of(
        probes, pool_observations, _POOL, {"first_seen": Aggregate("min", "micros")}
    )
    within_deadline = f"first_seen - micros <= {CONFIRMATION_MICROS}"
    updated_requests = join_skewed(probes, first_seen, [*_POOL, "at"]).selectExpr(
        "* EXCEPT (at, first_seen)",
        f"IF({within_deadline}, timestamp_micros(first_seen), NULL) AS confirmed_at",
    )
    requests.merge(batch_id, updated_requests)


def stream_pool_confirmations(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Track each successful create request and when its pool was first listed in the target.

    ``confirmed_at`` is NULL for a pool that wasn't seen within seven days of the request.
    """
    run = StreamRun(spark, data_dir, **options)
    targets = read_migrations(spark, data_dir).rows.select(
        "migration_id", "target_workspace"
    )
    creations = parse_creations(run.source("pool_creations")).where(
        "created_pool_id IS NOT NULL"
    )
    enriched = join_dimension(
        creations, targets, ["migration_id"], small=fits_broadcast(targets)
    )
    events = enriched.selectExpr(
        "target_workspace AS workspace",
        "created_pool_id AS pool_id",
        "unix_micros(sent_at) AS micros",
        "request_id",
        "migration_id",
    )
    for table_name in ("listings", "relistings"):
        events = events.unionByName(
            _extract_pool_observations(run.source(table_name)), allowMissingColumns=True
        )
    requests = run.table(
        "requests", _REQUEST_SCHEMA, [*_POOL, "request_id"], bucket_by=_POOL
    )
    observations = run.table(
        "sightings", _EVENT_SCHEMA, [*_POOL, "micros"], bucket_by=_POOL
    )
    run.each_batch(
        events,
        lambda batch_df, batch_id: _confirm_requests(
            requests, observations, batch_df, batch_id
        ),
    )
    return requests.read().selectExpr(
        "request_id", "migration_id", "pool_id AS created_pool_id", "confirmed_at"
    )
