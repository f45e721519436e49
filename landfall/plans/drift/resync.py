"""Plan a three-way merge to sync source changes made after the initial copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from landfall.operators.bags import bag_digests
from landfall.operators.joins import join_skewed, apply_bloom_filter
from landfall.operators.ordered import get_latest_per_key
from landfall.sinks.report import Report
from landfall.sinks.scratch import stage_as_table
from landfall.sources.listings import Capture, read_crawl_responses
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES

_LISTING_KEY = ["workspace", "resource"]
_NAME_KEY = [*_LISTING_KEY, "name"]


def _replicate_to_targets(df: DataFrame, migrations: Migrations) -> DataFrame:
    """Replicate each source row under its own ``workspace`` and that of each of its targets."""
    workspace_col = explode(array("workspace", "target_workspace"))
    return migrations.of_source(df, "target_workspace").withColumn(
        "workspace", workspace_col
    )


def _filter_recaptured_responses(
    responses: DataFrame, migrations: Migrations
) -> DataFrame:
    """Keep the source and target responses for listings that were recaptured in the source.

    No other listing can show a change. Bloom filter false positives are harmless because they
    retain entire listings.
    """
    recaptured = responses.where("NOT round_no <=> 0").select(*_LISTING_KEY, "page")
    return apply_bloom_filter(
        responses, _replicate_to_targets(recaptured, migrations).select(_LISTING_KEY)
    )


def _get_setting_variants(capture: Capture, migrations: Migrations) -> DataFrame:
    """Return distinct settings per name, with current (``now``) and baseline (``at_first``) flags.

    Only sources are compared with their baseline, so ``at_first`` is false for other workspaces.
    """
    first_crawl = migrations.involved(
        capture.entries.where("round_no = 0"), sources_only=True
    )
    baseline_records = Capture(first_crawl).keyed_records()
    usable_listings = capture.listings().where("flaw IS NULL").groupBy(*_LISTING_KEY)
    records_with_id = capture.records().where("record_id IS NOT NULL")
    latest_records = get_latest_per_key(
        records_with_id, [*_LISTING_KEY, "record_id"], ["round_no", "page", "position"]
    )
    current_records = join_skewed(
        latest_records,
        usable_listings.agg(expr("max(round_no) AS last_sound")),
        _LISTING_KEY,
        "left",
    ).where("last_sound IS NULL OR last_sound <= round_no")
    snapshots = current_records.selectExpr(*_NAME_KEY, "settings", "true AS now").union(
        baseline_records.selectExpr(*_NAME_KEY, "settings", "false")
    )
    return snapshots.groupBy(*_NAME_KEY, "settings").agg(
        expr("bool_or(NOT now) AS at_first"), expr("bool_or(now) AS now")
    )


def _compute_state_digests(variants: DataFrame, migrations: Migrations) -> DataFrame:
    """Hash each name's distinct baseline (``first``) and current (``present``) settings.

    A digest is NULL if the name has no records in that state. Digests are computed only for names
    that changed in a source, in both that source and its targets.
    """
    changed_keys = (
        _replicate_to_targets(variants.where("at_first != now"), migrations)
        .select(_NAME_KEY)
        .distinct()
    )
    unpivoted_variants = join_skewed(
        variants, changed_keys, _NAME_KEY, "left_semi"
    ).selectExpr(
        *_NAME_KEY, "settings", "stack(2, false, at_first, true, now) AS (now, is_held)"
    )
    return (
        bag_digests(
            unpivoted_variants.where("is_held"), [*_NAME_KEY, "now"], ["settings"]
        )
        .groupBy(*_NAME_KEY)
        .agg(
            expr("max(digest) FILTER (WHERE NOT now) AS first"),
            expr("max(digest) FILTER (WHERE now) AS present"),
        )
    )


def resync_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish a ``plan`` for the names ADDED, REMOVED or EDITED in a source since its first crawl.

    The ``action`` is NONE if the target is already in sync, APPLY if it still matches the source
    baseline, and CONFLICT if it has diverged from both. A record is only treated as deleted once
    it is absent from a complete, valid listing.
    """
    input_tables = ["migrations", "listings", "relistings"]
    report = Report(
        spark, data_dir, output_dir, replace, (source, target), reads=input_tables
    )
    migrations = read_migrations(spark, data_dir, source, target)
    responses = read_crawl_responses(spark, data_dir, FLAT_RESOURCES, source, target)
    capture = Capture.parse(
        _filter_recaptured_responses(responses, migrations), FLAT_RESOURCES
    ).staged()
    variants = stage_as_table(_get_setting_variants(capture, migrations))
    states = stage_as_table(_compute_state_digests(variants, migrations))
    source_changes = migrations.expected_in_target(
        states.where("NOT first <=> present")
    )
    change_sql = "IF(first IS NULL, 'ADDED', IF(present IS NULL, 'REMOVED', 'EDITED'))"
    action_sql = """
        CASE WHEN in_target <=> present THEN 'NONE'
             WHEN in_target <=> first THEN 'APPLY'
             ELSE 'CONFLICT'
        END"""
    target_states = states.selectExpr(*_NAME_KEY, "present AS in_target")
    plan = source_changes.join(target_states, _NAME_KEY, "left").selectExpr(
        "migration_id",
        "resource",
        "name",
        f"{change_sql} AS change",
        f"{action_sql} AS action",
    )
    return report.publish("plan", plan)
