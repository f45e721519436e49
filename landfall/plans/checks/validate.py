"""One job per check. Each publishes its ``differences`` and a ``quarantine`` of unusable input."""

from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.checks import rules
from landfall.plans.checks.soundness import (
    require_usable_listings,
    find_unusable_listings,
)
from landfall.sinks.report import Report
from landfall.sources.listings import read_listings
from landfall.sources.migrations import read_migrations
from landfall.sources.tree import INIT_SCRIPTS_ROOT, USERS_ROOT


class CheckOptions(TypedDict, total=False):
    """The keyword arguments of ``run_check``."""

    source: str | None
    target: str | None
    output_dir: str | None
    replace: bool
    strict: bool


def run_check(
    spark: SparkSession,
    data_dir: str,
    check: rules.Check,
    *,
    source: str | None = None,
    target: str | None = None,
    output_dir: str | None = None,
    replace: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish and return one row per source record missing from its migration's target.

    Bad pages and invalid elements are skipped. With ``strict``, they fail the run instead, as
    does an uncaptured source or target.
    """
    options = (check.name, check.directory, source, target)
    report = Report(spark, data_dir, output_dir, replace, options)
    migrations = read_migrations(spark, data_dir, source, target)
    listings = migrations.prefilter(read_listings(spark, data_dir))
    capture = rules.capture_for_checks(listings, [check]).staged()
    if strict:
        require_usable_listings(
            find_unusable_listings(capture, migrations, [check]), migrations
        )
    missing = rules.get_missing_records(
        rules.compare_records(capture, migrations, [check]), check
    )
    quarantine = migrations.involved(capture.rejected())
    return report.publish("differences", missing, quarantine=quarantine)


def validate_secret_scopes(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source secret scopes that are missing or differ in backend or vault in the target."""
    return run_check(spark, data_dir, rules.SECRET_SCOPES, **options)


def validate_instance_pools(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source instance pools that are missing or changed in the target."""
    return run_check(spark, data_dir, rules.INSTANCE_POOLS, **options)


def validate_clusters(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source clusters that are missing or changed, regardless of how they were created."""
    return run_check(spark, data_dir, rules.CLUSTERS, **options)


def validate_jobs(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source jobs that are missing or differ in type, format, schedule or timeout."""
    return run_check(spark, data_dir, rules.JOBS, **options)


def validate_groups(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source groups whose name is missing from the target. Members are not compared."""
    return run_check(spark, data_dir, rules.GROUPS, **options)


def validate_users(
    spark: SparkSession, data_dir: str, **options: Unpack[CheckOptions]
) -> DataFrame:
    """Report source users that are missing, renamed or differ in active status in the target."""
    return run_check(spark, data_dir, rules.USERS, **options)


def validate_init_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = INIT_SCRIPTS_ROOT,
    **options: Unpack[CheckOptions],
) -> DataFrame:
    """Report init script directory entries that are missing or differ in type in the target."""
    return run_check(spark, data_dir, rules.init_scripts_check(path), **options)


def validate_home_files(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str = USERS_ROOT,
    **options: Unpack[CheckOptions],
) -> DataFrame:
    """Report top-level home directory files that are missing or differ in type in the target."""
    return run_check(spark, data_dir, rules.home_files_check(root), **options)
