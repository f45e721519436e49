"""Data quality checks on the captured listings that verdicts depend on.

An empty source passes every check, so a missing page or a mistyped URL can cause a false pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landfall.functions.text import sql_string_literal
from landfall.operators.joins import join_skewed
from landfall.plans.checks.rules import Check, select_records_for_checks
from landfall.sources import tree
from landfall.sources.listings import LISTING_KEY, Capture
from landfall.sources.migrations import Migrations


class UnusableListingError(ValueError):
    """A listing that a check depends on is missing, incomplete or invalid."""


def _get_root_listings(migrations: Migrations, checks: Sequence[Check]) -> DataFrame:
    """Return each check's root listing per workspace, with the check's index as ``step``."""
    stack_args = ", ".join(
        f"{step}, '{check.name}', '{check.resource.kind}', "
        + (sql_string_literal(check.directory) if check.directory else "string(NULL)")
        for step, check in enumerate(checks)
    )
    return migrations.workspaces().selectExpr(
        "workspace",
        f"stack({len(checks)}, {stack_args}) AS (step, check_name, resource, request_path)",
    )


def find_unusable_listings(
    capture: Capture, migrations: Migrations, checks: Sequence[Check]
) -> DataFrame:
    """Return the required listings that are unusable, with step, check_name and flaw."""
    required_listings = _get_root_listings(migrations, checks)
    for step, check in enumerate(checks):
        if check.in_homes:
            homes = tree.get_home_directories(
                tree.select_tree_entries(capture.records()), check.directory
            )
            required_listings = required_listings.union(
                homes.selectExpr(
                    "workspace", str(step), f"'{check.name}'", "'objects'", "home"
                )
            )
    flaw_sql = "IF(elements IS NULL, 'NOT_CAPTURED', flaw) AS flaw"
    listing_status = join_skewed(
        required_listings, capture.listings(), LISTING_KEY, "left"
    )
    return listing_status.selectExpr(
        *LISTING_KEY, "step", "check_name", flaw_sql
    ).where("flaw IS NOT NULL")


def require_usable_listings(
    unusable_listings: DataFrame, migrations: Migrations
) -> None:
    """Raise ``UnusableListingError`` for the first unusable listing in the migrations, if any."""
    failure = (
        migrations.involved(unusable_listings).orderBy("step", *LISTING_KEY).first()
    )
    if failure is not None:
        listing = " ".join(filter(None, (failure.resource, failure.request_path)))
        raise UnusableListingError(
            f"The {failure.check_name} check can't use the listing of {listing} "
            f"in {failure.workspace}: {failure.flaw}"
        )


def find_listing_warnings(
    capture: Capture, migrations: Migrations, checks: Sequence[Check]
) -> DataFrame:
    """Find migration sides where a check has no root listing (UNCAPTURED) or no records (EMPTY)."""
    captured_listings = (
        capture.entries.select(*LISTING_KEY)
        .distinct()
        .withColumn("captured", lit(True))
    )
    root_listings = join_skewed(
        _get_root_listings(migrations, checks), captured_listings, LISTING_KEY, "left"
    )
    non_empty_checks = (
        select_records_for_checks(capture, checks)
        .select("workspace", "check_name")
        .distinct()
    )
    empty_checks = root_listings.join(
        non_empty_checks, ["workspace", "check_name"], "left_anti"
    )
    return migrations.of_both_sides(empty_checks).selectExpr(
        "migration_id",
        "IF(is_source, 'source', 'target') AS side",
        "workspace",
        "check_name",
        "IF(captured, 'EMPTY', 'UNCAPTURED') AS warning",
    )
