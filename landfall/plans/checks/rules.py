"""Check definitions: the listings each check reads and the rules for counting missing records.

A check passes when the source is contained in the target. Records are compared in full, excluding
ids, so a changed record counts as missing. Target-only records are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.text import sql_string_literal
from landfall.operators.bags import repeat_rows, summarise_matches
from landfall.plans.sides import count_in_target
from landfall.sources import resources, tree
from landfall.sources.listings import Capture, clean_responses
from landfall.sources.migrations import Migrations
from landfall.sources.resources import OBJECTS, Resource


@dataclass(frozen=True)
class Check:
    """A source-to-target comparison based on one root listing per side: a resource or a directory.

    With ``in_homes`` it compares the files in the directory's subdirectories, not its own entries.
    """

    name: str
    resource: Resource
    directory: str | None = None
    in_homes: bool = False

    @property
    def starts_from(self) -> str:
        """SQL predicate matching the rows of the check's root listing."""
        resource_filter = f"resource = '{self.resource.kind}'"
        if self.directory is None:
            return resource_filter
        return f"({resource_filter} AND request_path = {sql_string_literal(self.directory)})"

    @property
    def takes(self) -> str:
        """SQL predicate matching the ``capture_for_checks`` records that this check compares."""
        if self.in_homes:
            return f"in_home AND {OBJECTS.value('file_type')} != 'DIRECTORY'"
        return self.starts_from


def init_scripts_check(path: str = tree.INIT_SCRIPTS_ROOT) -> Check:
    """Create a check that compares the direct children of the init script directory."""
    return Check("init_scripts", OBJECTS, path)


def home_files_check(root: str = tree.USERS_ROOT) -> Check:
    """Create a check that compares the top-level files of each home directory under ``root``."""
    return Check("home_files", OBJECTS, root, in_homes=True)


SECRET_SCOPES = Check("secret_scopes", resources.SECRET_SCOPES)
INSTANCE_POOLS = Check("instance_pools", resources.INSTANCE_POOLS)
CLUSTERS = Check("clusters", resources.CLUSTERS)
JOBS = Check("jobs", resources.JOBS)
GROUPS = Check("groups", resources.GROUPS)
USERS = Check("users", resources.USERS)
INIT_SCRIPTS = init_scripts_check()
HOME_FILES = home_files_check()

# Listed in execution order for strict runs.
ALL_CHECKS = (
    SECRET_SCOPES,
    INSTANCE_POOLS,
    CLUSTERS,
    JOBS,
    GROUPS,
    USERS,
    INIT_SCRIPTS,
    HOME_FILES,
)


def missing_count(kind: str, source_count: str, target_count: str) -> str:
    """Build SQL that counts the source records missing from the target.

    Groups are compared by set membership, and all other resources by occurrence count.
    """
    return f"""
        IF({kind} = '{GROUPS.name}',
           IF({target_count} = 0, {source_count}, 0),
           greatest({source_count} - {target_count}, 0))"""


def explode_check_names_sql(checks: Sequence[Check]) -> str:
    """Build SQL that explodes each row into one row per check, adding ``check_name``."""
    return f"explode(array({', '.join(repr(check.name) for check in checks)})) AS check_name"


def check_resource_sql() -> str:
    """Build SQL that maps ``check_name`` to its resource type, aliased as ``resource``."""
    decode_args = ", ".join(
        f"'{check.name}', '{check.resource.kind}'" for check in ALL_CHECKS
    )
    return f"decode(check_name, {decode_args}) AS resource"


def capture_for_checks(listings: DataFrame, checks: Sequence[Check]) -> Capture:
    """Parse only the listings the checks read, flagging home directory listings as ``in_home``."""
    resource_types = tuple(dict.fromkeys(check.resource for check in checks))
    root_listing_filter = " OR ".join(check.starts_from for check in checks)
    root = next((check.directory for check in checks if check.in_homes), None)
    if root is None:
        return Capture.parse(
            clean_responses(listings.where(root_listing_filter), resource_types),
            resource_types,
        )
    homes = tree.read_home_directories(listings, root)
    return tree.parse_homes(
        clean_responses(listings, resource_types),
        homes,
        resource_types,
        also=root_listing_filter,
    )


def select_records_for_checks(capture: Capture, checks: Sequence[Check]) -> DataFrame:
    """Select workspace, check_name, name and settings for the records each check compares."""
    check_names_sql = ", ".join(
        f"IF({check.takes}, '{check.name}', NULL)" for check in checks
    )
    return (
        capture.records()
        .selectExpr(
            "workspace",
            f"explode(array({check_names_sql})) AS check_name",
            "name",
            "settings",
        )
        .where("check_name IS NOT NULL")
    )


def compare_records(
    capture: Capture, migrations: Migrations, checks: Sequence[Check]
) -> DataFrame:
    """Compute source_count and missing_count per migration, check and distinct source record."""
    key_cols = ["check_name", "name", "settings"]
    counts = count_in_target(
        select_records_for_checks(capture, checks), migrations, key_cols
    )
    missing_sql = missing_count("check_name", "source_count", "target_count")
    return counts.withColumn("missing_count", expr(missing_sql))


def get_missing_records(comparison: DataFrame, check: Check) -> DataFrame:
    """Return one row per missing record for a check, with the typed columns of its resource."""
    check_records = comparison.where(f"check_name = '{check.name}'")
    columns = (
        [expr("name AS missing_group")] if check is GROUPS else check.resource.columns()
    )
    return repeat_rows(
        check_records.select("migration_id", *columns, "missing_count"), "missing_count"
    )


def compute_verdicts(
    comparison: DataFrame, migrations: Migrations, checks: Sequence[Check]
) -> DataFrame:
    """Compute a verdict for every migration and check, even if a side is empty or uncaptured."""
    migration_checks = migrations.rows.selectExpr(
        "migration_id", explode_check_names_sql(checks)
    )
    counts = comparison.unionByName(migration_checks, allowMissingColumns=True)
    return summarise_matches(counts, ["migration_id", "check_name"])
