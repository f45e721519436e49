"""Workspace file trees, represented as one row per child of a listed directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from landfall.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_skewed,
    add_bloom_filter_flag,
)
from landfall.sinks.scratch import stage
from landfall.sources.listings import Capture, clean_responses
from landfall.sources.resources import OBJECTS, Resource

USERS_ROOT = "/Users"
INIT_SCRIPTS_ROOT = "/FileStore/scripts"
ROOTS = (USERS_ROOT, INIT_SCRIPTS_ROOT, "/Shared")

IS_DIRECTORY = "file_type = 'DIRECTORY'"


def select_tree_entries(records_df: DataFrame, *details: str) -> DataFrame:
    """Select object records as ``workspace``, ``request_path``, ``file_path`` and ``file_type``."""
    return records_df.where("resource = 'objects'").selectExpr(
        "workspace",
        "request_path",
        "name AS file_path",
        f"{OBJECTS.value('file_type')} AS file_type",
        *details,
    )


def list_children(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Filter entries or raw responses to the listings of the given directories, non-recursively."""
    return df.where(col("request_path").isin(*paths))


def filter_files(entries_df: DataFrame) -> DataFrame:
    """Return the entries of any type other than DIRECTORY."""
    return entries_df.where(f"NOT {IS_DIRECTORY}")


def get_home_directories(entries_df: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Return distinct (``workspace``, ``home``) pairs for the directories listed in ``root``."""
    directories_df = list_children(entries_df, [root]).where(IS_DIRECTORY)
    return directories_df.selectExpr("workspace", "file_path AS home").distinct()


def read_home_directories(listings_df: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Stage ``get_home_directories`` for unparsed listings, reading and parsing only ``root``."""
    root_df = list_children(clean_responses(listings_df, [OBJECTS]), [root])
    return stage(
        get_home_directories(
            select_tree_entries(Capture.parse(root_df, [OBJECTS]).records()), root
        )
    )


def parse_homes(
    responses_df: DataFrame,
    homes_df: DataFrame,
    resources: Sequence[Resource],
    also: str = "false",
) -> Capture:
    """Parse home directory listings, flagged ``in_home``, and any matching the ``also`` predicate.

    ``homes_df`` is the output of ``read_home_directories``. Most captured data belongs to deeper
    directories, which are dropped here before any shuffle. If ``homes_df`` is too large to
    broadcast, a Bloom filter is used instead. Its false positives are identified from directory
    keys alone, so parsed rows are shuffled only if those keys are also too large to broadcast.
    """
    join_keys = ["workspace", "request_path"]
    home_keys_df = homes_df.toDF(*join_keys)
    predicate = f"in_home OR {also}"
    home_flags_df = home_keys_df.withColumn("in_home", lit(True))
    if fits_broadcast(home_keys_df):
        flagged_df = responses_df.join(broadcast(home_flags_df), join_keys, "left")
        return Capture.parse(flagged_df.where(predicate), resources)
    bloom_flagged_df = add_bloom_filter_flag(responses_df, home_keys_df, "in_home")
    candidates_df = bloom_flagged_df.where("in_home").selectExpr(
        *join_keys, "true AS is_stray"
    )
    false_positives_df = stage(
        join_skewed(candidates_df, home_keys_df, join_keys, "left_anti").distinct()
    )
    return Capture(
        Capture.parse(bloom_flagged_df.where(predicate), resources)
        .entries.transform(
            join_skewed, broadcast_if_small(false_positives_df), join_keys, "left"
        )
        .withColumn("in_home", expr("IF(in_home AND is_stray IS NULL, true, NULL)"))
        .drop("is_stray")
        .where(predicate)
    )


def build_directory_edges(entries_df: DataFrame) -> DataFrame:
    """Build graph edges from each listed directory to its subdirectories."""
    return entries_df.where(f"{IS_DIRECTORY} AND request_path IS NOT NULL").selectExpr(
        "workspace", "request_path AS tail", "file_path AS head"
    )
