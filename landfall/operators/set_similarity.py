"""Jaccard set similarity join that avoids an all-pairs comparison.

Identical sets are deduplicated first. MinHash LSH (Broder, 1997; Indyk and Motwani, 1998) then
generates candidate pairs, whose similarity is computed exactly. False negatives are possible but
rare, and every reported similarity is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.operators.bags import bag_digests
from landfall.operators.joins import fits_broadcast, join_dimension, join_skewed, spread
from landfall.sinks.scratch import stage

# A pair collides in at least one band with probability 98.4% at similarity 0.5, and 99.98% at 0.6.
_BANDS = 64
_HASHES_PER_BAND = 4


def _compute_lsh_buckets(members: DataFrame) -> DataFrame:
    """Compute each set's LSH ``bucket`` for every band."""
    minhashes_sql = ", ".join(
        f"min(xxhash64(item_hash, band, {seed}))" for seed in range(_HASHES_PER_BAND)
    )
    return (
        members.selectExpr("set_id", "xxhash64(item) AS item_hash")
        .selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .groupBy("set_id", "band")
        .agg(expr(f"xxhash64(band, {minhashes_sql}) AS bucket"))
        .drop("band")
    )


def _find_pairs_by_prefix_filter(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs that could meet the threshold using prefix filtering (Xiao et al., WWW 2008).

    Similar sets must share one of their rarest items, so the very common items that cause oversized
    buckets generate no pairs. The windows process one row per distinct frequency, not per item.
    """
    frequencies = members.groupBy("item").agg(expr("count(*) AS frequency"))
    with_frequencies = stage(join_skewed(members, frequencies, ["item"]))
    ranks = (
        with_frequencies.groupBy("set_id", "frequency")
        .agg(expr("count(*) AS items"))
        .selectExpr(
            "set_id",
            "frequency",
            "sum(items) OVER (PARTITION BY set_id ORDER BY frequency) - items AS rarer",
            "sum(items) OVER (PARTITION BY set_id) AS size",
        )
    )
    ranked = join_skewed(
        with_frequencies.where("frequency > 1"), ranks, ["set_id", "frequency"]
    )

    def get_prefixes(min_overlap_ratio: float, side: str) -> DataFrame:
        prefix_items = ranked.where(
            f"size - rarer >= size * {min_overlap_ratio}D - 1e-6"
        )
        return prefix_items.selectExpr(
            "item", f"set_id AS {side}", f"size AS {side}_size"
        )

    smaller_set_prefixes = get_prefixes(2 * threshold / (1 + threshold), "a")
    pairs = join_skewed(smaller_set_prefixes, get_prefixes(threshold, "b"), ["item"])
    return pairs.where("a != b AND a_size <= b_size").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, bucket_limit: int
) -> DataFrame:
    """Find candidate pairs ``a``, ``b`` by LSH, using prefix filtering for oversized buckets."""
    bucketed = stage(_compute_lsh_buckets(members))
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(expr("count(*) AS sets")).where("sets > 1")
    )
    collisions = stage(join_skewed(bucketed, bucket_sizes, ["bucket"]))
    small_bucket_rows = collisions.where(f"sets <= {bucket_limit}")
    pairs = (
        small_bucket_rows.selectExpr("bucket", "set_id AS a")
        .join(small_bucket_rows.selectExpr("bucket", "set_id AS b"), "bucket")
        .where("a < b")
        .drop("bucket")
    )
    large_bucket_rows = collisions.where(f"sets > {bucket_limit}")
    if not large_bucket_rows.isEmpty():
        fallback_members = join_skewed(
            members, large_bucket_rows.select("set_id").distinct(), ["set_id"]
        )
        pairs = pairs.unionByName(
            _find_pairs_by_prefix_filter(fallback_members, threshold)
        )
    return pairs.distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return the digests and exact ``similarity`` of candidate pairs that meet the threshold."""
    size_filtered_pairs = pairs.where(
        f"least(a_size, b_size) / greatest(a_size, b_size) >= {threshold}D"
    )
    return (
        join_skewed(
            members.selectExpr("set_id AS a", "item"), size_filtered_pairs, ["a"]
        )
        .join(members.selectExpr("set_id AS b", "item"), ["b", "item"], "left_semi")
        .groupBy("a_digest", "b_digest", "a_size", "b_size")
        .agg(expr("count(*) / (a_size + b_size - count(*)) AS similarity"))
        .where(f"similarity >= {threshold}D")
        .select("a_digest", "b_digest", "similarity")
    )


def find_similar_sets(
    members: DataFrame, threshold: float, *, bucket_limit: int = 32
) -> DataFrame:
    """Find pairs of sets ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has one row per ``set_id`` and distinct ``item``. ``threshold`` must be in [0.5, 1].
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError(
            f"The bands are tuned for thresholds from 0.5 to 1, not {threshold}"
        )
    members = stage(members)
    set_digests = stage(bag_digests(members, ["set_id"], ["item"]))
    can_broadcast = fits_broadcast(set_digests)

    def join_set_metadata(rows: DataFrame, side: str, join_key: str) -> DataFrame:
        metadata = set_digests.toDF(side, f"{side}_size", f"{side}_digest")
        return join_dimension(rows, metadata, [join_key], small=can_broadcast)

    distinct_sets = set_digests.groupBy("digest").agg(expr("min(set_id) AS set_id"))
    distinct_set_members = join_dimension(
        members, distinct_sets, ["set_id"], "left_semi", small=can_broadcast
    )
    candidates = _find_candidate_pairs(distinct_set_members, threshold, bucket_limit)
    similar_pairs = _verify_candidate_pairs(
        join_set_metadata(join_set_metadata(candidates, "a", "a"), "b", "b"),
        members,
        threshold,
    )
    identical_pairs = distinct_sets.selectExpr("digest", "digest", "1D")

    expanded_pairs = spread(
        join_set_metadata(similar_pairs.union(identical_pairs), "a", "a_digest"), ["a"]
    )
    return (
        join_set_metadata(expanded_pairs, "b", "b_digest")
        .where("a_digest != b_digest OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
    )
