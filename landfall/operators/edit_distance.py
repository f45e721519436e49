"""Exact nearest-neighbour join on edit distance that avoids an all-pairs comparison.

Candidates come from two filters, neither of which produces false negatives:

* Segments (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011). If a name is split into k + 1
  segments, k edits leave at least one intact, so only names that share a segment are compared.
  When many names share one, such as a URL scheme, the edits must be in the remainder of the name,
  which is split again.
* Deletion variants (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
  2007). Names within distance k become equal after deleting up to k characters from each. This is
  expensive per name but linear in the number of names, so it is the fallback when segments are
  not selective, e.g. for sequentially numbered names.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.operators.joins import (
    broadcast_if_small,
    join_dimension,
    join_skewed,
    spread,
)
from landfall.sinks.scratch import stage

# Each round multiplies the rows per name. Buckets that stay large can use deletion variants.
_MAX_SPLIT_ROUNDS = 3
# Shorter segments are not selective enough to justify another split.
_MIN_SEGMENT_LENGTH = 2


def _assign_segment_buckets(
    names: DataFrame, scope: Sequence[str], max_distance: int
) -> DataFrame:
    """Bucket options by each of their segments, and queries by each segment they could match.

    If segment i is the intact one, at most i edits precede it and max_distance - i follow it. This
    bounds its shift in a query that is ``growth`` characters longer. Segments are removed from the
    ``rest`` column and subdivide the name's current ``bucket``. After the first split, all options
    in a bucket have the same length, which fixes each query's ``known_growth``.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        (segment_index, shift, length_diff)
        for segment_index in range(max_distance + 1)
        for shift in offsets
        for length_diff in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        names.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (piece, shift, growth)"
        )
        .where("is_query OR (shift = 0 AND growth = 0)")
        .where("known_growth IS NULL OR growth = known_growth")
        .selectExpr(
            "*",
            "length(rest) - growth AS full_length",
            f"piece * full_length DIV {max_distance + 1} + shift AS start",
            f"(piece + 1) * full_length DIV {max_distance + 1} + shift AS stop",
        )
        .where("full_length >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *scope,
            "text",
            "is_query",
            "xxhash64(bucket, full_length, piece, substr(rest, start + 1, stop - start)) AS bucket",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
            "growth AS known_growth",
        )
    )


def _common_prefix_length(text_expr: str) -> str:
    """Build a SQL aggregate for a group's common prefix length by comparing its min and max."""
    min_expr = f"min({text_expr})"
    max_expr = f"max({text_expr})"
    prefixes_match = f"n -> left({min_expr}, n) = left({max_expr}, n)"
    return f"array_max(filter(sequence(0, length({min_expr})), {prefixes_match}))"


def _with_common_affix_lengths(
    members: DataFrame, bucket_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Add the common ``prefix`` and ``suffix`` lengths of ``text_col`` within each bucket.

    Common affixes do not affect edit distance. ``middle`` is the minimum length left after
    stripping them, and ``roster`` is a hash of the bucket's membership.
    """
    affix_lengths = (
        members.groupBy(*bucket_keys)
        .agg(
            expr(f"min(length({text_col})) AS shortest"),
            expr(f"{_common_prefix_length(text_col)} AS prefix"),
            expr(f"{_common_prefix_length(f'reverse({text_col})')} AS suffix"),
            expr("sum(hash(text, is_query)) AS roster"),
        )
        .withColumn("suffix", expr("least(suffix, shortest - prefix)"))
        .selectExpr("* EXCEPT (shortest)", "shortest - prefix - suffix AS middle")
    )
    return join_skewed(members, broadcast_if_small(stage(affix_lengths)), bucket_keys)


def _split_buckets(
    names: DataFrame, scope: Sequence[str], max_distance: int
) -> DataFrame:
    """Strip common affixes, split buckets by segment, and keep those with a query and an option."""
    bucket_keys = [*scope, "bucket"]
    stripped_text = expr("substr(rest, prefix + 1, length(rest) - prefix - suffix)")
    bucketed = _assign_segment_buckets(
        names.withColumn("rest", stripped_text), scope, max_distance
    )
    pairs_per_name = (
        "count_if(is_query) / count(*) * count_if(NOT is_query) AS pairs_per_name"
    )
    bucket_stats = (
        bucketed.groupBy(*bucket_keys)
        .agg(expr(pairs_per_name))
        .where("pairs_per_name > 0")
    )
    return stage(
        join_skewed(bucketed, broadcast_if_small(stage(bucket_stats)), bucket_keys)
    )


def _deletion_variants(names: DataFrame, max_distance: int) -> DataFrame:
    """Generate the variants of each name with up to ``max_distance`` characters deleted.

    ``remains`` holds the variant and ``gaps`` the deletion positions. Deletions are applied left
    to right, between the common prefix and suffix. Position 0 means no deletion.
    """
    variants = names.selectExpr("*", "text AS remains", "array(0) AS gaps")
    for _ in range(max_distance):
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(gaps[0], length(remains) + 1)) AS gap"
            )
            .where("gap = 0 OR gap BETWEEN prefix + 1 AND length(remains) - suffix")
            .selectExpr(
                *names.columns,
                "IF(gap = 0, remains, overlay(remains, '', gap, 1)) AS remains",
                "array_prepend(gaps, gap) AS gaps",
            )
        )
    return variants


def _pairs_by_deletion(
    members: DataFrame, scope: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate candidate pairs by joining on deletion variants.

    Options with the same ``remains`` and ``gaps`` differ only in the deleted characters. Via that
    variant they are equidistant from any query, so only the lexicographically smallest is kept.
    This bounds the candidates per query regardless of the number of options.
    """
    names = members.groupBy(*scope, "text", "is_query").agg(
        expr("min(prefix) AS prefix"), expr("min(suffix) AS suffix")
    )
    variants = _deletion_variants(spread(names, ["text"]), max_distance)
    options = (
        variants.where("NOT is_query")
        .groupBy(*scope, "remains", "gaps")
        .agg(expr("min(text) AS nearest"))
        .drop("gaps")
    )
    # Force a sort-merge join: Spark underestimates the exploded variants and may broadcast them.
    pairs = join_skewed(
        variants.where("is_query"), options.hint("merge"), [*scope, "remains"]
    )
    return pairs.select(*scope, "text", "nearest").distinct()


def _split_queries_and_options(
    members: DataFrame, bucket_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    options = members.where("NOT is_query").selectExpr(*bucket_keys, "text AS nearest")
    return members.where("is_query").select(*bucket_keys, "text"), options


def _pairs_in_dense_buckets(
    members: DataFrame, scope: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate candidate pairs from buckets that are still large after splitting.

    Buckets with identical members are deduplicated. A bucket is flagged ``crowded`` if pairwise
    comparison would cost more than generating deletion variants between its common affixes.
    """
    bucket_keys = [*scope, "bucket"]
    deduplicated = members.selectExpr(
        *scope, "roster AS bucket", "text", "is_query", "pairs_per_name"
    ).distinct()
    use_deletion_expr = f"pairs_per_name > pow(middle, {max_distance}) / {math.factorial(max_distance)} AS crowded"
    with_affixes = stage(
        _with_common_affix_lengths(deduplicated, bucket_keys, "text").selectExpr(
            "*", use_deletion_expr
        )
    )
    join_sides = _split_queries_and_options(
        with_affixes.where("NOT crowded"), bucket_keys
    )
    direct_pairs = join_dimension(*join_sides, bucket_keys, small=False).select(
        *scope, "text", "nearest"
    )
    return direct_pairs.union(
        _pairs_by_deletion(with_affixes.where("crowded"), scope, max_distance)
    )


def _find_candidate_pairs(
    names: DataFrame, scope: Sequence[str], max_distance: int, small_bucket: int
) -> DataFrame:
    """Return candidate pairs of a query (``text``) and an option (``nearest``)."""
    bucket_keys = [*scope, "bucket"]
    initial_buckets = stage(
        names.selectExpr(*scope, "text", "is_query", "0L AS bucket", "text AS rest")
    )
    to_split = _with_common_affix_lengths(
        initial_buckets, bucket_keys, "rest"
    ).selectExpr("*", "int(NULL) AS known_growth")
    pair_dfs, dense_dfs = [], []
    for split_round in range(1, _MAX_SPLIT_ROUNDS + 1):
        members = _split_buckets(to_split, scope, max_distance)
        small_bucket_rows = members.where(f"pairs_per_name <= {small_bucket}")
        large_bucket_rows = members.where(f"pairs_per_name > {small_bucket}")
        direct_pairs = join_skewed(
            *_split_queries_and_options(small_bucket_rows, bucket_keys), bucket_keys
        )
        pair_dfs.append(direct_pairs.select(*scope, "text", "nearest"))
        if large_bucket_rows.isEmpty():
            break
        with_affixes = stage(
            _with_common_affix_lengths(large_bucket_rows, bucket_keys, "rest")
        )
        can_split = expr(
            f"{split_round < _MAX_SPLIT_ROUNDS} AND middle >= {_MIN_SEGMENT_LENGTH * (max_distance + 1)}"
        )
        to_split = with_affixes.where(can_split)
        unsplittable = with_affixes.where(~can_split)
        if not unsplittable.isEmpty():
            dense_dfs.append(unsplittable)
        if to_split.isEmpty():
            break
    if dense_dfs:
        pair_dfs.append(
            _pairs_in_dense_buckets(
                reduce(DataFrame.union, dense_dfs), scope, max_distance
            )
        )
    return reduce(DataFrame.union, pair_dfs)


def find_nearest_matches(
    names: DataFrame,
    scope: Sequence[str],
    max_distance: int,
    *,
    small_bucket: int = 100,
) -> DataFrame:
    """Find each query's ``nearest`` option in its scope, with ``distance`` <= ``max_distance``.

    ``names`` has the scope columns, ``text`` and ``is_query``; non-query rows are the options to
    match against. Ties go to the lexicographically smallest option. Names that share a segment are
    compared directly if that takes at most ``small_bucket`` comparisons per name. Larger buckets
    are split again, and any that stay large use the cheaper of direct comparison and deletion
    variants.
    """
    return (
        _find_candidate_pairs(names, scope, max_distance, small_bucket)
        .selectExpr("*", f"levenshtein(text, nearest, {max_distance}) AS distance")
        .where("distance >= 0")
        .groupBy(*scope, "text")
        .agg(expr("min(struct(distance, nearest)) AS best"))
        .select(*scope, "text", "best.nearest", "best.distance")
    )
