"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH on Spark.

Each vector is assigned to one bucket per hash table, and each query to the buckets that it probes.
Candidates that share a bucket with a query are ranked by exact cosine similarity. The number of
probes is tuned against brute-force results on a sample of the indexed vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from landfall.llm.batches import Columns, map_batches, map_groups
from landfall.llm.cross_polytope import CrossPolytopeHash
from landfall.llm.ragged import Ragged
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.operators.ordered import get_top_n_per_key
from landfall.sinks.scratch import stage_as_table

_TILE_VECTORS = 2048
_TILE_QUERIES = 512
_PROBES_PER_BATCH = 1 << 13
# Rounding error in a matrix product depends on row position, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-9


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-NULL id and a finite, non-zero vector without NULLs."""
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .distinct()
    )


def _cap_duplicate_vectors(df: DataFrame, neighbours: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's nearest ``neighbours``.

    Identical vectors tie and ties are broken by smallest id, so only their first ``neighbours + 1``
    ids can be returned (one extra, as one may be the query's own). Searching only those gives the
    same result and avoids an all-pairs comparison within large groups of duplicates.
    """
    digests = {f"digest_{seed}": xxhash64(lit(seed), "embedding") for seed in range(2)}
    keyed_df = df.withColumns(digests)
    keys = list(digests)
    ranked_df = get_top_n_per_key(
        keyed_df.select(*keys, "vec_id"), keys, ["vec_id"], neighbours + 1
    )
    cutoffs_df = ranked_df.where(f"rank > {neighbours}").selectExpr(
        *keys, "vec_id AS last_id"
    )
    return (
        join_skewed(
            keyed_df, broadcast_if_small(stage_as_table(cutoffs_df)), keys, "left"
        )
        .where("last_id IS NULL OR vec_id <= last_id")
        .select(df.columns)
    )


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table, dimension: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix, scaled losslessly to avoid overflow."""
    embeddings = Ragged.from_arrow(rows["embedding"])
    if embeddings.lengths.max(initial=0) > dimension:
        raise ValueError(f"A query has more than the index's {dimension} dimensions")
    vectors = np.zeros((len(embeddings), dimension))
    vectors[embeddings.owners, embeddings.positions()] = embeddings.values
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rank_exactly(
    queries: pa.Table, candidates: pa.RecordBatch | pa.Table, dimension: int, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and cosine similarity of each query's top matches.

    A matrix product selects a shortlist, which is then rescored with a fixed summation order. This
    gives a pair the same score in every batch or tile, and makes identical vectors tie exactly.
    """
    left = _to_scaled_matrix(queries, dimension)
    right = _to_scaled_matrix(candidates, dimension)
    ids = candidates["vec_id"].to_numpy()
    left_norms, right_norms = (
        np.sqrt(np.cumsum(x * x, axis=1)[:, -1]) for x in (left, right)
    )
    approx = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf
    top_k = min(count + len(ids) - len(np.unique(ids)), len(ids))
    cutoff = np.partition(approx, -top_k, axis=1)[:, [-top_k]] if top_k else 0
    query_idx, match_idx = np.nonzero(
        np.isfinite(approx) & (approx >= cutoff - _ROUNDING_TOLERANCE)
    )

    dot_products = np.zeros(len(query_idx))
    for left_axis, right_axis in zip(left.T, right.T):
        dot_products += left_axis[query_idx] * right_axis[match_idx]
    scores = dot_products / (left_norms[query_idx] * right_norms[match_idx])
    order = np.lexsort((ids[match_idx], -scores, query_idx))
    top_pairs = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < top_k
    ]
    return query_idx[top_pairs], match_idx[top_pairs], scores[top_pairs]


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], family: CrossPolytopeHash, dimension: int
) -> Iterator[Columns]:
    for batch in _split_batches(batches, _TILE_VECTORS):
        vectors = _to_scaled_matrix(batch, dimension)
        buckets = np.column_stack(
            [family.assign(vectors, t) for t in range(family.tables)]
        )
        yield _with_buckets(batch, buckets + np.arange(family.tables) * family.buckets)


def _select_probe_buckets(
    batches: Iterator[pa.RecordBatch],
    family: CrossPolytopeHash,
    dimension: int,
    probes: int,
) -> Iterator[Columns]:
    for batch in _split_batches(batches, math.ceil(_PROBES_PER_BATCH / probes)):
        vectors = _to_scaled_matrix(batch, dimension)
        tables = range(family.tables)
        buckets = [
            family.probe(vectors, t, probes) + t * family.buckets for t in tables
        ]
        yield _with_buckets(batch, np.hstack(buckets))


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
    )


def _with_buckets(batch: pa.RecordBatch, buckets: np.ndarray) -> Columns:
    lists = Ragged(buckets.ravel(), np.arange(len(batch) + 1) * buckets.shape[1])
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "buckets": lists.to_arrow(),
    }


def _search_brute_force(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, dimension: int, count: int
) -> Iterator[Columns]:
    for batch in _split_batches(batches, 4 * _TILE_VECTORS):
        query_idx, match_idx, scores = _rank_exactly(queries, batch, dimension, count)
        neighbours = {
            name: batch[name].take(match_idx) for name in ("vec_id", "buckets")
        }
        yield {"query_no": query_idx, "score": scores, **neighbours}


def _search_tile(tile: pa.Table, dimension: int, count: int) -> Columns:
    is_query = tile["asking"].to_numpy()
    queries = tile.filter(is_query)
    candidates = tile.filter(~is_query)
    query_idx, match_idx, scores = _rank_exactly(queries, candidates, dimension, count)
    ids = {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": candidates["vec_id"].take(match_idx),
    }
    return {
        **{name: column.to_numpy() for name, column in ids.items()},
        "score": scores,
    }


@dataclass(frozen=True)
class CosineIndex:
    """An LSH index of bucketed vectors, where ``probes`` per table achieved ``sample_recall``.

    ``rows`` holds every vector; ``contenders`` excludes duplicates that can never be a top match.
    """

    rows: DataFrame
    contenders: DataFrame
    dimension: int
    family: CrossPolytopeHash
    neighbours: int
    probes: int
    sample_recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the nearest neighbours, returning ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same columns as the indexed table and are filtered the same way. A query
        never matches its own id. Ranks start at 1, ties are broken by smallest id, and an id with
        several vectors takes its best score. A query whose probes find too few neighbours falls
        back to scanning a whole hash table, so it returns fewer only if no more exist.
        """
        probe_fn = partial(
            _select_probe_buckets,
            family=self.family,
            dimension=self.dimension,
            probes=self.probes,
        )
        probes_df = stage_as_table(
            map_batches(
                _filter_valid_embeddings(queries), probe_fn, _bucketed_schema(queries)
            )
        )
        matches_df = stage_as_table(self._nearest_in_buckets(probes_df))
        complete_ids_df = matches_df.where(f"rank = {self.neighbours}").selectExpr(
            "query_id AS vec_id"
        )
        incomplete_df = probes_df.join(complete_ids_df, "vec_id", "left_anti")
        if incomplete_df.isEmpty():
            return matches_df
        all_buckets = expr(f"sequence(0L, {self.family.buckets - 1}L)")
        complete_df = matches_df.join(
            complete_ids_df.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_df.union(
            self._nearest_in_buckets(incomplete_df.withColumn("buckets", all_buckets))
        )

    def _nearest_in_buckets(self, probes_df: DataFrame) -> DataFrame:
        """Search the probed buckets, splitting large ones into a grid of vector-by-query tiles."""
        sides = [(self.contenders, "false"), (probes_df, "true")]
        vectors_df, queries_df = (
            df.selectExpr(
                "* EXCEPT (buckets)", "explode(buckets) AS bucket", f"{flag} AS asking"
            )
            for df, flag in sides
        )
        entries_df = vectors_df.union(queries_df)
        grid_sizes_df = stage_as_table(
            entries_df.groupBy("bucket")
            .agg(
                expr(f"ceil(count_if(NOT asking) / {_TILE_VECTORS}) AS across"),
                expr(f"ceil(count_if(asking) / {_TILE_QUERIES}) AS down"),
            )
            .where("across > 0 AND down > 0")
        )
        tiles_df = (
            join_skewed(entries_df, broadcast_if_small(grid_sizes_df), ["bucket"])
            .selectExpr(
                "*",
                "pmod(xxhash64(vec_id, embedding), IF(asking, down, across)) AS own",
                "explode(sequence(0L, IF(asking, across, down) - 1)) AS other",
            )
            .selectExpr(
                *entries_df.columns,
                "IF(asking, own * across + other, other * across + own) AS tile",
            )
        )
        candidates_df = map_groups(
            tiles_df,
            ["bucket", "tile"],
            partial(_search_tile, dimension=self.dimension, count=self.neighbours),
            "query_id bigint, vec_id bigint, score double",
        )
        deduped_df = candidates_df.groupBy("query_id", "vec_id").agg(
            expr("max(score) AS score")
        )
        ranked_df = get_top_n_per_key(
            deduped_df, ["query_id"], ["score DESC", "vec_id"], self.neighbours
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def _bucketed_schema(df: DataFrame) -> str:
    embedding_type = df.select("embedding").dtypes[0][1]
    return f"vec_id bigint, embedding {embedding_type}, buckets array<bigint>"


def _tune_probes(
    family: CrossPolytopeHash,
    queries: np.ndarray,
    ground_truth: pa.Table,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches the target ``recall``, and the actual recall."""
    if not len(ground_truth):
        return 1, 1.0
    query_idx = ground_truth["query_no"].to_numpy()
    true_buckets = (
        Ragged.from_arrow(ground_truth["buckets"]).values.reshape(len(ground_truth), -1)
        % family.buckets
    )
    depth, probes = 16, math.inf
    while probes > depth:
        depth *= 4
        required_probes = np.full(len(ground_truth), math.inf)
        num_batches = 1 + len(ground_truth) * depth // _PROBES_PER_BATCH
        for rows in np.array_split(np.arange(len(ground_truth)), num_batches):
            for table in range(family.tables if len(rows) else 0):
                hits = (
                    family.probe(queries[query_idx[rows]], table, depth)
                    == true_buckets[rows, table, None]
                )
                hit_rank = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, math.inf)
                required_probes[rows] = np.minimum(required_probes[rows], hit_rank)
        probes = np.sort(required_probes)[math.ceil(recall * len(ground_truth)) - 1]
    return int(probes), float(np.mean(required_probes <= probes))


def build_index(
    embeddings: DataFrame,
    *,
    neighbours: int = 5,
    recall: float = 0.97,
    tables: int = 8,
    bucket_rows: int = 512,
    sample_queries: int = 200,
    seed: int = 0,
) -> CosineIndex:
    """Build an LSH index of ``vec_id`` and ``embedding`` with about ``bucket_rows`` per bucket.

    The exact nearest ``neighbours`` of up to ``sample_queries`` vectors are found by brute force
    over all rows, and the probe count is tuned to reach the target ``recall`` on that sample.

    Rows with a NULL id are dropped, as are vectors that are NULL, zero or contain NULL or
    non-finite components. Shorter vectors are zero-padded. Rows are deduplicated, other columns
    are ignored, and empty input produces an index that returns no matches.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must lie in (0, 1]")
    num_rows, dimension = embeddings.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    bits_per_rotation = (dimension - 1).bit_length() + 1
    bits = max(bits_per_rotation, (num_rows // bucket_rows).bit_length())
    family = CrossPolytopeHash(dimension, bits, tables, seed)
    assign_fn = partial(_assign_buckets, family=family, dimension=dimension)
    indexed_df = stage_as_table(
        map_batches(
            _filter_valid_embeddings(embeddings),
            assign_fn,
            _bucketed_schema(embeddings),
        )
    )
    candidates_df = _cap_duplicate_vectors(indexed_df, neighbours)

    sample = (
        indexed_df.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(sample_queries)
        .toArrow()
    )
    scored_df = map_batches(
        candidates_df,
        partial(
            _search_brute_force, queries=sample, dimension=dimension, count=neighbours
        ),
        "query_no int, score double, vec_id bigint, buckets array<bigint>",
    )
    ground_truth = get_top_n_per_key(
        scored_df, ["query_no"], ["score DESC", "vec_id"], neighbours
    ).toArrow()
    probes, sample_recall = _tune_probes(
        family, _to_scaled_matrix(sample, dimension), ground_truth, recall
    )
    return CosineIndex(
        indexed_df, candidates_df, dimension, family, neighbours, probes, sample_recall
    )
