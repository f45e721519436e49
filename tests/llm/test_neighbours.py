"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from landfall.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from landfall.llm.neighbours import build_index
from landfall.llm.queries import nearest_embeddings
from landfall.llm.tables import read_corpus
from tests.llm.corpus import table, with_clashing_columns
from tests.support import LARGE_DATA_CONF, assert_rows, settings

SCHEMA = "vec_id bigint, embedding array<double>"


def _check_and_compute_recall(result_df, vectors):
    """Check scores and ranks, and return recall@5 against exact cosine search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(result_df.collect()), []
    for query_id in range(0, len(vectors), 50):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row["rank"] for row in query_rows] == [1, 2, 3, 4, 5]
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        neighbour_ids = [row.vec_id for row in query_rows]
        assert [row.score for row in query_rows] == pytest.approx(
            similarities[neighbour_ids], abs=1e-14
        )
        hits += [
            expected_id in neighbour_ids
            for expected_id in np.argsort(-similarities, kind="stable")[:5]
        ]
    assert len(hits) == len(rows)
    return np.mean(hits)


def test_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    vectors = np.random.default_rng(0).normal(size=(5, 16))
    assert hadamard_transform(vectors) == pytest.approx(vectors @ matrix)


def test_probing_starts_at_assigned_bucket_and_visits_every_bucket_once():
    hash_family = CrossPolytopeHash(dimension=6, bits=10, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    probes = hash_family.probe(vectors, 1, 5000)
    assert (probes[:, 0] == hash_family.assign(3 * vectors, 1)).all()
    assert (np.sort(probes) == np.arange(1024)).all()
    assert (hash_family.probe(vectors, 1, 7) == probes[:, :7]).all()


def test_clustered_vectors_reach_high_recall_with_few_probes_despite_bucket_skew(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 24)), 25, axis=0)
    vectors = rng.permutation(vectors + rng.normal(0, 0.15, vectors.shape))
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()), SCHEMA)
    with settings(spark, LARGE_DATA_CONF):
        index = build_index(embeddings)
        result_df = index.search(embeddings.where("vec_id % 50 = 0"))
    assert index.probes <= 2 and _check_and_compute_recall(result_df, vectors) >= 0.95
    assert_rows(
        result_df.where("query_id = 150"), [(0,), (3,), (6,), (9,), (12,)], "vec_id"
    )


def test_only_lowest_ids_of_duplicate_vectors_are_candidates(spark):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(3000)] + [
        (3000, [1.0, 2.5]),
        (3001, [-1.0, 0.0]),
    ]
    embeddings = table(spark, rows, SCHEMA)
    index = build_index(embeddings, neighbours=3)
    assert (index.rows.count(), index.contenders.count()) == (3002, 6)
    neighbours_by_query = {1: [0, 2, 3], 3: [0, 1, 2], 2999: [0, 1, 2], 3000: [0, 1, 2]}
    expected = [
        (query_id, *ranked)
        for query_id, ids in neighbours_by_query.items()
        for ranked in enumerate(ids, 1)
    ]
    result_df = index.search(
        embeddings.where(f"vec_id IN {tuple(neighbours_by_query)}")
    )
    assert_rows(result_df, expected, "query_id", "rank", "vec_id")


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-1e300, 0]),
        *[(2, [0, 1e-300])] * 2,
        (3, [2]),
        (3, [-1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 50), (None, [1, 0])]
    embeddings = with_clashing_columns(
        table(spark, rows, SCHEMA), "buckets", "score", "rank"
    )
    index = build_index(embeddings, recall=0.01)
    result_df = index.search(embeddings.where("vec_id = 0 OR vec_id >= 50"))
    assert_rows(result_df, [(0, 1, 3, 1.0), (0, 2, 2, 0.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings = table(spark, rows, SCHEMA)
    result_df = build_index(embeddings).search(embeddings)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_recall_on_sample_data(spark, larger_sample_dir):
    rows = sorted(read_corpus(spark, larger_sample_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        _check_and_compute_recall(nearest_embeddings(spark, larger_sample_dir), vectors)
        >= 0.9
    )
