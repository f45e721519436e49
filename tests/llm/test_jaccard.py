"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import jaccard
from landfall.llm.jaccard import (
    NEAR_DUPLICATE_CLASSES_SQL,
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from landfall.llm.overlap import connected_components, overlap_counts
from landfall.llm.queries import near_duplicate_classes
from landfall.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import LARGE_DATA_CONF, assert_rows, settings


def _brute_force_all_pairs(texts, rule=JoinSettings()):
    def extract_shingles(text):
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - rule.shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + rule.shingle_words]) for start in starts}

    shingle_sets = list(map(extract_shingles, texts))
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= rule.threshold * len(a | b):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def _make_near_duplicate_corpus(seed):
    """Generate a corpus with near-duplicates above and below the similarity threshold.

    Also includes a chain of overlapping texts, exact duplicates and a widely shared passage.
    """
    rng = random.Random(seed)
    texts = []
    for cluster_id, (cluster_size, word_count) in enumerate(
        [(60, 120), (8, 40), (8, 12), (3, 900), (2, 5)]
    ):
        for _ in range(cluster_size):
            edited_words = words(word_count, cluster_id)
            for _ in range(rng.randint(0, 1 + word_count // 35)):
                edited_words[rng.randrange(word_count)] = rng.choice(["x", "y", ""])
            texts.append(" ".join(edited_words))
    chain_words = words(400, 7)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [f"{prose(50, 8)} {prose(rng.randint(0, 25), 100 + i)}" for i in range(60)]
    texts += [prose(30, 9)] * 40 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_overlap_counts_match_set_intersection_for_sparse_and_dense_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(8), 5), *rng.sample(range(3000), i % 40)} for i in range(150)
    ]
    left, right = [set(), *sets[:80]], sets[80:]
    blocks = (Ragged.from_arrow(pa.array(map(list, side))) for side in (left, right))
    assert overlap_counts(*blocks).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_connected_components_use_min_node_id_regardless_of_edge_order():
    path = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert connected_components(501, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


@pytest.mark.parametrize(
    ("rule", "session"),
    [
        (JoinSettings(), {}),
        (JoinSettings(block_rows=9, block_entries=1000), LARGE_DATA_CONF),
        (JoinSettings(shingle_words=2, threshold=Fraction(1, 4), block_rows=40), {}),
    ],
)
def test_classes_and_link_counts_match_brute_force(spark, rule, session):
    texts = _make_near_duplicate_corpus(rule.block_rows)
    with settings(spark, session):
        assert_rows(
            jaccard_classes(make_documents(spark, texts), rule),
            _brute_force_all_pairs(texts, rule),
        )


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    tiles, build_tiles = [], jaccard._product_tiles
    monkeypatch.setattr(
        jaccard,
        "_product_tiles",
        lambda *args: tiles.append(build_tiles(*args)) or tiles[0],
    )
    base_words = words(100, 1)
    near_duplicates = [
        " ".join([*base_words[: i % 100], str(i), *base_words[i % 100 + 1 :]])
        for i in range(4000)
    ]
    docs = make_documents(
        spark, [*near_duplicates, " ".join(base_words + words(14, 2))]
    )
    result_df = jaccard_classes(docs, JoinSettings(block_rows=50))
    assert_rows(result_df, [(0, 4000)] * 4001, "component_id", "n_links")
    assert 4000 < tiles[0].count() < 4200


def test_handles_ties_case_whitespace_and_short_and_long_texts(spark):
    long_words = words(120_000, 1)
    cases = [
        ("a b c d e f g", 3, 0, 1),
        ("A b\tc\nd  e f g h", 4, 0, 1),
        ("z b c d e f g h", 4, 2, 0),
        ("Hi there", 1, 3, 1),
        (" hi\rTHERE ", 1, 3, 1),
        ("hi there", 1, 5, 0),
        ("É", 1, 6, 0),
        ("é", 1, 7, 0),
        (" ".join(long_words), 119_996, 8, 1),
        (" ".join(long_words[20_000:]), 99_996, 8, 1),
        (" ".join(long_words[:80_000]), 79_996, 10, 0),
    ]
    result_df = jaccard_classes(make_documents(spark, [text for text, *_ in cases]))
    assert_rows(
        result_df, [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)]
    )


def test_keeps_one_row_per_class_with_duplicate_and_null_ids(spark):
    first, second, third = (prose(40, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, f"{first} more"),
        (None, first),
        (9, second),
        (None, third),
    ]
    rows += [(1, None), (2, None), (3, "")]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string"), "leads", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df, [(5, first), *rows[4:]], "doc_id", "text")
    expected_classes = [
        (5, 5, 3),
        (5, 5, 3),
        (9, 5, 3),
        (None, 5, 3),
        (9, 9, 0),
        (None, None, 0),
    ]
    expected_classes += [(doc_id, doc_id, 0) for doc_id in (1, 2, 3)]
    assert_rows(
        jaccard_classes(docs), expected_classes, "doc_id", "component_id", "n_links"
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(make_documents(spark, [])).collect() == []


def test_sample_classes_match_reference_sql(spark, larger_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)
    assert_rows(near_duplicate_classes(spark, larger_sample_dir), expected)
