"""Test the similarity joins against brute-force pairwise comparison."""

import itertools
import random
import string
import unicodedata

import pytest

from landfall.functions.text import normalise_name
from landfall.operators.edit_distance import find_nearest_matches
from landfall.operators.set_similarity import find_similar_sets
from tests.support import assert_rows, collect_multiset, count_shuffled_rows


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize(
    "limit, small_bucket", [(3, 100), (3, 0), (3, 1), (2, 0), (1, 0), (0, 0)]
)
def test_nearest_match_equals_brute_force_for_every_candidate_filter(
    spark, limit, small_bucket
):
    rng = random.Random(limit)

    def generate_name():
        letters = rng.choices("abcA \u00e9\U0001f600", k=rng.randint(0, 9))
        return rng.choice(["", "load_"]) + "".join(letters)

    names = {
        (rng.randrange(6), generate_name(), rng.random() < 0.6) for _ in range(400)
    }
    # Names from one template produce large buckets and differ only between a prefix and a suffix.
    for scope, pattern in enumerate(["export_{}", "{}_export", "aa{}aa", "{}"]):
        numbers = [
            "".join(rng.choices("a0123", k=rng.randint(0, 5))) for _ in range(120)
        ]
        names |= {
            (scope, pattern.format(number), rng.random() < 0.6) for number in numbers
        }
    expected = []
    for scope, text, is_query in names:
        candidates = [
            name
            for name_scope, name, name_is_query in names
            if name_scope == scope and not name_is_query
        ]
        distance, nearest = min(
            (_edit_distance(text, candidate), candidate) for candidate in candidates
        )
        if is_query and distance <= limit:
            expected.append((scope, text, nearest, distance))
    df = spark.createDataFrame(
        sorted(names), "scope int, text string, is_query boolean"
    )
    assert expected
    assert_rows(
        find_nearest_matches(df, ["scope"], limit, small_bucket=small_bucket), expected
    )


@pytest.mark.parametrize(
    "patterns", [["https://{}.example/"], ["https://{}.example/", "s3://{}"]]
)
def test_urls_with_common_prefix_and_suffix_do_not_cause_row_explosion(spark, patterns):
    rng = random.Random(5)
    names, expected = [], []
    for pattern, number in itertools.product(patterns, range(1200)):
        # Hostnames and typos are synthetic.
        host = "".join(rng.choices(string.ascii_lowercase, k=12))
        names.append((pattern.format(host), False))
        if number % 2:
            position = rng.randrange(12)
            replacement = rng.choice(["", "X", "XX", "XXX"])
            mistyped = pattern.format(
                host[:position] + replacement + host[position + 1 :]
            )
            names.append((mistyped, True))
            expected.append((mistyped, pattern.format(host), max(len(replacement), 1)))
    df = spark.createDataFrame(names, "text string, is_query boolean")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: assert_rows(find_nearest_matches(df, [], 3), expected)
    )
    assert 0 < shuffled_rows < 40 * len(names)


def test_nearest_match_is_found_when_segmentation_cannot_distinguish_names(spark):
    rng = random.Random(6)

    def generate_name():
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(2)
        )
        return f"{prefix}_nightly_export_of_all_the_regional_sales_tables_{suffix}"

    candidates = {generate_name() for _ in range(30)}
    queries = {generate_name() for _ in range(30)}
    nearest = {
        text: min((_edit_distance(text, c), c) for c in candidates) for text in queries
    }
    expected = [
        (text, candidate, distance)
        for text, (distance, candidate) in nearest.items()
        if distance <= 3
    ]
    names = [(text, False) for text in candidates] + [(text, True) for text in queries]
    df = spark.createDataFrame(sorted(names), "text string, is_query boolean")
    assert_rows(find_nearest_matches(df, [], 3, small_bucket=1), expected)


@pytest.mark.parametrize("bucket_limit", [32, 3, 1])
def test_similar_sets_are_found_with_exact_jaccard_similarity(spark, bucket_limit):
    rng = random.Random(7)
    sets = {f"copy {n}": {"x", "y", "z"} for n in range(5)}
    sets |= {f"template {n}": {"Untitled", f"own {n}"} for n in range(60)}
    sets["bare template"] = {"Untitled"}
    for n in range(60):
        sets[f"family {n}"] = {
            f"{n % 6}:{i}" for i in rng.sample(range(16), rng.randint(8, 15))
        }
    ground_truth = {
        (a, b, round(len(sets[a] & sets[b]) / len(sets[a] | sets[b]), 9))
        for a, b in itertools.combinations(sorted(sets), 2)
    }
    rows = [(name, item) for name, items in sets.items() for item in items]
    members = spark.createDataFrame(rows, "set_id string, item string")
    actual = collect_multiset(
        find_similar_sets(members, 0.5, bucket_limit=bucket_limit)
    )
    assert set(actual.values()) == {1}
    assert {pair for pair in ground_truth if pair[2] >= 0.6} <= set(actual)
    assert set(actual) <= {pair for pair in ground_truth if pair[2] >= 0.5}


def test_name_normalisation_matches_python(spark):
    names = [
        " Ab ",
        "\tA",
        "",
        "CAFE\u0301",
        "\u212b",
        "\u0130I",
        "\u0391\u03a3",
        "\ufb01",
    ]
    normalised = spark.createDataFrame(zip(names), "name string").select(
        "name", normalise_name("name")
    )
    assert_rows(
        normalised,
        [(n, unicodedata.normalize("NFC", n.strip(" ")).lower()) for n in names],
    )
