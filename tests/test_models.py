"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from landfall.models import table_activity
from landfall.models.job_match import job_match_model
from landfall.models.triage import difference_triage
from landfall.sources.tables import SCHEMAS, read_table
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_cluster,
    make_entry,
    make_group,
    make_job,
    make_user,
    parse_utc,
)
from tests.support import (
    LARGE_DATA_CONF,
    CODEGEN_CONF,
    assert_matches_definition,
    assert_rows,
    get_definition_rows,
    settings,
    count_shuffled_rows,
)


def _compute_roc_auc(scored_pdf, label_col):
    labelled_pdf = scored_pdf.dropna(subset=label_col)
    is_positive = labelled_pdf[label_col].astype(bool)
    ranks = labelled_pdf["score"].rank()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def _copy_with_modified_table(spark, data_dir, output_dir, table, transform):
    """Mirror ``data_dir`` in ``output_dir``, transforming one table and symlinking the rest."""
    for other_table in set(SCHEMAS) - {table}:
        (output_dir / f"{other_table}.parquet").symlink_to(
            Path(data_dir) / f"{other_table}.parquet"
        )
    transform(read_table(spark, data_dir, table)).write.parquet(
        str(output_dir / f"{table}.parquet")
    )
    return str(output_dir)


def _assert_column_approx_equal(expected_df, actual_df, key_col, value_col):
    expected = dict(expected_df.select(key_col, value_col).collect())
    assert dict(actual_df.select(key_col, value_col).collect()) == pytest.approx(
        expected, abs=2e-6
    )


def test_job_matches_are_predicted_without_using_future_labels(
    spark, larger_sample_dir, tmp_path
):
    scored_df = job_match_model(spark, larger_sample_dir)
    assert_matches_definition(
        scored_df.drop("score", "predicted"), "scored_job_pairs", larger_sample_dir
    )
    assert _compute_roc_auc(scored_df.toPandas(), "same_job") >= 0.88
    assert scored_df.where(
        "score NOT BETWEEN 0 AND 1 OR predicted != (score >= 0.5)"
    ).isEmpty()

    def flip_future_labels(reviews_df):
        flipped_label_sql = (
            "same_job != (reviewed_at >= TIMESTAMP '2025-01-17 00:00:00Z') AS same_job"
        )
        return reviews_df.selectExpr("* EXCEPT (same_job)", flipped_label_sql)

    modified_dir = _copy_with_modified_table(
        spark, larger_sample_dir, tmp_path, "job_reviews", flip_future_labels
    )
    _assert_column_approx_equal(
        scored_df, job_match_model(spark, modified_dir), "review_id", "score"
    )


def _filter_commits_before(cutoff_date):
    return lambda history_df: history_df.where(
        f"committed_at < TIMESTAMP '{cutoff_date} 00:00:00Z'"
    )


def test_dormancy_is_predicted_without_using_future_commits(
    spark, larger_sample_dir, tmp_path
):
    model = table_activity.table_dormancy_model
    cutoff_date = table_activity.DORMANCY_AS_OF
    scored_df = model(spark, larger_sample_dir)
    assert_matches_definition(
        scored_df.drop("score"), "observed_dormancy", larger_sample_dir
    )
    assert _compute_roc_auc(scored_df.toPandas(), "dormant") >= 0.75
    modified_dir = _copy_with_modified_table(
        spark,
        larger_sample_dir,
        tmp_path,
        "table_history",
        _filter_commits_before(cutoff_date),
    )
    _assert_column_approx_equal(
        scored_df, model(spark, modified_dir), "location", "score"
    )


def test_volume_is_forecast_without_using_future_commits(
    spark, larger_sample_dir, tmp_path
):
    model = table_activity.commit_volume_forecast
    cutoff_date = table_activity.FORECAST_AS_OF
    forecast_df = model(spark, larger_sample_dir)
    assert_matches_definition(
        forecast_df.drop("forecast"), "observed_commit_volume", larger_sample_dir
    )
    forecast_error, naive_error, min_forecast = forecast_df.selectExpr(
        "sum(abs(forecast - actual_commits))",
        "sum(abs(previous_commits - actual_commits))",
        "min(forecast)",
    ).first()
    assert forecast_error <= 1.15 * naive_error and min_forecast >= 0
    modified_dir = _copy_with_modified_table(
        spark,
        larger_sample_dir,
        tmp_path,
        "table_history",
        _filter_commits_before(cutoff_date),
    )
    _assert_column_approx_equal(
        forecast_df, model(spark, modified_dir), "location", "forecast"
    )


def test_segments_have_low_variance_and_are_ordered_by_mean_idle_days(
    spark, larger_sample_dir
):
    segments_df = table_activity.table_activity_segments(spark, larger_sample_dir)
    assert_matches_definition(
        segments_df.drop("segment"), "observed_table_activity", larger_sample_dir
    )
    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[["commits", "active_days", "idle_days"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()
    mean_idle_days = segments_pdf.groupby("segment")["idle_days"].mean()
    assert (
        list(mean_idle_days.index) == [0, 1, 2, 3]
        and mean_idle_days.is_monotonic_increasing
    )


def test_models_return_results_with_insufficient_training_data(spark, fleet, caplog):
    for location in ("a", "a", "b"):
        fleet.commit(location, 0, parse_utc("2024-10-01"))
    fleet.commit("too late", 0, parse_utc("2025-01-01"))
    data_dir = fleet.write()
    dormancy_df = table_activity.table_dormancy_model(spark, data_dir)
    assert_rows(dormancy_df, [("a", True, 0.5), ("b", True, 0.5)])
    assert_rows(
        table_activity.commit_volume_forecast(spark, data_dir), [(0.0,)] * 2, "forecast"
    )
    assert "labels don't vary" in caplog.text and "no variation" in caplog.text
    assert_rows(
        table_activity.table_activity_segments(spark, data_dir), [(0,)] * 2, "segment"
    )
    fleet.commit("recent", 0, parse_utc("2024-12-31 23:59:59"))
    segments_df = table_activity.table_activity_segments(spark, fleet.write())
    assert_rows(
        segments_df, [("recent", 1, 1, 1, 0), ("a", 1, 1, 92, 1), ("b", 1, 1, 92, 1)]
    )


def test_triage_ranks_by_evidence_when_no_outcomes_are_known(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "clusters", [make_cluster(name) for name in "abc"])
    fleet.listing(
        TARGET_URL,
        "clusters",
        [make_cluster(name, spark_version="rt-2") for name in "abc"],
    )
    fleet.listing(
        SOURCE_URL,
        "jobs",
        [
            make_job("Etl"),
            make_job("twice"),
            make_job("twice"),
            make_job("slow"),
            make_job("gone"),
        ],
    )
    fleet.listing(
        TARGET_URL,
        "jobs",
        [make_job("etl "), make_job("twice"), make_job("slow", timeout_seconds=1)],
    )
    fleet.listing(SOURCE_URL, "users", [make_user("left", active=False)])
    fleet.listing(TARGET_URL, "users", [])
    fleet.listing(SOURCE_URL, "groups", [make_group("uncaptured")])
    ranked_df = difference_triage(spark, fleet.write())
    assert_rows(
        ranked_df.select("rank", "name", "evidence", "changed_fields"),
        [
            (1, "Etl", "RESPELLED_NAME", None),
            (2, "uncaptured", "BAD_CAPTURE", None),
            (3, "slow", "LONE_CHANGE", "timeout_seconds"),
            (4, "gone", "ABSENT", None),
            (5, "left", "INACTIVE_USER", None),
            *(
                (rank, name, "SWEEPING_CHANGE", "dbr_version")
                for rank, name in enumerate("abc", 6)
            ),
            (9, "twice", "SPARE_COPY", None),
        ],
    )


def test_triage_distinguishes_missing_homes_from_file_moves_and_type_changes(
    spark, fleet
):
    fleet.migration()
    homes = [make_entry(f"/Users/{name}", "DIRECTORY") for name in ("u", "lost")]
    fleet.listing(SOURCE_URL, "objects", homes, "/Users")
    fleet.listing(TARGET_URL, "objects", homes[:1], "/Users")
    fleet.listing(SOURCE_URL, "objects", [make_entry("/Users/lost/f")], "/Users/lost")
    fleet.listing(
        SOURCE_URL,
        "objects",
        [make_entry(f"/Users/u/{name}") for name in "abc"],
        "/Users/u",
    )
    fleet.listing(
        TARGET_URL, "objects", [make_entry("/Users/u/a", "NOTEBOOK")], "/Users/u"
    )
    fleet.listing(TARGET_URL, "objects", [make_entry("/Users/u/old/b")], "/Users/u/old")
    fleet.listing(
        SOURCE_URL,
        "objects",
        [make_entry("/FileStore/scripts/s")],
        "/FileStore/scripts",
    )
    assert_rows(
        difference_triage(spark, fleet.write()).select("rank", "name", "evidence"),
        [
            (1, "/Users/u/a", "CHANGED_TYPE"),
            (2, "/FileStore/scripts/s", "BAD_CAPTURE"),
            (3, "/Users/lost/f", "LOST_HOME"),
            (4, "/Users/u/c", "ABSENT"),
            (5, "/Users/u/b", "MOVED_FILE"),
        ],
    )


def test_difference_score_excludes_its_own_outcome(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "jobs", [make_job("fixed"), make_job("left")])
    fleet.listing(TARGET_URL, "jobs", [])
    fleet.listing(TARGET_URL, "jobs", [make_job("fixed")], round_no=1)
    expected = [("fixed", True, round(30 / 51, 9)), ("left", False, round(31 / 51, 9))]
    assert_rows(
        difference_triage(spark, fleet.write()), expected, "name", "fixed", "score"
    )


def test_triage_generalizes_from_past_fixes_to_unreviewed_migration(spark, fleet):
    names = [str(index) for index in range(60)]
    source_clusters = [make_cluster(name) for name in names]
    fleet.listing(SOURCE_URL, "jobs", [make_job(name) for name in names])
    fleet.listing(SOURCE_URL, "clusters", source_clusters)
    for migration_id, target in enumerate([TARGET_URL, "https://unseen.example/"]):
        fleet.migration(SOURCE_URL, target, migration_id)
        fleet.listing(target, "jobs", [])
        fleet.listing(
            target,
            "clusters",
            [make_cluster(name, spark_version="rt-2") for name in names],
        )
    fleet.listing(TARGET_URL, "jobs", [], round_no=1)
    fleet.listing(TARGET_URL, "clusters", source_clusters, round_no=1)
    ranked_df = difference_triage(spark, fleet.write()).where("migration_id = 1")
    assert_rows(
        ranked_df.selectExpr("check_name", "rank <= 60", "score > 0.5", "fixed"),
        [("clusters", True, True, None), ("jobs", False, False, None)] * 60,
    )


def test_triage_does_not_repeatedly_shuffle_migrated_records(spark, fleet):
    jobs = [make_job(f"job {index}") for index in range(1000)]
    files = [make_entry(f"/Users/u/{index}") for index in range(1000)]
    fleet.migration()
    for workspace, extra_jobs in [(SOURCE_URL, [make_job("late")]), (TARGET_URL, [])]:
        fleet.listing(workspace, "jobs", jobs + extra_jobs)
        fleet.listing(
            workspace, "objects", [make_entry("/Users/u", "DIRECTORY")], "/Users"
        )
        fleet.listing(workspace, "objects", files, "/Users/u")
    fleet.listing(TARGET_URL, "jobs", [*jobs, make_job("late")], round_no=1)

    def run_triage():
        ranked_df = difference_triage(spark, fleet.write())
        assert_rows(ranked_df, [("late", "ABSENT", True)], "name", "evidence", "fixed")

    initial_record_count = 2 * len(jobs + files)
    with settings(spark, LARGE_DATA_CONF):
        assert 0 < count_shuffled_rows(spark, run_triage) < 4 * initial_record_count


def test_triage_ranks_exactly_the_differences_reported_by_checks(spark, messy_dir):
    reported_counts = Counter()
    for migration_id, check, name, _, count in get_definition_rows(
        "export_differences", messy_dir
    ):
        reported_counts[migration_id, check, name] += count
    with settings(spark, CODEGEN_CONF):
        ranked_df = difference_triage(spark, messy_dir)
        expected = [
            (*difference, count) for difference, count in reported_counts.items()
        ]
        assert_rows(
            ranked_df, expected, "migration_id", "check_name", "name", "missing_count"
        )
