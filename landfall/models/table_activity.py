"""Predict and cluster table write activity from commit history.

The predictive models train by backtesting: features are computed at earlier cutoff dates and labels
come from the following period. No data on or after ``as_of`` leaks into features or training labels.
"""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, datediff, expr, lit

from landfall.functions.times import utc_date
from landfall.models.classifier import (
    SCORE_DIGITS,
    as_vectors,
    feature_array,
    fit_and_score,
)
from landfall.sinks.scratch import stage
from landfall.sources.commits import DEFAULT_AS_OF, read_commits

DORMANCY_AS_OF = date(2024, 10, 3)
FORECAST_AS_OF = date(2024, 12, 4)
SEGMENTS = 4

_log = logging.getLogger(__name__)

_IRLS_ITERATIONS = 2
_DORMANCY_FEATURES = {
    "idle time": "ln(idle_days)",
    "age": "ln(age_days)",
    "active days": "ln(active_days)",
    "usual pause": "ln((age_days - idle_days + 1) / active_days)",
    "overdue": "ln(1 + idle_days * active_days / (age_days - idle_days + 1))",
    "latest commits": "ln(1 + latest_commits)",
    "previous commits": "ln(1 + previous_commits)",
    "earlier commits": "ln(1 + earlier_commits)",
}
_VOLUME_FEATURES = {
    "latest commits": "latest_commits",
    "previous commits": "previous_commits",
    "previous commits if still running": "IF(latest_commits > 0, previous_commits, 0)",
    "earlier commits if still running": "IF(latest_commits > 0, earlier_commits, 0)",
}


def _count_daily_commits(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Count ``commits`` per location and UTC day; ``days_ago`` is 1 on the day before ``as_of``."""
    days_ago = datediff(lit(as_of), utc_date("committed_at")).alias("days_ago")
    by_day = read_commits(spark, data_dir).groupBy("location", days_ago)
    return by_day.agg(expr("count(*) AS commits"))


def _build_backtest_examples(daily_commits: DataFrame, horizon: int) -> DataFrame:
    """Compute point-in-time features and the next period's commit count per location and cutoff.

    Each cutoff is ``back`` horizons in the past. Cutoffs extend back to a location's first commit.
    """
    if horizon < 1:
        raise ValueError(f"The horizon is at least a day, not {horizon}")

    def sum_commits_sql(min_age: int, max_age: int) -> str:
        return f"sum(IF(age BETWEEN {min_age} AND {max_age}, commits, 0))"

    max_lookback_sql = f"greatest(ceil(days_ago / {horizon}), 0)"
    return stage(
        daily_commits.selectExpr(
            "*", f"explode(sequence(0L, {max_lookback_sql})) AS back"
        )
        .selectExpr("*", f"days_ago - back * {horizon} AS age")
        .groupBy("location", "back")
        .agg(
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS age_days"),
            expr("count_if(age > 0) AS active_days"),
            expr(f"{sum_commits_sql(1, max(horizon // 4, 1))} AS latest_commits"),
            expr(f"{sum_commits_sql(1, horizon)} AS previous_commits"),
            expr(f"{sum_commits_sql(horizon + 1, 2 * horizon)} AS earlier_commits"),
            expr(f"{sum_commits_sql(1 - horizon, 0)} AS next_commits"),
        )
        .where("active_days > 0")
    )


def table_dormancy_model(
    spark: SparkSession, data_dir: str, *, as_of: date = DORMANCY_AS_OF, days: int = 90
) -> DataFrame:
    """Predict each table's probability of no commits in the next ``days``, to guide archiving.

    ``dormant`` is the observed outcome, limited to the available history.
    """
    examples = _build_backtest_examples(
        _count_daily_commits(spark, data_dir, as_of), days
    ).selectExpr(
        "location",
        "back",
        "next_commits = 0 AS label",
        feature_array(_DORMANCY_FEATURES),
    )
    scored_df = fit_and_score(examples.where("back > 0"), examples.where("back = 0"))
    return scored_df.selectExpr("location", "label AS dormant", "score")


def _fit_absolute_error(examples: DataFrame) -> LinearRegressionModel:
    """Fit ``next_commits`` by iteratively reweighted least squares to approximate L1 regression.

    The initial weights reflect that a count's variance grows with its mean. Later weights are the
    inverse of each example's absolute residual, so that a few bursts don't inflate every forecast.
    """
    regression = LinearRegression(
        labelCol="next_commits", weightCol="weight", fitIntercept=False, regParam=1e-4
    )
    model = regression.fit(
        examples.selectExpr("*", "1 / (1 + previous_commits) AS weight")
    )
    for _ in range(_IRLS_ITERATIONS):
        weight_sql = "1 / greatest(abs(prediction - next_commits), 0.5) AS weight"
        model = regression.fit(
            model.transform(examples).selectExpr(*examples.columns, weight_sql)
        )
    return model


def commit_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = FORECAST_AS_OF, days: int = 28
) -> DataFrame:
    """Forecast each table's commit count over the next ``days``, to size the catch-up copy.

    The model is linear in recent counts, so it extrapolates to tables busier than those it was
    trained on. If the training labels don't vary, the forecast is the previous period's count.
    """
    backtests = _build_backtest_examples(
        _count_daily_commits(spark, data_dir, as_of), days
    )
    examples = as_vectors(backtests.selectExpr("*", feature_array(_VOLUME_FEATURES)))
    train_df = examples.where("back > 0 AND previous_commits > 0")
    scoring_df = examples.where("back = 0")
    if train_df.selectExpr("min(next_commits) < max(next_commits)").first()[0]:
        predictions = _fit_absolute_error(train_df).transform(scoring_df)
    else:
        _log.warning(
            "The history has no variation to learn from; repeating the previous period"
        )
        predictions = scoring_df.selectExpr(
            "*", "double(previous_commits) AS prediction"
        )
    return predictions.selectExpr(
        "location",
        "previous_commits",
        "next_commits AS actual_commits",
        f"round(greatest(prediction, 0), {SCORE_DIGITS}) AS forecast",
    )


def table_activity_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster tables into four activity segments with k-means; 0 is the most recently written.

    Active segments need a live cutover; idle ones can be copied once. The features are the
    log-transformed commit count, active days and idle days, each scaled to unit variance.
    """
    feature_cols = ("commits", "active_days", "idle_days")
    table_stats = stage(
        _count_daily_commits(spark, data_dir, as_of)
        .where("days_ago > 0")
        .groupBy("location")
        .agg(
            expr("sum(commits) AS commits"),
            expr("count(*) AS active_days"),
            expr("min(days_ago) AS idle_days"),
        )
        .sortWithinPartitions("location")
    )
    stddevs = table_stats.selectExpr(
        *(f"stddev_pop(log1p({name}))" for name in feature_cols)
    ).first()
    if not any(stddevs):
        return table_stats.selectExpr("*", "0 AS segment")
    scaled_features = {
        name: f"log1p({name}) / {stddev or 1}D"
        for name, stddev in zip(feature_cols, stddevs)
    }
    features_df = as_vectors(
        table_stats.selectExpr("*", feature_array(scaled_features))
    )
    clustered_df = (
        KMeans(k=SEGMENTS, seed=1, tol=0.01).fit(features_df).transform(features_df)
    )
    cluster_stats = (
        clustered_df.groupBy("prediction").agg(expr("avg(idle_days) AS idle")).collect()
    )
    cluster_order = [
        row.prediction for row in sorted(cluster_stats, key=lambda row: (row.idle, row))
    ]
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return clustered_df.select(
        *table_stats.columns, segment.cast("int").alias("segment")
    )
