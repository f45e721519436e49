"""Binary classifier shared by the scoring jobs."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Floating-point sums in training vary slightly with task order. Rounding keeps the output stable.
SCORE_DIGITS = 6

_log = logging.getLogger(__name__)


def feature_array(features: Mapping[str, str]) -> str:
    """Build SQL for the ``features`` array from named SQL expressions, replacing NULL with 0."""
    elements_sql = ", ".join(
        f"coalesce(double({expr}), 0)" for expr in features.values()
    )
    return f"array({elements_sql}) AS features"


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to a Spark ML vector."""
    return df.withColumn("features", array_to_vector("features"))


def fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``features`` and add ``score`` to ``scoring_df``.

    ``score`` is the probability that ``label`` is true. If the training data has fewer than two
    classes, no model can be fitted and all rows get the Laplace-smoothed positive rate.
    """
    labelled_df = train_df.where("label IS NOT NULL").selectExpr(
        "features", "double(label) AS label"
    )
    num_examples, num_positives = labelled_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        _log.warning(
            "The %d training labels don't vary; all rows get the same score",
            num_examples,
        )
        return scoring_df.withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        as_vectors(labelled_df)
    )
    score = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return model.transform(as_vectors(scoring_df)).select(
        *scoring_df.columns, score.alias("score")
    )
