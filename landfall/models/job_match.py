"""Match jobs to their migrated copies despite renames and changed settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.functions.text import normalise_name
from landfall.functions.times import start_of_day
from landfall.models.classifier import feature_array, fit_and_score
from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage
from landfall.sources.listings import read_capture
from landfall.sources.migrations import read_migrations
from landfall.sources.resources import JOBS
from landfall.sources.tables import read_table

DEFAULT_SPLIT = date(2025, 1, 17)


def _jaccard_sql(field: str) -> str:
    """Build SQL for the Jaccard index of an array field of the source and target jobs."""
    operands = f"source.{field}, target.{field}"
    return f"try_divide(array_size(array_intersect({operands})), array_size(array_union({operands})))"


# Compare job attributes only. IDs and review times would leak how the pairs were selected.
_FEATURES = {
    "same name": "source.name = target.name",
    "name distance": (
        "try_divide(levenshtein(source.name, target.name),"
        " greatest(length(source.name), length(target.name)))"
    ),
    "shared words": _jaccard_sql("words"),
    "same owner": "source.owner <=> target.owner",
    "shared task keys": _jaccard_sql("task_keys"),
    "shared notebooks": _jaccard_sql("notebooks"),
    "same task count": "array_size(source.task_keys) = array_size(target.task_keys)",
    "neither has tasks": "array_size(source.task_keys) + array_size(target.task_keys) = 0",
    "same live schedule": (
        f"{JOBS.value('cron_schedule', 'source.settings')}"
        f" = {JOBS.value('cron_schedule', 'target.settings')}"
    ),
    **{
        f"same {field.column}": f"source.settings[{index}] <=> target.settings[{index}]"
        for index, field in enumerate(JOBS.settings)
    },
}


def _load_job_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each keyed job's workspace, ID and the attributes used to compute features."""
    attributes_sql = r"""
        struct(name, settings, owner,
               regexp_extract_all(name, r'[\p{L}\p{N}]+', 0) AS words,
               coalesce(array_compact(tasks.task_key), array()) AS task_keys,
               coalesce(array_compact(tasks.notebook_task.notebook_path), array()) AS notebooks)"""
    jobs = read_capture(spark, data_dir, [JOBS], ["owner", "tasks"]).keyed_records()
    normalised_jobs = jobs.withColumn("name", normalise_name("name"))
    return stage(
        normalised_jobs.selectExpr(
            "workspace", "record_id", f"{attributes_sql} AS contents"
        )
    )


def job_match_model(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_SPLIT
) -> DataFrame:
    """Train on job pairs reviewed before ``as_of`` and score those reviewed on or after it.

    ``score`` is the probability that the target job is the copy of the source job. The reviewer's
    label, ``same_job``, is included for model evaluation.
    """
    jobs = _load_job_attributes(spark, data_dir)
    reviews = read_table(spark, data_dir, "job_reviews")
    pairs = join_skewed(
        reviews, read_migrations(spark, data_dir).rows, ["migration_id"]
    )
    for side in ("source", "target"):
        join_keys = [f"{side}_workspace", f"{side}_job_id"]
        pairs = join_skewed(pairs, jobs.toDF(*join_keys, side), join_keys)
    examples = stage(
        pairs.select(
            "review_id",
            expr("same_job AS label"),
            (col("reviewed_at") < start_of_day(as_of)).alias("known"),
            expr(feature_array(_FEATURES)),
        )
    )
    return fit_and_score(
        examples.where("known"), examples.where("NOT known")
    ).selectExpr("review_id", "label AS same_job", "score", "score >= 0.5 AS predicted")
