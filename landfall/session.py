"""Build a Spark session with defaults tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect speed and resource use, never results. The first group is fixed at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast based on runtime statistics only. Static estimates ignore rows added by explode.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Prefer a shuffled hash join to sort-merge when AQE finds all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A response body can be a megabyte, so the default batch of 4096 rows may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. SQL settings passed here or to ``spark-submit`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark
