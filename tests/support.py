"""Helpers for comparing Spark results with each other and with the SQL definitions."""

import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb

from landfall.sources.tables import SCHEMAS
from landfall.sql_definitions import build_query


def _normalize_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(_normalize_rows((df.select(*columns) if columns else df).toArrow()))


def assert_rows(df, expected, *columns):
    assert collect_multiset(df, *columns) == Counter(expected)


def _run_sql_definition(name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(build_query(name)).to_arrow_table()


def get_definition_rows(name, data_dir):
    """Run an SQL definition against the raw tables in `data_dir` and return its rows."""
    return _normalize_rows(_run_sql_definition(name, data_dir))


def assert_matches_definition(df, name, data_dir):
    expected = _run_sql_definition(name, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, _normalize_rows(expected))


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as untruncated text."""
    untruncated_conf = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with settings(df.sparkSession, untruncated_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def _collect_stage_metrics(spark, action):
    """Run `action` and return the metrics of each Spark stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    """Return the number of shuffle records Spark writes while running `action`."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action):
    """Return the number of rows Spark reads from files while running `action`."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


# The test session disables codegen: on small inputs, compiling a plan is slower than interpreting it.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
INTERPRETED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# Simulate large tables on a cluster by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.landfall.broadcastRows": "0",
    "spark.landfall.salts": "3",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
