"""Table write activity per workspace over time.

Commits are aggregated per location before the join to workspaces, so a high-volume or widely
shared location contributes at most one row per day or hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.functions.times import HOURS_PER_WEEK, hour_of_week, utc_date
from landfall.operators.joins import join_skewed
from landfall.sources.catalog import read_delta_locations
from landfall.sources.commits import ROWS_WRITTEN_SQL, read_commits


def daily_active_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day write activity, to track the shift from source to target.

    Each active day of a location is expanded to a seven-day range, truncated at its next active
    day. The ranges don't overlap, so distinct locations can be counted with a plain sum.
    """
    next_day_sql = "lead(day) OVER (PARTITION BY location ORDER BY day)"
    active_days = (
        read_commits(spark, data_dir, ROWS_WRITTEN_SQL)
        .groupBy("location", utc_date("committed_at").alias("day"))
        .agg(expr("count(*) AS commits"), expr("sum(rows_written) AS rows_written"))
        .selectExpr("*", f"least(datediff({next_day_sql}, day), 7) AS days_covered")
    )
    return (
        join_skewed(active_days, read_delta_locations(spark, data_dir), ["location"])
        .selectExpr("*", "explode(sequence(0, days_covered - 1)) AS days_later")
        .groupBy("workspace", expr("date_add(day, days_later) AS day"))
        .agg(
            expr("sum(IF(days_later = 0, commits, 0)) AS commits"),
            expr("sum(IF(days_later = 0, rows_written, 0)) AS rows_written"),
            expr("count_if(days_later = 0) AS active_locations"),
            expr("count(*) AS active_locations_7d"),
        )
        .where("commits > 0")
    )


def quietest_cutover_window(
    spark: SparkSession, data_dir: str, *, hours: int = 4
) -> DataFrame:
    """Find each workspace's weekly window with the fewest commits, to schedule a write freeze.

    A window spans ``hours`` consecutive hours and may wrap around the end of the week. Hours are
    numbered from Monday 00:00 UTC.
    """
    if not 1 <= hours <= HOURS_PER_WEEK:
        raise ValueError(f"A window has 1 to {HOURS_PER_WEEK} hours, not {hours}")
    hourly_commits = (
        read_commits(spark, data_dir)
        .groupBy("location", hour_of_week("committed_at").alias("hour"))
        .agg(expr("count(*) AS commits"))
    )
    workspace_histograms = (
        join_skewed(hourly_commits, read_delta_locations(spark, data_dir), ["location"])
        .groupBy("workspace", "hour")
        .agg(expr("sum(commits) AS commits"))
        .groupBy("workspace")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(hour, commits))) AS by_hour_of_week"
            ),
            expr("sum(commits) AS total_commits"),
        )
    )
    window_commits_sql = " + ".join(
        f"coalesce(by_hour_of_week[(start + {offset}) % {HOURS_PER_WEEK}], 0)"
        for offset in range(hours)
    )
    windows_sql = f"""
        transform(sequence(0, {HOURS_PER_WEEK - 1}),
                  start -> struct({window_commits_sql} AS window_commits, start AS start_hour))"""
    return workspace_histograms.selectExpr(
        "*", f"array_min({windows_sql}) AS quietest"
    ).select(
        "workspace", "quietest.start_hour", "quietest.window_commits", "total_commits"
    )
