"""Count the runs of six-field cron schedules, each in its own time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from landfall.operators.joins import join_skewed, spread

# Cron fields in order, as (name, minimum value, maximum value).
_CRON_FIELDS = (
    ("seconds", 0, 59),
    ("minutes", 0, 59),
    ("hours", 0, 23),
    ("days", 1, 31),
    ("months", 1, 12),
    ("weekdays", 1, 7),
)
_WEEKDAY_NAMES = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")
# Matches a single value, a range or a step.
_CRON_TERM_PATTERN = r"^(\d+(-\d+)?|(\d+|\*)/\d+)\z"

SCHEDULE_KEY = ("cron_schedule", "timezone", "since")


def _allowed_values_sql(index: int) -> str:
    """Build SQL for a cron field's sorted allowed values, or NULL if its syntax is unsupported."""
    name, min_value, max_value = _CRON_FIELDS[index]
    field = f"get(fields, {index})"
    if name == "weekdays":
        for number, weekday in enumerate(_WEEKDAY_NAMES, start=1):
            field = rf"regexp_replace({field}, r'\b{weekday}\b', '{number}')"
    terms = rf"split(regexp_replace({field}, r'^[*?]\z', '*/1'), ',')"
    first = f"try_cast(replace(split(term, '[-/]')[0], '*', '{min_value}') AS int)"
    last = f"IF(term LIKE '%/%', {max_value}, try_cast(substring_index(term, '-', -1) AS int))"
    step = "IF(term LIKE '%/%', try_cast(substring_index(term, '/', -1) AS int), 1)"
    in_range = f"{first} >= {min_value} AND {first} <= {last} AND {last} <= {max_value} AND {step} > 0"
    values = f"IF(term RLIKE r'{_CRON_TERM_PATTERN}' AND {in_range}, sequence({first}, {last}, {step}), NULL)"
    return f"sort_array(array_distinct(flatten(transform({terms}, term -> {values})))) AS {name}"


def _local_to_epoch_micros_sql(local_micros: str) -> str:
    """Build SQL that converts a local time to the epoch microseconds of its first occurrence."""
    return f"unix_micros(to_utc_timestamp(timestamp_micros({local_micros}), zone))"


def _parse_schedules(schedules: DataFrame) -> DataFrame:
    """Parse each distinct, valid schedule into its ``zone`` and the allowed values per field."""
    return (
        schedules.select("cron_schedule", "timezone")
        .distinct()
        .selectExpr("*", r"regexp_extract_all(cron_schedule, r'\S+', 0) AS fields")
        .where(f"array_size(fields) = {len(_CRON_FIELDS)}")
        .selectExpr(
            "* EXCEPT (fields)",
            # Spark's time functions, including the try_ variants, fail on an unknown time zone.
            "try_reflect('java.time.ZoneId', 'of', timezone) AS zone",
            *map(_allowed_values_sql, range(len(_CRON_FIELDS))),
        )
        .dropna()
    )


def count_scheduled_runs(schedules: DataFrame, period_micros: int) -> DataFrame:
    """Return each schedule's number of ``runs`` in a period and its ``first_run_at``.

    The result has one row per distinct ``cron_schedule``, ``timezone`` and ``since`` (the period
    start in epoch microseconds). Schedules with unsupported syntax or an unknown time zone are
    dropped. Local times skipped by a DST transition never fire, and repeated ones fire once.

    A day is exploded into individual runs only if it contains a period boundary or a DST
    transition. Other days use their first run, weighted by the daily run count. ``schedules`` is
    read twice.
    """
    periods = schedules.selectExpr(
        *SCHEDULE_KEY, f"since + {period_micros} AS until"
    ).distinct()
    valid_schedules = join_skewed(
        periods, _parse_schedules(schedules), ["cron_schedule", "timezone"]
    )
    repartitioned = spread(valid_schedules, SCHEDULE_KEY)
    epoch_days = (
        f"sequence(since DIV {MICROS_PER_DAY} - 2, until DIV {MICROS_PER_DAY} + 1)"
    )
    day_matches = """
        array_contains(days, day(local_day)) AND array_contains(months, month(local_day))
        AND array_contains(weekdays, dayofweek(local_day))"""
    local_days = f"transform({epoch_days}, n -> date_from_unix_date(n))"
    run_days = repartitioned.selectExpr(
        "*",
        f"explode_outer(filter({local_days}, local_day -> {day_matches})) AS local_day",
    ).selectExpr(
        "*",
        f"unix_date(local_day) * {MICROS_PER_DAY} AS midnight",
        f"{_local_to_epoch_micros_sql('midnight')} AS day_start",
        f"{_local_to_epoch_micros_sql(f'midnight + {MICROS_PER_DAY}')} AS day_end",
        f"day_start >= since AND day_end <= until AND day_end - day_start = {MICROS_PER_DAY}"
        " AS whole_day",
        "NOT whole_day AND day_end > since AND day_start < until AS cut_into",
    )
    for field, unit in (
        ("hours", "hour"),
        ("minutes", "minute"),
        ("seconds", "second"),
    ):
        field_values = f"IF(cut_into, {field}, slice({field}, 1, 1))"
        run_days = run_days.selectExpr("*", f"explode({field_values}) AS {unit}")
    round_trip_micros = (
        "unix_micros(from_utc_timestamp(timestamp_micros(instant), zone))"
    )
    runs_per_day = "array_size(hours) * array_size(minutes) * array_size(seconds)"
    return (
        run_days.selectExpr(
            *SCHEDULE_KEY,
            f"IF(whole_day, {runs_per_day}, 1) AS weight",
            f"midnight + ((hour * 60L + minute) * 60 + second) * {MICROS_PER_SECOND} AS local",
            f"{_local_to_epoch_micros_sql('local')} AS instant",
            f"instant >= since AND instant < until AND {round_trip_micros} = local AS fires",
        )
        .groupBy(*SCHEDULE_KEY)
        .agg(
            expr("sum(IF(fires, weight, 0)) AS runs"),
            expr("timestamp_micros(min(instant) FILTER (WHERE fires)) AS first_run_at"),
        )
    )
