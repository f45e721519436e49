"""UTC date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
HOURS_PER_WEEK = 168

# The Unix epoch fell on a Thursday; this is its offset in hours from Monday 00:00.
_EPOCH_HOUR_OF_WEEK = 72


def start_of_day(day: date) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to a timestamp, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY))


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the UTC week, from 0 (Monday 00:00) to 167."""
    hours = period_number(timestamp, MICROS_PER_HOUR) + _EPOCH_HOUR_OF_WEEK
    return pmod(hours, HOURS_PER_WEEK).cast("int")


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add an exact duration to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as UTC ``yyyy-MM-dd HH:mm:ss``, plus any fractional seconds without trailing zeros."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
