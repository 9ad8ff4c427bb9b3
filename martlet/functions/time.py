"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from `start` to `end` as an exact decimal.

    Subtraction avoids time zone conversion. `timestamp_diff` converts both operands through the
    session time zone, which shifts a timestamp in a daylight saving time gap by an hour.
    """
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional hours from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_HOUR


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional 24-hour days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def days(num_days: int) -> Column:
    """Return an interval of whole days for timestamp arithmetic."""
    return F.make_dt_interval(F.lit(num_days))


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ literal, which allows predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this returns a TIMESTAMP_NTZ."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), as_date(timestamp).cast("timestamp_ntz")
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
