"""Calendar attributes of invoice timestamps (no time zone anywhere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 with the wall-clock time read as UTC.

    Computed from calendar fields, so the session time zone never shifts the key.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def week_day(ts: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("smallint")


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (2010-01-03 is week 53)."""
    return F.weekofyear(ts).cast("smallint")


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def day_midnight(day: Column) -> Column:
    """A date at midnight, as timestamp without zone."""
    return day.cast("timestamp_ntz")
