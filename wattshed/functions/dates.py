"""Date and month expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.settings import LOOKBACK_DAYS

_DATE_PREFIX_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def date_prefix(month: Column | str) -> Column:
    """Return the first ten characters of a month string, which should contain its date."""
    return F.substring(month, 1, 10)


def has_date_prefix(month: Column | str) -> Column:
    """Return whether a month string starts with the ``yyyy-MM-dd`` pattern, valid date or not."""
    return F.regexp_like(month, F.lit(_DATE_PREFIX_PATTERN))


def month_date(month: Column | str = "month") -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a month string, returning null if it is invalid.

    A plain cast would also accept ``2024-3-1``, ``2024-03``, padded strings and the year 0.
    """
    prefix = date_prefix(month)
    return F.when(has_date_prefix(month) & (prefix >= "0001"), prefix.try_cast("date"))


def month_start(day: Column | str = "month_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month number, for computing differences in whole months."""
    return F.year(day) * 12 + F.month(day)


def format_iso_date(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, matching the prefix of a month string."""
    return F.date_format(day, "yyyy-MM-dd")


def date_literal(day: date) -> Column:
    """Build a literal for a date read from the data. PySpark's conversion fails before year 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def lookback_date(run_date: Column | str) -> Column:
    """Return the default start date for a job that has no cursor."""
    return F.date_sub(run_date, LOOKBACK_DAYS)
