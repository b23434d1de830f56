"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bar date layouts: a day, optionally followed by a time of day
# separated by a space or 'T'.
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_DAY_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_bar_time(text: Column) -> Column:
    """Parse a landed date field to a ``timestamp_ntz``; NULL if not accepted.

    Accepts ``YYYY-MM-DD`` and ``YYYY-MM-DD HH:MM:SS`` (space or 'T').  Days
    that do not exist on the calendar (2021-02-30, 0000-00-00) give NULL.
    """
    return (
        F.when(text.rlike(_DAY) | text.rlike(_DAY_TIME), text.try_cast("timestamp_ntz"))
    )


def week_start(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """First day of ``day``'s month."""
    return F.trunc(day, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Signed whole months from ``earlier`` to ``later`` (both first days of months)."""
    return F.months_between(later, earlier).cast("int")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
