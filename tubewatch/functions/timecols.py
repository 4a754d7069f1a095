"""Time columns that do not depend on the session time zone.

Spark renders and truncates timestamps in the session time zone; every
calendar rule here is UTC, so dates and hours are derived from epoch
microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(col(ts)) / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date (weeks start Monday)."""
    d = col(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in fractional hours."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in fractional seconds."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def epoch_ms(ts: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC (floored)."""
    return F.unix_millis(col(ts))


def whole_second_ms(ts: str | Column) -> Column:
    """The timestamp truncated to whole seconds, as epoch milliseconds."""
    return F.unix_seconds(col(ts)) * F.lit(1000)


def hours_since_epoch(ts: str | Column) -> Column:
    return F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_HOUR))
