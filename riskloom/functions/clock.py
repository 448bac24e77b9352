"""Arithmetic on wall-clock timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, weekday

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01.

    Uses subtraction because ``timestamp_diff`` and ``unix_timestamp`` apply the session time zone
    and would shift timestamps that fall in a daylight saving time (DST) gap.
    """
    return (timestamp - expr(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def start_of_hour(timestamp: Column) -> Column:
    seconds = to_seconds(timestamp)
    return from_seconds(seconds - pmod(seconds, lit(HOUR)))


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return weekday(timestamp) + 1
