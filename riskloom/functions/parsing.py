"""Strict parsers for the string columns of the raw logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Spark's casts accept padding and partial values, so validate the format before casting.
# Year 0000 is rejected as invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_time(text: Column) -> Column:
    """Parse a string in the exact format ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``.

    Invalid timestamps and other formats become null.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_tinyint(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a ``tinyint`` (-128 to 127), or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("tinyint"))
