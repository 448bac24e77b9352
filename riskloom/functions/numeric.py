"""Numeric expressions and aggregates with explicit null handling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

# This type holds the sum of 8 * 10^13 parts of this size without overflow.
_PART_TYPE, _PART_BITS = "decimal(38, 6)", 60


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 ``tinyint``, preserving nulls."""
    return condition.cast("tinyint")


def to_decimal_parts(amount: Column, max_abs_amount: float | None) -> list[Column]:
    """Split an amount into decimal parts so that running totals can be subtracted exactly.

    With doubles, one very large amount would cause precision loss in every later difference. The
    parts are the amount's base-2^60 digits, as many as ``max_abs_amount`` requires (usually one).
    """
    n_parts = math.ceil(math.frexp(max_abs_amount or 0)[1] / _PART_BITS)
    if n_parts <= 1:
        return [amount.cast(_PART_TYPE)]
    digits = [amount / _part_unit(index) % _part_unit(1) for index in range(n_parts)]
    return [
        part.cast(_PART_TYPE)
        for part in (digits[0], *(d.cast("long") for d in digits[1:]))
    ]


def from_decimal_parts(totals: Sequence[Column]) -> Column:
    """Combine sums of the parts from :func:`to_decimal_parts` into a double."""
    scaled = [
        part.cast("double") * _part_unit(index) for index, part in enumerate(totals)
    ]
    return reduce(add, reversed(scaled))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return or_zero(F.sum(value))


def _part_unit(index: int) -> float:
    return 2.0 ** (_PART_BITS * index)
