"""Table size estimation, used to decide whether a table can be broadcast or may need splitting."""

from __future__ import annotations

from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from riskloom.session import MAX_BROADCAST_BYTES, run_once, get_setting

# Fixed size of a row in a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_BYTES_PER_DECIMAL = 16
# Distinct keys compress poorly, so skip measuring files this many times smaller than the broadcast
# threshold. By default that is 2 MB, one fifth of Spark's own auto-broadcast threshold.
_MAX_EXPANSION = 32


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    n_rows: int
    n_bytes: int


class MeasuredTable:
    """A materialized table with size statistics, used to choose a safe join strategy.

    If ``size`` is not provided, it is computed lazily by a single small Spark job.
    """

    def __init__(self, rows: DataFrame, size: TableSize | None = None):
        self.rows = self._stored = rows
        self._is_given = size is not None
        self._measure = run_once(
            lambda: size or TableSize(*rows.agg(*size_aggregates(rows)).collect()[0])
        )

    @property
    def size(self) -> TableSize:
        return self._measure()

    @property
    def n_rows(self) -> int:
        return self.size.n_rows

    @property
    def fits_broadcast(self) -> bool:
        max_bytes = get_setting(self.rows.sparkSession, MAX_BROADCAST_BYTES)
        if (
            not self._is_given
            and estimated_bytes(self._stored) * _MAX_EXPANSION <= max_bytes
        ):
            return True
        return self.size.n_bytes <= max_bytes

    def seen_as(self, rows: DataFrame) -> MeasuredTable:
        """Return a copy that wraps ``rows`` and reuses this table's size statistics.

        ``rows`` must be derived from this table and be no larger than it.
        """
        view = copy(self)
        view.rows = rows
        return view


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for a stored table) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count without running a job.

    Assumes only one stored byte per value, so it tends to overestimate.
    """
    dtypes = [field.dataType for field in rows.schema]
    values_per_row = sum(
        len(dtype) if isinstance(dtype, StructType) else 1 for dtype in dtypes
    )
    return estimated_bytes(rows) // values_per_row


def size_aggregates(rows: DataFrame) -> list[Column]:
    """Return the ``n_rows`` and ``n_bytes`` aggregate expressions for a :class:`TableSize`."""
    total_bytes_expr = f"coalesce(sum({row_bytes(rows.schema)}), 0)"
    return [expr("count(*) AS n_rows"), expr(f"{total_bytes_expr} AS n_bytes")]


def row_bytes(schema: StructType) -> str:
    """Build a SQL expression for the size in bytes of one row in a broadcast table."""
    field_size_exprs = [
        _value_bytes(f"`{field.name}`", field.dataType) for field in schema
    ]
    return " + ".join([f"{_BYTES_PER_ROW}L", *field_size_exprs])


def _value_bytes(value_expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        size_exprs = [
            _value_bytes(f"{value_expr}.`{field.name}`", field.dataType)
            for field in dtype
        ]
    elif isinstance(dtype, ArrayType):
        item_size_expr = _value_bytes("item", dtype.elementType)
        size_exprs = [
            f"coalesce(aggregate({value_expr}, 0L, (total, item) -> total + {item_size_expr}), 0)"
        ]
    elif isinstance(dtype, (StringType, BinaryType)):
        size_exprs = [f"coalesce(octet_length({value_expr}), 0)"]
    else:
        size_exprs = [str(_BYTES_PER_DECIMAL)] if isinstance(dtype, DecimalType) else []
    return " + ".join([str(_BYTES_PER_FIELD), *size_exprs])
