"""Exact window aggregates that spread skewed groups across multiple tasks.

A plain window sorts each group in a single task. :class:`SlicedWindow` first splits oversized
groups into slices (see :mod:`riskloom.operators.slicing`) and runs the window per slice. The
contribution of the group's other slices to a row, its *carry*, comes from a small table of partial
aggregates. That table is broadcast if it fits, and otherwise unioned into the window's own shuffle.
The rows are therefore shuffled once at any size, and if no group is oversized the plan is a plain
window.

Trailing windows look back a fixed interval, which could start in any slice. With a ``cycle``,
groups are therefore sliced by the offset within the cycle, such as the time of day: a row's
timestamp and the same time a day or a week earlier then all fall in one slice. Partial aggregates
are computed per *cell*, the rows of one slice in one cycle; other slices' cells lie entirely inside
or outside any such window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from riskloom.functions.numeric import or_zero
from riskloom.operators.lookup import lookup_join
from riskloom.operators.slicing import SLICE_ID, slice_groups, round_robin_partition
from riskloom.session import TASK_ROWS, map_concurrently, get_setting, task_count
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable, estimate_row_count

# Internal column that holds each row's leading order key within a SlicedWindow.
ORDER_KEY = "_clock"
_CYCLE_INDEX = "_lap"
_NO_ORDER_KEY = "_no_clock"
_TASK_ID = "_task"


@dataclass(frozen=True)
class WindowFrame:
    """A frame from the start of a group to the offset ``end``, relative to the current row.

    ``end`` is in rows if ``in_rows`` is set, otherwise in order key units, so ties share a frame.
    """

    end: int
    in_rows: bool = False


PRECEDING_ROWS = WindowFrame(-1, in_rows=True)
ROWS_THROUGH_CURRENT = WindowFrame(0, in_rows=True)
PRECEDING_RANGE = WindowFrame(-1)
RANGE_THROUGH_CURRENT = WindowFrame(0)
UNBOUNDED_FRAME = WindowFrame(Window.unboundedFollowing, in_rows=True)


class _WindowSpecs:
    """Window specifications that share the same partition keys."""

    def __init__(self, keys: Sequence[str], tiebreak: Sequence[str]):
        partition = Window.partitionBy(*keys)
        self.in_order = partition.orderBy(ORDER_KEY, *tiebreak)
        self._by_clock = partition.orderBy(ORDER_KEY)

    def framed(self, frame: WindowFrame) -> WindowSpec:
        if frame.in_rows:
            return self.in_order.rowsBetween(Window.unboundedPreceding, frame.end)
        return self._by_clock.rangeBetween(Window.unboundedPreceding, frame.end)


@dataclass(frozen=True, eq=False)
class WindowAggregate(ABC):
    """A window aggregate that can be computed per slice and then merged.

    ``by`` lists additional partition columns that apply only to this aggregate.
    """

    value: Column
    by: tuple[str, ...] = field(default=(), kw_only=True)

    @abstractmethod
    def over(self, specs: _WindowSpecs) -> Column:
        """Return the aggregate over the rows of one window partition."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the partial aggregate for one cell."""

    @abstractmethod
    def carry(
        self, summary: Column, group_specs: _WindowSpecs, slice_specs: _WindowSpecs
    ) -> Column:
        """Compute a cell's carry from the partial aggregates of the other cells."""

    @abstractmethod
    def merge(self, slice_specs: _WindowSpecs, carry: Column) -> Column:
        """Merge a row's per-slice result with its carry, which is null for unsliced groups."""


@dataclass(frozen=True, eq=False)
class Sum(WindowAggregate):
    """The sum of the frame's non-null values, or 0 if there are none.

    With a cycle, a range frame may also end a whole number of cycles before the current row.
    """

    frame: WindowFrame

    def over(self, specs: _WindowSpecs) -> Column:
        return or_zero(F.sum(self.value).over(specs.framed(self.frame)))

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(
        self, summary: Column, group_specs: _WindowSpecs, slice_specs: _WindowSpecs
    ) -> Column:
        cell_sum = replace(self, value=summary)
        return cell_sum.over(group_specs) - cell_sum.over(slice_specs)

    def merge(self, slice_specs: _WindowSpecs, carry: Column) -> Column:
        return self.over(slice_specs) + or_zero(carry)


@dataclass(frozen=True, eq=False)
class Max(WindowAggregate):
    """The maximum over earlier order keys, including the current key if ``include_tick`` is set."""

    include_tick: bool = False

    def over(self, specs: _WindowSpecs) -> Column:
        frame = RANGE_THROUGH_CURRENT if self.include_tick else PRECEDING_RANGE
        return F.max(self.value).over(specs.framed(frame))

    def summary(self) -> Column:
        return F.max(self.value)

    def carry(
        self, summary: Column, group_specs: _WindowSpecs, slice_specs: _WindowSpecs
    ) -> Column:
        preceding_max = Max(summary).over(group_specs)
        if not self.include_tick:
            return preceding_max
        # A cell with several order keys must exclude its own summary, which covers its later rows.
        inclusive_max = Max(summary, include_tick=True).over(group_specs)
        return when(col("_single_tick"), inclusive_max).otherwise(preceding_max)

    def merge(self, slice_specs: _WindowSpecs, carry: Column) -> Column:
        return greatest(self.over(slice_specs), carry)


@dataclass(frozen=True, eq=False)
class Lag(WindowAggregate):
    """The previous row's value, or null for a group's first row.

    The value must be the same for all rows that share an order key.
    """

    def over(self, specs: _WindowSpecs) -> Column:
        return lag(self.value).over(specs.in_order)

    def summary(self) -> Column:
        return max_by(self.value, ORDER_KEY)

    def carry(
        self, summary: Column, group_specs: _WindowSpecs, slice_specs: _WindowSpecs
    ) -> Column:
        return Lag(summary).over(group_specs)

    def merge(self, slice_specs: _WindowSpecs, carry: Column) -> Column:
        same_cell = Lag(col(_CYCLE_INDEX)).over(slice_specs) == col(_CYCLE_INDEX)
        return when(same_cell, self.over(slice_specs)).otherwise(carry)


class _CarryTable(NamedTuple):
    """A table with one row per cell: its keys, ``_first_tick`` and the carry struct ``column``."""

    by: tuple[str, ...]
    column: str
    table: MeasuredTable


@dataclass(frozen=True)
class SlicedWindow:
    """A builder that adds running aggregates to ordered groups of rows.

    Each method returns a new instance; all steps of a chain share one shuffle and one sort.
    ``rows`` is the result of applying ``steps`` to the sliced ``source`` after attaching the carry
    tables in ``riding``, which are unioned into the shuffle rather than joined.
    ``n_tasks`` is the shuffle partition count for a table that is too large for one task.
    """

    rows: DataFrame
    input_columns: Sequence[str]
    keys: Sequence[str]
    tiebreak: Sequence[str] = ()
    cycle: int | None = None
    n_tasks: int | None = None
    is_shuffled: bool = False
    is_cut: Column | None = None
    source: DataFrame | None = None
    riding: tuple[_CarryTable, ...] = ()
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        clock: Column,
        tiebreak: Sequence[str] = (),
        *,
        cycle: int | None = None,
        n_rows: int | None = None,
    ) -> SlicedWindow:
        """Partition ``df`` by ``keys`` and order it by a non-null ``clock``, then ``tiebreak``.

        This counts ``df`` unless ``n_rows`` is given, then samples it to find oversized groups, so
        it should be cheap to scan.
        """
        keyed_df = df.withColumn(ORDER_KEY, clock)
        if not keys:
            # Treat the table as one group. An always-false key lets it be joined like any other;
            # a literal key would be optimised into a nested-loop join.
            keyed_df = keyed_df.withColumn(_NO_ORDER_KEY, isnull(ORDER_KEY))
            keys = [_NO_ORDER_KEY]
        spark = df.sparkSession
        if n_rows is None and estimate_row_count(keyed_df) > get_setting(
            spark, TASK_ROWS
        ):
            n_rows = df.count()
        n_tasks = (
            task_count(spark, n_rows)
            if (n_rows or 0) > get_setting(spark, TASK_ROWS)
            else None
        )
        unsliced_window = cls(keyed_df, df.columns, keys, tiebreak, cycle, n_tasks)
        slice_key = pmod(ORDER_KEY, lit(cycle)) if cycle else col(ORDER_KEY)
        sliced = slice_groups(keyed_df, keys, slice_key, tiebreak, n_rows)
        if sliced is None:
            return unsliced_window
        cycle_start = col(ORDER_KEY) - slice_key if cycle else lit(0)
        sliced_df = sliced.rows.withColumn(
            _CYCLE_INDEX, when(col(SLICE_ID) > 0, cycle_start).otherwise(0)
        )
        window = replace(unsliced_window, is_cut=sliced.is_cut)
        if window._deals_slices:
            sliced_df = sliced_df.withColumn(_TASK_ID, round_robin_partition(n_tasks))
        return replace(window, rows=sliced_df, source=sliced_df)

    @classmethod
    def over_small_groups(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        clock: Column,
        tiebreak: Sequence[str] = (),
        *,
        cycle: int | None = None,
    ) -> SlicedWindow:
        """Like :meth:`over`, for groups known to be bounded in size. Triggers no Spark job."""
        return cls(df.withColumn(ORDER_KEY, clock), df.columns, keys, tiebreak, cycle)

    @property
    def is_sliced(self) -> bool:
        return self.is_cut is not None

    def with_columns(self, columns: Mapping[str, Column]) -> SlicedWindow:
        """Add columns computed from row-level expressions."""
        return self._then(lambda df: df.withColumns(dict(columns)))

    def with_running(self, aggregates: Mapping[str, WindowAggregate]) -> SlicedWindow:
        """Add window aggregates. Those passed together share one pass to compute their carries."""
        self._check_frames(aggregates)
        groupings = list(dict.fromkeys(agg.by for agg in aggregates.values()))
        specs = {
            by: _WindowSpecs([*self._partition, *by], self.tiebreak) for by in groupings
        }
        window = self
        carry_tables = self._find_carries(aggregates) if self.is_sliced else {}
        for carry_table in carry_tables.values():
            window = window._with_carries(carry_table)
        if (
            len(groupings) > 1 or self.n_tasks and not self.is_shuffled
        ) and not window.riding:
            # Shuffle once for all groupings, so that each only needs a sort.
            window = replace(window, rows=self._shuffle(window.rows), is_shuffled=True)
        columns = {
            name: (
                agg.merge(specs[agg.by], col(carry_tables[agg.by].column)[name])
                if self.is_sliced
                else agg.over(specs[agg.by])
            )
            for name, agg in aggregates.items()
        }
        carry_cols = [carry_table.column for carry_table in carry_tables.values()]
        return window._then(lambda df: df.withColumns(columns).drop(*carry_cols))

    def first_rows(self, limit: int, number: str) -> DataFrame:
        """Return the first ``limit`` rows of each group, numbered from 1 in the column ``number``.

        Slices entirely beyond the limit are pruned before the shuffle.
        """
        row_number = Sum(lit(1), ROWS_THROUGH_CURRENT)
        specs = _WindowSpecs(self._partition, self.tiebreak)
        if self.is_sliced:
            carry_table = self._find_carries({number: row_number})[()]
            carry = col(carry_table.column)[number]
            pruned_df = self._join(carry_table, self.rows).filter(
                or_zero(carry) < limit
            )
            ranked_df = pruned_df.withColumn(number, row_number.merge(specs, carry))
        else:
            ranked_df = self.rows.withColumn(number, row_number.over(specs))
        return replace(self, rows=ranked_df.filter(col(number) <= limit)).to_frame()

    def to_frame(self) -> DataFrame:
        """Return the result, dropping added columns whose names start with an underscore."""
        added_cols = set(self.rows.columns) - set(self.input_columns)
        return self.rows.drop(*(name for name in added_cols if name.startswith("_")))

    @property
    def _deals_slices(self) -> bool:
        """Whether to assign a global window's slices round-robin, as hashing would skew tasks."""
        return self.is_sliced and bool(self.n_tasks) and _NO_ORDER_KEY in self.keys

    @property
    def _partition(self) -> list[str]:
        if self._deals_slices:
            return [*self.keys, SLICE_ID, _TASK_ID]
        return [*self.keys, SLICE_ID] if self.is_sliced else list(self.keys)

    def _check_frames(self, aggregates: Mapping[str, WindowAggregate]) -> None:
        for name, agg in aggregates.items():
            if not isinstance(agg, Sum) or agg.frame.end in (
                0,
                -1,
                UNBOUNDED_FRAME.end,
            ):
                continue
            if agg.frame.in_rows or not self.cycle or agg.frame.end % self.cycle:
                raise ValueError(
                    f"The frame of {name} must end a whole number of cycles back"
                )

    def _shuffle(self, df: DataFrame) -> DataFrame:
        if self._deals_slices:
            assigned_df = df.withColumn(_TASK_ID, round_robin_partition(self.n_tasks))
            return assigned_df.repartitionById(self.n_tasks, _TASK_ID)
        if self.n_tasks:
            return df.repartition(self.n_tasks, *self._partition)
        return df.repartition(*self._partition)

    def _then(self, step: Callable[[DataFrame], DataFrame]) -> SlicedWindow:
        return replace(self, rows=step(self.rows), steps=(*self.steps, step))

    def _with_carries(self, carry_table: _CarryTable) -> SlicedWindow:
        if carry_table.table.fits_broadcast or not set(carry_table.by) <= set(
            self.source.columns
        ):
            return self._then(partial(self._join, carry_table))
        union_tables = (*self.riding, carry_table)
        df = reduce(
            lambda acc, step: step(acc), self.steps, self._hand_over(union_tables)
        )
        return replace(self, rows=df, riding=union_tables)

    def _join(self, carry_table: _CarryTable, df: DataFrame) -> DataFrame:
        join_keys = [*self.keys, *carry_table.by, SLICE_ID, _CYCLE_INDEX]
        return lookup_join(df, carry_table.table, join_keys, null_safe=True).drop(
            "_first_tick"
        )

    def _hand_over(self, carry_tables: Sequence[_CarryTable]) -> DataFrame:
        """Union carries into the source, sort each just before its cell and forward-fill it."""
        df = self.source.withColumn("_is_row", lit(True))
        for carry_table in carry_tables:
            carry_df = carry_table.table.rows.withColumnRenamed(
                "_first_tick", ORDER_KEY
            )
            df = df.unionByName(carry_df, allowMissingColumns=True)
        filled_cols = {}
        for by, column, _ in carry_tables:
            specs = _WindowSpecs([*self._partition, *by], [*self.tiebreak, "_is_row"])
            filled_cols[column] = last(column, ignorenulls=True).over(
                specs.framed(ROWS_THROUGH_CURRENT)
            )
        return self._shuffle(df).withColumns(filled_cols).filter("_is_row")

    def _find_carries(
        self, aggregates: Mapping[str, WindowAggregate]
    ) -> dict[tuple[str, ...], _CarryTable]:
        groupings: dict[tuple[str, ...], dict[str, WindowAggregate]] = {}
        for name, agg in aggregates.items():
            groupings.setdefault(agg.by, {})[name] = agg
        return map_concurrently(
            self.rows.sparkSession,
            lambda by: self._carries(groupings[by], by),
            groupings,
        )

    def _carries(
        self, aggregates: Mapping[str, WindowAggregate], by: tuple[str, ...]
    ) -> _CarryTable:
        """Build a table of each aggregate's carry, with one row per cell of the sliced groups."""
        keys = [*self.keys, *by]
        cells_df = (
            self.rows.filter(self.is_cut)
            .groupBy(*keys, SLICE_ID, _CYCLE_INDEX)
            .agg(
                F.min(ORDER_KEY).alias("_first_tick"),
                (F.min(ORDER_KEY) == F.max(ORDER_KEY)).alias("_single_tick"),
                *(
                    agg.summary().alias(_summary_column_name(name))
                    for name, agg in aggregates.items()
                ),
            )
        )
        # Give all cells of a slice the same offset within the cycle, so that they are whole cycles
        # apart and a frame over the cells matches the same frame over the rows.
        offset = F.min(col("_first_tick") - col(_CYCLE_INDEX)).over(
            Window.partitionBy(*keys, SLICE_ID)
        )
        group_specs = _WindowSpecs(keys, [SLICE_ID])
        slice_specs = _WindowSpecs([*keys, SLICE_ID], [])
        carries = [
            agg.carry(col(_summary_column_name(name)), group_specs, slice_specs).alias(
                name
            )
            for name, agg in aggregates.items()
        ]
        aligned_df = cells_df.repartition(*keys).withColumn(
            ORDER_KEY, col(_CYCLE_INDEX) + offset
        )
        column = "_".join(["_carries", str(len(self.steps)), *by])
        carry_df = aligned_df.select(
            *keys, SLICE_ID, _CYCLE_INDEX, "_first_tick", struct(*carries).alias(column)
        )
        return _CarryTable(by, column, materialize(carry_df, "carries"))


def _summary_column_name(name: str) -> str:
    return f"_summary_{name}"
