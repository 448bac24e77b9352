"""Aggregate the same rows by multiple sets of grouping keys in a single pass."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.sources.scratch import materialize

# Discriminator column that identifies which table a stacked row belongs to.
TABLE_NAME_COL = "table_name"

KeySets = Mapping[str, Sequence[str]]


def key_columns(key_sets: KeySets) -> list[str]:
    """Return the distinct key columns across all key sets."""
    return list(dict.fromkeys(key for keys in key_sets.values() for key in keys))


def single_column_key_sets(columns: Sequence[str]) -> KeySets:
    """Build one key set per column, named after that column."""
    return {name: (name,) for name in columns}


class _KeySlotLayout:
    """Mapping between the shared slot columns and each table's key columns."""

    def __init__(self, key_sets: KeySets, dtypes: Mapping[str, str]):
        self.key_sets = key_sets
        self.keys_by_slot: dict[str, dict[str, str]] = {name: {} for name in key_sets}
        self.slot_types: dict[str, str] = {}
        for name, keys in key_sets.items():
            for position, key in enumerate(keys, start=1):
                slot = re.sub(r"\W", "_", f"key{position}_{dtypes[key]}")
                self.keys_by_slot[name][slot] = key
                self.slot_types[slot] = dtypes[key]

    def keys_in_slots(self, name: str) -> list[str]:
        """Return a SQL expression per slot: the table's key column, or null if it is unused."""
        table_keys = self.keys_by_slot[name]
        return [
            (
                f"`{table_keys[slot]}` AS {slot}"
                if slot in table_keys
                else f"CAST(NULL AS {dtype}) AS {slot}"
            )
            for slot, dtype in self.slot_types.items()
        ]


@dataclass(frozen=True)
class TableFamily:
    """Named aggregate tables with the same measures and different grouping keys.

    ``stacked`` is the union of all tables: ``TABLE_NAME_COL``, the keys and the measures. Keys keep
    their types but share a few *slot* columns, one per key position and data type, such as
    ``key1_string``. This makes rows much narrower to hash than with SQL grouping sets, which need
    a column for every key of every table.
    """

    layout: _KeySlotLayout
    stacked: DataFrame
    separate: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def aggregate(
        cls, df: DataFrame, key_sets: KeySets, *measures: Column
    ) -> TableFamily:
        """Aggregate ``df`` by every key set with one scan and one shuffle."""
        layout = _KeySlotLayout(key_sets, dict(df.dtypes))
        key_structs = [
            f"struct({index} AS _table_no, {', '.join(layout.keys_in_slots(name))})"
            for index, name in enumerate(key_sets)
        ]
        table_names_sql = ", ".join(f"'{name}'" for name in key_sets)
        stacked = (
            df.selectExpr("*", f"inline(array({', '.join(key_structs)}))")
            .groupBy("_table_no", *layout.slot_types)
            .agg(
                expr(f"array({table_names_sql})[_table_no] AS {TABLE_NAME_COL}"),
                *measures,
            )
        )
        return cls(layout, stacked.drop("_table_no"))

    @classmethod
    def from_tables(
        cls, key_sets: KeySets, tables: Mapping[str, DataFrame]
    ) -> TableFamily:
        """Build a family from tables that were stored separately."""
        dtypes = {
            name: dtype for table in tables.values() for name, dtype in table.dtypes
        }
        measures = [name for name in dtypes if name not in key_columns(key_sets)]
        layout = _KeySlotLayout(key_sets, dtypes)
        aligned_tables = [
            tables[name].selectExpr(
                *layout.keys_in_slots(name), f"'{name}' AS {TABLE_NAME_COL}", *measures
            )
            for name in key_sets
        ]
        return cls(layout, reduce(DataFrame.union, aligned_tables), tables)

    @property
    def key_sets(self) -> KeySets:
        return self.layout.key_sets

    @property
    def slots(self) -> list[str]:
        return list(self.layout.slot_types)

    @property
    def measures(self) -> list[str]:
        return [
            name
            for name in self.stacked.columns
            if name not in {TABLE_NAME_COL, *self.slots}
        ]

    def with_rows(self, stacked: DataFrame) -> TableFamily:
        return TableFamily(self.layout, stacked)

    def materialize(self) -> TableFamily:
        """Materialize the family so that each table can be read without recomputation."""
        # Sort by table name so that reading a small table can skip the larger tables' pages.
        sorted_df = self.stacked.sortWithinPartitions(TABLE_NAME_COL)
        return self.with_rows(materialize(sorted_df, "tables").rows)

    def table(self, name: str) -> DataFrame:
        """Return one table with its original key column names and the measures."""
        if name in self.separate:
            return self.separate[name]
        key_exprs = [
            f"{slot} AS `{key}`" for slot, key in self.layout.keys_by_slot[name].items()
        ]
        return self.stacked.filter(f"{TABLE_NAME_COL} = '{name}'").selectExpr(
            *key_exprs, *self.measures
        )

    def has_null_key(self) -> Column:
        """Return a predicate for stacked rows with a null in any of their table's key columns."""
        cases = [
            f"WHEN '{name}' THEN " + " OR ".join(f"{slot} IS NULL" for slot in slots)
            for name, slots in self.layout.keys_by_slot.items()
        ]
        return expr(f"CASE {TABLE_NAME_COL} {' '.join(cases)} END")

    def as_text(self, name_column: str, *key_names: str) -> DataFrame:
        """Return all rows with their table name, keys (in order, cast to string) and measures."""
        key_exprs = []
        for position, name in enumerate(key_names, start=1):
            string_casts = [
                f"string({slot})"
                for slot in self.slots
                if slot.startswith(f"key{position}_")
            ]
            key_exprs.append(
                f"coalesce({', '.join([*string_casts, 'string(NULL)'])}) AS `{name}`"
            )
        return self.stacked.selectExpr(
            f"{TABLE_NAME_COL} AS `{name_column}`", *key_exprs, *self.measures
        )
