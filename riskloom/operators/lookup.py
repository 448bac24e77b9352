"""Skew-tolerant left joins against lookup tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from riskloom.session import HOT_GROUP_ROWS, get_setting
from riskloom.sources.folders import unique_name
from riskloom.sources.sizes import MeasuredTable, row_bytes

# Maximum number of hot keys broadcast from a large table. Any key beyond this limit has less than
# 1/10,000 of the total weight and goes through the regular shuffle join.
_MAX_HOT_KEYS = 10_000
# Rows larger than this also go through the shuffle join, which caps the broadcast at 41 MB.
_MAX_HOT_KEY_BYTES = 4096

# A callable with the same signature as :func:`lookup_join`.
Join = Callable[..., DataFrame]


def lookup_join(
    rows: DataFrame,
    table: MeasuredTable,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    weight: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table``, which must have one row per join key.

    Uses a broadcast join if the table is small enough, and a sort-merge join otherwise. If the keys
    may be skewed, set ``weight`` to the table column holding each key's row count. Only the hot
    keys are then broadcast, and their rows are salted by the ``spread_by`` columns to distribute
    them across shuffle partitions. Duplicate rows get the same salt; the join is structured so that
    AQE can split those partitions. Null keys match only if ``null_safe`` is set.
    """
    if table.fits_broadcast:
        return left_join(rows, broadcast(table.rows), keys, null_safe=null_safe)
    if weight is None:
        return left_join(rows, table.rows.hint("merge"), keys, null_safe=null_safe)

    value_columns = [name for name in table.rows.columns if name not in keys]
    hot_keys = (
        table.rows.filter(col(weight) >= get_setting(rows.sparkSession, HOT_GROUP_ROWS))
        .filter(f"{row_bytes(table.rows.schema)} <= {_MAX_HOT_KEY_BYTES}")
        .orderBy(desc(weight), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, struct(*value_columns).alias("_hot"))
    )
    is_resolved = col("_hot").isNotNull()
    if not null_safe:
        for key in keys:
            is_resolved |= col(key).isNull()
    # An odd salt never equals the lookup table's salt of 0, so resolved rows cannot match again.
    salt = when(
        is_resolved, xxhash64(*(spread_by or rows.columns)).bitwiseOR(1)
    ).otherwise(0)
    with_hot_values = left_join(rows, broadcast(hot_keys), keys, null_safe=null_safe)
    # A literal 0 would be optimised out of the join keys, removing the salt from the shuffle.
    salted_lookup = table.rows.withColumn("_salt", col(weight).cast("long") * 0).hint(
        "merge"
    )
    joined = left_join(
        with_hot_values.withColumn("_salt", salt),
        salted_lookup,
        [*keys, "_salt"],
        null_safe=null_safe,
    )
    coalesced_values = {
        name: coalesce(col("_hot")[name], name) for name in value_columns
    }
    return joined.withColumns(coalesced_values).drop("_hot", "_salt")


def left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Left equi-join on ``keys``, keeping a single copy of the key columns."""
    if not null_safe:
        return rows.join(table, list(keys), "left")
    key_aliases = {key: f"_twin_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def fill_missing_keys(
    report: DataFrame, keys: Mapping[str, Sequence[str | int]]
) -> DataFrame:
    """Reindex ``report`` on all combinations of the key values, filling missing rows with nulls."""
    grid = report.sparkSession.range(1, numPartitions=1)
    for name, values in keys.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.drop("id").join(report, list(keys), "left")


def end_join_chain(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing or shuffling the rows.

    Spark compiles a chain of broadcast joins into one method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run several times slower. Observing a row count splits the method.
    """
    return rows.observe(unique_name("joined"), count(lit(1)).alias("n_rows"))
