"""Range partitioning with explicit range IDs, and joins that preserve that partitioning.

Spark's range partitioner does not expose a row's partition, so another table cannot be
co-partitioned with it. Here the range ID is a column. The rows are shuffled by it once, and a
lookup table of any size can be joined by replicating its rows to the ranges that need them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import NumericType

from riskloom.operators.slicing import with_bucket_index
from riskloom.session import task_count

RANGE_ID = "_range"

_SAMPLES_PER_RANGE = 64
_SAMPLE_SEED = 23


@dataclass(frozen=True)
class RangeBounds:
    """Ranges over integer columns. ``cuts`` holds the sorted lower bounds of all but the first."""

    order: Sequence[Column]
    cuts: Sequence[tuple[int | None, ...]]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[Column], n_rows: int) -> RangeBounds:
        """Sample bounds for one range per task. Sampling affects only balance, never results."""
        n_ranges = task_count(df.sparkSession, n_rows)
        if n_ranges == 1:
            return cls(order, [])
        fraction = min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0)
        sample = (
            df.select(*order).sample(fraction=fraction, seed=_SAMPLE_SEED).collect()
        )
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        indices = (
            range_id * len(sample) // n_ranges for range_id in range(1, n_ranges)
        )
        return cls(order, [tuple(sample[index]) for index in indices if sample])

    def number(self, df: DataFrame, salt_col: str | None = None) -> DataFrame:
        """Add ``RANGE_ID``, which is non-decreasing in sort order.

        Rows with equal sort keys that span several ranges are distributed across them by the
        integer column ``salt_col``.
        """
        if not self.cuts:
            # A literal would be optimised out of join keys and window partition keys.
            return df.withColumn(RANGE_ID, F.hash(*self.order).bitwiseAND(0))
        names = [f"col{index}" for index in range(1, len(self.order) + 1)]
        sort_key = struct(
            *(col.cast("long").alias(name) for col, name in zip(self.order, names))
        )
        boundaries = expr(f"array({', '.join(map(_struct_literal, self.cuts))})")
        keyed_df = df.withColumns({"_position": sort_key, "_cuts": boundaries})
        range_sql = "_passed"
        if salt_col:
            salt_sql = (
                f"pmod(`{salt_col}`, _passed - array_position(_cuts, _position) + 1)"
            )
            range_sql = (
                f"int(_passed - if(get(_cuts, _passed - 1) = _position, {salt_sql}, 0))"
            )
        bucketed_df = with_bucket_index(keyed_df, "_position", len(self.cuts))
        return bucketed_df.withColumn(RANGE_ID, expr(range_sql)).drop(
            "_position", "_cuts", "_passed"
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``RANGE_ID`` into one partition per range, in range order."""
        # Use at least two partitions: Spark would reshuffle a single one by the join keys.
        return df.repartitionById(max(len(self.cuts) + 1, 2), RANGE_ID)

    def join(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join partitioned rows to :func:`replicate_to_ranges` output, shuffling only the latter."""
        # A range has no more lookup rows than input rows, so only strings can exhaust memory.
        is_bounded = all(
            isinstance(field.dataType, NumericType) for field in lookup_df.schema
        )
        key_aliases = {key: f"_twin_{key}" for key in (RANGE_ID, *keys)}
        right_df = self.gather(lookup_df).withColumnsRenamed(key_aliases)
        condition = _join_condition([RANGE_ID], null_safe=False) & _join_condition(
            keys, null_safe
        )
        joined_df = partitioned_df.join(
            right_df.hint("shuffle_hash" if is_bounded else "merge"), condition, how
        )
        return joined_df.drop(*key_aliases.values())


def replicate_to_ranges(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Replicate each row of ``lookup_df`` to every ``RANGE_ID`` of ``df`` that contains its key.

    Join keys are deduplicated within each range first, so hot keys cause no skew.
    """
    key_aliases = {key: f"_twin_{key}" for key in keys}
    keys_df = df.select(RANGE_ID, *keys).distinct().withColumnsRenamed(key_aliases)
    return keys_df.join(lookup_df.hint("merge"), _join_condition(keys, null_safe)).drop(
        *key_aliases.values()
    )


def _join_condition(keys: Sequence[str], null_safe: bool) -> Column:
    operator = "<=>" if null_safe else "="
    return expr(" AND ".join(f"`{key}` {operator} `_twin_{key}`" for key in keys))


def _struct_literal(cut: Sequence[int | None]) -> str:
    values = (f"bigint({'NULL' if value is None else value})" for value in cut)
    return f"struct({', '.join(values)})"
