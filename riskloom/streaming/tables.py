"""Tables that a stream updates incrementally, writing only each micro-batch's own rows.

Tiered compaction merges several parts of one tier into a single part of the next. This keeps the
part count low and write amplification logarithmic. Parts replaced by compaction are cleaned up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.sources.store import OUTPUT_COL, Store
from riskloom.streaming.job import STREAM, discard_batch

# Once a tier has this many parts, they are compacted together with the next part bound for it.
MAX_PARTS = 4

_BATCH_ID = "_batch"


class AppendTable:
    """An append-only table holding the rows of every batch.

    ``divide_by`` is an optional integer partition column, such as a day. Each partition has its own
    parts, so a batch compacts only the partitions it writes to, and reads can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        divide_by: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self.store = Store(spark, path, tidy=True)
        self.divide_by = divide_by
        self.max_parts = max_parts

    def has_batch(self, batch_id: int) -> bool:
        return self.store.has_loaded(STREAM, batch_id)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. A partitioned table evaluates it twice."""
        if self.has_batch(batch_id):
            discard_batch(batch_df)
            return
        partition_col = col(self.divide_by) if self.divide_by else lit(0)
        partition_values = (
            batch_df.select(partition_col).distinct().collect()
            if self.divide_by
            else []
        )
        part_names, parts_to_compact = {}, []
        for (value,) in partition_values or [(0,)]:
            tiers, tier = self._tiers(value), 0
            while len(tiers[tier]) >= self.max_parts:
                parts_to_compact += tiers[tier]
                tier += 1
            part_names[str(value)] = f"{value}_{tier}_{batch_id}"

        df = batch_df.withColumn(_BATCH_ID, lit(batch_id).cast("long"))
        if parts_to_compact:
            df = self._current(
                df.unionByName(self.store.read(*parts_to_compact))
            ).select(*df.columns)
        if self.divide_by:
            df = df.hint("rebalance", self.divide_by)
        outputs = self.store.write_divided(
            df.withColumn(OUTPUT_COL, partition_col), expected=part_names
        )
        parts = {part_names[value]: output for value, output in outputs.items()}
        self.store.commit(parts, loads={STREAM: batch_id}, retire=parts_to_compact)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None:
            return self._current(self.store.read()).drop(_BATCH_ID)
        part_names = [
            name for name in self.store.names if int(name.split("_")[0]) in partitions
        ]
        stored_df = (
            self.store.read(*part_names) if part_names else self.store.read().limit(0)
        )
        return self._current(stored_df).drop(_BATCH_ID)

    def _tiers(self, partition: int) -> dict[int, list[str]]:
        tiers = defaultdict(list)
        for name in self.store.names:
            partition_value, tier, _ = map(int, name.split("_"))
            if partition_value == partition:
                tiers[tier].append(name)
        return tiers

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class UpsertTable(AppendTable):
    """A table holding the latest row per key. Each batch must have at most one row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], **options):
        super().__init__(spark, path, **options)
        self.keys = keys

    def _current(self, stored_df: DataFrame) -> DataFrame:
        value_cols = [name for name in stored_df.columns if name not in self.keys]
        latest_exprs = [
            expr(f"max_by(`{name}`, {_BATCH_ID}) AS `{name}`") for name in value_cols
        ]
        return stored_df.groupBy(*self.keys).agg(*latest_exprs)


class SumTable(AppendTable):
    """A table that sums ``measures`` across all batches, grouped by the remaining columns."""

    def __init__(
        self, spark: SparkSession, path: str, measures: Sequence[str], **options
    ):
        super().__init__(spark, path, **options)
        self.measures = measures

    def _current(self, stored_df: DataFrame) -> DataFrame:
        keys = [
            name
            for name in stored_df.columns
            if name not in (*self.measures, _BATCH_ID)
        ]
        sum_exprs = [F.sum(name).alias(name) for name in self.measures]
        return stored_df.groupBy(*keys).agg(
            *sum_exprs, F.max(_BATCH_ID).alias(_BATCH_ID)
        )
