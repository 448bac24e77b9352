"""Sharded corpus storage, with resharding that minimises data movement.

Each shard is hash-partitioned by text into *blocks*, and each file stores consecutive blocks.
Resharding solves a minimum-cost flow from the current sizes to the new capacities to decide how
many bytes move between shards. Blocks are taken from the end of each source shard, and only the
files containing them are rewritten. The file manifest is committed last, so an interrupted run
leaves the old layout intact. Only per-block totals and the file list are collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.llm.corpus import doc_id, pack_documents, text_or_empty, add_row_position
from riskloom.llm.flow import SINK, SOURCE, Arc, min_cost_flow
from riskloom.operators.lookup import lookup_join
from riskloom.session import shuffle_partitions
from riskloom.sources.folders import unique_name
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable
from riskloom.sources.store import Store

# Blocks larger than half a shard are split by row into this many slices, which move separately.
_SLICES = 1024
# Maximum number of too-large blocks to skip while searching for ones that still fit.
_MAX_SKIPPED_BLOCKS = 256
_BLOCK_KEY = ("shard", "block", "slice")


class Transfer(NamedTuple):
    giver: int
    taker: int
    n_bytes: int


class Block(NamedTuple):
    shard: int
    block: int
    slice: int
    n_bytes: int


class ReshardResult(NamedTuple):
    """The planned transfers, the bytes actually moved, and the number of files rewritten."""

    transfers: list[Transfer]
    moved_bytes: int
    n_rewritten_files: int


class ShardedCorpus:
    """Documents stored in numbered shards under a single directory.

    A row's size is the UTF-8 byte length of its text plus 1, so null or empty text has size 1.
    Texts are never split, regardless of length. Identical texts within a shard move together unless
    they fill more than half a shard. Null ids and duplicate rows are preserved, and the corpus may
    be empty. All columns are stored, but :meth:`read` replaces any named ``size``, ``shard`` or
    ``slot``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = Store(spark, path)

    def write(
        self,
        documents: DataFrame,
        shard: Column,
        blocks_per_shard: int = 4096,
        file_bytes: int | None = None,
    ) -> None:
        """Write ``documents`` partitioned by the ``shard`` expression; null maps to shard 0.

        Each file holds about ``file_bytes`` of text, by default half an average shuffle partition.
        Planning keeps one total per block on the driver, so use fewer blocks per shard when there
        are thousands of shards.
        """
        rows = pack_documents(
            documents,
            coalesce(shard.cast("int"), lit(0)).alias("shard"),
            pmod(xxhash64(text_or_empty()), blocks_per_shard)
            .cast("int")
            .alias("block"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            xxhash64(doc_id(), text_or_empty()).alias("rank"),
        )
        extents, shard_bytes = [], Counter()
        for shard_id, block, n_bytes in sorted(
            rows.groupBy("shard", "block").sum("size").collect()
        ):
            extents.append((shard_id, block, shard_bytes[shard_id], n_bytes))
            shard_bytes[shard_id] += n_bytes
        blocks = self._table(extents, "shard int, block int, start long, n_bytes long")
        file_bytes = (
            file_bytes
            or shard_bytes.total() // (2 * shuffle_partitions(self._spark)) + 1
        )
        # Hash rows across their block's byte range so an oversized block spans multiple files.
        part = expr(f"(start + pmod(xxhash64(place), n_bytes)) div {file_bytes}")
        with_extents = lookup_join(
            add_row_position(rows, "shard", "rank"), blocks, ["shard", "block"]
        )
        partitioned = with_extents.withColumn("part", part).repartition("shard", "part")
        layout = rows.select("document", "block", "size").limit(0)
        new_files = self._write_files(partitioned, layout.schema)
        self._store.save({"layout": layout, "files": _add_first_slot(new_files)})

    def read(self) -> DataFrame:
        """Read documents with ``size``, ``shard`` and ``slot`` (consecutive from 0 per shard)."""
        rows = self._scan(self._store.read("files"))
        metadata = {
            "size": col("size"),
            "shard": col("shard"),
            "slot": expr("first_slot + rank"),
        }
        names = rows.schema["document"].dataType.names
        columns = {
            name: col("document")[name]
            for name in names
            if name.lower() not in metadata
        } | metadata
        return rows.select(*(column.alias(name) for name, column in columns.items()))

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(
            sorted(self._store.read("files").groupBy("shard").sum("n_bytes").collect())
        )

    def even_capacities(self, n_shards: int) -> dict[int, int]:
        """Return the smallest equal capacities that fit the corpus in shards 0 to ``n_shards - 1``."""
        return dict.fromkeys(
            range(n_shards), -(-sum(self.sizes().values()) // n_shards)
        )

    def reshard(
        self,
        capacities: Mapping[int, int],
        cost: Callable[[int, int], int] | None = None,
    ) -> ReshardResult:
        """Rebalance the corpus to new capacities in bytes, as closely as block granularity allows.

        Shards without a capacity are drained. See :func:`plan_transfers` for ``cost``.
        """
        sizes = self.sizes()
        transfers = plan_transfers(sizes, capacities, cost)
        if not transfers:
            return ReshardResult([], 0, 0)
        files = self._store.read("files")
        source_rows = self._scan(
            files.filter(col("shard").isin({transfer.giver for transfer in transfers}))
        )
        max_block_bytes = sum(sizes.values()) / len(capacities) / 2
        block_sizes = source_rows.groupBy("shard", "block").agg(
            F.sum("size").alias("n_bytes")
        )
        oversized = materialize(
            block_sizes.filter(col("n_bytes") > max_block_bytes), "huge-blocks"
        )

        def add_slice(rows: DataFrame) -> DataFrame:
            slice_id = expr(
                f"if(n_bytes IS NULL, 0, int((first_slot + rank) % {_SLICES}))"
            )
            return lookup_join(rows, oversized, ["shard", "block"]).withColumn(
                "slice", slice_id
            )

        blocks = [
            Block(*row)
            for row in add_slice(source_rows).groupBy(*_BLOCK_KEY).sum("size").collect()
        ]
        assignments = pick_blocks(blocks, transfers, capacities)
        move_records = [(*block[:3], target) for block, target in assignments.items()]
        moves = self._table(move_records, "shard int, block int, slice int, taker int")

        rows_to_move = lookup_join(add_slice(source_rows), moves, _BLOCK_KEY).filter(
            "taker IS NOT NULL"
        )
        affected_files = materialize(
            rows_to_move.select("file").distinct(), "affected-files"
        ).rows
        # Each affected file becomes one new part per shard, numbered after all existing parts.
        next_part = files.agg(F.max("part")).first()[0] + 1
        renumbered = files.join(affected_files, "file").withColumn(
            "part", next_part + row_number().over(Window.orderBy("shard", "first_slot"))
        )
        rows_to_rewrite = lookup_join(
            add_slice(self._scan(renumbered)), moves, _BLOCK_KEY
        )
        rows_to_rewrite = rows_to_rewrite.withColumn(
            "shard", coalesce("taker", "shard")
        )
        new_files = self._write_files(
            rows_to_rewrite, self._store.read("layout").schema
        )
        unchanged_files = files.join(affected_files, "file", "left_anti").drop(
            "first_slot"
        )
        self._store.save(
            {"files": _add_first_slot(unchanged_files.unionByName(new_files))}
        )
        return ReshardResult(
            transfers,
            sum(block.n_bytes for block in assignments),
            affected_files.count(),
        )

    def _table(self, rows: list[tuple], schema: str) -> MeasuredTable:
        return materialize(create_local_df(self._spark, rows, schema), "blocks")

    def _scan(self, files: DataFrame) -> DataFrame:
        """Read the given manifest entries, adding each row's ``file`` and row index (``rank``)."""
        paths = [
            f"{self._store.path}/{file}" for (file,) in files.select("file").collect()
        ]
        rows = self._spark.read.schema(self._store.read("layout").schema).parquet(
            *paths
        )
        with_metadata = rows.select(
            "*",
            _relative_file_path().alias("file"),
            expr("_metadata.row_index AS rank"),
        )
        return lookup_join(
            with_metadata, MeasuredTable(files.drop("n_rows", "n_bytes")), ["file"]
        )

    def _write_files(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Write a new directory partitioned by ``shard`` and ``part``; return its manifest entries."""
        output_dir = f"{self._store.path}/{unique_name('rows')}"
        sorted_rows = rows.sortWithinPartitions("shard", "part", "block", "rank")
        writer = sorted_rows.select("shard", "part", *schema.names).write
        writer.partitionBy("shard", "part").parquet(output_dir)
        partitioned_schema = (
            StructType(schema.fields[:]).add("shard", "integer").add("part", "long")
        )
        return (
            self._spark.read.schema(partitioned_schema)
            .parquet(output_dir)
            .select(_relative_file_path().alias("file"), "shard", "part", "size")
            .groupBy("file", "shard", "part")
            .agg(count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
        )


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    cost: Callable[[int, int], int] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that bring every shard within its capacity.

    Leaving data in place is free; moving a byte costs ``cost(source, target)``, 1 by default.
    """
    if sum(capacities.values()) < sum(sizes.values()):
        raise ValueError("The new shards are too small for the corpus")
    sources = [
        shard for shard, size in sizes.items() if size > capacities.get(shard, 0)
    ]
    targets = [
        shard
        for shard, capacity in capacities.items()
        if capacity > sizes.get(shard, 0)
    ]
    routes = [(source, target) for source in sources for target in targets]
    arcs = [
        Arc(
            ("old", source),
            ("new", target),
            sizes[source],
            cost(source, target) if cost else 1,
        )
        for source, target in routes
    ]
    for shard, size in sizes.items():
        arcs += [
            Arc(SOURCE, ("old", shard), size),
            Arc(("old", shard), ("new", shard), size),
        ]
    arcs += [
        Arc(("new", shard), SINK, capacity) for shard, capacity in capacities.items()
    ]
    return [
        Transfer(*route, flow)
        for route, flow in zip(routes, min_cost_flow(arcs))
        if flow
    ]


def pick_blocks(
    blocks: Sequence[Block],
    transfers: Sequence[Transfer],
    capacities: Mapping[int, int],
) -> dict[Block, int]:
    """Select blocks to satisfy the transfers and map each one to its target shard."""
    blocks_by_shard: dict[int, list[Block]] = defaultdict(list)
    for block in sorted(blocks):
        blocks_by_shard[block.shard].append(block)
    assignments: dict[Block, int] = {}
    pending_bytes: Counter[int] = Counter()

    def assign_block(block: Block, target: int) -> None:
        assignments[block] = target
        pending_bytes[target] -= block.n_bytes

    for source, target, n_bytes in transfers:
        pending_bytes[target] += n_bytes
        skipped = []
        while blocks_by_shard[source] and len(skipped) < _MAX_SKIPPED_BLOCKS:
            block = blocks_by_shard[source].pop()
            if block.n_bytes <= pending_bytes[target]:
                assign_block(block, target)
            else:
                skipped.append(block)
        blocks_by_shard[source] += reversed(skipped)

    # Also move blocks left over from rounding if the target would overflow by less than the source
    # does now, or if the source is being drained.
    for source, remaining in blocks_by_shard.items():
        excess_bytes = sum(block.n_bytes for block in remaining) - capacities.get(
            source, 0
        )
        is_draining = not capacities.get(source)
        for block in reversed(
            remaining if is_draining else remaining[-_MAX_SKIPPED_BLOCKS:]
        ):
            [(target, available_bytes)] = pending_bytes.most_common(1)
            if is_draining or max(block.n_bytes - available_bytes, 0) < excess_bytes:
                assign_block(block, target)
                excess_bytes -= block.n_bytes
    return assignments


def _add_first_slot(files: DataFrame) -> DataFrame:
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("part", "file")
    )
    return files.withColumn("first_slot", cumulative_rows - col("n_rows"))


def _relative_file_path() -> Column:
    """Return each row's file path relative to the corpus directory."""
    return substring_index("_metadata.file_path", "/", -4)
