"""Read and number Parquet rows in their stored order."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.operators.lookup import lookup_join
from riskloom.sources.scratch import materialize

_MAX_SCANS = 2_000


def scan_in_order(df: DataFrame) -> DataFrame | None:
    """Return a Parquet scan with its partitions in file name order, without a shuffle.

    By default, Spark reads the largest file first. Each file adds a branch to the plan, so this
    returns None if there are too many files, and the caller must sort instead.
    """
    paths = sorted(map(unquote, df.inputFiles()))
    if len(paths) > _MAX_SCANS:
        return None
    scans = [df.sparkSession.read.schema(df.schema).parquet(path) for path in paths]
    return _balanced_union(scans) if scans else df


def number_stored_rows(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of a Parquet scan from 1 per key, in file name order.

    Each data file must hold a single key. Only per-file row counts are shuffled, not the rows.
    """
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place_in_file"
    )
    file_window = Window.partitionBy(*keys).orderBy("_file")
    row_offset = F.sum("count").over(file_window) - col("count")
    counts_df = indexed_df.groupBy(*keys, "_file").count()
    offsets = materialize(
        counts_df.select(*keys, "_file", row_offset.alias("_offset")), "offsets"
    )
    return lookup_join(indexed_df, offsets, [*keys, "_file"]).select(
        *df.columns, expr("_offset + _place_in_file + 1").alias(output_col)
    )


def _balanced_union(scans: Sequence[DataFrame]) -> DataFrame:
    """Union the scans as a balanced tree, because Spark reanalyses both sides of each union."""
    mid = len(scans) // 2
    return (
        _balanced_union(scans[:mid]).union(_balanced_union(scans[mid:]))
        if mid
        else scans[0]
    )
