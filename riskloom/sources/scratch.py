"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, and lets each later reader scan
only the columns it needs.
"""

from __future__ import annotations

import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskloom.sources.folders import Folder, unique_name
from riskloom.sources.sizes import MeasuredTable

# Thread-local Spark property that holds the directory of the innermost scratch scope.
_SCOPE_PROPERTY = "riskloom.scratchScope"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path on shared storage.

    The path is deleted when the enclosing scratch scope exits, or on application exit if unscoped.
    """
    return f"{_current_scratch_dir(spark)}/{unique_name(purpose)}"


def application_scratch_folder(spark: SparkSession) -> Folder:
    """Return the application-level scratch directory, which outlives all scratch scopes."""
    context = spark.sparkContext
    return Folder(context, _application_folder(context, _checkpoint_dir(spark)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits.

    Use this for work whose output is persisted elsewhere, such as a streaming micro-batch.
    """
    context = spark.sparkContext
    outer_scope_dir = context.getLocalProperty(_SCOPE_PROPERTY)
    with Folder(context, _current_scratch_dir(spark)).temporary_subfolder(
        "scope"
    ) as scope_dir:
        context.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard-compressed writer tuned for large numeric tables.

    Dictionary encoding is disabled for double columns. Sums and means rarely repeat except in
    adjacent rows, which Zstandard already handles, so a dictionary only adds an index per value.
    """
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in double_cols
    }
    return rows.write.options(compression="zstd", **encoding_options)


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Collection[str] = (),
    compact: bool = False,
) -> MeasuredTable:
    """Write ``rows`` to a scratch table and read it back, with ``partition_by`` columns last."""
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    writer = compact_writer(rows) if compact else rows.write
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return MeasuredTable(spark.read.schema(rows.schema).parquet(path))


def _current_scratch_dir(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or application_scratch_folder(spark).path
    )


def _checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _application_folder(context: SparkContext, checkpoint_dir: str) -> str:
    return Folder(context, checkpoint_dir).subfolder_until_exit("riskloom")
