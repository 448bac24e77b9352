"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import riskloom
from riskloom.sources.folders import unique_name
from riskloom.sources.scratch import application_scratch_folder

# Small enough that the arrays built from one batch of text fit in the CPU cache.
SMALL_BATCH_BYTES = 256 * 1024
# Per-row overhead added to the text size, so batches of very short texts are also bounded.
_BYTES_PER_ROW = 256
_ROWS_PER_OUTPUT_BATCH = 10_000
# Each task holds several off-heap copies of an Arrow batch; Spark's default batch limit is 64 MB.
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * 1024 * 1024


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there.

    Also lowers the Arrow batch size limit, unless it is already set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    root = Path(riskloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = application_scratch_folder(spark)
    name = f"{unique_name(root.name)}.zip"
    folder.publish_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[list[str]]:
    """Yield consecutive batches of roughly ``batch_bytes``, never splitting an individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    ):
        yield texts[start:end].to_pylist()


def map_texts(
    spark: SparkSession,
    text_col: Column,
    func: Callable[[list[str]], pa.Array],
    result_type: str,
    batch_bytes: int = SMALL_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF. ``text_col`` must not contain nulls."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in text_batches(texts, batch_bytes)]
        )

    return arrow_udf(apply, result_type)(make_valid_utf8(text_col))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its output rows. The caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many groups per batch, which is efficient for tiny groups.
    """

    def apply(records: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(records, itemgetter(*keys)):
            yield from func(list(group))

    return map_records(df.repartition(*keys).sortWithinPartitions(*keys), apply, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's records and return its output rows."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in batch.to_pylist())
        while chunk := list(islice(results, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(apply, schema)
