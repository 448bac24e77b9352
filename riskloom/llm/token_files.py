"""Read and write a tokenized corpus as flat binary files that training jobs can memory-map.

Each range partition of document ids is written as one part with three little-endian files::

    <part>.tokens     token ids of all its documents: uint16, or uint32 for a larger vocabulary
    <part>.offsets    uint64: each document's start offset in the part, then the final end offset
    <part>.doc_ids    int64: non-null document ids (documents with null ids are stored first)

The ``manifest`` Parquet table lists the parts in order. Its ``token_base`` is the prefix sum of the
part lengths, so a document's position in the corpus is that base plus its offset. Each task attempt
uses a unique file name and the manifest is written last, so orphaned files from a lost executor
are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from riskloom.llm.arrays import to_list_array
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    add_row_position,
)
from riskloom.llm.vocabularies import BATCH_BYTES, Vocabulary, broadcast_vocabulary
from riskloom.llm.workers import ship_package, text_batches
from riskloom.session import shuffle_partitions
from riskloom.sources.folders import Folder
from riskloom.sources.scratch import materialize

_PART_SCHEMA = "part long, name string, id_type string, n_documents long, n_tokens long"
_SUFFIXES = ("tokens", "offsets", "doc_ids")
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not already contain a manifest and must be accessible to pyarrow on every
    executor. At most one part is written per shuffle partition.

    Null or empty text is stored as just ``end_id``. Null document ids sort first, ties are broken
    by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = Folder(spark.sparkContext, path)
    if "manifest" in folder.children():
        raise FileExistsError(f"{path} already holds token files")
    ship_package(spark)
    folder.create()
    vocabulary = broadcast_vocabulary(spark, tokenizer_file)
    texts = documents.select(
        *document_key(), make_valid_utf8(text_or_empty()).alias("text")
    )
    parts = (
        add_row_position(texts, *DOCUMENT_KEY)
        .repartitionByRange(shuffle_partitions(spark), *DOCUMENT_KEY, "place")
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(partial(_write_part, folder.uri, vocabulary, end_id), _PART_SCHEMA)
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    token_base = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    manifest = materialize(parts, "token-parts").rows.withColumn(
        "token_base", token_base
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or binary (packed little-endian uint32) if ``as_bytes`` is set.
    """
    ship_package(spark)
    folder = Folder(spark.sparkContext, path).uri

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(folder, part, as_bytes)

    ids_type = "binary" if as_bytes else "array<int>"
    return (
        spark.read.parquet(f"{path}/manifest")
        .repartition(shuffle_partitions(spark), "part")
        .mapInArrow(
            read_parts, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )
    )


def _write_part(
    folder: str,
    vocabulary: Callable[[], Vocabulary],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}"
    id_type = "<u2" if max(vocabulary().n_ids - 1, end_id) < 1 << 16 else "<u4"
    filesystem, root = _resolve_filesystem(folder)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{root}/{name}.{suffix}")
            )
            for suffix in _SUFFIXES
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            for texts in text_batches(batch["text"], BATCH_BYTES):
                ids, sizes = vocabulary().encode(texts)
                token_file.write(
                    np.insert(ids.astype(id_type), np.cumsum(sizes), end_id)
                )
                offset_file.write(
                    (n_tokens + np.cumsum(sizes + 1, dtype=np.int64)).astype("<u8")
                )
                n_documents += len(texts)
                n_tokens += len(ids) + len(texts)
    metadata = {
        "name": name,
        "id_type": id_type,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), **metadata}])


def _read_part(folder: str, part: dict, as_bytes: bool) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    open_file = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    id_type = np.dtype(part["id_type"])
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(open_file(f"{root}/{part['name']}.{suffix}"))
            for suffix in _SUFFIXES
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        non_null_doc_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
        null_doc_ids = pa.nulls(part["n_documents"] - len(non_null_doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_doc_ids, non_null_doc_ids])
        batch_boundaries = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_READ)) + 1
        for start, end in pairwise([0, *batch_boundaries, len(doc_ids)]):
            sizes = np.diff(offsets[start : end + 1])
            buffer = token_file.read_buffer(sizes.sum() * id_type.itemsize)
            ids = np.frombuffer(buffer, id_type, sizes.sum()).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": part["token_base"] + offsets[start:end],
                    "n_tokens": sizes,
                    "ids": (
                        _to_binary_array(ids, sizes)
                        if as_bytes
                        else to_list_array(ids, sizes)
                    ),
                }
            )


def _to_binary_array(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(ids, np.cumsum(sizes)[:-1])], pa.binary()
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)
