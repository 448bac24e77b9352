"""Helpers for building document keys and joining operator results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from riskloom.operators.lookup import lookup_join
from riskloom.sources.sizes import MeasuredTable

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def add_row_position(df: DataFrame, *content_cols: str) -> DataFrame:
    """Add ``place``, a unique row id that lets a shuffle distribute duplicate rows.

    Each partition is first sorted by ``content_cols``, which identify a row's content, so a retried
    task assigns the same ids regardless of input order.
    """
    return df.sortWithinPartitions(*content_cols).withColumn(
        "place", monotonically_increasing_id()
    )


def pack_documents(documents: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid name collisions, and add ``columns``."""
    return documents.select(struct("*").alias("document"), *columns)


def join_document_results(documents: DataFrame, results: MeasuredTable) -> DataFrame:
    """Join ``results`` (one row per document key) onto the output of :func:`pack_documents`."""
    return lookup_join(
        pack_documents(documents, *document_key()),
        results,
        DOCUMENT_KEY,
        null_safe=True,
    )
