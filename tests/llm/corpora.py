"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sources.literals import create_local_df

_WORDS = [
    "".join(syllables)
    for syllables in product("ka lo mi nu pe ra si tö".split(), repeat=3)
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    document text_hash node cluster component stays kept count size shard slot block part rank file
    score predicted spans fingerprint pattern draw copies col item_id n_matched n_tokens row start
    host path rule verdict _metadata _salt _hot _twin_doc_id
""".split()


def prose(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n"),
    (5, prose(5)),
    (5, prose(6)),
    (None, prose(7)),
    (None, None),
    (-(2**63), "a"),
    (2**63 - 1, "naïve ß İ 𝒳 😀 日本語 \x00 <|endoftext|> <s>"),
    (6, prose(8, 60_000)),
    (7, "x" * 20_000),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first (ID) column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
