"""Test helpers for overriding Spark session config and inspecting physical plans."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskloom.session import HOT_GROUP_ROWS, MAX_BROADCAST_BYTES

# Slice even small groups as hot keys, and treat every lookup table as too large to broadcast.
LARGE_SCALE_CONF = {HOT_GROUP_ROWS: 8, MAX_BROADCAST_BYTES: 0}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles whose schema includes ``column``, at the top level or nested in a struct."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    n_shuffles = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        n_shuffles += (
            node.nodeName() == "Exchange" and f'"{column}"' in node.schema().json()
        )
    return n_shuffles


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the block, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans
