"""Helpers for comparing a Spark result against its query's reference SQL definition."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.definitions import load_sql_definition
from riskloom.schema import SPLITS

TABLES = (*(f"txn_{split}" for split in SPLITS), "txn_labels")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(load_sql_definition(name), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            row_index, values = next(pair for pair in pairs if pair[1][0] != pair[1][1])
            raise AssertionError(
                f"{name}: {values} in {actual.slice(row_index, 1).to_pylist()}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to mask rounding error."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in table.column_names if name not in float_cols}
    keys |= {name: table[name].cast(pa.float32(), safe=False) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
