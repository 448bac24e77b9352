"""Tests for Parquet compression of output and intermediate tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from riskloom.sources.scratch import materialize
from riskloom.sources.store import OUTPUT_COL, Store


def test_compact_tables_use_zstd_and_skip_dictionary_encoding_for_doubles(
    spark, tmp_path
):
    df = spark.range(0, 500, 1, 1).selectExpr(
        "id % 2 AS code", "double(id % 2) AS mean"
    )
    store = Store(spark, str(tmp_path), compact=True)
    store.save({"whole": df})
    store.commit(store.write_divided(df.selectExpr("*", f"'divided' AS {OUTPUT_COL}")))
    paths = (
        store.read().inputFiles()
        + materialize(df, "rows", compact=True).rows.inputFiles()
    )
    assert len(paths) == 3
    for path in paths:
        code_meta, mean_meta = map(
            pq.read_metadata(urlparse(path).path).row_group(0).column, (0, 1)
        )
        assert code_meta.compression == mean_meta.compression == "ZSTD"
        assert (code_meta.has_dictionary_page, mean_meta.has_dictionary_page) == (
            True,
            False,
        )
