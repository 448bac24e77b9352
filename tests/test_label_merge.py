"""Tests for merging labels into sorted tables without unnecessary re-sorting."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.plans.label_merge import _update_targets
from riskloom.schema import EVENT_TIME
from riskloom.session import MAX_BROADCAST_BYTES
from riskloom.sources.store import Store
from tests.logs import make_labels
from tests.settings import settings, written_plans


@pytest.mark.parametrize("limit", [10**8, 0], ids=["few changes", "many changes"])
def test_update_targets_preserves_sort_order(spark, tmp_path, limit):
    # Make later part files larger so that Spark would read them first by default.
    ids_df = spark.range(0, 4000, 1, 4).filter("id % 1000 < 10 + id div 1000 * 300")
    time_expr = f"TIMESTAMP_NTZ '2024-01-01 00:00:00' AS {EVENT_TIME}"
    id_exprs = ("id AS customer_id", "id AS event_id", "1 AS file_no")
    features = ids_df.selectExpr(*id_exprs, time_expr, "0 AS target")
    store = Store(spark, str(tmp_path / "train features"))
    store.save({"1": features})
    labels = make_labels(spark, [(3, 3, 1), (3001, 3001, 1), (5, 5, 0)])
    with settings(spark, {MAX_BROADCAST_BYTES: limit}), written_plans() as plans:
        _update_targets(store, labels)
    parts = map(pq.read_table, sorted(Path(store.location("1")).glob("part-*")))
    actual = [
        (row["event_id"], row["target"]) for part in parts for row in part.to_pylist()
    ]
    assert actual == [(row.id, int(row.id in (3, 3001))) for row in ids_df.collect()]
    assert any("rangepartitioning" in plan for plan in plans) == (limit == 0)
