"""Tests for drift detection on high-cardinality features."""

from unittest.mock import patch

import numpy as np

from riskloom.reports import drift
from riskloom.sources.scratch import materialize


def ks_distance(baseline, current):
    baseline, current = (
        np.sort(values.fillna(-np.inf)) for values in (baseline, current)
    )
    points = np.concatenate([baseline, current])
    ecdfs = [
        np.searchsorted(values, points, "right") / len(values)
        for values in (baseline, current)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_ks_distance_is_exact_without_materializing_every_value(spark):
    def make_features(start, n_rows, shift):
        return spark.range(start, start + n_rows).selectExpr(
            f"hash(id) / 1e6 + {shift} AS moved",
            "if(id % 5 = 0, NULL, hash(id, 1) / 1e3) AS alike",
            f"1e9 + id % 100 + {shift} / 10 AS in_one_bin",
        )

    baseline = make_features(0, 30_000, 0)
    current = make_features(30_000, 20_000, 300)
    row_counts = {}

    def materialize_spy(df, table_name, **kwargs):
        materialized = materialize(df, table_name, **kwargs)
        row_counts[table_name] = materialized.n_rows
        return materialized

    actual = dict(drift.feature_drift(baseline, current, baseline.columns).collect())
    baseline_pdf = baseline.toPandas()
    current_pdf = current.toPandas()
    assert actual == {
        name: ks_distance(baseline_pdf[name], current_pdf[name])
        for name in baseline.columns
    }
    with patch.object(drift, "materialize", materialize_spy):
        drift.feature_drift(
            baseline, current.selectExpr("moved / 3 AS moved"), ["moved"]
        )
    assert row_counts["values"] < 5_000
