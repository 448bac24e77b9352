"""Deterministic log sampling, for fitting a model quickly on a subset of the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.operators.running import SlicedWindow

ROWS_PER_FILE = 1_000_000


def first_rows_per_file(
    logs: DataFrame,
    limit: int = ROWS_PER_FILE,
    file_keys: Sequence[str] = ("split", "file_no"),
) -> DataFrame:
    """Return each export file's first ``limit`` rows in arrival order, numbered in ``row_no``.

    ``event_id`` defines arrival order, so the sample does not depend on physical row order.
    """
    window = SlicedWindow.over(
        logs, file_keys, col("event_id"), tiebreak=["customer_id"]
    )
    return window.first_rows(limit, number="row_no")
