"""Ranking metrics for fraud scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.functions.numeric import or_zero
from riskloom.operators.running import PRECEDING_ROWS, SlicedWindow, Sum
from riskloom.sources.scratch import materialize


def roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_fraud``, ``n_honest`` and ``auc`` per group from ``score`` and ``target``.

    ``auc`` is the exact fraction of (fraud, legitimate) pairs in which the fraud row scores higher,
    with ties counting as half. It is null if there are no pairs or no scores. It is computed from
    class counts per score, so the pairs are never materialized.
    """
    counts = materialize(
        scored_df.groupBy(*keys, "score").agg(
            expr("count_if(target = 1) AS n_fraud"),
            expr("count_if(target = 0) AS n_honest"),
        ),
        "scores",
    )
    score_window = SlicedWindow.over(counts.rows, keys, or_zero("score"))
    ranked = score_window.with_running(
        {"honest_below": Sum(col("n_honest"), PRECEDING_ROWS)}
    )
    u_statistic = (
        "sum(n_fraud * (honest_below + n_honest / 2)) FILTER (WHERE score IS NOT NULL)"
    )
    return ranked.rows.groupBy(*keys).agg(
        F.sum("n_fraud").alias("n_fraud"),
        F.sum("n_honest").alias("n_honest"),
        expr(f"try_divide({u_statistic}, double(sum(n_fraud)) * sum(n_honest)) AS auc"),
    )
