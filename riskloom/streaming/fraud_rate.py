"""Fraud rates computed from an event stream and a label stream, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide
from pyspark.sql.streaming import DataStreamWriter

from riskloom.schema import EVENT_KEY
from riskloom.streaming.job import StreamJob
from riskloom.streaming.tables import SumTable

_COUNT_COLUMNS = ("n_rows", "n_verdicts", "n_fraud_verdicts")


class LiveFraudRate(StreamJob):
    """Row count, labelled row count and fraud rate among labelled rows, per event type.

    A stream-stream join would keep every duplicate row in state and emit it once per label.
    Instead, both streams are aggregated into three counts per event. Each micro-batch then updates
    the stored totals by the delta between each changed event's current and previous contribution,
    so its cost does not grow with the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, category: str = "event_type_nm"
    ):
        super().__init__(spark, folder)
        self.category = category
        self.totals = SumTable(
            spark, f"{folder}/rates", ["len", "n_labelled", "n_fraud"]
        )

    def writer(self, raw_events: DataFrame, labels: DataFrame) -> DataStreamWriter:
        event_rows = raw_events.selectExpr(*EVENT_KEY, self.category, "1L", "0L", "0L")
        label_rows = labels.selectExpr(*EVENT_KEY, "NULL", "0L", "1L", "bigint(target)")
        increments = event_rows.union(label_rows).toDF(
            *EVENT_KEY, self.category, *_COUNT_COLUMNS
        )
        counts = increments.groupBy(*EVENT_KEY).agg(
            F.max(self.category).alias(self.category),
            *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
        )
        # The sink also receives the increments and subtracts them to recover the pre-batch counts.
        combined = counts.selectExpr("*", "false AS is_new").union(
            increments.selectExpr("*", "true")
        )
        return combined.writeStream.outputMode("update").foreachBatch(
            self.update_totals
        )

    def update_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        event_counts = batch_df.groupBy(*EVENT_KEY).agg(
            F.max(self.category).alias(self.category),
            *(expr(f"sum(if(is_new, 0, {c})) AS {c}_now") for c in _COUNT_COLUMNS),
            *(
                expr(f"sum(if(is_new, -{c}, {c})) AS {c}_before")
                for c in _COUNT_COLUMNS
            ),
        )
        deltas = (
            event_counts.filter("n_rows_now > 0")
            .groupBy(self.category)
            .agg(
                F.sum(_row_count_delta("n_rows")).alias("len"),
                F.sum(_row_count_delta("n_verdicts")).alias("n_labelled"),
                F.sum(_row_count_delta("n_fraud_verdicts")).alias("n_fraud"),
            )
        )
        self.totals.add(deltas, batch_id)

    def result(self) -> DataFrame:
        rate = try_divide("n_fraud", "n_labelled")
        return self.totals.read().withColumn("fraud_rate", rate).drop("n_fraud")


def _row_count_delta(count_col: str) -> Column:
    """Return the change in an event's contribution: all its rows count once ``count_col`` > 0."""
    return expr(
        f"if({count_col}_now > 0, n_rows_now, 0) - if({count_col}_before > 0, n_rows_before, 0)"
    )
