"""Streaming velocity features (inter-event gap, last-day activity), recomputed on late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, floor
from pyspark.sql.streaming import DataStreamWriter

from riskloom.features.events import prepare, filter_valid_time
from riskloom.features.point_in_time import VELOCITY_FEATURES, add_velocity
from riskloom.functions.clock import DAY, from_seconds, to_seconds
from riskloom.operators.lookup import lookup_join
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.streaming.job import StreamJob, discard_batch
from riskloom.streaming.tables import AppendTable, UpsertTable


class LiveVelocity(StreamJob):
    """Maintains ``VELOCITY_FEATURES`` for every distinct event.

    Keeping events in streaming state would put a high-volume customer's whole history in one task.
    Instead, they are stored in a table partitioned by day, and the state holds only each customer's
    active days. A new row can affect its own day and the customer's next active day, which in turn
    depend on the preceding active day. Each batch reads only those days for the affected customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = AppendTable(spark, f"{folder}/history", divide_by="day")
        keys = [*EVENT_KEY, "day"]
        self.features = UpsertTable(spark, f"{folder}/features", keys, divide_by="day")

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        seconds = to_seconds(col(EVENT_TIME))
        events = filter_valid_time(prepare(raw_events)).select(
            *EVENT_KEY,
            seconds.alias("seconds"),
            floor(seconds / DAY).alias("day"),
            AMOUNT,
        )
        active_days = events.groupBy("customer_id").agg(
            collect_set("day").alias("active_days")
        )
        combined = events.unionByName(active_days, allowMissingColumns=True)
        return combined.writeStream.outputMode("update").foreachBatch(self.revise)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update history and features from a batch of events and per-customer ``active_days``."""
        # The features table is written last, so its commit marks the whole batch as complete.
        if self.features.has_batch(batch_id):
            discard_batch(batch_df)
            return
        with scratch_scope(self.spark):
            materialized_df = materialize(batch_df, "batch").rows
            events = materialized_df.filter("active_days IS NULL").drop("active_days")
            active_days = materialized_df.filter("active_days IS NOT NULL").select(
                "customer_id", "active_days"
            )
            self.history.add(events, batch_id)

            days_to_read = materialize(
                _find_days_to_read(events, active_days), "needed-days"
            )
            days = {
                day for (day,) in days_to_read.rows.select("day").distinct().collect()
            }
            history_df = self.history.read(days)
            join_keys = ["customer_id", "day"]
            joined_df = lookup_join(
                history_df,
                days_to_read,
                join_keys,
                weight="n_new",
                spread_by=["event_id"],
            )
            context_df = materialize(
                joined_df.filter("n_new IS NOT NULL"), "context"
            ).rows
            updated_features = (
                add_velocity(
                    context_df.withColumn(EVENT_TIME, from_seconds(col("seconds")))
                )
                .filter("seconds >= since")
                .select(*self.features.keys, *VELOCITY_FEATURES)
            )
            self.features.add(
                materialize(updated_features.distinct(), "revised").rows, batch_id
            )

    def result(self) -> DataFrame:
        return self.features.read().drop("day")


def _find_days_to_read(events: DataFrame, active_days: DataFrame) -> DataFrame:
    """Return the (customer, day) pairs to read, with ``since`` as the time to recompute from."""
    affected_days = events.groupBy("customer_id", "day").agg(
        F.min("seconds").alias("since"), count("*").alias("n_new")
    )
    adjacent_days_expr = """inline(array(
        struct(array_max(filter(active_days, other -> other < day)) AS day, NULL AS since),
        struct(day, since),
        struct(array_min(filter(active_days, other -> other > day)) AS day, since)
    ))"""
    return (
        affected_days.join(active_days, "customer_id")
        .selectExpr("customer_id", "n_new", adjacent_days_expr)
        .filter("day IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(F.min("since").alias("since"), F.max("n_new").alias("n_new"))
    )
