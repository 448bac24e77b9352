"""Stateful streaming aggregations that upsert each micro-batch's changes into a table."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from riskloom.features.customers import CUSTOMER_KEYS, amount_agg_exprs
from riskloom.features.events import prepare, filter_valid_time
from riskloom.features.sessions import DISTINCT_COUNT_COLUMNS
from riskloom.functions.clock import start_of_hour
from riskloom.functions.numeric import or_zero, total
from riskloom.schema import AMOUNT, EVENT_TIME
from riskloom.streaming.job import StreamJob
from riskloom.streaming.tables import UpsertTable


class RunningAggregate(StreamJob):
    """Maintains one row per ``keys``. Map-side partial aggregation keeps hot keys cheap."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate prepared events with valid timestamps by ``keys``."""

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        stream_writer = self.aggregate(
            filter_valid_time(prepare(raw_events))
        ).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self.table.add)

    def result(self) -> DataFrame:
        return self.table.read()


class CustomerProfiles(RunningAggregate):
    """Amount statistics and latest event time per customer."""

    keys = CUSTOMER_KEYS

    def aggregate(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.keys).agg(
            *amount_agg_exprs(), F.max(EVENT_TIME).alias("last_time")
        )


class HourlyRisk(RunningAggregate):
    """Event count, total amount and device risk signals per hourly window and channel."""

    keys = ("window_start", "channel_indicator_type")

    def aggregate(self, events: DataFrame) -> DataFrame:
        windowed_events = events.withColumn(
            "window_start", start_of_hour(col(EVENT_TIME))
        )
        return windowed_events.groupBy(*self.keys).agg(
            count("*").alias("num_events"),
            total(AMOUNT).alias("sum_amt"),
            expr("count_if(phone_voip_call_state = 1) AS n_voip"),
            expr("count_if(web_rdp_connection = 1) AS n_rdp"),
            expr("count_if(device_system_version IS NULL) AS n_device_missing"),
        )


class SessionProfiles(RunningAggregate):
    """Event count, amounts, duration and distinct counts per session. Sessions never time out."""

    keys = ("file_no", "session_id")

    def aggregate(self, events: DataFrame) -> DataFrame:
        # collect_set holds distinct codes, not events, so state stays small even for large sessions.
        amount = or_zero(AMOUNT)
        return events.groupBy(*self.keys).agg(
            count("*").alias("session_num_events"),
            F.sum(amount).alias("session_sum_amt"),
            F.max(amount).alias("session_max_amt"),
            (F.max(EVENT_TIME) - F.min(EVENT_TIME))
            .cast("long")
            .alias("session_duration"),
            *(
                expr(
                    f"size(collect_set({source})) + bigint(any({source} IS NULL)) AS {name}"
                )
                for name, source in DISTINCT_COUNT_COLUMNS.items()
            ),
        )
