"""Streaming jobs that reuse the batch transformations to cast, count and encode incoming events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from riskloom.features.events import prepare
from riskloom.features.frequency import FrequencyModel, count_keys, rare_flag_names
from riskloom.features.rowwise import (
    CALENDAR_FEATURES,
    DEVICE_FLAGS,
    add_calendar,
    add_device_flags,
    add_log_amount,
)
from riskloom.features.target import TargetEncoder, encoding_names
from riskloom.operators.lookup import end_join_chain
from riskloom.schema import EVENT_KEY, EVENT_TIME, LOG_SCHEMA
from riskloom.streaming.job import STREAM, StreamJob
from riskloom.streaming.tables import SumTable


class PreparedLog(StreamJob):
    """Writes each row exactly once, with typed columns, to Parquet partitioned by ``file_no``."""

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        stream_writer = (
            prepare(raw_events).writeStream.format("parquet").partitionBy("file_no")
        )
        return stream_writer.option("path", f"{self.folder}/rows")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")


class LiveFrequencyModel(StreamJob):
    """Maintains the 16 frequency tables incrementally. Each batch writes only its own counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = SumTable(spark, f"{folder}/frequency", ["freq"])

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        return prepare(raw_events).writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(
            count_keys({STREAM: batch_df}).stacked.drop("first_split"), batch_id
        )

    def model(self) -> FrequencyModel:
        """Snapshot the current counts as a frequency model that later batches do not affect."""
        empty_df = prepare(self.spark.read.schema(LOG_SCHEMA).parquet())
        count_tables = count_keys({STREAM: empty_df}).with_rows(self.counts.read())
        return FrequencyModel(count_tables.materialize())

    def result(self) -> DataFrame:
        return self.model().to_frame()


class EncodedEvents(StreamJob):
    """Adds all stateless features to incoming events, using two pre-fitted models.

    Rows are written to ``rows/status=encoded``, or to ``rows/status=rejected`` if they have no
    valid timestamp. A single sink commits both partitions atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frequencies: FrequencyModel,
        encoder: TargetEncoder,
    ):
        super().__init__(spark, folder)
        self.frequencies = frequencies
        self.encoder = encoder

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        status = when(isnull(EVENT_TIME), "rejected").otherwise("encoded")
        encoded_df = (
            add_calendar(prepare(raw_events))
            .transform(self.frequencies.add_counts)
            .transform(end_join_chain)
            .transform(self.frequencies.add_rare_flags)
            .transform(self.encoder.encode)
            .transform(add_log_amount)
            .transform(add_device_flags)
            .withColumn("status", status)
        )
        stream_writer = encoded_df.writeStream.format("parquet").partitionBy("status")
        return stream_writer.option("path", f"{self.folder}/rows")

    def result(self) -> DataFrame:
        """Return the key and feature columns of the encoded events."""
        key_sets = self.frequencies.counts.key_sets
        return self._stored("encoded").select(
            *EVENT_KEY,
            *CALENDAR_FEATURES,
            "log_amt",
            *DEVICE_FLAGS,
            *key_sets,
            *rare_flag_names(key_sets),
            *encoding_names(list(self.encoder.counts.key_sets)),
        )

    def rejected(self) -> DataFrame:
        return self._stored("rejected").select(*LOG_SCHEMA.names)

    def _stored(self, status: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows").filter(
            col("status") == status
        )
