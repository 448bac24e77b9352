"""Base class for streaming jobs, covering triggers and the output and checkpoint directory."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The source name under which a store records its stream's last committed batch ID.
STREAM = "stream"


def discard_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink.

    Spark checkpoints a stream's state only if the batch is consumed.
    """
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """A streaming job over raw rows that resumes from its checkpoint when given the same folder.

    A batch that was in progress when the job stopped is reprocessed on restart, so every job's
    batch writes are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if it is unset, process available rows and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""
