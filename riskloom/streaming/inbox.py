"""Streaming reads from Parquet landing directories, and replay of stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.schema import EVENT_KEY
from riskloom.session import shuffle_partitions, with_shuffle_partitions
from riskloom.sources.folders import Folder
from riskloom.sources.scratch import scratch_path
from riskloom.sources.sizes import estimated_bytes
from riskloom.streaming.job import StreamJob

REPLAY_DELIVERIES = 3

_INPUT_BYTES_PER_STATE_PARTITION = 64 * 1024 * 1024


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: str | None = None,
) -> DataFrame:
    """Read Parquet files arriving under ``path``, including subdirectories, as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def replay(
    job_factory: Callable[[], StreamJob],
    tables: Sequence[DataFrame],
    n_deliveries: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Replay stored tables through a job, one stream per table, and return its result.

    This simulates the worst case the job must handle. Rows are hash-partitioned into deliveries
    regardless of event time, so most arrive late. After each delivery, the job stops and a new
    instance resumes from the checkpoint.
    """
    spark = _session_for_input_size(tables)
    staging_dirs, landing_dirs = [], []
    for table_index, table in enumerate(tables):
        staging_dirs.append(Folder(spark.sparkContext, scratch_path(spark, "outbox")))
        landing_dirs.append(Folder(spark.sparkContext, scratch_path(spark, "inbox")))
        delivery_col = pmod(xxhash64(*EVENT_KEY, lit(table_index)), lit(n_deliveries))
        staged_df = table.withColumn("delivery", delivery_col)
        staged_df.write.partitionBy("delivery").parquet(staging_dirs[-1].path)
        landing_dirs[-1].create()

    for delivery_index in range(n_deliveries):
        for staging_dir, landing_dir in zip(staging_dirs, landing_dirs):
            if (name := f"delivery={delivery_index}") in staging_dir.children():
                staging_dir.move_child(name, landing_dir)
        streams = [
            read_inbox(spark, folder.path, table.schema)
            for folder, table in zip(landing_dirs, tables)
        ]
        job_factory().start(*streams).awaitTermination()
    return job_factory().result()


def _session_for_input_size(tables: Sequence[DataFrame]) -> SparkSession:
    """Return a session with shuffle partitions capped according to the input size.

    Spark never coalesces state partitions and checkpoints each in every batch, so avoid idle ones.
    """
    spark = tables[0].sparkSession
    partitions_by_size = (
        sum(map(estimated_bytes, tables)) // _INPUT_BYTES_PER_STATE_PARTITION
    )
    n_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return (
        with_shuffle_partitions(spark, n_partitions)
        if n_partitions < shuffle_partitions(spark)
        else spark
    )
