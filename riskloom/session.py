"""Spark session setup, library configuration and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Groups of up to roughly this many rows are never split, as the overhead outweighs the benefit.
HOT_GROUP_ROWS = "spark.riskloom.hotGroupRows"
# Maximum measured, uncompressed size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES = "spark.riskloom.maxBroadcastBytes"
# Approximate maximum number of rows per sort or hash task.
TASK_ROWS = "spark.riskloom.taskRows"

_DEFAULTS = {
    HOT_GROUP_ROWS: 250_000,
    MAX_BROADCAST_BYTES: 64 * 1024 * 1024,
    TASK_ROWS: 250_000,
}
# Capped because the driver holds a few sampled keys per task. Above the cap, tasks get larger.
_MAX_TASKS = 10_000
_MAX_CONCURRENT_JOBS = 8
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on its time zone or ANSI mode."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Recording the Python call site of each column expression dominates planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One feature run generates more classes than the default 100-entry codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Streaming state never expires, so keep it off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that keeps task size bounded as the table grows.

    Spark sizes tasks by compressed bytes and never exceeds the configured shuffle partition count.
    """
    max_useful_tasks = math.ceil(
        4 * n_rows / max(get_setting(spark, HOT_GROUP_ROWS), 1)
    )
    required_tasks = min(math.ceil(n_rows / get_setting(spark, TASK_ROWS)), _MAX_TASKS)
    return max(min(shuffle_partitions(spark), max_useful_tasks), required_tasks, 1)


def with_shuffle_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Return a new session with the same config but ``n_partitions`` shuffle partitions.

    The original session is not modified.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that their Spark jobs share the cluster.

    Jobs inherit the caller's job group and scheduler pool. Results are returned in input order.
    If an action fails, the others still finish before its exception is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Apply ``action`` to each key using :func:`run_concurrently` and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` once and caches its result or exception.

    Concurrent callers block until the first call completes.
    """
    lock, future = Lock(), Future()

    def wrapper() -> Result:
        with lock:
            if not future.done():
                try:
                    future.set_result(action())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return wrapper
