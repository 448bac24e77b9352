"""Queries that replay a data directory's logs through the streaming jobs, with restarts.

Each returns the job's final result, which is independent of batching and arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.events import filter_labelled, filter_valid_time
from riskloom.features.inputs import read_prepared
from riskloom.plans.model_stores import ensure_frequency_model, ensure_target_encoder
from riskloom.schema import HISTORY_SPLITS
from riskloom.session import run_concurrently
from riskloom.sources.logs import read_labels, read_log, read_logs, union_logs
from riskloom.sources.scratch import scratch_path
from riskloom.sources.store import Store
from riskloom.streaming.aggregates import CustomerProfiles, HourlyRisk, SessionProfiles
from riskloom.streaming.fraud_rate import LiveFraudRate
from riskloom.streaming.inbox import replay
from riskloom.streaming.ingestion import EncodedEvents, LiveFrequencyModel, PreparedLog
from riskloom.streaming.job import StreamJob
from riskloom.streaming.velocity import LiveVelocity


def stream_prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming train log rows to typed columns and write each row exactly once."""
    return _replay(spark, PreparedLog, read_log(spark, data_dir, "train"))


def stream_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 16 frequency tables from the three history logs, unioned into one stream."""
    history = union_logs(read_logs(spark, data_dir, HISTORY_SPLITS)).drop("split")
    return _replay(spark, LiveFrequencyModel, history)


def stream_encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming test events with models that were fitted and saved beforehand."""
    history = read_prepared(spark, data_dir, HISTORY_SPLITS)
    labelled = filter_labelled(
        filter_valid_time(history["train"]), read_labels(spark, data_dir)
    )
    frequencies, encoder = run_concurrently(
        spark,
        lambda: ensure_frequency_model(
            Store(spark, scratch_path(spark, "frequency")), history
        ),
        lambda: ensure_target_encoder(
            Store(spark, scratch_path(spark, "encoder")), labelled
        ),
    )
    job = partial(EncodedEvents, frequencies=frequencies, encoder=encoder)
    return _replay(spark, job, read_log(spark, data_dir, "test"))


def stream_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain velocity features for each test event, recomputing them as late events arrive."""
    return _replay(spark, LiveVelocity, read_log(spark, data_dir, "test"))


def stream_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running amount statistics for each customer in the train log."""
    return _replay(spark, CustomerProfiles, read_log(spark, data_dir, "train"))


def stream_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event count, amounts, duration and distinct counts per train log session."""
    return _replay(spark, SessionProfiles, read_log(spark, data_dir, "train"))


def stream_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor train log event count, total amount and device risk signals per channel and hour."""
    return _replay(spark, HourlyRisk, read_log(spark, data_dir, "train"))


def stream_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming labels to incoming events and maintain the fraud rate per event type."""
    raw_events = read_log(spark, data_dir, "train")
    labels = read_labels(spark, data_dir)
    return _replay(spark, LiveFraudRate, raw_events, labels)


def _replay(
    spark: SparkSession,
    job: Callable[[SparkSession, str], StreamJob],
    *tables: DataFrame,
) -> DataFrame:
    return replay(partial(job, spark, scratch_path(spark, "stream")), tables)
