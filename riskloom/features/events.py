"""Parse raw log rows into typed events and attach their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from riskloom.functions.parsing import parse_time, parse_tinyint
from riskloom.operators.sieve import MAY_MATCH, mark_bloom_filter_matches
from riskloom.schema import EVENT_KEY, EVENT_TIME
from riskloom.sources.sizes import MeasuredTable

# Models are trained on labelled events before this date and evaluated on those on or after it.
HOLDOUT_START = "2024-05-01"


def prepare(log: DataFrame) -> DataFrame:
    """Parse the timestamp and root-access columns. Malformed values become null."""
    return log.withColumns(
        {
            EVENT_TIME: parse_time(col(EVENT_TIME)),
            "compromised": parse_tinyint(col("compromised")),
        }
    )


def filter_valid_time(prepared: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp. Only these count as events in a customer's history."""
    # Exploding a single-element array prevents Spark from inlining the parse expression into
    # the filter, which would parse every row twice.
    parsed_once = prepared.withColumn(EVENT_TIME, explode(array(EVENT_TIME)))
    return parsed_once.filter(col(EVENT_TIME).isNotNull())


def filter_invalid_time(prepared: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_time` drops."""
    return prepared.filter(col(EVENT_TIME).isNull())


def is_before(cutoff_date: str) -> Column:
    """Return a predicate for events before the start of ``cutoff_date`` (``yyyy-MM-dd``)."""
    return col(EVENT_TIME) < lit(cutoff_date).cast("timestamp_ntz")


def attach_labels(
    events: DataFrame, labels: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Add ``target`` to every row: 1 for fraud, 0 for legitimate, null if unlabelled.

    Set ``broadcast`` only after checking the size of the labels. If they are too large to
    broadcast, only rows that may have a label are shuffled, at the cost of scanning ``events``
    twice.
    """
    deduped_labels = (
        F.broadcast(deduplicate_labels(labels))
        if broadcast
        else deduplicate_labels(labels)
    )
    if broadcast or not _needs_prefilter(events, label_table := MeasuredTable(labels)):
        return _join_labels(events, deduped_labels, "left")
    candidates, unlabelled = _split_label_candidates(events, label_table)
    joined = _join_labels(candidates, deduped_labels, "left")
    return joined.unionByName(unlabelled, allowMissingColumns=True)


def filter_labelled(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return only the labelled rows, with their ``target``."""
    if _needs_prefilter(events, label_table := MeasuredTable(labels)):
        events, _ = _split_label_candidates(events, label_table)
    return _join_labels(events, deduplicate_labels(labels), "inner")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep one label per event key to prevent join fan-out. Fraud labels take precedence."""
    # Grouping on a struct keeps the join from reusing this shuffle. Otherwise, adaptive query
    # execution could not split the skewed join partition of a heavily duplicated event.
    grouped = labels.groupBy(struct(*EVENT_KEY).alias("operation"))
    return grouped.agg(F.max("target").alias("target")).select("operation.*", "target")


def _join_labels(events: DataFrame, deduped_labels: DataFrame, how: str) -> DataFrame:
    return events.join(deduped_labels, list(EVENT_KEY), how).select(
        events["*"], "target"
    )


def _needs_prefilter(events: DataFrame, labels: MeasuredTable) -> bool:
    return not (events.isStreaming or labels.rows.isStreaming or labels.fits_broadcast)


def _split_label_candidates(
    events: DataFrame, labels: MeasuredTable
) -> tuple[DataFrame, DataFrame]:
    """Split events with a Bloom filter into possibly labelled and definitely unlabelled rows."""
    flagged = mark_bloom_filter_matches(events, labels, EVENT_KEY)
    may_match = col(MAY_MATCH)
    return flagged.filter(may_match).drop(MAY_MATCH), flagged.filter(~may_match).drop(
        MAY_MATCH
    )
