"""Frequency encoding and rare-value flags for categorical columns and column pairs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, get, lit, max_by, when

from riskloom.features.rowwise import add_calendar
from riskloom.operators.families import (
    TABLE_NAME_COL,
    KeySets,
    TableFamily,
    key_columns,
)
from riskloom.operators.lookup import Join, lookup_join
from riskloom.operators.quantiles import contains_quantile, with_ranks
from riskloom.operators.running import PRECEDING_ROWS, SlicedWindow, Sum
from riskloom.schema import EVENT_KEY
from riskloom.sources.sizes import MeasuredTable, TableSize, size_aggregates

# Key columns of each frequency table. The table name is also the name of the resulting feature.
SINGLE_KEYS: KeySets = {
    "mcc_freq": ("mcc_code",),
    "event_desc_freq": ("event_desc",),
    "event_type_freq": ("event_type_nm",),
    "channel_freq": ("channel_indicator_type",),
    "subchannel_freq": ("channel_indicator_sub_type",),
    "currency_freq": ("currency_iso_cd",),
    "pos_freq": ("pos_cd",),
    "accept_lang_freq": ("accept_language",),
    "browser_lang_freq": ("browser_language",),
    "timezone_freq": ("timezone",),
    "os_freq": ("operating_system_type",),
}
PAIR_KEYS: KeySets = {
    "event_type_hour_freq": ("event_type_nm", "hour"),
    "mcc_channel_freq": ("mcc_code", "channel_indicator_type"),
    "mcc_timezone_freq": ("mcc_code", "timezone"),
    "os_channel_freq": ("operating_system_type", "channel_indicator_type"),
    "mcc_currency_freq": ("mcc_code", "currency_iso_cd"),
}
FREQUENCY_KEYS: KeySets = {**SINGLE_KEYS, **PAIR_KEYS}

# A key is rare if its count is strictly below this quantile of its table's counts.
RARE_QUANTILE = 0.05


def rare_flag_names(key_sets: KeySets = FREQUENCY_KEYS) -> list[str]:
    return [f"{'_'.join(keys)}_is_rare" for keys in key_sets.values()]


def count_keys(
    logs: Mapping[str, DataFrame], key_sets: KeySets = FREQUENCY_KEYS
) -> TableFamily:
    """Count rows per key across the prepared logs, treating null as a regular value.

    The measures are ``freq`` and ``first_split``, the first log that contains the key.
    """
    indexed_logs = [
        add_calendar(log).selectExpr(*key_columns(key_sets), f"{log_index} AS log_no")
        for log_index, log in enumerate(logs.values())
    ]
    return TableFamily.aggregate(
        reduce(DataFrame.union, indexed_logs),
        key_sets,
        count("*").alias("freq"),
        get(lit(list(logs)), F.min("log_no")).alias("first_split"),
    )


def merge_counts(older: TableFamily, newer: TableFamily) -> TableFamily:
    """Merge the counts of two sets of logs without rescanning either set."""
    combined = older.stacked.withColumn("is_older", lit(True)).unionByName(
        newer.stacked.withColumn("is_older", lit(False))
    )
    merged = combined.groupBy(TABLE_NAME_COL, *older.slots).agg(
        F.sum("freq").alias("freq"),
        max_by("first_split", "is_older").alias("first_split"),
    )
    return older.with_rows(merged)


class _FrequencyTableStats(NamedTuple):
    size: TableSize
    threshold: int


class FrequencyModel:
    """Fitted frequency tables used to encode events."""

    def __init__(self, counts: TableFamily, rare_quantile: float = RARE_QUANTILE):
        self.counts = counts
        self.rare_quantile = rare_quantile
        self._facts: dict[str, _FrequencyTableStats] = {}

    @classmethod
    def fit(
        cls, logs: Mapping[str, DataFrame], key_sets: KeySets = FREQUENCY_KEYS
    ) -> FrequencyModel:
        """Compute all frequency tables in a single pass over the prepared logs."""
        return cls(count_keys(logs, key_sets).materialize())

    def to_frame(self) -> DataFrame:
        """Return all tables stacked: ``model``, ``key1`` and ``key2`` as strings, plus measures."""
        return self.counts.as_text("model", "key1", "key2")

    def summary(self) -> DataFrame:
        """Return each table's size, frequency range, rare threshold and rare key and row counts."""
        stacked = self.counts.stacked
        # N rows yield fewer than sqrt(2 N) distinct counts, so these groups are always small.
        freq_histogram = (
            stacked.groupBy(TABLE_NAME_COL, "freq")
            .agg(*size_aggregates(stacked))
            .selectExpr(
                TABLE_NAME_COL,
                "freq",
                "n_bytes",
                "n_rows AS n_keys",
                "n_rows * freq AS n_rows",
            )
        )
        freq_window = SlicedWindow.over_small_groups(
            freq_histogram, [TABLE_NAME_COL], col("freq")
        )
        ranked = with_ranks(freq_window, col("n_keys")).with_running(
            {
                "keys_below": Sum(col("n_keys"), PRECEDING_ROWS),
                "rows_below": Sum(col("n_rows"), PRECEDING_ROWS),
            }
        )
        at_threshold = contains_quantile(self.rare_quantile)
        return ranked.rows.groupBy(col(TABLE_NAME_COL).alias("model")).agg(
            F.sum("n_keys").alias("n_keys"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_rows").alias("total_freq"),
            F.min("freq").alias("min_freq"),
            F.max("freq").alias("max_freq"),
            F.max(when(at_threshold, col("freq"))).alias("threshold"),
            F.max(when(at_threshold, col("keys_below"))).alias("n_rare_keys"),
            F.max(when(at_threshold, col("rows_below"))).alias("n_rare_rows"),
        )

    def rare_keys(self) -> DataFrame:
        """Return the rows of :meth:`to_frame` for rare keys, with their table's ``threshold``."""
        # One row per table, so this is always safe to broadcast.
        thresholds = broadcast(self.summary().select("model", "threshold"))
        return self.to_frame().join(thresholds, "model").filter("freq < threshold")

    def encode(self, events: DataFrame) -> DataFrame:
        """Add each table's count and rare flag."""
        return self.add_rare_flags(self.add_counts(events))

    def add_counts(self, events: DataFrame, join: Join = lookup_join) -> DataFrame:
        """Add each table's count, or null for a null or unseen key. Some keys require ``hour``.

        A table is broadcast only if its measured size is within the broadcast limit.
        """
        self.measure()
        for name, keys in self.counts.key_sets.items():
            counts = self.counts.table(name).selectExpr(*keys, f"freq AS {name}")
            table = MeasuredTable(counts, self._facts[name].size)
            events = join(events, table, keys, weight=name, spread_by=EVENT_KEY)
        return events

    def add_rare_flags(self, events_with_counts: DataFrame) -> DataFrame:
        """Derive the rare flags from the count columns. A null or unseen key is not rare."""
        self.measure()
        flag_exprs = [
            f"if({name} < {self._facts[name].threshold}, 1, 0) AS {flag}"
            for name, flag in zip(
                self.counts.key_sets, rare_flag_names(self.counts.key_sets)
            )
        ]
        return events_with_counts.selectExpr("*", *flag_exprs)

    def measure(self) -> FrequencyModel:
        """Eagerly compute and cache each table's size and rare threshold ahead of encoding."""
        if not self._facts:
            stats = dict.fromkeys(
                self.counts.key_sets, _FrequencyTableStats(TableSize(0, 0), threshold=0)
            )
            for row in (
                self.summary()
                .select("model", "n_keys", "n_bytes", "threshold")
                .collect()
            ):
                stats[row.model] = _FrequencyTableStats(
                    TableSize(row.n_keys, row.n_bytes), row.threshold
                )
            self._facts = stats
        return self
