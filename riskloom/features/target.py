"""Target encoding: represent each category value by its fraud rate among labelled events.

:class:`TargetEncoder` computes the plain rate. On training rows, that rate includes the row's own
label, causing target leakage, especially for rare values. The ``encode_*`` functions use only
other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, try_divide, when

from riskloom.functions.clock import to_seconds
from riskloom.functions.numeric import flag, or_zero
from riskloom.operators.copies import (
    DUPLICATE_INDEX,
    DUPLICATE_COUNT,
    collapse_duplicates,
    expand_duplicates,
)
from riskloom.operators.families import (
    TABLE_NAME_COL,
    TableFamily,
    single_column_key_sets,
)
from riskloom.operators.lookup import Join, lookup_join
from riskloom.operators.running import (
    PRECEDING_ROWS,
    PRECEDING_RANGE,
    UNBOUNDED_FRAME,
    WindowFrame,
    SlicedWindow,
    Sum,
)
from riskloom.schema import EVENT_KEY, EVENT_TIME
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable, TableSize, size_aggregates

# Categorical columns that are target-encoded by default.
TARGET_ENCODED_COLUMNS = (
    "mcc_code",
    "event_type_nm",
    "channel_indicator_type",
    "pos_cd",
)

# Weight of the prior (the global fraud rate) in a smoothed rate, as a pseudo-count of events.
SMOOTHING = 50


def encoding_names(categories: Sequence[str] = TARGET_ENCODED_COLUMNS) -> list[str]:
    return [f"{category}_te" for category in categories]


def smoothed_rate(
    n_fraud: Column, n_labelled: Column, prior: Column, smoothing: float
) -> Column:
    """Return the fraud rate with additive smoothing towards ``prior``."""
    return try_divide(n_fraud + prior * smoothing, n_labelled + smoothing)


class TargetEncoder:
    """Target encoder storing ``n_labelled`` and ``n_fraud`` per category value, including null.

    ``prior`` is the fraud rate of all labelled events, or None if there are none.
    """

    def __init__(self, counts: TableFamily):
        self.counts = counts
        table_stats = counts.stacked.groupBy(TABLE_NAME_COL).agg(
            *size_aggregates(counts.stacked), F.sum("n_labelled"), F.sum("n_fraud")
        )
        totals = table_stats.collect()
        self.n_labelled, self.n_fraud = totals[0][-2:] if totals else (0, 0)
        self.prior: float | None = self.n_fraud / self.n_labelled if totals else None
        self._sizes = {
            row[TABLE_NAME_COL]: TableSize(row.n_rows, row.n_bytes) for row in totals
        }

    @classmethod
    def fit(
        cls, labelled: DataFrame, categories: Sequence[str] = TARGET_ENCODED_COLUMNS
    ) -> TargetEncoder:
        """Count labels for all categories in one pass over events with a non-null ``target``."""
        counts = TableFamily.aggregate(
            labelled.filter("target IS NOT NULL"),
            single_column_key_sets(categories),
            count("*").alias("n_labelled"),
            F.sum("target").alias("n_fraud"),
        )
        return cls(counts.materialize())

    @property
    def fits_broadcast(self) -> bool:
        """Whether every lookup table can be broadcast, so that encoding needs no shuffle."""
        return all(
            self._table(category).fits_broadcast for category in self.counts.key_sets
        )

    def to_frame(self, smoothing: float = SMOOTHING) -> DataFrame:
        """Return each category value as a string with its raw and smoothed fraud rates."""
        prior = lit(self.prior).cast("double")
        n_fraud = col("n_fraud")
        n_labelled = col("n_labelled")
        return self.counts.as_text("feature", "value").select(
            "feature",
            "value",
            n_labelled,
            (n_fraud / n_labelled).alias("target_mean"),
            prior.alias("prior"),
            smoothed_rate(n_fraud, n_labelled, prior, smoothing).alias(
                "target_smoothed"
            ),
        )

    def encode(
        self, events: DataFrame, smoothing: float = 0, join: Join = lookup_join
    ) -> DataFrame:
        """Add each category's fraud rate. Null and unseen values fall back to the prior."""
        prior = lit(self.prior).cast("double")
        rate = smoothed_rate(col("n_fraud"), col("n_labelled"), prior, smoothing)
        categories = list(self.counts.key_sets)
        for category, name in zip(categories, encoding_names(categories)):
            with_counts = self.join_counts(events, category, join=join)
            events = with_counts.withColumn(name, coalesce(rate, prior)).drop(
                *self.counts.measures
            )
        return events

    def join_counts(
        self,
        events: DataFrame,
        category: str,
        null_safe: bool = False,
        join: Join = lookup_join,
    ) -> DataFrame:
        """Join ``n_labelled`` and ``n_fraud`` onto events, using ``category`` as the join key."""
        table = self._table(category)
        return join(
            events,
            table,
            [category],
            null_safe=null_safe,
            weight="n_labelled",
            spread_by=EVENT_KEY,
        )

    def _table(self, category: str) -> MeasuredTable:
        return MeasuredTable(
            self.counts.table(category), self._sizes.get(category, TableSize(0, 0))
        )


def encode_expanding(
    labelled: DataFrame,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return each labelled event's key, target and smoothed fraud rates over preceding events.

    Events are ordered by customer, time and ``event_id``. Only events with the same category value
    count, with null treated as its own value. The first event for each value is encoded as null.
    """
    # Collapse duplicates into one weighted row so they have the same order for all categories.
    deduplicated = materialize(
        collapse_duplicates(
            labelled.select(*EVENT_KEY, EVENT_TIME, "target", *categories)
        ),
        "labelled",
    )
    weight = col(DUPLICATE_COUNT)
    target = col("target")
    duplicate_index = col(DUPLICATE_INDEX)
    prior = deduplicated.rows.agg(F.sum(weight * target) / F.sum(weight)).scalar()
    running_counts = SlicedWindow.over(
        deduplicated.rows.withColumn("_seconds", to_seconds(col(EVENT_TIME))),
        keys=(),
        clock=col("customer_id"),
        tiebreak=["_seconds", "event_id"],
    ).with_running(_label_counts(categories, weight, weight * target, PRECEDING_ROWS))

    def encode_category(category: str) -> Column:
        n_labelled = col(f"_labelled_{category}") + duplicate_index
        n_fraud = col(f"_fraud_{category}") + duplicate_index * target
        return when(
            n_labelled > 0, smoothed_rate(n_fraud, n_labelled, prior, smoothing)
        )

    encoded = expand_duplicates(running_counts.rows).select(
        *EVENT_KEY, target, *map(encode_category, categories)
    )
    return encoded.toDF(*EVENT_KEY, "target", *encoding_names(categories))


def encode_past_only(
    events: DataFrame,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return each event's key and smoothed fraud rates over strictly earlier events.

    Unlabelled events are encoded too. Rates use all customers' labelled events with the same
    category value, with null treated as its own value.
    """
    projected = materialize(
        events.select(*EVENT_KEY, EVENT_TIME, "target", *categories), "events"
    )
    target = col("target")
    prior = projected.rows.agg(avg(target)).scalar()
    past_label_counts = _label_counts(
        categories, flag(target.isNotNull()), target, PRECEDING_RANGE
    )
    time_window = SlicedWindow.over(
        projected.rows, (), to_seconds(col(EVENT_TIME)), EVENT_KEY
    )
    running_counts = time_window.with_running(past_label_counts)
    encodings = [
        smoothed_rate(
            col(f"_fraud_{category}"), col(f"_labelled_{category}"), prior, smoothing
        )
        for category in categories
    ]
    return running_counts.rows.select(*EVENT_KEY, *encodings).toDF(
        *EVENT_KEY, *encoding_names(categories)
    )


def encode_by_other_customers(
    events: DataFrame,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return each event's key and smoothed fraud rates over other customers' labelled events.

    Fraud occurs in bursts, so row-level leave-one-out encoding would still leak the label through
    neighbouring events. The prior is the other customers' overall fraud rate, and the encoding is
    null if they have no labels. Null is treated as its own category value.
    """
    projected = materialize(
        events.select(*EVENT_KEY, "target", *categories), "events"
    ).rows
    encoder = TargetEncoder.fit(projected, categories)
    target = col("target")
    prior = expr(
        f"try_divide({encoder.n_fraud} - _fraud, {encoder.n_labelled} - _labelled)"
    )
    is_labelled = flag(target.isNotNull())
    customer_counts = _label_counts(categories, is_labelled, target, UNBOUNDED_FRAME)
    customer_counts |= {
        "_labelled": Sum(is_labelled, UNBOUNDED_FRAME),
        "_fraud": Sum(target, UNBOUNDED_FRAME),
    }
    customer_window = SlicedWindow.over(projected, ["customer_id"], col("event_id"))
    df = customer_window.with_running(customer_counts).rows
    for category, name in zip(categories, encoding_names(categories)):
        n_fraud = or_zero("n_fraud") - col(f"_fraud_{category}")
        n_labelled = or_zero("n_labelled") - col(f"_labelled_{category}")
        df = encoder.join_counts(df, category, null_safe=True).select(
            *df.columns,
            smoothed_rate(n_fraud, n_labelled, prior, smoothing).alias(name),
        )
    return df.select(*EVENT_KEY, *encoding_names(categories))


def _label_counts(
    categories: Sequence[str], n_labelled: Column, n_fraud: Column, frame: WindowFrame
) -> dict[str, Sum]:
    counts = {}
    for category in categories:
        counts[f"_labelled_{category}"] = Sum(n_labelled, frame, by=(category,))
        counts[f"_fraud_{category}"] = Sum(n_fraud, frame, by=(category,))
    return counts
