"""Daily totals per customer, updated incrementally as event logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskloom.functions.numeric import or_zero
from riskloom.schema import AMOUNT, EVENT_TIME
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.store import OUTPUT_COL, Store

DAILY_TOTALS_SCHEMA = "customer_id bigint, day date, num_events bigint, sum_amt double, max_amt double, n_loads int"


def upsert_daily_totals(store: Store, source: str, events_df: DataFrame) -> bool:
    """Merge events into the stored totals and return True, or False if ``source`` is already loaded.

    The table is partitioned into one output per month. A load rewrites only the months it has rows
    for, including late-arriving rows, and does not reread earlier logs.
    """
    if store.has_loaded(source):
        return False
    amount = or_zero(AMOUNT)
    month = expr("substring_index(string(day), '-', 2)")
    daily_groups = events_df.groupBy(
        "customer_id", col(EVENT_TIME).cast("date").alias("day")
    )
    with scratch_scope(store.spark):
        totals_df = materialize(
            daily_groups.agg(
                count("*").alias("num_events"),
                F.sum(amount).alias("sum_amt"),
                F.max(amount).alias("max_amt"),
                lit(1).alias("n_loads"),
            ),
            "days",
        ).rows
        affected_months_df = totals_df.select(month.alias(OUTPUT_COL)).filter(
            col(OUTPUT_COL).isin(store.names)
        )
        if stored_months := [
            name for (name,) in affected_months_df.distinct().collect()
        ]:
            totals_df = _aggregate_totals(
                totals_df.unionByName(store.read(*stored_months))
            )
        store.commit(
            store.write_divided(totals_df.withColumn(OUTPUT_COL, month)),
            loads={source: 0},
        )
    return True


def read_daily_totals(store: Store) -> DataFrame:
    return store.read(empty=DAILY_TOTALS_SCHEMA)


def _aggregate_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("customer_id", "day").agg(
        F.sum("num_events").alias("num_events"),
        F.sum("sum_amt").alias("sum_amt"),
        F.max("max_amt").alias("max_amt"),
        F.sum("n_loads").cast("int").alias("n_loads"),
    )
