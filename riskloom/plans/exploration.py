"""Exploratory data analysis job that writes twelve reports for a labelled event log."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom.features.events import attach_labels, prepare, filter_valid_time
from riskloom.features.timeline import add_gaps
from riskloom.reports import profiles
from riskloom.reports.fraud_rates import (
    fraud_rate_by,
    fraud_rate_by_time_unit,
    rate_by_signal,
)
from riskloom.session import map_concurrently
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.store import OutputMetadata, Store


class ReportSpec(NamedTuple):
    """A function that builds a report from the labelled raw log, and the report's key columns."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


def _gap_by_class(log: DataFrame) -> DataFrame:
    return profiles.gap_by_class(
        add_gaps(filter_valid_time(prepare(log)), first_gap=None)
    )


# Reports with the most stages come first, so that the others run concurrently with them.
REPORTS = {
    "gap_by_class": ReportSpec(_gap_by_class, ("target",)),
    "describe_customers": ReportSpec(profiles.describe_customers, ("statistic",)),
    "describe_amount": ReportSpec(profiles.describe_amount, ("statistic",)),
    "amount_by_class": ReportSpec(profiles.amount_by_class, ("target",)),
    "table_profile": ReportSpec(profiles.table_profile, ("column_name",)),
    "null_counts": ReportSpec(profiles.null_counts, ("column_name",)),
    "class_balance": ReportSpec(profiles.class_balance, ("target",)),
    "fraud_rate_by_mcc": ReportSpec(
        lambda log: fraud_rate_by(log, "mcc_code"), ("mcc_code",)
    ),
    "fraud_rate_by_event_type": ReportSpec(
        lambda log: fraud_rate_by(log, "event_type_nm"), ("event_type_nm",)
    ),
    "fraud_rate_by_hour": ReportSpec(
        lambda log: fraud_rate_by_time_unit(prepare(log), "hour"), ("hour",)
    ),
    "fraud_rate_by_weekday": ReportSpec(
        lambda log: fraud_rate_by_time_unit(prepare(log), "weekday"), ("weekday",)
    ),
    "fraud_rate_by_flag": ReportSpec(rate_by_signal, ("flag", "value")),
}


def write_exploration_reports(
    store: Store, log: DataFrame, labels_df: DataFrame
) -> None:
    """Build all ``REPORTS`` from a raw log and write each to its own table.

    The labels are joined once; each report then scans only the columns it needs from the result.
    """
    with scratch_scope(store.spark):
        labelled_df = materialize(attach_labels(log, labels_df), "labelled-log").rows

        def write_report(name: str) -> OutputMetadata:
            return store.write({name: REPORTS[name].build(labelled_df)})[name]

        store.commit(map_concurrently(store.spark, write_report, REPORTS))


def read_exploration_metrics(store: Store) -> DataFrame:
    """Read all metrics in long format: ``report``, ``key1``, ``key2``, ``metric``, ``value``."""
    return reduce(
        DataFrame.union, (_unpivot_metrics(name, store.read(name)) for name in REPORTS)
    )


def _unpivot_metrics(name: str, report_df: DataFrame) -> DataFrame:
    keys = REPORTS[name].keys
    key1, key2 = (*keys, "NULL")[:2]
    metrics = [
        f"'{field.name}', double(`{field.name}`)"
        for field in report_df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    return report_df.selectExpr(
        f"'{name}' AS report",
        f"string({key1}) AS key1",
        f"string({key2}) AS key2",
        f"stack({len(metrics)}, {', '.join(metrics)}) AS (metric, value)",
    )
