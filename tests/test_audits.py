"""Tests for auditing logs that are too large for a single task."""

from riskloom.reports.audits import audit_logs
from riskloom.reports.queries import input_audit
from riskloom.session import TASK_ROWS
from tests.compare import assert_matches_definition
from tests.logs import make_raw_log, row
from tests.settings import physical_plan, settings


def test_audit_scales_partitions_with_row_count_and_counts_timestamp_ties(spark):
    tied_rows = [row(i % 100, "2024-01-01 10:00:00", customer_id=0) for i in range(300)]
    unique_rows = [row(i, "2024-01-01 10:00:00", customer_id=i) for i in range(1, 301)]
    with settings(spark, {TASK_ROWS: 50}):
        audit = audit_logs({"train": make_raw_log(spark, tied_rows + unique_rows)})
    assert ", 12), REPARTITION_BY_NUM" in physical_plan(audit)
    assert tuple(audit.select("n_rows", "n_repeated", "n_tied").first()) == (
        600,
        200,
        300,
    )


def test_multi_partition_audit_matches_sql_definition(spark, mixed_logs):
    with settings(spark, {TASK_ROWS: 400}):
        assert_matches_definition(
            input_audit(spark, mixed_logs), "input_audit", mixed_logs
        )
