"""Tests that a restarted feature run reuses saved results."""

from unittest.mock import patch

from riskloom.features.assembly import BehaviourAggregates
from riskloom.plans.feature_run import FeatureRun
from riskloom.schema import HISTORY_SPLITS
from tests.logs import make_labels, make_raw_log, row


def test_saved_aggregates_are_reused_only_if_they_cover_requested_files(
    spark, tmp_path
):
    log_df = make_raw_log(spark, [row(i, file_no=i) for i in (1, 2, 3)])
    logs = dict.fromkeys(HISTORY_SPLITS, log_df)
    labels = make_labels(spark, [(1, 1, 1)])

    def get_aggregated_files(file_numbers):
        behaviour = FeatureRun(logs, labels, str(tmp_path))._behaviour(
            "train", file_numbers
        )
        return sorted(r.file_no for r in behaviour.files.rows.collect())

    with patch.object(
        BehaviourAggregates, "of", wraps=BehaviourAggregates.of
    ) as aggregate_spy:
        assert (get_aggregated_files([1, 2]), aggregate_spy.call_count) == ([1, 2], 1)
        assert (get_aggregated_files([2]), aggregate_spy.call_count) == ([1, 2], 1)
        assert (get_aggregated_files([3]), aggregate_spy.call_count) == ([3], 2)
        assert (get_aggregated_files([2]), aggregate_spy.call_count) == ([2], 3)
