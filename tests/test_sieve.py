"""Tests for Bloom filter joins against label tables that are too large to broadcast."""

import pytest

from riskloom.features.events import attach_labels, filter_labelled
from riskloom.operators.sieve import MAY_MATCH, mark_bloom_filter_matches
from riskloom.session import MAX_BROADCAST_BYTES
from riskloom.sources.sizes import MeasuredTable
from tests.settings import settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_table = MeasuredTable(
        spark.range(-10_000, 10_000, 10).selectExpr("int(id) AS id")
    )
    marked_df = mark_bloom_filter_matches(
        spark.range(-10_000, 10_000), lookup_table, ["id"]
    )
    candidate_ids = {r.id for r in marked_df.filter(MAY_MATCH).collect()}
    assert (
        candidate_ids >= set(range(-10_000, 10_000, 10)) and len(candidate_ids) < 2_500
    )


@pytest.mark.parametrize("limit", [0, 500])
def test_bloom_filter_join_preserves_duplicate_events_and_uses_max_label(spark, limit):
    events = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS customer_id", "id % 300 AS event_id"
    )
    labels = events.filter("event_id % 5 = 0").selectExpr(
        "*", "explode(array(0, 1)) AS target"
    )

    def collect_join_results():
        joined_dfs = (attach_labels(events, labels), filter_labelled(events, labels))
        return [df.sort("event_id").collect() for df in joined_dfs]

    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        bloom_results = collect_join_results()
    assert bloom_results == collect_join_results() and list(
        map(len, bloom_results)
    ) == [600, 80]
