"""Tests for quantiles, lookup joins, table families and ROC AUC."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from riskloom.features.events import attach_labels
from riskloom.operators.families import TableFamily
from riskloom.operators.lookup import lookup_join
from riskloom.operators.quantiles import describe, describe_by_group
from riskloom.operators.ranking import roc_auc
from riskloom.schema import EVENT_KEY
from riskloom.session import MAX_BROADCAST_BYTES
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import materialize
from tests.settings import physical_plan, settings


def test_quartiles_are_never_interpolated(spark):
    df = create_local_df(
        spark, [(1, None), (2, None), (3, None), (4, None)], "a int, b int"
    )
    actual = {r.statistic: (r.a, r.b) for r in describe(df, ["a", "b"]).collect()}
    assert [actual[name][0] for name in ("min", "25%", "50%", "75%", "max")] == [
        1,
        2,
        3,
        3,
        4,
    ]
    assert (actual["count"], actual["null_count"]) == ((4, 0), (0, 4))
    assert {actual[name][1] for name in ("mean", "std", "min", "50%", "max")} == {None}


def test_describe_empty_input_returns_zero_counts_and_null_statistics(spark):
    actual = dict(describe(spark.range(0), ["id"]).collect())
    assert {name: value for name, value in actual.items() if value is not None} == {
        "count": 0,
        "null_count": 0,
    }
    assert len(actual) == 9


def test_medians_of_sliced_groups_are_exact(spark, at_scale):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-40, 90) for _ in range(size)] for size in (1, 2, 300, 301)
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    stats_df = describe_by_group(
        create_local_df(spark, rows, "key int, value int"), ["key"], "value"
    )
    assert {r.key: r.median for r in stats_df.collect()} == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, at_scale):
    rng = random.Random(4)
    rows = [(0, rng.randrange(60) / 60, int(rng.random() < 0.3)) for _ in range(200)]
    positives, negatives = (
        [score for _, score, target in rows if target == label] for label in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    df = create_local_df(
        spark, [*rows, (1, 0.5, 1)], "key int, score double, target int"
    )
    actual = {r.key: r.auc for r in roc_auc(df, ["key"]).collect()}
    assert actual == {0: pytest.approx(statistics.mean(pair_scores)), 1: None}


def test_table_family_distinguishes_null_keys_from_other_grouping_sets(spark):
    df = create_local_df(
        spark, [("x", 1), ("x", None), (None, None)], "text string, number int"
    )
    key_sets = {
        "by_text": ["text"],
        "by_number": ["number"],
        "by_both": ["text", "number"],
    }
    family = TableFamily.aggregate(df, key_sets, F.count("*").alias("n"))
    tables = {name: family.table(name) for name in key_sets}
    assert tables["by_both"].dtypes == [
        ("text", "string"),
        ("number", "int"),
        ("n", "bigint"),
    ]
    assert dict(tables["by_number"].collect()) == {1: 1, None: 2}
    combined_df = TableFamily.from_tables(key_sets, tables).as_text(
        "name", "first", "second"
    )
    assert set(map(tuple, combined_df.filter("name <> 'by_number'").collect())) == {
        ("by_text", "x", None, 2),
        ("by_text", None, None, 1),
        ("by_both", "x", "1", 1),
        ("by_both", "x", None, 1),
        ("by_both", None, None, 1),
    }


def test_broadcast_threshold_accounts_for_string_sizes(spark):
    lookup_df = spark.range(200).selectExpr(
        "concat(repeat('x', 3000), id) AS key", "id AS found"
    )
    df = lookup_df.select("key")
    for limit, strategy in ((10**6, "BroadcastHashJoin"), (10**5, "SortMergeJoin")):
        with settings(spark, {MAX_BROADCAST_BYTES: limit}):
            assert strategy in physical_plan(
                lookup_join(df, materialize(lookup_df, "long"), ["key"])
            )


@pytest.mark.parametrize("null_safe", [False, True])
def test_large_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, at_scale, null_safe
):
    key_expr = "CASE WHEN id < 4000 THEN NULL WHEN id < 8000 THEN -1 ELSE id END AS key"
    df = spark.range(10_000).selectExpr("id", key_expr)
    lookup_table = materialize(df.filter("id <> 9999").groupBy("key").count(), "counts")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df,
            lookup_table,
            ["key"],
            null_safe=null_safe,
            weight="count",
            spread_by=["id"],
        )
        actual = joined_df.select("count", spark_partition_id()).collect()
    expected = (
        {4000: 8000, 1: 1999, None: 1}
        if null_safe
        else {4000: 4000, 1: 1999, None: 4001}
    )
    assert Counter(count for count, _ in actual) == expected
    assert max(Counter(partition for _, partition in actual).values()) < 3000


def large_lookup(events, labels):
    lookup_table = materialize(labels.withColumn("n_rows", lit(50_000)), "labels")
    return lookup_join(
        events, lookup_table, EVENT_KEY, weight="n_rows", spread_by=EVENT_KEY
    )


@pytest.mark.parametrize("join", [attach_labels, large_lookup])
def test_aqe_splits_join_partition_skewed_by_duplicate_keys(spark, at_scale, join):
    events = spark.range(60_000, numPartitions=8).selectExpr(
        "id div 50000 AS customer_id",
        "if(id < 50000, 0, id) AS event_id",
        "xxhash64(id) AS bulk",
    )
    labels = spark.range(100).selectExpr(
        "id AS customer_id", "id * 2 AS event_id", "1 AS target"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, skew_join_conf):
        labelled_df = join(events, labels)
        assert labelled_df.toArrow()["target"].null_count == 10_000
    assert "SortMergeJoin(skew=true)" in physical_plan(labelled_df)
