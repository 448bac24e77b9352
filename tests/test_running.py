"""Tests comparing sliced windows with a brute-force reference under several kinds of data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.operators.copies import (
    DUPLICATE_INDEX,
    collapse_duplicates,
    expand_duplicates,
)
from riskloom.operators.running import (
    PRECEDING_ROWS,
    PRECEDING_RANGE,
    RANGE_THROUGH_CURRENT,
    UNBOUNDED_FRAME,
    WindowFrame,
    Max,
    Lag,
    SlicedWindow,
    Sum,
)
from riskloom.operators.slicing import SLICE_ID
from riskloom.session import HOT_GROUP_ROWS, MAX_BROADCAST_BYTES
from riskloom.sources.literals import create_local_df
from tests.settings import physical_plan, settings

CYCLE = 10
SCHEMA = "key int, tick bigint, id bigint, value bigint"


def generate_skewed_rows(seed):
    """Generate rows with regular keys and a hot null key that has many ties and duplicates."""
    rng = random.Random(seed)
    hot_keys = [None, None, None, 1, 1, 2]
    values = [None, -5, 0, 3, 70]
    rows = [
        (
            rng.choice([*hot_keys, 100 + i]),
            rng.randrange(-25, 45),
            i,
            rng.choice(values),
        )
        for i in range(150)
    ]
    rows += [(None, 13, 1000 + i, rng.choice(values)) for i in range(50)]
    rows += [(None, 23, 1025, 4)] * 60 + rng.choices(rows, k=15)
    rng.shuffle(rows)
    return rows


def compute_expected_results(rows, offset):
    results = []
    for key in {key for key, *_ in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])
        non_null = [(tick, value) for _, tick, _, value in group if value is not None]
        for i, record in enumerate(group):
            preceding = [value for tick, value in non_null if tick < record[1]]
            through_current = [value for tick, value in non_null if tick <= record[1]]
            results.append(
                (
                    *record,
                    sum(value or 0 for *_, value in group[:i]),
                    sum(preceding),
                    sum(through_current),
                    sum(
                        value for tick, value in non_null if tick <= record[1] - offset
                    ),
                    len(group),
                    max(preceding, default=None),
                    max(through_current, default=None),
                    group[i - 1][1] if i else None,
                    sum(other[3] == record[3] for other in group[:i]),
                )
            )
    return Counter(results)


@pytest.mark.parametrize(
    ("seed", "hot_rows", "cycle"),
    [(1, 10**6, CYCLE), (2, 8, None), (3, 8, CYCLE), (4, 8, 1), (5, 140, CYCLE)],
)
@pytest.mark.parametrize(
    "limit", [10**8, 0], ids=["broadcast carries", "riding carries"]
)
def test_running_aggregates_match_brute_force(spark, seed, hot_rows, cycle, limit):
    rows = generate_skewed_rows(seed)
    value = col("value")
    offset = 2 * CYCLE if cycle else 1
    with settings(spark, {HOT_GROUP_ROWS: hot_rows, MAX_BROADCAST_BYTES: limit}):
        df = create_local_df(spark, rows, SCHEMA)
        window = SlicedWindow.over(df, ["key"], col("tick"), ["id"], cycle=cycle)
        actual = window.with_running(
            {
                "earlier_rows": Sum(value, PRECEDING_ROWS),
                "earlier_ticks": Sum(value, PRECEDING_RANGE),
                "through_tick": Sum(value, RANGE_THROUGH_CURRENT),
                "long_ago": Sum(value, WindowFrame(-offset)),
                "size": Sum(lit(1), UNBOUNDED_FRAME),
                "max_earlier": Max(value),
                "max_through": Max(value, include_tick=True),
                "previous": Lag(col("tick")),
                "same_before": Sum(lit(1), PRECEDING_ROWS, by=("value",)),
            }
        )
    assert window.is_sliced == (hot_rows < len(rows))
    assert Counter(map(tuple, actual.to_frame().collect())) == compute_expected_results(
        rows, offset
    )


@pytest.mark.parametrize(
    ("tick", "tie"),
    [("id", "id"), ("5L", "id"), ("5L", "7L")],
    ids=["hot group", "hot tick", "hot row"],
)
def test_hot_key_is_split_across_many_slices(spark, tick, tie):
    n_rows, is_hot = 30_000, "id < 10000"
    df = spark.range(n_rows).selectExpr(
        f"if({is_hot}, -1, id div 10) AS key",
        f"if({is_hot}, {tick}, id) AS tick",
        f"{tie} AS tie",
    )
    with settings(spark, {HOT_GROUP_ROWS: 1000}):
        window = SlicedWindow.over(df, ["key"], col("tick"), ["tie"], cycle=1000)
    sizes = (
        window.rows.groupBy("key", SLICE_ID)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert sizes[0] == n_rows
    assert sizes[1] < n_rows / 15


def test_first_rows_applies_limit_per_group(spark, at_scale):
    rows = generate_skewed_rows(6)
    window = SlicedWindow.over(
        create_local_df(spark, rows, SCHEMA), ["key"], col("tick"), ["id"]
    )
    expected = Counter(
        (*record, row_number)
        for key in {key for key, *_ in rows}
        for row_number, record in enumerate(
            sorted(r for r in rows if r[0] == key)[:150], start=1
        )
    )
    assert Counter(map(tuple, window.first_rows(150, "place").collect())) == expected


def test_chained_aggregates_shuffle_and_sort_once(spark):
    with settings(spark, {HOT_GROUP_ROWS: 100}):
        df = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS key", "id")
        result_df = (
            SlicedWindow.over(df, ["key"], col("id"))
            .with_running({"previous": Lag(col("id"))})
            .with_running({"total": Sum(col("previous"), RANGE_THROUGH_CURRENT)})
            .to_frame()
        )
    plan = physical_plan(result_df)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_frame_offset_must_be_multiple_of_cycle(spark):
    window = SlicedWindow.over(spark.range(3), [], col("id"), cycle=CYCLE)
    with pytest.raises(ValueError, match="whole number of cycles"):
        window.with_running({"total": Sum(col("id"), WindowFrame(-CYCLE - 3))})


def test_collapse_and_expand_duplicates_round_trip(spark, at_scale):
    rows = generate_skewed_rows(7)
    expanded_df = expand_duplicates(
        collapse_duplicates(create_local_df(spark, rows, SCHEMA))
    )
    expected = [(*r, i) for r, count in Counter(rows).items() for i in range(count)]
    assert expanded_df.columns[-1] == DUPLICATE_INDEX
    assert Counter(map(tuple, expanded_df.collect())) == Counter(expected)
