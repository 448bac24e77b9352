"""Tests for customer graphs that stress iterative jobs: long chains and large shared sessions."""

import random

from riskloom.network.links import distance_to_fraud, find_linked_groups
from riskloom.sources.literals import create_local_df
from tests.logs import make_raw_log, row
from tests.settings import written_plans


def make_session_chain(customer_ids):
    """Build rows in which each customer shares a session with the next."""
    return [
        row(i, customer_id=customer_id, session_id=1000 + i + offset)
        for i, customer_id in enumerate(customer_ids)
        for offset in (0, 1)
    ]


def make_shared_session(customer_ids, session_id):
    return [
        row(0, customer_id=customer_id, session_id=session_id)
        for customer_id in customer_ids
    ]


def test_linked_groups_span_long_chains(spark):
    chain_ids = random.Random(1).sample(range(100, 220), 120)
    rows = (
        make_session_chain(chain_ids)
        + make_shared_session(range(300, 400), 5)
        + make_shared_session([1, 2], None)
    )
    actual = {
        r[0]: tuple(r)[1:]
        for r in find_linked_groups(make_raw_log(spark, rows)).collect()
    }
    assert actual == (
        dict.fromkeys(chain_ids, (100, 120))
        | dict.fromkeys(range(300, 400), (300, 100))
        | {1: (1, 1), 2: (2, 1)}
    )


def test_linked_groups_without_broadcast_joins(spark, at_scale):
    rows = make_shared_session(range(30), 5) + make_shared_session([29, 30], 6)
    actual = find_linked_groups(make_raw_log(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (customer_id, 0, 31) for customer_id in range(31)
    ]


def test_isolated_customers_form_singleton_groups(spark):
    actual = find_linked_groups(
        make_raw_log(spark, make_shared_session([1], 5) + make_shared_session([2], 6))
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 1), (2, 2, 1)]


def test_distance_to_fraud_uses_nearest_source_and_breaks_ties_by_lowest_id(
    spark, at_scale
):
    rows = (
        make_session_chain([9, 20, 21, 22, 3])
        + make_shared_session([20, *range(40, 60)], 5)
        + make_shared_session([70], None)
    )
    sources = create_local_df(spark, [(9,), (3,), (3,)], "customer_id bigint")
    actual = distance_to_fraud(make_raw_log(spark, rows), sources).collect()
    assert {r[0]: tuple(r)[1:] for r in actual} == (
        {9: (0, 9), 3: (0, 3), 20: (1, 9), 22: (1, 3), 21: (2, 3), 70: (None, None)}
        | dict.fromkeys(range(40, 60), (2, 9))
    )


def test_bfs_hop_aggregates_only_frontier_neighbours(spark):
    sources = create_local_df(spark, [(1,)], "customer_id bigint")
    with written_plans() as plans:
        distance_to_fraud(make_raw_log(spark, make_session_chain([1, 2, 3])), sources)
    hop_plans = [plan for plan in plans if "partial_min(source_id" in plan]
    assert hop_plans and all(
        "Inner, BuildRight" in plan and "Outer" not in plan for plan in hop_plans
    )
