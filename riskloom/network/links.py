"""Connected components of linked customers and shortest distances to confirmed fraud.

Customers are joined through their sessions rather than pairwise, so a session with many customers
costs only one row per customer. Each iteration is checkpointed to shared storage to truncate
lineage and tolerate executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from riskloom.operators.lookup import lookup_join
from riskloom.sources.scratch import materialize, scratch_path
from riskloom.sources.sizes import MeasuredTable


def find_shared_sessions(events: DataFrame) -> MeasuredTable:
    """Return one row per shared ``session_id`` and ``customer_id``, with its ``first_customer``."""
    online_events = events.filter("session_id IS NOT NULL")
    sessions = online_events.groupBy("session_id").agg(
        F.min("customer_id").alias("first_customer"),
        F.max("customer_id").alias("last_customer"),
        count("*").alias("n_rows"),
    )
    shared_sessions = materialize(
        sessions.filter("first_customer < last_customer"), "shared-sessions"
    )
    joined = lookup_join(
        online_events,
        shared_sessions,
        ["session_id"],
        weight="n_rows",
        spread_by=["event_id"],
    )
    members = (
        joined.select("session_id", "customer_id", "first_customer").dropna().distinct()
    )
    return materialize(members, "members")


def find_linked_groups(events: DataFrame) -> DataFrame:
    """Return each customer's ``group_id`` (the group's smallest customer id) and ``group_size``."""
    members = find_shared_sessions(events).rows
    edges = members.selectExpr("customer_id AS node", "first_customer AS other")
    components = materialize(connected_components(edges), "components").rows
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    groups = materialize(component_stats, "groups")
    linked = lookup_join(components, groups, ["component"], weight="group_size")
    return (
        _distinct_customers(events)
        .join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges from ``node`` to ``other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    picks a nearby leader and the graph is contracted onto the leaders. The graph shrinks by a
    constant factor, so even a long chain converges in a logarithmic number of iterations.
    """
    leader_tables: list[MeasuredTable] = []
    while True:
        leader_tables.append(_pick_leaders(edges, seed=len(leader_tables)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", leader_tables[-1]), "other", leader_tables[-1]
        )
        leader_edges = contracted.filter("node <> other").selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(leader_edges.distinct(), "edges").rows
        if edges.isEmpty():
            break

    labels = leader_tables[0].rows.selectExpr("node", "leader AS component")
    for leaders in leader_tables[1:]:
        labels = _relabel_nodes(labels, "component", leaders)
    return labels


def distance_to_fraud(events: DataFrame, fraud_customers: DataFrame) -> DataFrame:
    """Return each customer's shortest distance, in ``hops``, to any of ``fraud_customers``.

    ``source_id`` is the smallest fraud customer id at that distance. Both columns are null if none
    is reachable. Uses multi-source breadth-first search. While the frontier is small enough to
    broadcast, each hop shuffles only the rows adjacent to it.
    """
    members, customer_degrees = _with_degrees(find_shared_sessions(events).rows)
    spark = events.sparkSession
    frontier_dir = scratch_path(events.sparkSession, "rings")

    def write_frontier(hops: int, frontier: DataFrame) -> MeasuredTable:
        frontier.select("customer_id", "source_id", "n_sessions").write.parquet(
            f"{frontier_dir}/hops={hops}"
        )
        return MeasuredTable(spark.read.parquet(f"{frontier_dir}/hops={hops}"))

    def expand_frontier(
        frontier: MeasuredTable, join_key: str, weight: str, *group_keys: str
    ) -> DataFrame:
        """Return each neighbour of ``frontier`` with the minimum ``source_id`` that reaches it."""
        joined = lookup_join(members.drop(weight), frontier, [join_key], weight=weight)
        grouped = joined.filter("source_id IS NOT NULL").groupBy(*group_keys)
        return grouped.agg(F.min("source_id").alias("source_id"))

    sources = fraud_customers.selectExpr(
        "customer_id", "customer_id AS source_id"
    ).distinct()
    frontiers = [
        write_frontier(0, sources.join(customer_degrees, "customer_id", "left"))
    ]
    previous_sessions = members.select("session_id").limit(0)
    # The graph is undirected, so any revisited node must come from one of the last two hops.
    while not frontiers[-1].rows.isEmpty():
        sessions = expand_frontier(
            frontiers[-1], "customer_id", "n_sessions", "session_id", "n_members"
        )
        new_sessions = materialize(
            sessions.join(previous_sessions, "session_id", "left_anti"), "sessions"
        )
        neighbours = expand_frontier(
            new_sessions, "session_id", "n_members", "customer_id", "n_sessions"
        )
        recently_visited = reduce(
            DataFrame.union, (frontier.rows for frontier in frontiers[-2:])
        )
        frontiers.append(
            write_frontier(
                len(frontiers),
                neighbours.join(recently_visited, "customer_id", "left_anti"),
            )
        )
        previous_sessions = new_sessions.rows

    distances = spark.read.schema(
        f"{frontiers[0].rows.schema.toDDL()}, hops int"
    ).parquet(frontier_dir)
    customer_distances = _distinct_customers(events).join(
        distances, "customer_id", "left"
    )
    return customer_distances.select("customer_id", "hops", "source_id")


def _with_degrees(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` with ``n_members`` and ``n_sessions``, and ``n_sessions`` per customer."""
    members = members.select("session_id", "customer_id")
    session_degrees, customer_degrees = (
        materialize(members.groupBy(key).agg(count("*").alias(degree_col)), "degrees")
        for key, degree_col in (
            ("session_id", "n_members"),
            ("customer_id", "n_sessions"),
        )
    )
    members = lookup_join(members, session_degrees, ["session_id"], weight="n_members")
    members = lookup_join(
        members, customer_degrees, ["customer_id"], weight="n_sessions"
    )
    return materialize(members, "members").rows, customer_degrees.rows


def _pick_leaders(edges: DataFrame, seed: int) -> MeasuredTable:
    """Return each ``node`` with its ``degree`` and ``leader``.

    Each node points to the node with the smallest hash among itself and its neighbours. The leader
    is found by following these pointers twice.
    """
    neighbourhood_sql = (
        "inline(array(struct(node, other), struct(node, node AS other),"
        " struct(other AS node, other), struct(other AS node, node AS other)))"
    )
    by_node = edges.selectExpr(neighbourhood_sql).groupBy("node")
    local_leaders = materialize(
        by_node.agg(
            expr(f"min_by(other, xxhash64(other, {seed})) AS leader"),
            expr("count(*) div 2 AS degree"),
        ),
        "leaders",
    )
    first_hop = local_leaders.rows.toDF("origin", "reached", "origin_degree")
    return local_leaders.seen_as(
        _relabel_nodes(first_hop, "reached", local_leaders).toDF(
            *local_leaders.rows.columns
        )
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: MeasuredTable) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.seen_as(leaders.rows.withColumnRenamed("node", column))
    joined = lookup_join(df, leader_lookup, [column], weight="degree")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def _distinct_customers(events: DataFrame) -> DataFrame:
    return events.select("customer_id").distinct()
