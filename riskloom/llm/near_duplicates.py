"""Near-duplicate document detection using SetSketch and locality-sensitive hashing (LSH).

1. Compute a sketch for each text. Documents with identical shingle sets collapse into one *node*.
2. Bucket nodes by LSH band and select candidate edges by the joint likelihood of their sketches.
   Each connected component of the candidate graph is a *cluster*.
3. Fetch each cluster's texts once and verify edges against the full shingle sets.

No step emits all pairs in a group, and no task holds more than a few blocks of sets. A bucket too
large for one task skips candidate filtering, and an oversized cluster is split by prefix filtering
or compared block by block, so skew never causes an edge to be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    join_document_results,
)
from riskloom.llm.linking import (
    EDGE_SCHEMA,
    SimilarityRule,
    likely_edges,
    to_star_edges,
    verified_edges,
)
from riskloom.llm.set_sketch import REGISTER_DTYPE, band_width, compute_set_sketches
from riskloom.llm.words import shingle_sets
from riskloom.llm.workers import map_groups, map_records, map_texts
from riskloom.network.links import connected_components
from riskloom.operators.lookup import lookup_join
from riskloom.sources.scratch import materialize, scratch_path, scratch_scope
from riskloom.sources.sizes import MeasuredTable

# Minimum load per node, in shingles, when sizing blocks.
_MIN_NODE_LOAD = 1024
# About 1/_PIVOT_SHARE of each block consists of pivot nodes, replicated to connect the blocks.
_PIVOT_SHARE = 32
# Each unresolved block costs one pass over its cluster; splitting it costs about this many passes.
_SMALL_CLUSTER_BLOCKS = 8


def find_near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Null or blank texts have no shingles and match nothing. Rows with null ids
    are matched normally, but ``component_id`` is null only if every id in the component is null.
    Duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
    """
    component_id = coalesce("keeper.doc_id", "doc_id")
    return _assign_representatives(documents, rule).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, with ties broken by text hash and exact duplicates reduced
    to one row. Rows with null or blank text belong to no group and are all kept.
    """
    is_representative = "keeper.doc_id <=> doc_id AND keeper.text_hash = text_hash"
    duplicate_flags = (
        _assign_representatives(documents, rule)
        .filter("keeper IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, expr(is_representative).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicates = materialize(duplicate_flags.drop("count"), "duplicates")
    flagged = join_document_results(documents, duplicates)
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.rows.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("document.*")


def _assign_representatives(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each row's key, ``n_shingles`` and representative (``keeper``, null for singletons)."""
    spark = documents.sparkSession
    texts = documents.select(*document_key(), text_or_empty())
    path = scratch_path(spark, "near-duplicates")
    with scratch_scope(spark):
        sketches = materialize(_compute_sketches(texts, rule), "sketches").rows
        nodes = materialize(_deduplicate_sets(sketches), "sets").rows
        clusters = _connected_components(
            _candidate_edges(_assign_lsh_buckets(nodes, rule), nodes, rule), rule
        )
        components = materialize(
            _verified_components(texts, nodes, clusters, rule), "components"
        )
        representatives = materialize(
            _select_representatives(nodes, components), "keepers"
        )
        document_nodes = sketches.drop("registers")
        lookup_join(document_nodes, representatives, ["node"], weight="n_rows").drop(
            "node"
        ).write.parquet(path)
    return spark.read.parquet(path)


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: list[str]) -> pa.Array:
        sets = shingle_sets(batch, rule.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            for shingles in sets
        ]
        columns = {
            "node": pa.array(digests, pa.binary()),
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "registers": pa.array(
                [row.tobytes() for row in compute_set_sketches(sets, rule.n_registers)]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "node binary, n_shingles long, registers binary"
    sketch_col = map_texts(texts.sparkSession, col("text"), sketch_batch, schema)
    return texts.select(*DOCUMENT_KEY, sketch_col.alias("set")).select(
        *DOCUMENT_KEY, "set.*"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per ``node``, with its ``first`` document and row count (``n_rows``)."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    return (
        sketches.filter("node IS NOT NULL")
        .groupBy("node", "n_shingles", "registers")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n_rows"))
    )


def _assign_lsh_buckets(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each ``node`` to one LSH ``bucket`` per band of its registers."""
    registers_per_band = band_width(
        rule.n_registers, rule.percent / 100, rule.miss_chance
    )
    n_bytes = registers_per_band * REGISTER_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(registers, {band * n_bytes + 1}, {n_bytes}))"
        for band in range(rule.n_registers // registers_per_band)
    ]
    return nodes.selectExpr(
        "node", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )


def _candidate_edges(
    node_buckets: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return edges connecting all potential matches that share a ``bucket``."""
    # Near-duplicates collide in many buckets, so deduplicate buckets with identical members.
    buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("n_nodes"), bit_xor(xxhash64("node")).alias("members"))
        .filter("n_nodes > 1")
        .groupBy("n_nodes", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_sizes = materialize(buckets.drop("members"), "buckets")
    members = lookup_join(
        node_buckets, bucket_sizes, ["bucket"], weight="n_nodes"
    ).filter("n_nodes IS NOT NULL")
    members = materialize(members, "bucket-members").rows
    is_oversized = col("n_nodes") > rule.block_sets
    member_sketches = members.filter(~is_oversized).join(
        nodes.drop("first", "n_rows"), "node"
    )
    sketch_edges = map_groups(
        member_sketches, ["bucket"], partial(likely_edges, rule=rule), EDGE_SCHEMA
    )
    bucket_edges = members.filter(is_oversized).select(
        "node", unhex(F.hex("bucket")).alias("other")
    )
    return sketch_edges.union(bucket_edges).filter("node <> other")


def _connected_components(edges: DataFrame, rule: SimilarityRule) -> MeasuredTable:
    """Label each ``node`` in ``edges`` with its connected ``component``.

    Each block of edges is first reduced to star graphs. If there are multiple blocks, iterative
    contraction then merges the stars across blocks.
    """

    def contract_partition(records: Iterator[dict]) -> Iterator[tuple]:
        pairs = ((record["node"], record["other"]) for record in records)
        while star_edges := to_star_edges(islice(pairs, rule.block_edges)):
            yield from star_edges

    edge_table = materialize(edges, "edges")
    n_blocks = edge_table.n_rows // rule.block_edges + 1
    star_edges = map_records(
        edge_table.rows.coalesce(n_blocks), contract_partition, EDGE_SCHEMA
    )
    if n_blocks > 1:
        star_edges = connected_components(materialize(star_edges, "stars").rows)
    return materialize(star_edges.toDF("node", "component"), "components")


def _verified_components(
    texts: DataFrame,
    nodes: DataFrame,
    clusters: MeasuredTable,
    rule: SimilarityRule,
    may_divide: bool = True,
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``clusters`` that has a verified edge."""
    node_documents = nodes.select(
        "node", "n_shingles", "first.doc_id", "first.text_hash"
    )
    members = (
        lookup_join(node_documents, clusters, ["node"])
        .filter("component IS NOT NULL")
        .withColumnRenamed("component", "cluster")
        .withColumn("load", greatest("n_shingles", lit(_MIN_NODE_LOAD)))
    )
    cluster_sizes = members.groupBy("cluster").agg(
        count("*").alias("n_nodes"),
        F.min("n_shingles").alias("shortest"),
        _n_blocks(F.sum("load"), rule).alias("n_blocks"),
    )
    sized_members = lookup_join(
        members, materialize(cluster_sizes, "sizes"), ["cluster"], weight="n_nodes"
    )
    sized_members = materialize(sized_members.drop("n_nodes"), "members")
    member_texts = lookup_join(
        texts, sized_members, DOCUMENT_KEY, null_safe=True
    ).filter("node IS NOT NULL")
    member_texts = materialize(member_texts.dropDuplicates(["node"]), "texts").rows

    small_clusters = member_texts.filter("n_blocks = 1").select(
        "cluster", "node", "text"
    )
    components = _verify_candidates(small_clusters, ["cluster"], rule).toDF(
        "node", "component"
    )
    if sized_members.rows.filter("n_blocks > 1").isEmpty():
        return components
    large_clusters = member_texts.filter("n_blocks > 1")
    return components.union(
        _large_cluster_components(large_clusters, nodes, rule, may_divide)
    )


def _large_cluster_components(
    members: DataFrame, nodes: DataFrame, rule: SimilarityRule, may_divide: bool
) -> DataFrame:
    """Compute exact connected components for clusters that span multiple blocks.

    Two linear steps resolve distinct texts that share one passage and many copies of a single
    text. If few nodes remain outside the largest component, they are compared against every block.
    If many remain, as when a shared passage connects many duplicate groups, the cluster is split
    once by prefix filtering and each subcluster is processed independently.
    """
    members = _filter_linkable(members, rule)
    components = _connected_components(
        _verify_candidates(_assign_blocks(members, rule), ["cluster", "block"], rule),
        rule,
    )
    labelled = lookup_join(members, components, ["node"])
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    layout = materialize(_plan_block_layout(labelled, rule), "layout")
    max_unresolved_blocks = layout.rows.agg(F.max("n_rest")).first()[0]
    if not max_unresolved_blocks:
        return components.rows

    edges = components.rows.toDF("node", "other")
    unresolved = lookup_join(labelled, layout, ["cluster"], weight="n_nodes").filter(
        "n_rest > 0"
    )
    if may_divide and max_unresolved_blocks > _SMALL_CLUSTER_BLOCKS:
        needs_split = col("n_rest") > _SMALL_CLUSTER_BLOCKS
        to_split = unresolved.filter(needs_split)
        unresolved = unresolved.filter(~needs_split)
        subclusters = _connected_components(
            _candidate_edges(_prefix_filter_buckets(to_split, rule), nodes, rule), rule
        )
        texts = to_split.select(*DOCUMENT_KEY, "text")
        edges = edges.union(
            _verified_components(texts, nodes, subclusters, rule, may_divide=False)
        )
    cross_block_edges = _verify_candidates(
        _block_pairs(unresolved), ["cluster", "low", "high"], rule
    )
    return _connected_components(edges.union(cross_block_edges), rule).rows


def _filter_linkable(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold."""
    unshared_counts = (
        _explode_shingles(members, rule)
        .groupBy("bucket")
        .agg(count("*").alias("n_holders"), F.min("node").alias("node"))
        .filter("n_holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    min_union_size = "n_own + greatest(shortest, n_shingles - n_own)"
    return (
        lookup_join(members, materialize(unshared_counts, "own-shingles"), ["node"])
        .fillna(0, ["n_own"])
        .filter(f"100 * (n_shingles - n_own) >= {rule.percent} * ({min_union_size})")
    )


def _prefix_filter_buckets(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Bucket each ``node`` by its rarest shingles so that matching nodes share a ``bucket``.

    The intersection of two matching sets covers at least ``percent`` of each. With shingles ranked
    by descending frequency, the last shared one is therefore at least that far down both rankings.
    """
    shingles = _explode_shingles(members, rule)
    counts = (
        shingles.groupBy("bucket")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "bucket")
    rarest_shingles = (
        lookup_join(
            shingles,
            materialize(counts, "shared-shingles"),
            ["bucket"],
            weight="n_holders",
        )
        .filter("n_holders IS NOT NULL")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(f"100L * rank >= {rule.percent} * n_shingles")
    )
    return materialize(rarest_shingles.select("node", "bucket"), "rarest-shingles").rows


def _explode_shingles(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one row per shingle, with ``node``, ``n_shingles`` and a cluster-scoped ``bucket``."""

    def shingle_batch(batch: list[str]) -> pa.Array:
        sets = shingle_sets(batch, rule.shingle_words)
        return pa.array(
            [shingles.view("int64") for shingles in sets], pa.list_(pa.int64())
        )

    shingles_col = map_texts(
        members.sparkSession, col("text"), shingle_batch, "array<long>"
    )
    exploded = members.select(
        "cluster", "node", "n_shingles", explode_outer(shingles_col).alias("shingle")
    )
    return exploded.select(
        "node", "n_shingles", xxhash64("cluster", "shingle").alias("bucket")
    )


def _assign_blocks(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Hash-partition nodes into blocks, replicating pivot nodes to every block of their cluster.

    The pivots are the node with the lowest fraction of unshared shingles and a small hash sample.
    """
    centres = members.groupBy("cluster").agg(
        expr("min(struct(n_own / n_shingles, node)).node AS centre"),
        count("*").alias("n_nodes"),
    )
    with_centres = lookup_join(
        members, materialize(centres, "centres"), ["cluster"], weight="n_nodes"
    )
    is_pivot = f"node = centre OR pmod(hash(node), n_blocks * {_PIVOT_SHARE}) = 0"
    blocks_expr = f"if({is_pivot}, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    return with_centres.selectExpr(
        "cluster", f"explode({blocks_expr}) AS block", "node", "text"
    )


def _plan_block_layout(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each cluster's largest component (``core``) and its core and non-core block counts."""
    component_loads = members.groupBy("cluster", "component").agg(
        F.sum("load").alias("load"), count("*").alias("n_nodes")
    )
    return component_loads.groupBy("cluster").agg(
        F.max(struct("load", "component"))["component"].alias("core"),
        _n_blocks(F.max("load"), rule).alias("n_core"),
        _n_blocks(F.sum("load") - F.max("load"), rule).alias("n_rest"),
        F.sum("n_nodes").alias("n_nodes"),
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Assign nodes to block pairs for comparison, skipping pairs within a cluster's ``core``."""
    block_expr = "if(component = core, n_rest + pmod(hash(node), n_core), pmod(hash(node), n_rest))"
    other_block_expr = (
        "explode(sequence(0, n_rest - 1 + if(component = core, 0, n_core)))"
    )
    columns = ["cluster", "node", "component", "text"]
    return (
        members.selectExpr(
            *columns, f"{block_expr} AS own", f"{other_block_expr} AS partner"
        )
        .filter("own <> partner")
        .selectExpr(
            *columns, "least(own, partner) AS low", "greatest(own, partner) AS high"
        )
    )


def _select_representatives(nodes: DataFrame, components: MeasuredTable) -> DataFrame:
    """Return ``n_rows`` and the group's first document for each node in a multi-row group."""
    duplicate_nodes = (
        lookup_join(nodes.select("node", "first", "n_rows"), components, ["node"])
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", coalesce("component", "node"))
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("n_nodes")
    )
    joined = lookup_join(
        duplicate_nodes,
        materialize(representatives, "firsts"),
        ["component"],
        weight="n_nodes",
    )
    return joined.select("node", "n_rows", "keeper")


def _verify_candidates(
    members: DataFrame, keys: list[str], rule: SimilarityRule
) -> DataFrame:
    return map_groups(members, keys, partial(verified_edges, rule=rule), EDGE_SCHEMA)


def _n_blocks(load: Column, rule: SimilarityRule) -> Column:
    return ceil(load / (rule.block_sets * _MIN_NODE_LOAD))
