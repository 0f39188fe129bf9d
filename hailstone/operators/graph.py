"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Each runs until convergence and checkpoints its intermediate state to shared scratch storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hailstone import scratch

_CHECKPOINT_INTERVAL = 8
# A path's cost and edge count are packed into one BIGINT, which Spark can minimise in a hash aggregate.
_EDGE_COUNT_BITS = 22


def connected_components(
    edges: DataFrame,
    max_final_edges: int = 0,
    final_solver: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a representative node.

    Each iteration merges every node into its lowest-hash neighbour. On average this removes a constant fraction of the
    nodes, even in a chain, so iterations are few and progressively cheaper (randomised contraction;
    Boegeholz, Brand and Todor, 2020). Once at most `max_final_edges` edges remain, the optional `final_solver`
    computes their components, skipping the remaining iterations.
    """
    parents: list[DataFrame] = []
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        filtered_edges = (
            symmetric_edges.filter("src != dst") if parents else symmetric_edges
        )
        distinct_edges, edge_count = scratch.save_and_measure(
            filtered_edges.distinct(), F.count("*")
        )
        if parents and not edge_count:
            break
        if final_solver and edge_count <= 2 * max_final_edges:
            parents.append(final_solver(distinct_edges.filter("src <= dst")))
            break
        src_hash, dst_hash = (
            f"xxhash64({node}, {len(parents)})" for node in ("src", "dst")
        )
        parent_expr = expr(
            f"min_by(IF({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash})) AS component"
        )
        parent = (
            distinct_edges.groupBy("src")
            .agg(parent_expr)
            .withColumnRenamed("src", "node")
        )
        parents.append(parent)
        edges = (
            distinct_edges.filter("src < dst")
            .join(parent.alias("a"), expr("src = a.node"))
            .join(parent.alias("b"), expr("dst = b.node"))
            .selectExpr("a.component AS src", "b.component AS dst")
        )
    components = parents.pop()
    for parent in reversed(parents):
        merged = parent.alias("a").join(
            components.alias("b"), expr("a.component = b.node"), "left"
        )
        components = merged.selectExpr(
            "a.node", "coalesce(b.component, a.component) AS component"
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``. Scores sum to 1.

    Iteration stops once the L1 norm of the change in scores is at most `tolerance`. Each iteration shrinks that
    change by at least the damping factor, which bounds the number of iterations.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1.")
    transitions = scratch.save(_build_transitions_with_hub(edges, damping))
    # Track each node's current and previous score. All probability mass starts at the hub.
    scores = transitions.filter("src IS NULL").selectExpr(
        "dst AS node", "share AS score", "double(dst IS NULL) AS earlier"
    )
    score_aggs = [
        expr("sum(score * share) AS score"),
        expr("sum(earlier * share) AS earlier"),
    ]
    for _ in range(math.ceil(math.log(tolerance / 2, damping) / _CHECKPOINT_INTERVAL)):
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                scores.join(transitions, expr("node <=> src"))
                .groupBy(expr("dst AS node"))
                .agg(*score_aggs)
            )
        scores, delta = scratch.save_and_measure(
            scores, expr("sum(abs(score - earlier))")
        )
        if delta <= tolerance:
            break
    node_scores = scores.filter("node IS NOT NULL")
    return node_scores.select(
        "node",
        (col("score") / node_scores.select(F.sum("score")).scalar()).alias("score"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``src`` to every other reachable ``dst``, with ties going to fewest ``hops``.

    `edges` must have no duplicate edges or self-loops, and ``cost`` must be a non-negative integer.
    Each iteration extends only the paths that improved in the previous one.
    """
    packed_cost = f"bigint(cost) * {2**_EDGE_COUNT_BITS} + 1"
    packed_edges = scratch.save(
        edges.selectExpr("src AS via", "dst AS next", f"{packed_cost} AS step")
    )
    paths = packed_edges.selectExpr(
        "via AS src", "next AS dst", "step AS length", "true AS improved"
    )
    improved = True
    while improved:
        extended = (
            paths.filter("improved")
            .join(packed_edges, expr("dst = via AND src != next"))
            .selectExpr("src", "next", "length + step", "NULL")
        )
        shortest = (
            paths.selectExpr("src", "dst", "length", "length AS known")
            .union(extended)
            .groupBy("src", "dst")
            .agg(
                expr("min(length) AS length"),
                expr("NOT min(length) <=> min(known) AS improved"),
            )
        )
        paths, improved = scratch.save_and_measure(shortest, expr("bool_or(improved)"))
    return paths.selectExpr(
        "src",
        "dst",
        f"shiftright(length, {_EDGE_COUNT_BITS}) AS cost",
        f"int(length % {2**_EDGE_COUNT_BITS}) AS hops",
    )


def _build_transitions_with_hub(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition table, where ``share`` is the probability of moving from ``src`` to ``dst``.

    Teleportation and the scores of dangling nodes are routed through a virtual hub (a null node) that distributes
    them uniformly. Each iteration is then a single join and sum, with no global aggregate in between.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS node, weight), struct(dst AS node, 0 AS weight)))"
    )
    nodes, count = scratch.save_and_measure(
        endpoints.groupBy("node").agg(expr("sum(weight) AS leaving")), F.count("*")
    )
    p_follow = f"{damping!r}D"
    p_teleport = f"{1 - damping!r}D"
    along_edges = edges.join(nodes, expr("src = node")).selectExpr(
        "src", "dst", f"{p_follow} * weight / leaving"
    )
    to_hub = nodes.selectExpr("node", "NULL", f"IF(leaving > 0, {p_teleport}, 1)")
    from_hub = nodes.selectExpr("NULL", "node", f"{p_follow} / {max(count, 1)}")
    hub_self_loop = edges.sparkSession.sql(f"SELECT NULL, NULL, {p_teleport}")
    return (
        along_edges.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("src", "dst", "share")
    )
