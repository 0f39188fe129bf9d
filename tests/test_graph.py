"""Test the graph algorithms and the jobs that use them against dense-matrix reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hailstone.operators.graph import connected_components, page_rank, shortest_paths
from hailstone.plans.marts import routes
from hailstone.plans.sql import VALID_TRIPS
from hailstone.sources.literal import create_literal_df
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


def build_adjacency_matrix(edges, fill_value):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, value in edges:
        matrix[node_index[src], node_index[dst]] = value
    return nodes, matrix


def solve_pagerank(edges):
    """Solve PageRank as a linear system and return (node, out-weight, in-weight, score) tuples."""
    nodes, weights = build_adjacency_matrix(edges, 0)
    out_weights = weights.sum(axis=1)
    transitions = np.where(
        out_weights[:, None] > 0,
        weights / np.maximum(out_weights, 1)[:, None],
        1 / len(nodes),
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes,
            out_weights.tolist(),
            weights.sum(axis=0).tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def compute_all_shortest_paths(edges):
    nodes, distances = build_adjacency_matrix(
        [(src, dst, cost * 1000 + 1) for src, dst, cost in edges], np.inf
    )
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    reachable_pairs = np.argwhere(np.isfinite(distances))
    return [
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in reachable_pairs
        if i != j
    ]


def query_edges(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(501, 600)),
        (700, 700),
        (-1, -2),
    ] * 2
    members = defaultdict(set)
    for node, component in to_sorted_tuples(
        connected_components(create_literal_df(spark, edges, "src BIGINT, dst BIGINT"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(range(300)),
        set(range(500, 600)),
        {700},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_page_rank_with_dangling_nodes_sources_and_self_loops(spark):
    edges = [
        (1, 2, 5),
        (1, 3, 1),
        (2, 2, 2),
        (2, 4, 7),
        (5, 1, 1),
        (5, 6, 1),
        (3, 1, 1),
        (3, 7, 3),
    ]
    scores_df = page_rank(
        create_literal_df(spark, edges, "src BIGINT, dst BIGINT, weight BIGINT")
    )
    assert_same_rows(
        to_sorted_tuples(scores_df),
        [(node, score) for node, _, _, score in solve_pagerank(edges)],
    )


def test_page_rank_requires_damping_below_one(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(spark.range(0), damping=1)


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [(n, n + 1, 10) for n in range(6)] + [
        (0, 6, 61),
        (0, 2, 20),
        (6, 5, 0),
        (8, 9, 1),
    ]
    paths_df = shortest_paths(
        create_literal_df(spark, edges, "src BIGINT, dst BIGINT, cost BIGINT")
    )
    assert to_sorted_tuples(paths_df) == compute_all_shortest_paths(edges)
    assert (0, 6, 60, 5) in to_sorted_tuples(paths_df)


def test_zone_flow_rank_matches_exact_page_rank(spark, either_dir):
    edges = query_edges(
        either_dir,
        f"SELECT pulocationid, dolocationid, count(*) FROM ({VALID_TRIPS}) GROUP BY ALL",
    )
    assert_same_rows(
        to_sorted_tuples(routes.zone_flow_rank(spark, either_dir)),
        solve_pagerank(edges),
    )


def test_zone_fastest_paths_match_floyd_warshall(spark, either_dir):
    edges_query = f"""
        SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[ceil(count(*) / 2)::INT]
        FROM ({VALID_TRIPS}) WHERE seconds IS NOT NULL AND pulocationid <> dolocationid
        GROUP BY 1, 2 HAVING count(*) >= 3"""
    assert to_sorted_tuples(
        routes.zone_fastest_paths(spark, either_dir)
    ) == compute_all_shortest_paths(query_edges(either_dir, edges_query))
