import math
from operator import mul

import numpy as np
import pytest

from hailstone.llm.ball_tree import BallTree
from hailstone.llm.search import top_inner_products
from hailstone.sources.literal import create_literal_df
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.samples import with_clashing_columns


def make_vectors_df(spark, rows, element_type="long"):
    return with_clashing_columns(
        create_literal_df(spark, rows, f"vec_id long, vector array<{element_type}>")
    )


def brute_force_search(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, item)), item_id)
            for item_id, item in items
            if item_id != query_id
        )
        yield from (
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        )


def test_ball_tree_prunes_most_clusters_and_shared_kth_score_prunes_more():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(40, 1, 16)) + 0.02 * rng.normal(size=(40, 100, 16))
    ).reshape(-1, 16)
    tree = BallTree.from_bytes(BallTree.build(np.arange(4000), points, 32).to_bytes())
    queries = points[::100]
    scores = np.full((40, 5), -np.inf)
    ids = np.full((40, 5), 4000)
    inner_product_count = tree.improve(queries, None, scores, ids)
    assert (ids == np.argsort(-queries @ points.T)[:, :5]).all()
    assert inner_product_count < 0.3 * 40 * 4000
    assert (
        tree.improve(queries, None, scores[:, [-1] * 5], ids[:, [-1] * 5])
        < inner_product_count
    )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_search_matches_brute_force_across_shards_and_blocks(spark, kind):
    points = np.random.default_rng(1).integers(-3, 4, (330, 4))
    points[::3] = points[0]
    items = list(enumerate((points if kind == "long" else points / 4).tolist()))
    size_options = {"shard_values": 120, "block_queries": 8, "leaf_size": 4}
    actual_df = top_inner_products(
        make_vectors_df(spark, items[::10], kind),
        make_vectors_df(spark, items, kind),
        40,
        **size_options,
    )
    assert_same_rows(
        to_sorted_tuples(actual_df), brute_force_search(items[::10], items, 40)
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [5]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [2**31 + 1, 3]),
        (6, [2**31 - 1, 1]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (7, None), (8, [1, None]), (9, [2**40, 0])]
    )
    assert_same_rows(
        to_sorted_tuples(top_inner_products(vectors_df, vectors_df, 20)),
        brute_force_search(valid_rows, valid_rows, 20),
    )
    vectors_df = make_vectors_df(
        spark, [(1, [0.5]), (2, [math.nan]), (3, [-math.inf])], "float"
    )
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 2, skip_own_id=False)
    ) == [(1, 1, 1, 0.25)]


def test_no_queries_or_no_items(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )
