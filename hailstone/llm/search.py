"""Exact top-k maximum inner product search, with one ball tree per shard.

Items are hash-partitioned into shards and queries into blocks, both of bounded size. Every block searches every
shard, over a few waves that each cover more shards than the last. After each wave, a query's current kth best score
is sent to all shards of the next wave, which use it as a pruning threshold from the root node on and return only
better results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import IntegralType

from hailstone import scratch
from hailstone.llm.ball_tree import BallTree
from hailstone.operators.ranking import top_n_per_group

_WAVE_GROWTH = 8
_MAX_LONG = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_values: int = 2**20,
    block_queries: int = 4096,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to `k` top-scoring items per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``vector`` columns. Scores are exact BIGINTs if both have integer vectors, and
    doubles otherwise. Ties are broken by the smaller id. Each shard holds about `shard_values` vector components.

    A row is dropped if its id or vector is null, a component is null or not finite, or its squared norm is out of
    range for the score type. Shorter vectors, including empty ones, are zero-padded. Duplicate rows are treated as
    separate queries and candidates, but `skip_own_id` excludes every item that has the same id as the query.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, shard_values, block_queries, leaf_size) < 1:
        raise ValueError("k and all sizes must be at least 1.")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    score_type, min_score = (
        ("long", -_MAX_LONG) if is_integral else ("double", -math.inf)
    )
    shape_expr = expr("array(count(*), coalesce(max(size(vector)), 0))")
    items, (item_count, item_dim) = scratch.save_and_measure(
        _prepare_vectors(items, score_type), shape_expr
    )
    queries, (query_count, query_dim) = scratch.save_and_measure(
        _prepare_vectors(queries, score_type), shape_expr
    )
    dim = max(1, item_dim, query_dim)
    num_shards = max(1, math.ceil(item_count * dim / shard_values))
    num_blocks = max(1, math.ceil(query_count / block_queries))

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_size
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_shard(block: pa.Table, trees: pa.Table) -> pa.Table:
        kth_scores = block["score"].fill_null(min_score).to_numpy()
        kth_ids = block["vec_id"].fill_null(_MAX_LONG).to_numpy()
        scores = np.repeat(kth_scores[:, None], k, 1)
        ids = np.repeat(kth_ids[:, None], k, 1)
        if len(block) and len(trees):
            excluded_ids = block["query_id"].to_numpy() if skip_own_id else None
            BallTree.from_bytes(trees["tree"][0].as_py()).improve(
                _to_matrix(block["vector"], dim), excluded_ids, scores, ids
            )
        updated = np.nonzero(
            (scores != kth_scores[:, None]) | (ids != kth_ids[:, None])
        )
        query_columns = {
            name: block[name].take(updated[0]) for name in ("number", "query_id")
        }
        return pa.table(
            {**query_columns, "vec_id": ids[updated], "score": scores[updated]}
        )

    sharded_items = items.withColumn(
        "shard", expr(f"pmod(xxhash64(number), {num_shards})")
    )
    trees = scratch.save(
        sharded_items.groupBy("shard").applyInArrow(
            build_tree, "shard long, tree binary"
        )
    )
    queries = queries.selectExpr(
        "number",
        "vec_id AS query_id",
        "vector",
        f"pmod(xxhash64(number), {num_blocks}) AS block",
    )
    result_schema = f"number long, query_id long, vec_id long, score {score_type}"
    top_k = queries.selectExpr(
        "number", "query_id", "0L vec_id", f"CAST(0 AS {score_type}) score", "0 rank"
    ).limit(0)
    shards_searched = 0
    while shards_searched < num_shards:
        # Pair block b with shard b + step, so that even the first wave spreads the load across many shards.
        steps_expr = f"explode(sequence({shards_searched}, {min(num_shards, 1 + _WAVE_GROWTH * shards_searched) - 1})) AS step"
        thresholds = top_k.filter(col("rank") == k).select("number", "vec_id", "score")
        wave_queries = queries.join(thresholds, "number", "left").selectExpr(
            "*", steps_expr
        )
        wave_queries = wave_queries.withColumn(
            "shard", expr(f"(block + step) % {num_shards}")
        )
        assigned_blocks = expr(
            f"explode(sequence(first_block, {num_blocks - 1}, {num_shards}))"
        )
        wave_trees = trees.selectExpr("*", steps_expr).withColumn(
            "first_block", expr(f"pmod(shard - step, {num_shards})")
        )
        wave_trees = wave_trees.filter(col("first_block") < num_blocks).withColumn(
            "block", assigned_blocks
        )
        cogrouped = wave_queries.groupBy("shard", "block").cogroup(
            wave_trees.groupBy("shard", "block")
        )
        candidates = top_k.drop("rank").union(
            cogrouped.applyInArrow(search_shard, result_schema)
        )
        top_k = scratch.save(
            top_n_per_group(
                candidates, ["number"], [desc("score"), "vec_id"], k, "rank"
            )
        )
        shards_searched = 1 + _WAVE_GROWTH * shards_searched
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid rows, cast the vectors, and add a unique row id (``number``) that is stable once saved."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & (squared_norm < (9e18 if element_type == "long" else 1e300))
    )
    vector = col("vector").cast(f"array<{element_type}>")
    return valid_df.select(
        monotonically_increasing_id().alias("number"),
        col("vec_id").cast("long"),
        vector,
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    components = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), dim), components.dtype)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = components
    return matrix
