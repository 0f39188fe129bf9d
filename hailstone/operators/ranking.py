"""Per-group deduplication, top-N and sampling. Each operator prunes rows before the shuffle to tolerate skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    nth_value,
    pmod,
    row_number,
)

from hailstone.functions.values import content_hash
from hailstone.operators.lookup import LookupTable

_BUCKETS_PER_DRAW = 1024


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the `version` columns. Nulls rank lowest."""
    return top_n_per_group(
        rows, keys, [desc(name) for name in version], 1, "_place"
    ).drop("_place")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Each task keeps only its local top `n` rows per group, as long as `n` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n:d}")


def sample_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    n: int,
    seed: int,
    rank_col: str,
    size: str | None = None,
) -> DataFrame:
    """Sample `n` rows per group, uniformly and without replacement.

    Each row gets an exponentially distributed score from its content hash, and the lowest scores are selected.
    The sample therefore depends only on the data and the seed, not on partitioning or task retries.
    Duplicate rows share a hash, so their scores are generated as order statistics: with k copies remaining,
    the score increases by an exponential variate divided by k (Renyi's representation).

    Duplicates are counted only for candidate rows. A first pass aggregates each group into a fixed number of hash
    buckets, which bounds both a row's duplicate count and the highest selected score; about one row in a thousand
    falls within those bounds. If `size` is given, the group's row count is added as a column with that name.
    """

    def exponential_variate(index_expr: str) -> str:
        return f"-ln((shiftrightunsigned(xxhash64(_hash, bigint({index_expr})), 11) + 1) / {2**53})"

    hashed = rows.withColumns(
        {"_group": content_hash(keys), "_hash": content_hash(rows.columns, seed)}
    )
    hashed = hashed.withColumn(
        "_bucket", pmod("_hash", lit(_BUCKETS_PER_DRAW * max(1, n)))
    )
    buckets = hashed.groupBy("_group", "_bucket").agg(
        expr("count(*) AS n"), expr(f"min({exponential_variate('1')}) wait")
    )
    score_window = Window.partitionBy("_group").orderBy("wait")
    group_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = col("n") * nth_value("wait", max(1, n)).over(group_window)
    bounds = buckets.select(
        "_group",
        "_bucket",
        threshold.alias("_reach"),
        F.sum("n").over(group_window).alias("_size"),
    )
    candidates = (
        LookupTable(bounds, "_group", "_bucket")
        .join(hashed)
        .filter(f"({exponential_variate('1')} > _reach) IS NOT TRUE")
    )

    distinct = candidates.groupBy(*rows.columns, "_hash", "_size").agg(
        count("*").alias("_copies")
    )
    score = f"aggregate(sequence(1, _copy), 0D, (total, i) -> total + {exponential_variate('i')} / (_copies - i + 1))"
    copies = distinct.withColumn(
        "_copy", expr(f"explode(sequence(1, least(_copies, {n:d})))")
    )
    scored = copies.select(
        *rows.columns,
        *([col("_size").alias(size)] if size else []),
        expr(f"{score} AS _wait"),
    )
    return top_n_per_group(scored, keys, ["_wait"], n, rank_col).drop("_wait")
