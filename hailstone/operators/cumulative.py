"""Compute running totals and exact quantiles without sorting all of a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hailstone import scratch


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    bucket: Column | None,
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running total) and ``<col>_in_all`` (group total) for each of `sum_cols`.

    `df` must have one row per group and `order_col` value. `bucket` must be non-decreasing in `order_col`.
    Each bucket is summed independently and then offset by the totals of the preceding buckets.
    Pass None only if the cardinality of `order_col` is low enough to process each group as one bucket.
    """
    if bucket is None:
        window = Window.partitionBy(*keys).orderBy(order_col)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_in_all")
                for name in sum_cols
            ),
        )
    bucket_keys = [*keys, "_bucket"]
    bucketed = scratch.save(df.withColumn("_bucket", bucket))
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    across_buckets = running_totals(
        bucket_totals, keys, "_bucket", sum_cols, None
    ).alias("across")
    within_bucket = running_totals(
        bucketed, bucket_keys, order_col, sum_cols, None
    ).alias("inside")
    join_condition = expr(
        " AND ".join(f"inside.{key} <=> across.{key}" for key in bucket_keys)
    )
    return within_bucket.join(across_buckets, join_condition).selectExpr(
        *(f"inside.{name}" for name in df.columns),
        *(
            f"across.{name}_so_far - across.{name} + inside.{name}_so_far AS {name}_so_far"
            for name in sum_cols
        ),
        *(f"across.{name}_in_all" for name in sum_cols),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    bucket: Column | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with its ``value_count`` and an exact quantile for each named probability.

    The quantile for probability p is at zero-based position p * (n - 1) of the sorted values. Fractional positions
    are interpolated linearly, or rounded down if `interpolate` is false. `value_col` must not contain nulls.
    Values are pre-aggregated into counts before the shuffle, so the remaining work depends only on the number of
    distinct values. For high-cardinality columns, pass a `bucket` as described in `running_totals`.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    cumulative_counts = running_totals(counts, keys, value_col, ["n"], bucket)

    def build_quantile_expr(probability: float) -> str:
        position = f"{probability}D * (n_in_all - 1)"
        lower = f"min(IF(n_so_far > floor({position}), {value_col}, NULL))"
        upper = f"min(IF(n_so_far > ceil({position}), {value_col}, NULL))"
        return (
            f"{lower} + ({upper} - {lower}) * min({position} % 1)"
            if interpolate
            else lower
        )

    quantiles = [
        expr(f"{build_quantile_expr(probability)} AS {name}")
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("value_count"), *quantiles
    )
