"""Merge overlapping or closely spaced time spans into sessions (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from hailstone.functions.clock import time_bucket_index


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    *measures: Column,
) -> DataFrame:
    """Return one row per session, merging spans that start at most `gap_seconds` after an earlier one ends.

    `measures` are aggregated twice, so they must be safe to reapply to their own results, like sum and max.
    Spans that start in the same `gap_seconds`-wide time bucket always share a session and are merged before the
    shuffle. Each window partition therefore has at most one row per bucket, even for heavily skewed keys.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *measures,
    ]
    buckets = spans.groupBy(
        *keys, time_bucket_index(start_col, gap_seconds).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col(start_col) > max_previous_end + expr(
        f"INTERVAL {gap_seconds:d} SECONDS"
    )
    with_session_id = buckets.withColumn("_opens", is_new_session).withColumn(
        "_run", count_if("_opens").over(window)
    )
    return with_session_id.groupBy(*keys, "_run").agg(*agg_exprs).drop("_run")
