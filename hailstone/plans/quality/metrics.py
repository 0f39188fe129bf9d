"""Data quality metrics for rows that pass or fail the validation rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    expr,
    lit,
    posexplode,
    row_number,
    when,
)

from hailstone.functions.clock import month_start
from hailstone.functions.values import cents
from hailstone.operators import quality
from hailstone.operators.quality import Rule
from hailstone.periods import ALL_DAYS, Period
from hailstone.rules import PROPOSED_TRIP_RULES
from hailstone.sources.warehouse import RAW_TABLES, TRIPS, ZONES, Warehouse


def daily_counts(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count input, valid and invalid rows per quarantine partition date."""
    flags = rows.select(
        quality.quarantine_partition_date(rows.schema).alias("metric_date"),
        quality.fails_any(rules).alias("fails"),
    )
    return flags.groupBy("metric_date").agg(
        expr("count(*) AS input_rows"),
        expr("count_if(NOT fails) AS valid_rows"),
        expr("count_if(fails) AS invalid_rows"),
        expr("count_if(fails) / count(*) AS reject_rate"),
    )


def rule_counts(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it and the rows that fail only that rule."""
    flag_cols = [f"rule_{index}" for index in range(len(rules))]
    flags = rows.select(*(when(rule.condition, 1).otherwise(0) for rule in rules)).toDF(
        *flag_cols
    )
    failure_counts = expr(
        f"array({', '.join(f'count_if({name} = 1)' for name in flag_cols)}) AS failed"
    )
    sole_failure_counts = expr(
        f"array({', '.join(f'count_if({name} * failures = 1)' for name in flag_cols)}) AS sole"
    )
    totals = flags.withColumn("failures", expr(" + ".join(flag_cols))).agg(
        failure_counts, sole_failure_counts
    )
    labels = posexplode(lit([rule.label for rule in rules])).alias(
        "index", "rule_label"
    )
    return totals.select("*", labels).selectExpr(
        "index + 1 AS rule_no",
        "rule_label",
        "failed[index] AS failed_rows",
        "sole[index] AS sole_failures",
    )


def rank_failure_reasons(
    rows: DataFrame, rules: Sequence[Rule], group_col: str, share_col: str
) -> DataFrame:
    """Rank combinations of failed rules per group, with their share of all the group's rows in `share_col`."""
    by_reason = quality.tag_failures(rows, rules).groupBy(
        group_col, quality.failure_reason()
    )
    counts = by_reason.agg(count("*").alias("rejected_rows"))
    group_window = Window.partitionBy(group_col)
    rank_window = group_window.orderBy(desc("rejected_rows"), "failure_reason")
    return (
        counts.withColumn(
            share_col, col("rejected_rows") / F.sum("rejected_rows").over(group_window)
        )
        .filter("failure_reason != ''")
        .withColumn("reason_rank", row_number().over(rank_window))
    )


def compare_rules(
    trips: DataFrame, current_rules: Sequence[Rule], proposed_rules: Sequence[Rule]
) -> DataFrame:
    """Count newly rejected and newly valid trips per day under the proposed rules, with the change in valid revenue."""
    flagged_trips = trips.select(
        "partition_date",
        quality.fails_any(current_rules).alias("fails_now"),
        quality.fails_any(proposed_rules).alias("fails_then"),
        cents("total_amount").alias("cents"),
    )
    return flagged_trips.groupBy("partition_date").agg(
        expr("count(*) AS trips"),
        expr("count_if(fails_now) AS rejected_now"),
        expr("count_if(fails_then AND NOT fails_now) AS newly_rejected"),
        expr("count_if(fails_now AND NOT fails_then) AS newly_valid"),
        expr("sum(cents * (int(fails_now) - int(fails_then))) AS revenue_change_cents"),
    )


def find_unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find positive pickup and dropoff zone ids that are missing from the lookup or only in its rejected rows."""
    trip_ends = trips.selectExpr(
        "partition_date",
        "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)",
    )
    zone_usage = (
        trip_ends.filter("locationid > 0")
        .groupBy("trip_end", "locationid")
        .agg(
            expr("count(*) AS trips"),
            expr("min(partition_date) AS first_date"),
            expr("max(partition_date) AS last_date"),
        )
    )
    zone_status = zones.groupBy("locationid").agg(
        every(quality.fails_any(ZONES.rules)).alias("is_rejected")
    )
    unknown_zones = zone_usage.join(zone_status, "locationid", "left").filter(
        "is_rejected IS NOT FALSE"
    )
    problem_sql = "IF(is_rejected, 'rejected', 'absent') AS problem"
    return unknown_zones.selectExpr(
        "trip_end", "locationid", problem_sql, "trips", "first_date", "last_date"
    )


def dq_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
) -> DataFrame:
    """Write valid and invalid row counts per source and day, and return the metrics table.

    Existing metrics are replaced, and removed for days that no longer have any rows. If `first_day` is set, only
    that day and later days are recomputed.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    metrics = _for_each_source(warehouse, daily_counts, Period(first_day))
    keys = ["source_table", "metric_date"]
    table = warehouse.keyed_table(
        "ops.dq_daily_metrics", metrics.schema, keys, month_start("metric_date")
    )
    table.replace_where(
        Period(first_day).covers("metric_date") | (col("source_table") == ZONES.name),
        metrics,
    )
    return table.read()


def dq_rule_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each rule, count the rows that fail it and the rows that would become valid without it."""
    return _for_each_source(Warehouse(spark, data_dir, warehouse_dir), rule_counts)


def dq_reasons_by_vendor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank each vendor's failure reasons by frequency, with the share of its trips rejected for each reason."""
    trips = Warehouse(spark, data_dir, warehouse_dir).read(TRIPS)
    return rank_failure_reasons(trips, TRIPS.rules, "vendorid", "vendor_share")


def dq_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Sequence[Rule] = PROPOSED_TRIP_RULES,
) -> DataFrame:
    """Preview the impact of replacing the current trip rules with `rules` on daily trip counts and revenue."""
    return compare_rules(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), TRIPS.rules, rules
    )


def unknown_zone_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List trip zone ids with no valid match in the zone lookup. The trip rules don't check referential integrity.

    An id is either missing from the lookup or present only in rejected rows. Pickups and dropoffs are counted
    separately, with the first and last date on which each id appears.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return find_unknown_zones(warehouse.read(TRIPS), warehouse.read(ZONES))


def _for_each_source(
    warehouse: Warehouse,
    metric_fn: Callable[[DataFrame, Sequence[Rule]], DataFrame],
    period: Period = ALL_DAYS,
) -> DataFrame:
    metric_dfs = (
        metric_fn(warehouse.read(source, period), source.rules).select(
            lit(source.name).alias("source_table"), "*"
        )
        for source in RAW_TABLES
    )
    return reduce(DataFrame.union, metric_dfs)
