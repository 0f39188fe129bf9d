"""Approximate statistics from single-pass, per-task sketches, for when sorting every row would be too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from hailstone.functions.clock import month_start
from hailstone.operators.profile import SKETCH_BITS, column_cardinality
from hailstone.periods import Period
from hailstone.plans.exploration.first_look import positive_trips
from hailstone.rules import filter_valid_trips
from hailstone.schemas import ROUTE_KEY
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, Warehouse


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a mergeable HyperLogLog sketch of routes for each day."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE_KEY), SKETCH_BITS)
    return trips.groupBy("partition_date").agg(
        count("*").alias("trips"), sketch.alias("route_sketch")
    )


def routes_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and approximate distinct route counts per day, week and month."""
    periods = sketches.selectExpr(
        "trips",
        "route_sketch",
        """stack(3, 'day', partition_date, 'week', trunc(partition_date, 'WEEK'),
            'month', trunc(partition_date, 'MONTH')) AS (grain, period_start)""",
    )
    return periods.groupBy("grain", "period_start").agg(
        expr("sum(trips) AS trips"),
        expr("hll_sketch_estimate(hll_union_agg(route_sketch)) AS routes"),
    )


def approx_fare_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of positive fares per monthly file and overall, in a single pass.

    An estimate's rank is off by at most `rank_error` times the number of trips.
    """
    fares = positive_trips(LandingZone(spark, data_dir).trip_files()).select(
        "file_month", "fare_amount"
    )
    # Merging per-task sketches can add error, so request higher accuracy than `rank_error` alone requires.
    quartiles = percentile_approx(
        "fare_amount", [0.25, 0.5, 0.75], round(4 / rank_error)
    )
    # A rollup of empty input returns no rows, so add a null-fare placeholder to guarantee the grand total row.
    rollup = fares.union(spark.sql("SELECT '', NULL")).rollup("file_month")
    estimates = rollup.agg(count("fare_amount").alias("trips"), quartiles.alias("q"))
    return estimates.filter("trips > 0 OR file_month IS NULL").selectExpr(
        "coalesce(file_month, 'all') AS file_month",
        "trips",
        "q[0] AS fare_q1",
        "q[1] AS fare_median",
        "q[2] AS fare_q3",
        "q[2] - q[0] AS fare_iqr",
    )


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the non-missing values in each raw trip column and estimate its distinct count to within about 1%."""
    return column_cardinality(Warehouse(spark, data_dir, warehouse_dir).read(TRIPS))


def approx_busy_routes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_share: float = 0.0045,
) -> DataFrame:
    """List the routes that account for at least `min_share` of stored trips, including invalid trips.

    Route cardinality is low relative to the number of trips, so each task's partial counts are no larger than a
    frequency sketch of useful precision. The counts are therefore computed exactly.
    """
    trips = (
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS).dropna(subset=ROUTE_KEY)
    )
    route_counts = trips.groupBy(*ROUTE_KEY).agg(count("*").alias("estimated_trips"))
    with_total = route_counts.withColumn(
        "total_trips", route_counts.select(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(f"estimated_trips >= {min_share} * total_trips")


def approx_routes_by_period(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
) -> DataFrame:
    """Store daily route sketches and merge them to estimate distinct routes per day, week and month.

    Estimates are accurate to about 1%. If `first_day` is given, only sketches from that date onwards are recomputed.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    sketches = daily_route_sketches(
        filter_valid_trips(warehouse.read(TRIPS, Period(first_day)))
    )
    month = month_start("partition_date")
    table = warehouse.keyed_table(
        "ops.daily_route_sketches", sketches.schema, ["partition_date"], month
    )
    table.replace_where(Period(first_day).covers("partition_date"), sketches)
    return routes_by_period(table.read())
