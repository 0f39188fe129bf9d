"""Detect anomalies in the monetary columns, which the data quality rules don't cover."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from hailstone.functions.values import cents, magnitude_bucket
from hailstone.operators.cumulative import exact_quantiles, running_totals
from hailstone.operators.lookup import LookupTable, bloom_filter_by_keys
from hailstone.plans.exploration.first_look import positive_trips
from hailstone.schemas import CHARGE_COLUMNS, ROUTE_KEY
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, Warehouse

DRIFT_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def find_fare_outliers(trips: DataFrame, whisker: float) -> DataFrame:
    """Return the trips whose fare is more than `whisker` interquartile ranges outside their route's quartiles."""
    fares = (
        positive_trips(trips)
        .dropna(subset=ROUTE_KEY)
        .withColumn("fare_cents", cents("fare_amount"))
    )
    quartiles = exact_quantiles(
        fares, ROUTE_KEY, "fare_cents", {"q1_cents": 0.25, "q3_cents": 0.75}
    )
    margin = f"{whisker}D * (q3_cents - q1_cents)"
    outlier_side = f"""CASE WHEN fare_cents < q1_cents - {margin} THEN 'low'
        WHEN fare_cents > q3_cents + {margin} THEN 'high' END"""
    with_quartiles = LookupTable(quartiles.drop("value_count"), *ROUTE_KEY).join(
        fares, how="inner"
    )
    return with_quartiles.withColumn("side", expr(outlier_side)).filter(
        "side IS NOT NULL"
    )


def count_fare_reversals(trips: DataFrame) -> DataFrame:
    """Count refunds and charges for each trip and amount with at least one refund.

    A Bloom filter drops charges that cannot match a refund before the shuffle. The remaining refunds and charges
    are matched by counting both in a single aggregation, which handles any number of duplicates.
    """
    match_keys = [
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        *ROUTE_KEY,
        "fare_cents",
    ]
    nonzero_fares = trips.withColumn("signed_cents", cents("fare_amount")).filter(
        "signed_cents != 0"
    )
    fares = nonzero_fares.withColumn("fare_cents", F.abs("signed_cents"))
    candidates = bloom_filter_by_keys(
        fares, fares.filter("fare_amount < 0"), match_keys
    )
    counts = candidates.groupBy(*match_keys).agg(
        expr("count_if(signed_cents < 0) AS refunds"),
        expr("count_if(signed_cents > 0) AS charges"),
    )
    return counts.filter("refunds > 0").withColumn(
        "unmatched_refunds", expr("greatest(refunds - charges, 0)")
    )


def compute_monthly_drift(
    trip_files: DataFrame, months: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between consecutive `months`, which must be sorted."""
    month_array = lit(list(months)).cast("array<string>")
    unpivoted = trip_files.unpivot("file_month", list(columns), "column_name", "value")
    counts = unpivoted.groupBy(
        "file_month", "column_name", expr("nanvl(value, NULL) AS value")
    ).count()
    # Emit each month's counts twice: for its own comparison, and as the baseline for the next month.
    stacked = counts.select(
        array_position(month_array, col("file_month")).cast("int").alias("month_no"),
        "column_name",
        "value",
        expr("IF(value IS NULL, 0, count) AS n"),
    ).selectExpr(
        "column_name",
        "value",
        "stack(2, month_no, n, 0L, month_no + 1, 0L, n) AS (pair, new, old)",
    )
    pair_counts = (
        stacked.filter(f"pair BETWEEN 2 AND {len(months)}")
        .groupBy("pair", "column_name", "value")
        .agg(expr("sum(new) AS new"), expr("sum(old) AS old"))
    )
    cumulative = running_totals(
        pair_counts,
        ["pair", "column_name"],
        "value",
        ["new", "old"],
        magnitude_bucket("value"),
    )
    distances = cumulative.groupBy("pair", "column_name").agg(
        expr("max(new_in_all) AS value_count"),
        expr("max(old_in_all) AS previous_count"),
        expr(
            "max(abs(try_divide(new_so_far, new_in_all) - try_divide(old_so_far, old_in_all))) ks_distance"
        ),
    )
    return distances.select(
        element_at(month_array, col("pair")).alias("file_month"),
        "column_name",
        element_at(month_array, col("pair") - 1).alias("previous_month"),
        "value_count",
        "previous_count",
        "ks_distance",
    )


def summarise_total_mismatches(trips: DataFrame) -> DataFrame:
    """Summarise how often and by how much totals differ from the sum of the charges, per vendor and payment type."""
    diff_cents = reduce(sub, map(cents, CHARGE_COLUMNS), cents("total_amount"))
    with_diff = trips.filter("nanvl(total_amount, NULL) IS NOT NULL").withColumn(
        "gap", diff_cents
    )
    return with_diff.groupBy("vendorid", "payment_type").agg(
        expr("count(*) AS trips"),
        expr("count_if(gap > 0) AS over_trips"),
        expr("count_if(gap < 0) AS under_trips"),
        expr("sum(gap) AS gap_cents"),
    )


def fare_outliers(
    spark: SparkSession, data_dir: str, *, whisker: float = 1.5
) -> DataFrame:
    """Find fares that are unusually low or high for their route, using the IQR (box plot) rule.

    Quartiles are exact, in cents, and computed across all monthly files. Only trips with a positive fare and
    distance are included.
    """
    return find_fare_outliers(
        LandingZone(spark, data_dir).trip_files(), whisker
    ).select(
        "file_month",
        "vendorid",
        "tpep_pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "fare_cents",
        "q1_cents",
        "q3_cents",
        "side",
    )


def fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to charges for the same trip and amount, and count the unmatched refunds.

    Trips are matched on vendor, timestamps and zones with null-safe equality. Each charge matches at most one refund.
    """
    return count_fare_reversals(LandingZone(spark, data_dir).trip_files())


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in distance, fare, tip and total between consecutive monthly files.

    The metric is the exact Kolmogorov-Smirnov distance: 0 for identical distributions and 1 for disjoint ranges.
    """
    landing_zone = LandingZone(spark, data_dir)
    return compute_monthly_drift(
        landing_zone.trip_files(), landing_zone.trip_months(), DRIFT_COLUMNS
    )


def fare_total_mismatches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, by vendor and payment type.

    Includes all stored trips with a total, valid or not. Amounts are compared in cents; missing charges count as 0.
    """
    return summarise_total_mismatches(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS)
    )
