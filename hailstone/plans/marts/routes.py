"""Analysis of the route network between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hour

from hailstone import scratch
from hailstone.functions.clock import month_label, month_start
from hailstone.functions.values import cents
from hailstone.operators.cumulative import exact_quantiles
from hailstone.operators.graph import page_rank, shortest_paths
from hailstone.operators.ranking import top_n_per_group
from hailstone.plans.loading.ingest import select_loadable_trips
from hailstone.rules import get_trips_with_duration, filter_valid_trips
from hailstone.schemas import ROUTE_KEY
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, Warehouse


def rank_destinations(trips: DataFrame, places: int) -> DataFrame:
    """Return the top `places` destinations per month and pickup zone, with their share of that zone's trips."""
    counts = (
        filter_valid_trips(trips)
        .groupBy(month_start("tpep_pickup_datetime").alias("month"), *ROUTE_KEY)
        .count()
    )
    origin_keys = ["month", "pulocationid"]
    shares = counts.withColumn(
        "trip_share",
        col("count") / F.sum("count").over(Window.partitionBy(*origin_keys)),
    )
    return top_n_per_group(
        shares, origin_keys, [desc("count"), "dolocationid"], places, "destination_rank"
    ).select(
        month_label("month").alias("pickup_month"),
        "pulocationid",
        "destination_rank",
        "dolocationid",
        expr("count AS trips"),
        "trip_share",
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration per route and hour of day.

    Valid durations have at most 43,141 distinct values, which bounds the sort size for each group.
    """
    trips_with_duration = get_trips_with_duration(trips).withColumn(
        "pickup_hour", hour("tpep_pickup_datetime")
    )
    probabilities = {"median_seconds": 0.5, "p90_seconds": 0.9}
    quantiles = exact_quantiles(
        trips_with_duration, [*ROUTE_KEY, "pickup_hour"], "seconds", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "trips")


def compute_zone_pagerank(trips: DataFrame, damping: float) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its PageRank, weighting edges by trip count."""
    edges = scratch.save(
        filter_valid_trips(trips)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("src", "dst", "weight")
    )
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (locationid, leaving, arriving)"
    )
    traffic = endpoints.groupBy("locationid").agg(
        expr("sum(leaving) AS trips_out"), expr("sum(arriving) AS trips_in")
    )
    return traffic.join(
        page_rank(edges, damping).withColumnRenamed("node", "locationid"), "locationid"
    )


def find_fastest_paths(trips: DataFrame, min_trips: int) -> DataFrame:
    """Find all-pairs shortest paths between connected zones, using each route's lower median duration as its cost."""
    interzone_trips = get_trips_with_duration(trips).filter(
        "pulocationid != dolocationid"
    )
    routes = exact_quantiles(
        interzone_trips, ROUTE_KEY, "seconds", {"cost": 0.5}, interpolate=False
    )
    edges = (
        routes.filter(f"value_count >= {min_trips:d}")
        .select(*ROUTE_KEY, "cost")
        .toDF("src", "dst", "cost")
    )
    return shortest_paths(edges).toDF("from_zone", "to_zone", "travel_seconds", "legs")


def top_destinations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    places: int = 3,
) -> DataFrame:
    """Report each zone's top destinations per month by valid trip count. Ties go to the lower zone id."""
    return rank_destinations(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), places
    )


def route_travel_times(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the median and 90th percentile travel time per route and hour of day."""
    return compute_travel_times(Warehouse(spark, data_dir, warehouse_dir).read(TRIPS))


def zone_flow_rank(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    damping: float = 0.85,
) -> DataFrame:
    """Score each zone by PageRank: its stationary probability in a random walk over valid trips."""
    return compute_zone_pagerank(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), damping
    )


def zone_fastest_paths(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_trips: int = 3,
) -> DataFrame:
    """Find the fastest path between each pair of zones, using routes with at least `min_trips` known durations.

    A route's cost is its lower median duration. Ties go to the path with the fewest legs.
    """
    return find_fastest_paths(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), min_trips
    )


def compare_year_on_year(trips: DataFrame) -> DataFrame:
    """Compare monthly route metrics year on year, split by whether most of a route's trips pay the congestion fee."""
    keys = ["month", *ROUTE_KEY]
    trips_with_duration = get_trips_with_duration(trips).withColumn(
        "month", month_start("partition_date")
    )
    fees = trips_with_duration.groupBy(*keys).agg(
        expr("2 * count_if(cbd_congestion_fee > 0) > count(*) AS charged"),
        F.sum(cents("cbd_congestion_fee")).alias("fee_cents"),
    )
    route_stats = scratch.save(
        exact_quantiles(trips_with_duration, keys, "seconds", {"median": 0.5}).join(
            fees, keys
        )
    )
    prior_year = route_stats.selectExpr(
        "add_months(month, 12) AS month",
        *ROUTE_KEY,
        "value_count AS trips_then",
        "median AS median_then",
    )
    grouped = route_stats.join(prior_year, keys).groupBy(
        month_label("month").alias("file_month"), "charged"
    )
    return grouped.agg(
        expr("count(*) AS routes"),
        expr("sum(value_count) AS trips"),
        expr("sum(trips_then) AS trips_year_before"),
        expr("sum(fee_cents) AS fee_cents"),
        expr(
            "sum(value_count * median) / sum(value_count * median_then) AS time_ratio"
        ),
    )


def congestion_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-on-year changes in trip counts and travel times for routes with and without the congestion fee.

    Only valid trips with a duration are included, on routes that have them in both months. ``time_ratio`` compares
    median route durations weighted by the later month's trip counts, so demand shifts between routes don't bias it.
    """
    return compare_year_on_year(
        select_loadable_trips(LandingZone(spark, data_dir).trip_files())
    )
