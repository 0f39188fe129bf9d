"""Zone-level demand models. Trips are aggregated to counts per zone and hour before fitting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from hailstone import defaults, scratch
from hailstone.functions.clock import is_weekend
from hailstone.rules import filter_valid_trips
from hailstone.sources.warehouse import TRIPS, Warehouse

HOURS = range(24)

# Smoothing strength: at about this many trips, a zone's hourly profile has the same weight as the citywide prior.
_PRIOR_TRIPS = 200
_KMEANS_STARTS = 20
_KMEANS_MAX_STEPS = 1000


def forecast_weekly_rates(counts: DataFrame) -> DataFrame:
    """Compute ``forecast_trips`` per zone and hour of the week from ``trips`` per zone, ``day`` and ``hour``.

    The forecast is the product of the zone's total trips, a typical day's share of all trips for that weekday, and
    the hour's share of a working or weekend day. Hourly shares of low-volume zones are smoothed towards the
    citywide profile.
    """
    slot_keys = ["pulocationid", "weekend", "hour"]
    zero_counts = (
        counts.select("pulocationid")
        .distinct()
        .selectExpr("*", "explode(array(false, true)) AS weekend")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour", "0L AS trips")
    )
    observed_counts = counts.withColumn("weekend", is_weekend("day")).select(
        *slot_keys, "trips"
    )
    zone_hours = (
        observed_counts.union(zero_counts)
        .groupBy(*slot_keys)
        .agg(expr("sum(trips) AS trips"))
    )
    city_hours = zone_hours.groupBy("weekend", "hour").agg(
        expr("sum(trips) + 1 AS city_trips")
    )

    day_window = Window.partitionBy("pulocationid", "weekend")
    city_share = col("city_trips") / F.sum("city_trips").over(day_window)
    hour_share = (col("trips") + _PRIOR_TRIPS * city_share) / (
        F.sum("trips").over(day_window) + _PRIOR_TRIPS
    )
    zone_trips = F.sum("trips").over(Window.partitionBy("pulocationid"))
    hourly_weights = zone_hours.join(city_hours, ["weekend", "hour"]).select(
        *slot_keys, (zone_trips * hour_share).alias("weight")
    )
    rates = hourly_weights.join(_compute_weekday_shares(counts), "weekend")
    return rates.selectExpr(
        "pulocationid", "weekday", "hour", "weight * day_share AS forecast_trips"
    )


def forecast_demand(trips: DataFrame, test_from: date) -> DataFrame:
    """Return forecast and actual pickups for every zone in the training set and every hour of every test day."""
    counts = scratch.save(
        filter_valid_trips(trips)
        .selectExpr(
            "pulocationid",
            "date(tpep_pickup_datetime) AS day",
            "hour(tpep_pickup_datetime) AS hour",
        )
        .groupBy("pulocationid", "day", "hour")
        .agg(count("*").alias("trips"))
    )
    train_df = counts.filter(col("day") < test_from)
    test_df = counts.filter(col("day") >= test_from)
    test_days = test_df.selectExpr("day", "weekday(day) AS weekday").distinct()
    forecasts = forecast_weekly_rates(train_df).join(test_days, "weekday")
    return forecasts.join(test_df, ["pulocationid", "day", "hour"], "left").selectExpr(
        "pulocationid",
        "timestampadd(HOUR, hour, CAST(day AS TIMESTAMP_NTZ)) AS local_hour",
        "coalesce(trips, 0) AS actual_trips",
        "forecast_trips",
    )


def cluster_hourly_profiles(trips: DataFrame, groups: int) -> DataFrame:
    """Cluster zones with k-means on their distribution of pickups by hour of day."""
    hourly = (
        filter_valid_trips(trips)
        .groupBy("pulocationid", F.hour("tpep_pickup_datetime").alias("hour"))
        .count()
    )
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    zone_profiles = scratch.save(
        hourly.groupBy("pulocationid").agg(
            expr("sum(count) AS trips"), expr(f"array({shares_sql}) AS profile")
        )
    )
    assignments = zone_profiles.join(_assign_clusters(zone_profiles, groups), "profile")
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS centre"
    )
    centroids = assignments.groupBy("group").agg(
        centroid, F.min("pulocationid").alias("first_zone")
    )
    clusters = centroids.withColumn(
        "cluster_no", row_number().over(Window.orderBy("first_zone"))
    )
    squared_diffs_sql = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(clusters, "group").selectExpr(
        "pulocationid",
        "trips",
        "int(array_position(profile, array_max(profile))) - 1 AS peak_hour",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_from: date = defaults.TEST_FROM,
) -> DataFrame:
    """Forecast hourly pickups per zone for the test period and return them with the actual counts."""
    return forecast_demand(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), test_from
    )


def zone_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    groups: int = 4,
) -> DataFrame:
    """Cluster zones by hourly pickup profile, for example into commuter and nightlife zones.

    Clusters are numbered in order of their lowest zone id. Each row also includes the zone's peak hour and its
    distance from the cluster centroid.
    """
    return cluster_hourly_profiles(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), groups
    )


def _compute_weekday_shares(counts: DataFrame) -> DataFrame:
    """Return each weekday's median daily trip count as a share of all trips.

    The median is robust to incomplete or duplicated days. Weekdays with no data fall back to the overall daily mean.
    """
    daily_totals = counts.groupBy("day").agg(expr("sum(trips) AS trips"))
    median_sql = (
        "coalesce(median(trips) FILTER (WHERE weekday(day) = weekday), avg(trips))"
    )
    by_weekday = daily_totals.selectExpr(
        "*", "explode(sequence(0, 6)) AS weekday"
    ).groupBy("weekday")
    return by_weekday.agg(
        expr("weekday >= 5 AS weekend"), expr(f"{median_sql} / sum(trips) AS day_share")
    )


def _assign_clusters(zone_profiles: DataFrame, groups: int) -> DataFrame:
    """Assign each distinct profile a ``group``, retrying k-means until it converges with no empty clusters."""
    profiles, num_profiles = scratch.save_and_measure(
        zone_profiles.groupBy("profile").count(), count("*")
    )
    if num_profiles <= groups:
        return profiles.select(
            "profile", row_number().over(Window.orderBy("profile")).alias("group")
        )
    profiles = profiles.withColumn("features", array_to_vector(col("profile")))
    for seed in range(_KMEANS_STARTS):
        model = KMeans(
            k=groups, weightCol="count", seed=seed, tol=0.0, maxIter=_KMEANS_MAX_STEPS
        ).fit(profiles)
        assignments, num_nonempty_clusters = scratch.save_and_measure(
            model.transform(profiles).selectExpr("profile", "prediction AS group"),
            expr("size(collect_set(group))"),
        )
        if (
            num_nonempty_clusters == groups
            and model.summary.numIter < _KMEANS_MAX_STEPS
        ):
            return assignments
    raise RuntimeError(
        f"k-means did not settle, or left a group empty, in each of {_KMEANS_STARTS} starts."
    )
