"""Trip demand by time and location, and the impact of weather and events on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hailstone import scratch
from hailstone.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    time_bucket_index,
    time_bucket_start,
)
from hailstone.operators.cumulative import running_totals
from hailstone.operators.lookup import LookupTable
from hailstone.operators.weather import aggregate_city_weather
from hailstone.plans.marts.curated import (
    build_borough_lookup,
    build_weather_lookup,
    get_zone_boroughs,
)
from hailstone.rules import get_trips_with_duration, filter_valid_trips
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse

EVENT_COLUMNS = ("event_id", "event_borough", "start_date", "end_date")


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Count valid pickups and dropoffs per zone and local hour."""
    endpoints = filter_valid_trips(trips).selectExpr(
        """stack(2, true, pulocationid, tpep_pickup_datetime, false, dolocationid, tpep_dropoff_datetime)
            AS (is_pickup, locationid, at)"""
    )
    by_zone_hour = endpoints.filter("at IS NOT NULL").groupBy(
        "locationid", hour_start("at").alias("local_hour")
    )
    counts = by_zone_hour.agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    return counts.withColumn("net_inflow", expr("dropoffs - pickups"))


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each pickup date's trip count, peak concurrency at any pickup, and earliest time of that peak.

    Concurrency is a running total of +1 per pickup and -1 per dropoff. Trips that cross midnight are split
    there, so each day can be computed independently; no valid trip is long enough to cross midnight twice.
    """
    midnight = "CAST(CAST(tpep_dropoff_datetime AS DATE) AS TIMESTAMP_NTZ)"
    deltas = get_trips_with_duration(trips).selectExpr(
        f"""stack(3, tpep_pickup_datetime, 1, 1, tpep_dropoff_datetime, -1, 0,
            IF(tpep_pickup_datetime < {midnight}, {midnight}, NULL), 1, 0) AS (at, under_way, pickups)"""
    )
    net_deltas = (
        deltas.filter("at IS NOT NULL")
        .groupBy("at")
        .agg(expr("sum(under_way) AS under_way"), expr("sum(pickups) AS pickups"))
        .withColumn("pickup_date", expr("CAST(at AS DATE)"))
    )
    concurrency = running_totals(
        net_deltas,
        ["pickup_date"],
        "at",
        ["under_way"],
        time_bucket_index("at", MINUTE),
    )
    daily_peaks = (
        concurrency.filter("pickups > 0")
        .groupBy("pickup_date")
        .agg(
            expr("sum(pickups) AS trips"),
            expr("min(struct(-under_way_so_far AS dip, at)) AS peak"),
        )
    )
    return daily_peaks.selectExpr(
        "pickup_date", "trips", "-peak.dip AS peak_trips", "peak.at AS peak_at"
    )


def compute_rain_lift(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the ratio of pickups per wet hour to pickups per dry hour, by borough and hour of day."""
    trips_with_borough = build_borough_lookup(zones).join(
        filter_valid_trips(trips), "pulocationid"
    )
    pickups = scratch.save(
        trips_with_borough.groupBy(
            "borough", hour_start("tpep_pickup_datetime").alias("local_hour")
        ).count()
    )
    hourly_weather = aggregate_city_weather(weather).filter("precip_mm IS NOT NULL")
    service_days = pickups.selectExpr("CAST(local_hour AS DATE) AS day").distinct()
    service_hours = scratch.save(
        hourly_weather.join(
            service_days, expr("CAST(local_hour AS DATE) = day"), "left_semi"
        ).selectExpr(
            "local_hour", "hour(local_hour) AS hour_of_day", "precip_mm > 0 AS wet"
        )
    )
    hour_counts = service_hours.groupBy("hour_of_day").agg(
        expr("count_if(wet) AS wet_hours"), expr("count_if(NOT wet) AS dry_hours")
    )
    hour_spine = (
        pickups.select("borough")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
    )
    trip_counts = (
        pickups.join(service_hours, "local_hour")
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("borough", "hour_of_day")
        .agg(
            expr("sum(IF(wet, count, 0)) AS wet_trips"),
            expr("sum(IF(NOT wet, count, 0)) AS dry_trips"),
        )
    )
    return trip_counts.join(hour_counts, "hour_of_day").selectExpr(
        "borough",
        "hour_of_day",
        "wet_hours",
        "dry_hours",
        "wet_trips",
        "dry_trips",
        "try_divide(try_divide(wet_trips, wet_hours), try_divide(dry_trips, dry_hours)) AS lift",
    )


def count_event_pickups(
    permits: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count valid pickups in each event's borough during the event window and the same window a week earlier.

    A window's count is the cumulative count before its end minus that before its start. One running total per
    borough serves all events, which avoids a range join between trips and events, however many events overlap.
    """
    events = permits.filter("end_date > start_date").select(*EVENT_COLUMNS)
    bounds = _explode_window_bounds(events)
    # Exact pickup times are only needed in minutes split by a window boundary. Aggregate the rest by minute.
    split_minutes = bounds.filter(col("at") != time_bucket_start("at", MINUTE)).select(
        time_bucket_start("at", MINUTE), lit(True)
    )
    split_minute_lookup = LookupTable(
        split_minutes.distinct().toDF("minute", "is_cut"), "minute"
    )
    borough_lookup = LookupTable(
        get_zone_boroughs(zones).withColumn("borough", _normalise_borough("borough")),
        "locationid",
    )
    trips_with_borough = borough_lookup.join(
        filter_valid_trips(trips), "pulocationid", how="inner"
    )
    pickups = split_minute_lookup.join(
        trips_with_borough.withColumn(
            "minute", time_bucket_start("tpep_pickup_datetime", MINUTE)
        )
    )
    pickup_counts = (
        pickups.selectExpr(
            "borough", "IF(is_cut, tpep_pickup_datetime, minute) AS at", "1 AS n"
        )
        .union(bounds.selectExpr("borough", "at", "0"))
        .groupBy("borough", "at")
        .agg(expr("sum(n) AS n"), expr("min(n) = 0 AS is_limit"))
    )
    totals = running_totals(
        pickup_counts, ["borough"], "at", ["n"], time_bucket_index("at", HOUR)
    )
    prefix_sums = LookupTable(
        totals.filter("is_limit").selectExpr("borough", "at", "n_so_far - n AS n"),
        "borough",
        "at",
    )
    return (
        prefix_sums.join(_explode_window_bounds(events.distinct()))
        .groupBy(*EVENT_COLUMNS)
        .agg(
            expr("coalesce(sum(now * n), 0) AS pickups"),
            expr("coalesce(sum(earlier * n), 0) AS week_before_pickups"),
        )
    )


def hourly_demand_with_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish valid pickup and dropoff counts per zone and local hour, joined with citywide weather."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = build_weather_lookup(warehouse.read(WEATHER)).join(
        hourly_demand(warehouse.read(TRIPS))
    )
    return warehouse.publish("mart.hourly_demand", mart)


def peak_trips_in_progress(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate daily fleet size as the peak number of concurrent trips, and report when the peak occurred."""
    return compute_daily_peak_concurrency(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS)
    )


def rain_demand_lift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare pickups in rainy and dry hours, by borough and hour of day.

    A lift above 1 means demand is higher in the rain. Days with no valid trips are treated as not loaded and
    are excluded.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return compute_rain_lift(
        warehouse.read(TRIPS), warehouse.read(ZONES), warehouse.read(WEATHER)
    )


def permit_window_pickups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure each event's demand impact by comparing its borough's pickups with the same window a week earlier.

    Permit boroughs are entered manually, so matching ignores case and leading or trailing spaces.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return count_event_pickups(
        LandingZone(spark, data_dir).permits(),
        warehouse.read(TRIPS),
        warehouse.read(ZONES),
    )


def _explode_window_bounds(events: DataFrame) -> DataFrame:
    """Explode each event into four signed bounds: the start (-1) and end (+1) of its window and the prior week's."""
    return events.withColumn("borough", _normalise_borough("event_borough")).selectExpr(
        "*",
        """stack(4, end_date, 1, 0, start_date, -1, 0,
            end_date - INTERVAL 7 DAYS, 0, 1, start_date - INTERVAL 7 DAYS, 0, -1) AS (at, now, earlier)""",
    )


def _normalise_borough(column: str) -> Column:
    """Trim and lowercase a borough name, returning null if the result is empty."""
    return expr(f"nullif(lower(trim({column})), '')")
