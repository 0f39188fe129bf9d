"""Valid trips enriched with boroughs and weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailstone.functions.clock import hour_start
from hailstone.operators.layout import is_clustered
from hailstone.operators.lookup import LookupTable
from hailstone.operators.weather import aggregate_city_weather
from hailstone.periods import Period
from hailstone.rules import TRIP_SECONDS, filter_valid_trips
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse


def get_zone_boroughs(zones: DataFrame) -> DataFrame:
    """Return the minimum non-empty ``borough`` per zone id, so duplicate ids cannot fan out a join."""
    return zones.groupBy("locationid").agg(expr("min(nullif(borough, '')) AS borough"))


def build_borough_lookup(zones: DataFrame) -> LookupTable:
    """Build a lookup table from `get_zone_boroughs`, keyed by zone id."""
    return LookupTable(get_zone_boroughs(zones), "locationid")


def build_weather_lookup(weather: DataFrame) -> LookupTable:
    """Build a lookup table of citywide ``temp_c`` and ``precip_mm`` by local hour from valid weather rows."""
    return LookupTable(aggregate_city_weather(weather).drop("readings"), "local_hour")


def with_boroughs(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` and ``dropoff_borough``; null for an unknown zone."""
    borough_lookup = build_borough_lookup(zones)
    with_pickup_borough = borough_lookup.join(routes, "pulocationid", prefix="pickup_")
    return borough_lookup.join(with_pickup_borough, "dolocationid", prefix="dropoff_")


def build_curated_trips(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per valid trip, enriched with its duration, boroughs and weather at pickup."""
    trips_with_boroughs = with_boroughs(filter_valid_trips(trips), zones)
    enriched = build_weather_lookup(weather).join(
        trips_with_boroughs, hour_start("tpep_pickup_datetime")
    )
    return enriched.selectExpr(
        "partition_date",
        "vendorid",
        "tpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        f"{TRIP_SECONDS} / 60 AS duration_minutes",
        "pickup_borough",
        "dropoff_borough",
        "temp_c",
        "precip_mm",
    )


def curated_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the base table for analytics: valid trips with duration, boroughs and weather.

    The table is partitioned by day, so a date range can be overwritten independently. Returns the rows written.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    period = Period(first_day, last_day)
    # Read all weather partitions: readings join on their own hour, regardless of partition date.
    weather = warehouse.read(WEATHER)
    trips = warehouse.read(TRIPS, period)
    curated = build_curated_trips(trips, warehouse.read(ZONES), weather)
    table = warehouse.table("curated.trips", curated.schema, "partition_date")
    table.replace(
        curated, table.days(period), clustered=is_clustered(trips, "partition_date")
    )
    return table.read(period)
