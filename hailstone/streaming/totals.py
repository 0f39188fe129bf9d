"""Streaming aggregations that are updated by late-arriving rows.

There is no watermark, because no row may be dropped. The state still stays small: it has one entry
per zone or vendor and time window, regardless of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from hailstone.functions.clock import hour_start
from hailstone.functions.values import cents
from hailstone.operators.quality import fails_any
from hailstone.operators.weather import hourly_means, sum_by_local_hour
from hailstone.rules import TRIP_RULES, filter_valid_trips
from hailstone.sources.warehouse import WEATHER
from hailstone.streaming.runner import Stream

ALERT_MIN_REJECTS = 3
ALERT_REJECT_RATE = 0.25


def aggregate_zone_hours(trips: DataFrame) -> DataFrame:
    """Aggregate valid trips, passengers and revenue by pickup zone and hour."""
    grouped = filter_valid_trips(trips).groupBy(
        "pulocationid", hour_start("tpep_pickup_datetime").alias("window_start")
    )
    return grouped.agg(
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum(cents("total_amount")).alias("revenue_cents"),
    )


def reject_rates(trips: DataFrame) -> DataFrame:
    """Count total and rejected trips per vendor in one-hour windows that slide every 15 minutes."""
    flagged = trips.withColumn("fails", fails_any(TRIP_RULES))
    grouped = flagged.groupBy(
        "vendorid", window("tpep_pickup_datetime", "60 minutes", "15 minutes")
    )
    return grouped.agg(
        expr("count(*) AS trips"), expr("count_if(fails) AS rejected")
    ).selectExpr(
        "vendorid",
        "window.start AS window_start",
        "trips",
        "rejected",
        f"rejected >= {ALERT_MIN_REJECTS} AND rejected > {ALERT_REJECT_RATE} * trips AS alert",
    )


def aggregate_hours_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate valid pickups and city weather by local hour.

    Uses a union and one aggregation instead of a stream-stream join, so neither input blocks the other or buffers rows.
    """
    pickups = filter_valid_trips(trips).select(
        hour_start("tpep_pickup_datetime").alias("local_hour"), expr("1 trip")
    )
    combined = pickups.unionByName(sum_by_local_hour(weather), allowMissingColumns=True)
    return combined.groupBy("local_hour").agg(
        count("trip").alias("trips"), *hourly_means()
    )


def stream_hourly_zone_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live table of valid trips, passengers and revenue per pickup zone and hour."""
    stream = Stream(spark, data_dir, warehouse_dir, "hourly_zone_demand", every_seconds)
    totals = aggregate_zone_hours(stream.read_trips("total_amount"))
    return stream.keep_current(totals, ["pulocationid", "window_start"], "window_start")


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live table of reject counts and alerts per vendor and one-hour sliding window.

    An alert requires at least three rejects and a reject rate above 25%. Late trips can raise or clear an alert.
    """
    stream = Stream(spark, data_dir, warehouse_dir, "reject_rates", every_seconds)
    totals = reject_rates(stream.read_trips("vendorid"))
    return stream.keep_current(totals, ["vendorid", "window_start"], "window_start")


def stream_trips_with_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live table of valid pickups and city weather per local hour from two input streams."""
    stream = Stream(spark, data_dir, warehouse_dir, "trips_with_weather", every_seconds)
    totals = aggregate_hours_with_weather(
        stream.read_trips(), stream.read("weather", WEATHER.schema)
    )
    return stream.keep_current(totals, ["local_hour"], "local_hour")
