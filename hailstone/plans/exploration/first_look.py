"""Profile the files in the landing zone before ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, expr, lit

from hailstone import schemas
from hailstone.functions.values import all_positive, magnitude_bucket
from hailstone.operators import profile
from hailstone.operators.cumulative import exact_quantiles
from hailstone.operators.places import parse_map_elements
from hailstone.operators.ranking import top_n_per_group
from hailstone.operators.weather import explode_hourly_readings, parse_weather_documents
from hailstone.sources.landed import LandingZone

# Columns added to the monthly file schema over time, mapped to the first month that includes them.
ADDED_COLUMNS = {"cbd_congestion_fee": "2025-01"}


def positive_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with both a positive fare and a positive distance."""
    return trips.filter(all_positive("fare_amount", "trip_distance"))


def missing_trip_columns(trip_files: DataFrame) -> Column:
    """Return the names of a trip's missing columns, ignoring columns added to the schema after its file month."""
    required_when = {
        name: col("file_month") >= month for name, month in ADDED_COLUMNS.items()
    }
    return profile.missing_columns(trip_files, required_when)


def explore_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each monthly file's row count, completeness and fare distribution in one row.

    Quartiles are exact and interpolated, and include only trips with a positive fare and distance.
    """
    trips = LandingZone(spark, data_dir).trip_files()
    counts = trips.groupBy("file_month").agg(
        count("*").alias("row_count"),
        count_if(missing_trip_columns(trips) != "").alias("incomplete_rows"),
        expr("count_if(fare_amount < 0) AS negative_fares"),
    )
    quartiles = exact_quantiles(
        positive_trips(trips),
        ["file_month"],
        "fare_amount",
        {"fare_q1": 0.25, "fare_q3": 0.75},
        bucket=magnitude_bucket("fare_amount"),
    )
    return counts.join(quartiles, "file_month", "left").selectExpr(
        *counts.columns,
        "coalesce(value_count, 0) AS positive_trips",
        "fare_q1",
        "fare_q3",
        "fare_q3 - fare_q1 AS fare_iqr",
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-missing values per column in each monthly file. NaN is treated as missing."""
    return profile.column_profile(
        LandingZone(spark, data_dir).trip_files(), ["file_month"]
    )


def trips_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete rows in the monthly files, each with the names of its null or NaN columns."""
    trips = LandingZone(spark, data_dir).trip_files()
    return trips.withColumn("missing_columns", missing_trip_columns(trips)).filter(
        "missing_columns != ''"
    )


def negative_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the monthly files with a negative fare. Validation does not reject negative fares."""
    return LandingZone(spark, data_dir).trip_files().filter("fare_amount < 0")


def preview_trips(spark: SparkSession, data_dir: str, *, rows: int = 25) -> DataFrame:
    """Preview each monthly file by returning the trips with the earliest pickups.

    The remaining columns break ties, so the result does not depend on input order.
    """
    order_by = [
        asc_nulls_last(name)
        for name in dict.fromkeys(["tpep_pickup_datetime", *schemas.TRIP.names])
    ]
    return top_n_per_group(
        LandingZone(spark, data_dir).trip_files(),
        ["file_month"],
        order_by,
        rows,
        "row_no",
    )


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for trips, zones, hourly weather and map elements as flattened tables.

    For map elements, each distinct tag key counts as one column.
    """
    landing_zone = LandingZone(spark, data_dir)
    readings = explode_hourly_readings(
        parse_weather_documents(landing_zone.weather_responses())
    ).drop("hour_index")
    tag_keys = parse_map_elements(landing_zone.poi_extracts()).selectExpr(
        "posexplode_outer(map_keys(tags)) AS (place, key)"
    )
    shapes = {
        "trips": profile.table_shape(landing_zone.trip_files().drop("file_month")),
        "zones": profile.table_shape(landing_zone.zones()),
        "weather_hourly": profile.table_shape(readings),
        "pois": tag_keys.selectExpr(
            "count_if(coalesce(place, 0) = 0)",
            f"{len(schemas.MAP_ELEMENT) - 1} + count(DISTINCT key)",
        ),
    }
    labelled_shapes = (
        shape.select(lit(name).alias("dataset"), "*") for name, shape in shapes.items()
    )
    return reduce(DataFrame.union, labelled_shapes)
