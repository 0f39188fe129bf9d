"""Reshape nested weather rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hailstone.operators.layout import ensure_parallelism
from hailstone.operators.weather import (
    aggregate_city_weather,
    explode_hourly_readings,
    split_by_day,
    parse_weather_documents,
    with_parsed_timestamps,
)
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import WEATHER, Warehouse

log = logging.getLogger(__name__)


def slice_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each weather response into one row per UTC date, with that date's three hourly arrays.

    Entries with an unparseable timestamp or outside the requested date range are dropped.
    """
    return split_by_day(
        parse_weather_documents(LandingZone(spark, data_dir).weather_responses())
    ).selectExpr(
        "response_id",
        "weather_date",
        "latitude",
        "longitude",
        "hourly.time AS times",
        "hourly.temperature_2m AS temperatures",
        "hourly.precipitation AS precipitations",
    )


def flatten_weather_typed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Flatten the raw weather table into one row per reading, with a parsed timestamp.

    A row with mismatched array lengths or an unparseable timestamp is rejected entirely. The rejected row count
    is logged; in strict mode, any rejected row fails the job.
    """
    weather_df = ensure_parallelism(
        Warehouse(spark, data_dir, warehouse_dir).read(WEATHER)
    )
    parsed_df = with_parsed_timestamps(weather_df)
    malformed_count = parsed_df.filter("NOT well_formed").count()
    if malformed_count and strict:
        raise ValueError(
            f"{malformed_count} rows of {WEATHER.name} have malformed lists or times."
        )
    log.log(
        logging.WARNING if malformed_count else logging.INFO,
        "%s: %d rows refused",
        WEATHER.name,
        malformed_count,
    )
    return explode_hourly_readings(
        parsed_df.filter("well_formed"), "partition_date", "latitude", "longitude"
    ).drop("hour_index")


def city_hourly_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Average valid readings across all sites into one city-wide hourly series in the trips' local time zone."""
    return aggregate_city_weather(
        Warehouse(spark, data_dir, warehouse_dir).read(WEATHER)
    )
