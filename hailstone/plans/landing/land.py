"""Land each source in the raw folder. Reruns overwrite the same files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring

from hailstone import defaults, schemas
from hailstone.operators.documents import parse_json_documents
from hailstone.operators.layout import is_clustered
from hailstone.operators.ranking import latest
from hailstone.operators.weather import explode_hourly_readings, parse_weather_documents
from hailstone.periods import months_between
from hailstone.plans.permits.events import land_permits
from hailstone.plans.places.spatial import land_pois
from hailstone.session import run_concurrently
from hailstone.sources import files
from hailstone.sources.landed import LandingZone
from hailstone.sources.literal import create_literal_df
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.table import Table
from hailstone.sources.text import write_text
from hailstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_FORMATS = {
    "trips": "parquet",
    "zones": "csv",
    "weather": "json",
    "weather_hourly": "parquet",
    "permits": "json",
    "pois": "json",
}


def land_trips(
    landed: LandingZone, folder: RawFolder, months: Sequence[str]
) -> DataFrame:
    """Write the available months to their year partitions in one pass, and return the data read back."""
    available_months = sorted(set(months).intersection(landed.trip_months()))
    if missing_months := [month for month in months if month not in available_months]:
        log.warning(
            "Skipping months without a trip file: %s", ", ".join(missing_months)
        )
    trips = landed.trip_files(available_months).withColumn(
        "folder_year", substring("file_month", 1, 4)
    )
    table = folder.trip_table
    table.replace(trips, clustered=is_clustered(trips, "file_month"))
    return (
        table.read()
        .filter(col("file_month").isin(available_months))
        .drop("folder_year")
    )


def land_zones(landed: LandingZone, folder: RawFolder) -> DataFrame:
    """Write the zone lookup as CSV, and return the data read back."""
    write_text(landed.zones(), folder.zones_path, "csv")
    return folder.zones()


def land_weather(
    landed: LandingZone,
    folder: RawFolder,
    lat: float,
    lon: float,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Write the latest well-formed response for a location and date range unchanged, then read it back and parse it."""
    request_params = {
        "request_lat": lat,
        "request_lon": lon,
        "start_date": first_day,
        "end_date": last_day,
    }
    responses = landed.weather_responses()
    for name, value in request_params.items():
        responses = responses.filter(col(name) == value)
    valid_responses = parse_json_documents(responses, schemas.WEATHER_DOCUMENT).filter(
        "document IS NOT NULL"
    )
    latest_response = latest(
        valid_responses.drop("document"),
        list(request_params),
        ["fetched_at", "response_id"],
    )
    path = folder.weather_path(lat, lon, first_day, last_day, "json")
    files.check_replaceable(folder.spark, path)
    latest_response.select("body").write.mode("overwrite").text(path)
    return parse_weather_documents(
        folder.spark.read.text(path, wholetext=True).toDF("body")
    )


def land_flat_weather(documents: DataFrame, path: str) -> DataFrame:
    """Flatten the documents into hourly readings, write them as Parquet, and return the data read back.

    This copy is optional, so a write failure is logged and an empty DataFrame is returned.
    """
    readings = explode_hourly_readings(documents).drop("hour_index")
    table = Table(documents.sparkSession, path, readings.schema)
    try:
        table.overwrite(readings)
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.warning("Hourly weather was not written to %s: %s", path, error)
        return create_literal_df(table.spark, [], readings.schema)
    return table.read()


def land_all_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_month: str = defaults.SAMPLE_MONTH,
    last_month: str = defaults.SAMPLE_MONTH,
    first_day: date = defaults.SAMPLE_FIRST_DAY,
    last_day: date = defaults.SAMPLE_LAST_DAY,
    lat: float = defaults.CENTRE_LAT,
    lon: float = defaults.CENTRE_LON,
    area_name: str = defaults.CORE_AREA,
    permits: bool = True,
    pois: bool = True,
) -> DataFrame:
    """Populate the raw folder with a subset of every source, and return record counts from the written files.

    Trips are selected by month range. Weather and permits share the date range; weather uses the latest well-formed
    response for exactly that range and location. A disabled or missing source has a count of 0.
    """
    landed = LandingZone(spark, data_dir)
    folder = Warehouse(spark, data_dir, warehouse_dir).landing
    tasks = {
        "trips": partial(
            land_trips, landed, folder, months_between(first_month, last_month)
        ),
        "zones": partial(land_zones, landed, folder),
        "weather": partial(land_weather, landed, folder, lat, lon, first_day, last_day),
    }
    if permits:
        tasks["permits"] = partial(
            land_permits, landed, folder, first_day, last_day, defaults.PERMIT_LIMIT
        )
    if pois:
        tasks["pois"] = partial(land_pois, landed, folder, area_name)
    datasets = dict(zip(tasks, run_concurrently(spark, tasks.values()), strict=True))
    flat_path = folder.weather_path(lat, lon, first_day, last_day, "parquet")
    datasets["weather_hourly"] = land_flat_weather(datasets["weather"], flat_path)
    counts = (
        datasets.get(name, spark.range(0)).selectExpr(
            f"'{name}'", f"'{file_format}'", "count(*)"
        )
        for name, file_format in FILE_FORMATS.items()
    )
    return reduce(DataFrame.union, counts).toDF("dataset", "file_format", "records")


def land_trip_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_month: str = defaults.SAMPLE_MONTH,
    last_month: str = defaults.LATEST_MONTH,
) -> DataFrame:
    """Write each available month in the range to its year partition, and report the status of every month.

    Returns one row per calendar month, landed or skipped, with the row count and pickup time range of the written
    data. Values are written unchanged, and a missing month does not block later months.
    """
    months = months_between(first_month, last_month)
    trips = land_trips(
        LandingZone(spark, data_dir),
        Warehouse(spark, data_dir, warehouse_dir).landing,
        months,
    )
    monthly_stats = trips.groupBy("file_month").agg(
        expr("count(*) AS row_count"),
        expr("min(tpep_pickup_datetime) AS first_pickup"),
        expr("max(tpep_pickup_datetime) AS last_pickup"),
    )
    calendar = create_literal_df(
        spark, [(month,) for month in months], "file_month STRING"
    )
    return calendar.join(monthly_stats, "file_month", "left").selectExpr(
        "file_month",
        "int(substr(file_month, 1, 4)) AS folder_year",
        "IF(row_count IS NULL, 'skipped', 'landed') AS status",
        "coalesce(row_count, 0) AS row_count",
        "first_pickup",
        "last_pickup",
    )


def land_weather_hourly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten all weather responses into hourly Parquet rows, for tools that cannot read nested JSON.

    Timestamps remain strings and values are not validated. Malformed documents and those with mismatched array
    lengths produce no rows.
    """
    readings = explode_hourly_readings(
        parse_weather_documents(LandingZone(spark, data_dir).weather_responses()),
        "response_id",
    )
    return Warehouse(spark, data_dir, warehouse_dir).publish(
        "landing.weather_hourly", readings
    )
