"""Load trips, weather and zones into the raw layer. Backfills apply the daily load logic to a date range."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hailstone import defaults, schemas, scratch
from hailstone.functions.values import cents
from hailstone.operators.conform import conform_to_schema
from hailstone.operators.ranking import latest
from hailstone.operators.weather import parse_weather_documents
from hailstone.periods import ALL_DAYS, Period, days_in_month, month_of
from hailstone.plans.loading.reconcile import (
    SKIP,
    DayLoadResult,
    load_days,
    build_load_report,
)
from hailstone.sources import files
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse

log = logging.getLogger(__name__)

# Compare year and month as integers, which is far cheaper per row than formatting the pickup time as a string.
IN_FILE_MONTH = """year(tpep_pickup_datetime) = int(substr(file_month, 1, 4))
    AND month(tpep_pickup_datetime) = int(substr(file_month, 6, 2))"""


def select_loadable_trips(trip_files: DataFrame) -> DataFrame:
    """Select trips picked up in their file's month, conform the schema and add the pickup date as ``partition_date``."""
    trips = conform_to_schema(trip_files.filter(IN_FILE_MONTH), schemas.TRIP)
    return trips.withColumn(
        "partition_date", expr("CAST(tpep_pickup_datetime AS DATE)")
    )


def get_latest_documents(documents: DataFrame, day: str) -> DataFrame:
    """Return the latest document per location and date, using the `day` column as ``partition_date``."""
    latest_documents = latest(
        documents, [day, "request_lat", "request_lon"], ["fetched_at", "response_id"]
    )
    return latest_documents.selectExpr(
        *schemas.WEATHER_DOCUMENT.names, f"{day} AS partition_date"
    )


def load_trip_day(
    landed: LandingZone, warehouse: Warehouse, day: date, force: bool = False
) -> str:
    """Load one day of trips from the monthly file, and return the action taken."""
    incoming = select_loadable_trips(landed.trip_file(month_of(day))).filter(
        col("partition_date") == day
    )
    return load_days(warehouse.writable(TRIPS), incoming, [day], force=force)[0].action


def load_trips(
    landed: LandingZone,
    warehouse: Warehouse,
    period: Period = ALL_DAYS,
    force: bool = False,
) -> list[DayLoadResult]:
    """Load every day in the period whose month has a source file. Other months are left unchanged."""
    days = [
        day
        for month in landed.trip_months()
        for day in days_in_month(month)
        if day in period
    ]
    trips = select_loadable_trips(landed.trip_files({month_of(day) for day in days}))
    incoming = trips.filter(period.covers("partition_date"))
    return load_days(warehouse.writable(TRIPS), incoming, days, force=force)


def load_weather_day(
    landed: LandingZone, warehouse: Warehouse, day: date, force: bool = False
) -> str:
    """Load one day of weather, and return the action taken."""
    results = load_weather(landed, warehouse, Period(day, day), force)
    return results[0].action if results else SKIP


def load_weather(
    landed: LandingZone,
    warehouse: Warehouse,
    period: Period = ALL_DAYS,
    force: bool = False,
) -> list[DayLoadResult]:
    """Load every day in the period with a parseable single-day response. A failed download never clears a partition."""
    responses = landed.weather_responses(period).filter("start_date = end_date")
    incoming = scratch.save(
        get_latest_documents(parse_weather_documents(responses), "start_date")
    )
    return load_days(warehouse.writable(WEATHER), incoming, force=force)


def load_zones(
    landed: LandingZone, warehouse: Warehouse, loaded_at: datetime | None = None
) -> str:
    """Overwrite the zone table with the latest lookup, and return the action taken.

    The lookup is fully materialized first, so a malformed file leaves the table unchanged.
    """
    zones = scratch.save(landed.zones()).withColumn(
        "ingestion_date", lit(loaded_at or datetime.now(UTC))
    )
    table = warehouse.raw_table(ZONES)
    with files.filling(warehouse.spark, table.path):
        rows_written = table.overwrite(zones)
    log.info("%s: replaced with %d rows", ZONES.name, rows_written)
    return "replace"


def build_trip_report(warehouse: Warehouse, results: list[DayLoadResult]) -> DataFrame:
    """Build the load report for the trip table, with daily revenue as the control metric."""
    revenue_cents = F.sum(cents("total_amount")).alias("total_cents_after")
    return build_load_report(warehouse.raw_table(TRIPS), results, revenue_cents).fillna(
        {"total_cents_after": 0}
    )


def build_weather_report(
    warehouse: Warehouse, results: list[DayLoadResult]
) -> DataFrame:
    """Build the load report for the weather table, with daily maximum temperature as the control metric."""
    max_temp = expr(
        "max(array_max(array_remove(hourly.temperature_2m, double('NaN')))) AS max_temp_after"
    )
    return build_load_report(warehouse.raw_table(WEATHER), results, max_temp)


def ingest_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    force: bool = False,
) -> DataFrame:
    """Load one day's pickups from the monthly file into the raw table, and return the partition with the action taken.

    A partition whose row count already matches the source is skipped unless `force` is set, so reruns are safe.
    A missing file raises an error and leaves the table unchanged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    action = load_trip_day(LandingZone(spark, data_dir), warehouse, run_date, force)
    return warehouse.read(TRIPS, Period(run_date, run_date)).withColumn(
        "action", lit(action)
    )


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    force: bool = False,
) -> DataFrame:
    """Load one day's latest document per location into the raw table, and return the partition with the action taken.

    Documents stay nested and aren't validated here. The existing partition is kept if its row count already matches
    (unless `force` is set), or if no response for that day can be parsed.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    action = load_weather_day(LandingZone(spark, data_dir), warehouse, run_date, force)
    return warehouse.read(WEATHER, Period(run_date, run_date)).withColumn(
        "action", lit(action)
    )


def ingest_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the zone table with the latest lookup CSV, and return the new table.

    Every record is loaded, including duplicate IDs. Placeholders such as N/A are converted to null.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    load_zones(LandingZone(spark, data_dir), warehouse)
    return warehouse.read(ZONES)


def backfill_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Backfill all available trip months in a single pass, optionally limited to a date range.

    Produces the same data as daily loads and can resume after an interruption. Returns one row per requested or
    stored day, with the counts that determined its action, and its row count and revenue after the load.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    results = load_trips(
        LandingZone(spark, data_dir), warehouse, Period(first_day, last_day), force
    )
    return build_trip_report(warehouse, results)


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    force: bool = False,
) -> DataFrame:
    """Backfill all days with single-day weather responses in a single pass, optionally limited to a date range.

    Returns one row per fetched or stored day, with the counts that determined its action, and its row count and
    maximum temperature after the load.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    results = load_weather(
        LandingZone(spark, data_dir), warehouse, Period(first_day, last_day), force
    )
    return build_weather_report(warehouse, results)
