"""Jobs that combine loading and validation in one run."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from hailstone import defaults, scratch
from hailstone.periods import Period
from hailstone.plans.loading.ingest import (
    load_trip_day,
    load_trips,
    load_weather_day,
    load_zones,
)
from hailstone.plans.quality.validation import (
    ValidationResult,
    validate_all,
    validate_table,
)
from hailstone.session import run_concurrently
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import RAW_TABLES, TRIPS, RawTable, Warehouse


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    force: bool = False,
) -> DataFrame:
    """Run the daily pipeline: load trips, weather and zones, then validate them and quarantine rejected rows.

    The three loads run concurrently. Validation covers the run date and later days, and starts only once all loads
    have succeeded. Every step overwrites its previous output, so an interrupted run can be safely retried.
    Returns one row per source, with the load action and row counts.
    """
    landed = LandingZone(spark, data_dir)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    load_tasks = [
        partial(load_trip_day, landed, warehouse, run_date, force),
        partial(load_weather_day, landed, warehouse, run_date, force),
        partial(load_zones, landed, warehouse),
    ]
    actions = run_concurrently(spark, load_tasks)
    results = validate_all(warehouse, Period(run_date))
    build_report = partial(_build_source_report, warehouse, Period(run_date))
    return reduce(DataFrame.union, map(build_report, RAW_TABLES, actions, results))


def revalidate_after_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Validate trips before and after a backfill, and count quarantined rows per day at every stage.

    After the backfill, validation runs first in append mode, which retains both runs' rejected rows as history,
    and then in replace mode, which leaves only the currently rejected rows in quarantine.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    period = Period(run_date)

    def validate_and_count(count_column: str, append: bool) -> DataFrame:
        validate_table(warehouse, TRIPS, period, append=append)
        quarantined = warehouse.quarantine.of(TRIPS.name).read(period)
        return scratch.save(
            quarantined.groupBy("ingestion_date").agg(count("*").alias(count_column))
        )

    first_run = validate_and_count("first_run_rows", append=False)
    load_trips(LandingZone(spark, data_dir), warehouse)
    after_append = validate_and_count("rows_after_append", append=True)
    after_replace = validate_and_count("rows_after_replace", append=False)
    return (
        first_run.join(after_append, "ingestion_date", "right")
        .join(after_replace, "ingestion_date", "left")
        .fillna(0)
    )


def _build_source_report(
    warehouse: Warehouse,
    period: Period,
    raw: RawTable,
    action: str,
    result: ValidationResult,
) -> DataFrame:
    """Return one row with a source's load action and its table, validation and quarantine row counts."""
    stored = warehouse.read(raw).selectExpr("false AS is_reject")
    quarantined = (
        warehouse.quarantine.of(raw.name).read(raw.scope(period)).selectExpr("true")
    )
    return stored.union(quarantined).agg(
        lit(raw.name).alias("source_table"),
        lit(action).alias("action"),
        expr("count_if(NOT is_reject) AS table_rows"),
        expr(f"{result.input_rows}L AS checked_rows"),
        expr(f"{result.valid_rows}L AS valid_rows"),
        expr("count_if(is_reject) AS quarantined_rows"),
    )
