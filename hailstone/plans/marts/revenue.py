"""Trip counts and revenue by zone, day and borough. Trips are aggregated before the join to zones."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date

from hailstone import schemas
from hailstone.functions.values import cents
from hailstone.periods import Period
from hailstone.plans.loading.ingest import load_trips
from hailstone.plans.marts.curated import build_borough_lookup, with_boroughs
from hailstone.rules import filter_valid_trips
from hailstone.sources import files
from hailstone.sources.landed import LandingZone
from hailstone.sources.ledger import VersionLedger, day_versions
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, ZONES, Warehouse

DAILY_REVENUE = schemas.struct(
    partition_date=schemas.DATE,
    pulocationid=schemas.BIGINT,
    trips=schemas.BIGINT,
    revenue_cents=schemas.BIGINT,
)


def aggregate_revenue(
    trips: DataFrame, keys: Collection[str], *measures: Column
) -> DataFrame:
    """Aggregate valid trips by `keys` into a ``trips`` count, ``revenue_cents`` and any additional measures."""
    revenue = F.sum(cents("total_amount")).alias("revenue_cents")
    return (
        filter_valid_trips(trips)
        .groupBy(*keys)
        .agg(count("*").alias("trips"), revenue, *measures)
    )


def daily_revenue(trips: DataFrame, *measures: Column) -> DataFrame:
    """Apply `aggregate_revenue` by day and pickup zone."""
    return aggregate_revenue(trips, ["partition_date", "pulocationid"], *measures)


def refresh_days(mart: Table, raw_trips: Table, days: Collection[date]) -> None:
    """Recompute the given date partitions of the daily revenue mart. No other partition is read or written."""
    mart.replace(daily_revenue(raw_trips.read_days(days)), days)


def refresh_stale_partitions(mart: Table, raw_trips: Table) -> Period:
    """Recompute the mart partitions whose raw trips have changed since they were built, and return their dates."""
    ledger = VersionLedger(mart)
    versions = day_versions(raw_trips.read())
    stale = ledger.stale(versions)
    if stale.only:
        ledger.begin(stale)
        refresh_days(mart, raw_trips, stale.only)
        ledger.finish(stale, versions)
    return stale


def zone_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily revenue and its trailing seven-day total for each pickup zone.

    Only valid trips are included. Amounts are in cents, net of refunds.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    daily_totals = daily_revenue(
        warehouse.read(TRIPS),
        F.sum("passenger_count").alias("passengers"),
        F.sum(cents("tip_amount")).alias("tip_cents"),
    )
    trailing_week = (
        Window.partitionBy("pulocationid")
        .orderBy(unix_date("partition_date"))
        .rangeBetween(-6, 0)
    )
    totals_with_borough = build_borough_lookup(warehouse.read(ZONES)).join(
        daily_totals, "pulocationid"
    )
    mart = totals_with_borough.select(
        "partition_date",
        "pulocationid",
        "borough",
        "trips",
        "passengers",
        "revenue_cents",
        "tip_cents",
        F.sum("revenue_cents").over(trailing_week).alias("week_revenue_cents"),
    )
    return warehouse.publish("mart.zone_daily_revenue", mart)


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill trips and incrementally refresh the daily revenue mart, recomputing only changed partitions.

    This includes partitions changed by other loads and repairs since the last run. Returns the mart, with
    ``refreshed`` flagging the recomputed partitions.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = warehouse.table("mart.daily_revenue", DAILY_REVENUE, "partition_date")
    files.write_once(
        spark,
        mart.path,
        lambda: refresh_stale_partitions(mart, warehouse.writable(TRIPS)),
    )
    load_trips(LandingZone(spark, data_dir), warehouse)
    refreshed = refresh_stale_partitions(mart, warehouse.raw_table(TRIPS))
    return mart.read().withColumn("refreshed", refreshed.covers("partition_date"))


def borough_flow_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate valid trips and revenue by pickup and dropoff borough, with subtotals and a grand total.

    ``grain`` distinguishes total rows from rows whose borough is null because the lookup has none for the zone.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    routes = with_boroughs(
        aggregate_revenue(warehouse.read(TRIPS), schemas.ROUTE_KEY),
        warehouse.read(ZONES),
    )
    # A cube over empty input returns no rows. Add a row of zeros to guarantee a grand total.
    zero_row = spark.sql("SELECT 0L AS trips, 0L AS revenue_cents")
    totals = (
        routes.unionByName(zero_row, allowMissingColumns=True)
        .cube("pickup_borough", "dropoff_borough")
        .agg(
            expr("array('pair', 'pickup', 'dropoff', 'all')[grouping_id()] AS grain"),
            expr("sum(trips) AS trips"),
            expr("sum(revenue_cents) AS revenue_cents"),
        )
    )
    report = totals.filter("trips > 0 OR grain = 'all'")
    return report.select(
        "grain", "pickup_borough", "dropoff_borough", "trips", "revenue_cents"
    )
