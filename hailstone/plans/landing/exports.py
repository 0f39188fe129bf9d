"""Publish tables for downstream consumers, as files or in the SQL catalog."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hailstone.functions.values import cents
from hailstone.operators.layout import is_clustered
from hailstone.rules import filter_valid_trips
from hailstone.session import run_concurrently
from hailstone.sources import text
from hailstone.sources.landed import LandingZone
from hailstone.sources.literal import create_literal_df
from hailstone.sources.overlay import OverlayTable
from hailstone.sources.table import Table
from hailstone.sources.warehouse import RAW_TABLES, TRIPS, Warehouse

log = logging.getLogger(__name__)


def export_parquet(
    df: DataFrame | None, path: str, *partition_by: str, clustered: bool = False
) -> DataFrame:
    """Overwrite `path` with `df` as Parquet, and return the data read back from it."""
    if df is None:
        raise ValueError(f"There is nothing to export to {path}.")
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.overwrite(df, clustered=clustered)
    return table.read()


def export_text(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV or JSON, and return the data read back from it."""
    text.write_text(df, path, file_format)
    return text.read_text(df.sparkSession, path, file_format, df.schema)


def export_clean_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export valid trips as Parquet partitioned by day, overwriting the previous export.

    Returns daily control totals computed from the written files: row count, pickup time range and revenue in cents.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    trips = warehouse.read(TRIPS)
    path = warehouse.path("export.clean_trips")
    clustered_by_day = is_clustered(trips, "partition_date")
    exported = export_parquet(
        filter_valid_trips(trips), path, "partition_date", clustered=clustered_by_day
    )
    return exported.groupBy("partition_date").agg(
        count("*").alias("trips"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.sum(cents("total_amount")).alias("total_cents"),
    )


def export_permits_text(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export permits as CSV and JSON Lines, and return the rows read back from both exports.

    Nulls, empty strings, quotes, line breaks and microseconds all round-trip, so both exports equal the source.
    """
    permits = LandingZone(spark, data_dir).permits()
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def export(file_format: str) -> DataFrame:
        exported = export_text(
            permits, warehouse.path(f"export.permits_{file_format}"), file_format
        )
        return exported.select(lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(export, name) for name in text.FORMATS]),
    )


def register_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Make the warehouse's tables known to SQL under their names, such as raw.yellow_trips, and list them.

    They are external tables over the warehouse's folders. A raw table that still reads some days from a snapshot
    takes a copy of those first. Run it again to pick up new tables and days.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for table in map(warehouse.raw_table, RAW_TABLES):
        if isinstance(table, OverlayTable):
            table.take_over()
    registered = []
    for name in warehouse.table_names():
        layer = name.partition(".")[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :path",
            {"path": warehouse.uri(layer)},
        )
        try:
            if not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, warehouse.uri(name), "parquet")
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            log.warning("%s has no files yet and is left out", name)
            continue
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
        registered.append((name, warehouse.uri(name)))
    return create_literal_df(spark, registered, "table_name STRING, location STRING")
