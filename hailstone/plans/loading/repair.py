"""Repair raw table partitions that regular loads leave incorrect or empty."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hailstone import schemas, scratch
from hailstone.functions.values import cents
from hailstone.operators.layout import count_row_occurrences
from hailstone.operators.lookup import LookupTable
from hailstone.operators.weather import split_by_day, parse_weather_documents
from hailstone.periods import is_in_dates
from hailstone.plans.loading.audits import partition_content_diff
from hailstone.plans.loading.ingest import (
    select_loadable_trips,
    get_latest_documents,
    build_trip_report,
    build_weather_report,
)
from hailstone.plans.loading.reconcile import count_rows_by_day, load_days
from hailstone.sources.compaction import TARGET_FILE_BYTES, compact, get_day_file_stats
from hailstone.sources.landed import LandingZone
from hailstone.sources.literal import create_literal_df
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, WEATHER, Warehouse

log = logging.getLogger(__name__)


def keep_latest_loads(table: Table) -> DataFrame:
    """Rewrite partitions containing multiple loads to keep only the latest load, with all its rows unchanged.

    Returns the ``loads`` and ``rows_before`` counts for each partition.
    """
    rows_per_load = table.read().groupBy("partition_date", "ingestion_date").count()
    summary = rows_per_load.groupBy("partition_date").agg(
        expr("count(*) AS loads"),
        expr("sum(count) AS rows_before"),
        expr("max(ingestion_date) AS latest_load"),
    )
    lookup = LookupTable(summary, "partition_date")
    multi_load_days = [
        row.partition_date
        for row in lookup.rows.filter("loads > 1").select("partition_date").collect()
    ]
    if multi_load_days:
        table.rewrite(
            lookup.join(table.read_days(multi_load_days)).filter(
                "ingestion_date = latest_load"
            )
        )
    log.info("%s: %d days held more than one load", table.path, len(multi_load_days))
    return lookup.rows.drop("latest_load")


def drop_repeated_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove duplicate loads, keeping only the rows with the latest ingestion timestamp in each partition.

    Partitions with a single load aren't rewritten. Trips have no primary key, so duplicate rows within the latest
    load are retained; the report has one row per day and counts them as ``repeats_kept``.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).writable(TRIPS)
    stats_before = keep_latest_loads(table)
    [total_rows] = stats_before.agg(F.sum("rows_before")).first()
    occurrences = count_row_occurrences(
        table.read().select("partition_date", *schemas.TRIP.names), total_rows or 0
    )
    stats_after = occurrences.groupBy("partition_date").agg(
        expr("sum(count) AS rows_after"), expr("sum(count - 1) AS repeats_kept")
    )
    return stats_before.join(stats_after, "partition_date")


def reload_changed_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload only the trip partitions that differ from their landed file, even if the row counts match."""
    mismatches = partition_content_diff(spark, data_dir, warehouse_dir).filter(
        "stored_only + incoming_only > 0"
    )
    days = [row.partition_date for row in mismatches.collect()]
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    incoming = select_loadable_trips(LandingZone(spark, data_dir).trip_files())
    return build_trip_report(
        warehouse, load_days(warehouse.writable(TRIPS), incoming, days, force=True)
    )


def fill_weather_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing raw weather partitions from responses covering any date range, split by day.

    The daily load only accepts single-day responses, so history fetched by week or month requires this job.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.writable(WEATHER)
    documents = split_by_day(
        parse_weather_documents(LandingZone(spark, data_dir).weather_responses())
    )
    missing_documents = documents.filter(
        ~is_in_dates("weather_date", count_rows_by_day(table.read()))
    )
    return build_weather_report(
        warehouse,
        load_days(
            table, scratch.save(get_latest_documents(missing_documents, "weather_date"))
        ),
    )


def compact_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    *,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in each raw trip partition into as few as `target_bytes` allows, without changing the data.

    Returns each partition's file counts before and after, with its trip count and revenue read back from the table.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).raw_table(TRIPS)
    stats_before = compact(table, target_bytes)
    file_counts_after = {stats.day: stats.files for stats in get_day_file_stats(table)}
    report = create_literal_df(
        spark,
        [
            (
                *stats,
                stats.files > stats.allowance(target_bytes),
                file_counts_after[stats.day],
            )
            for stats in stats_before
        ],
        "partition_date DATE, files_before BIGINT, bytes_before BIGINT, compacted BOOLEAN, files_after BIGINT",
    )
    aggregations = [
        count("*").alias("trips"),
        F.sum(cents("total_amount")).alias("total_cents"),
    ]
    control_totals = (
        table.read_days(file_counts_after).groupBy("partition_date").agg(*aggregations)
    )
    return report.join(control_totals, "partition_date", "left").fillna(0)
