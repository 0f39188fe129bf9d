"""Select and merge permit downloads."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from hailstone import defaults, schemas
from hailstone.functions.clock import HOUR, month_start, time_bucket_index
from hailstone.operators.batches import split_by_fetch_time
from hailstone.sources.landed import LandingZone
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.table import KeyedTable
from hailstone.sources.text import read_text, write_text
from hailstone.sources.warehouse import Warehouse

OCCURRENCE_KEY = ("event_id", "start_date")
# Versions are ordered by fetch time. The other columns are only deterministic tie-breakers.
VERSION_COLUMNS = (
    "fetched_at",
    "end_date",
    "event_name",
    "event_type",
    "event_borough",
    "event_location",
)


def filter_by_start_date(
    permits: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return permits starting between 00:00:00 on `first_day` and 23:59:59.999 on `last_day`, inclusive."""
    return permits.filter(
        f"start_date BETWEEN TIMESTAMP_NTZ '{first_day} 00:00:00' AND TIMESTAMP_NTZ '{last_day} 23:59:59.999'"
    )


def get_latest_by_start_date(permits: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` permits by start date, ranked in ``row_no``. The other columns break ties.

    A plain top-k would send `limit` full rows from every task to a single task. Instead, hourly counts are used
    to find a cutoff hour, so earlier rows are filtered out before the shuffle.
    """
    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    hourly_counts = (
        permits.filter("start_date IS NOT NULL")
        .groupBy(time_bucket_index("start_date", HOUR))
        .count()
        .collect()
    )
    cutoff_hour, num_candidates = 0, 0
    for hour, num_permits in sorted(hourly_counts, reverse=True):
        if num_candidates < limit:
            cutoff_hour = hour
            num_candidates = num_candidates + num_permits
    candidates = permits.filter(time_bucket_index("start_date", HOUR) >= cutoff_hour)
    if (num_partitions := math.isqrt(num_candidates // limit)) > 1:
        # The cutoff hour is skewed. This partition count keeps the final top-k merge no larger than one partition.
        candidates = candidates.repartition(num_partitions)
    sort_order = [
        desc("start_date"),
        *(asc_nulls_last(c) for c in permits.columns if c != "start_date"),
    ]
    top_k = candidates.orderBy(*sort_order).limit(limit)
    return top_k.select(
        row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("row_no"),
        "*",
    )


def land_permits(
    landed: LandingZone, folder: RawFolder, first_day: date, last_day: date, limit: int
) -> DataFrame:
    """Write the latest permits in a date range to the raw folder as JSON, then read them back."""
    selected = get_latest_by_start_date(
        filter_by_start_date(landed.permits(), first_day, last_day), limit
    )
    path = folder.permits_path(first_day, last_day)
    write_text(selected, path, "json")
    return read_text(folder.spark, path, "json", selected.schema)


def get_current_permits_table(warehouse: Warehouse) -> KeyedTable:
    """Return the ``stg.permits`` table, which has one row per event occurrence."""
    return warehouse.keyed_table(
        "stg.permits", schemas.PERMITS, OCCURRENCE_KEY, month_start("start_date")
    )


def merge_permits(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert event occurrences. An older download never overwrites a newer one."""
    table.upsert(
        updates.filter("event_id IS NOT NULL AND start_date IS NOT NULL"),
        VERSION_COLUMNS,
    )


def latest_permits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = defaults.SAMPLE_FIRST_DAY,
    last_day: date = defaults.SAMPLE_LAST_DAY,
    limit: int = defaults.PERMIT_LIMIT,
) -> DataFrame:
    """Write up to `limit` permits in a date range to the raw folder as JSON, by descending start date.

    Returns the rows read back, numbered in that order. Amended and duplicate records each count towards the limit.
    """
    folder = Warehouse(spark, data_dir, warehouse_dir).landing
    return land_permits(
        LandingZone(spark, data_dir), folder, first_day, last_day, limit
    )


def upsert_permits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fetched_from: date | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the current version of each event occurrence, keyed by event id and start time.

    Rows with a null in either key column are dropped. The latest download is kept regardless of batch order.
    Returns the table contents.
    """
    table = get_current_permits_table(Warehouse(spark, data_dir, warehouse_dir))
    for batch in split_by_fetch_time(
        LandingZone(spark, data_dir).permits(), batches, fetched_from
    ):
        merge_permits(table, batch)
    return table.read()
