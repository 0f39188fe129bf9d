"""Review quarantined trips: restore them to typed columns, sample them, and replay them after a repair."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, struct, unix_micros

from hailstone import defaults, scratch
from hailstone.operators import quality
from hailstone.operators.ranking import sample_per_group
from hailstone.periods import ALL_DAYS, Period, is_in_dates
from hailstone.plans.quality.validation import validate, validate_table
from hailstone.session import run_concurrently
from hailstone.sources.ledger import VersionLedger, day_versions
from hailstone.sources.literal import create_literal_df
from hailstone.sources.warehouse import RAW_TABLES, TRIPS, RawTable, Warehouse

log = logging.getLogger(__name__)

REVIEW_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
)


@dataclass(frozen=True)
class Repair:
    """A named fix for quarantined rows, mapping each column to a SQL expression for its new value."""

    name: str
    columns: Mapping[str, str]

    @property
    def origin(self) -> str:
        """Partition value prefix for rows released by this repair. Changes when the repair definition changes."""
        return (
            f"{self.name}_{zlib.crc32(repr(sorted(self.columns.items())).encode()):08x}"
        )


ASSUME_ONE_PASSENGER = Repair(
    "one_passenger", {"passenger_count": "greatest(passenger_count, 1)"}
)


def replay_quarantined_rows(
    warehouse: Warehouse, raw: RawTable, repair: Repair, period: Period = ALL_DAYS
) -> dict[date, int]:
    """Move quarantined rows that pass validation after the repair to the clean table, and return counts by date.

    Rows are written to the clean table before they are removed from quarantine. Released rows are partitioned by
    the repair and the run that rejected them, so retrying an interrupted replay overwrites only its own earlier
    output. Existing clean rows are neither read nor rewritten.
    """
    quarantine_table = warehouse.quarantine.of(raw.name)
    quarantine_table.recover()
    if warehouse.quarantine.holds_repeats(raw.name, period):
        raise ValueError(
            f"The quarantine holds {raw.name} several times over; validate without appending."
        )
    parsed_df = quarantine_table.read(period).select(
        struct("*").alias("_record"), quality.parse_quarantine_record(raw.schema)
    )
    repaired_df = parsed_df.withColumns(
        {name: F.expr(expr) for name, expr in repair.columns.items()}
    )
    validated_df = scratch.save(
        repaired_df.withColumn("_fails", quality.fails_any(raw.rules))
    )
    origin = concat_ws(
        "_", lit(repair.origin), unix_micros("_record.ingestion_timestamp")
    )
    valid_df = validated_df.filter("NOT _fails").withColumn("origin", origin)
    if released_counts := dict(
        valid_df.groupBy("_record.ingestion_date").count().collect()
    ):
        warehouse.clean_table(raw).replace(valid_df)
        invalid_df = validated_df.filter("_fails").select("_record.*")
        quarantine_table.rewrite(
            invalid_df.filter(is_in_dates("ingestion_date", released_counts)),
            released_counts,
        )
    log.info(
        "%s: %s released %d rows from quarantine",
        raw.name,
        repair.name,
        sum(released_counts.values()),
    )
    return released_counts


def fill_quarantine(
    warehouse: Warehouse, raw: RawTable, first_day: date, checked_at: datetime
) -> None:
    """Backfill rejected rows for dates in neither the quarantine nor the clean table. Existing data is unchanged."""
    validated_dates = frozenset(
        [*warehouse.quarantine.of(raw.name).days(), *warehouse.clean_table(raw).days()]
    )
    if raw.is_daily or not validated_dates:
        period = raw.scope(Period(first_day, without=validated_dates))
        raw_df = warehouse.read(raw, period)
        validate(
            raw_df,
            raw.rules,
            raw.name,
            warehouse.quarantine,
            replace=period,
            checked_at=checked_at,
        )


def restore_quarantined_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Parse quarantined trip records from JSON into typed columns for inspection.

    The quarantine is first backfilled for dates that were never validated; existing records are unchanged.
    Restored rows match the originals, except that timestamps are truncated to milliseconds.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    now = datetime.now(UTC)
    run_concurrently(
        spark,
        [partial(fill_quarantine, warehouse, raw, run_date, now) for raw in RAW_TABLES],
    )
    quarantine_df = warehouse.quarantine.of(TRIPS.name).read(Period(run_date))
    return quarantine_df.select(
        quality.parse_quarantine_record(TRIPS.schema), "failure_reason"
    )


def replay_quarantined_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    split_first: bool = True,
) -> DataFrame:
    """Recover trips rejected only for their passenger count by assuming one passenger.

    By default, new or reloaded raw partitions are first split into the clean table and the quarantine.
    Returns daily counts of clean rows before and after this run, released rows, and rows still in quarantine.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    period = Period(run_date)
    clean_table = warehouse.clean_table(TRIPS)
    if (
        split_first
        and (
            stale_period := VersionLedger(clean_table).stale(
                day_versions(warehouse.read(TRIPS, period)), period
            )
        ).only
    ):
        validate_table(warehouse, TRIPS, stale_period, write_clean=True)
    released_counts = replay_quarantined_rows(
        warehouse, TRIPS, ASSUME_ONE_PASSENGER, period
    )
    quarantine_df = (
        warehouse.quarantine.of(TRIPS.name)
        .read(period)
        .selectExpr("ingestion_date", "false")
    )
    combined_df = (
        clean_table.read(period)
        .selectExpr("partition_date", "true AS is_clean")
        .union(quarantine_df)
    )
    daily_counts_df = combined_df.groupBy("partition_date").agg(
        F.expr("count_if(is_clean) AS clean"), count("*").alias("trips")
    )
    released_counts_df = create_literal_df(
        spark, released_counts.items(), "partition_date DATE, released BIGINT"
    )
    report_df = daily_counts_df.join(
        released_counts_df, "partition_date", "left"
    ).fillna(0)
    return report_df.selectExpr(
        "partition_date",
        "clean - released AS clean_before",
        "released",
        "clean AS clean_after",
        "trips - clean AS quarantined_after",
    )


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    per_reason: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of rejected trips, stratified by failure reason, for manual review.

    Sampling is uniform within each reason and deterministic for the same input and seed.
    """
    trips_df = Warehouse(spark, data_dir, warehouse_dir).read(TRIPS, Period(run_date))
    rejected_df = quality.rejected_rows(trips_df, TRIPS.rules).select(
        quality.failure_reason(), *REVIEW_COLUMNS
    )
    sample_df = sample_per_group(
        rejected_df,
        ["failure_reason"],
        per_reason,
        seed,
        "sample_no",
        size="reason_rows",
    )
    return sample_df.select(
        "failure_reason", "sample_no", "reason_rows", *REVIEW_COLUMNS
    )
