"""Reconcile stored and incoming row counts, and load the daily partitions that differ."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from hailstone.periods import is_in_dates
from hailstone.sources.literal import create_literal_df
from hailstone.sources.table import Table

log = logging.getLogger(__name__)

LOAD, RELOAD, SKIP = "load", "reload", "skip"


class DayLoadResult(NamedTuple):
    """Row counts and load action for one daily partition."""

    day: date
    stored_rows: int
    incoming_rows: int
    action: str


def count_rows_by_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``partition_date``."""
    return dict(df.groupBy("partition_date").count().collect())


def choose_load_action(
    stored_rows: int, incoming_rows: int, force: bool = False
) -> str:
    """Return LOAD for an empty partition, RELOAD if forced or the row counts differ, and SKIP otherwise.

    Row values are not compared.
    """
    if not stored_rows:
        return LOAD
    return RELOAD if force or stored_rows != incoming_rows else SKIP


def get_changed_days(results: Iterable[DayLoadResult]) -> list[date]:
    """Return the days that were loaded or reloaded."""
    return [result.day for result in results if result.action != SKIP]


def load_days(
    table: Table,
    incoming: DataFrame,
    days: Collection[date] | None = None,
    *,
    force: bool = False,
    loaded_at: datetime | None = None,
) -> list[DayLoadResult]:
    """Overwrite the partitions for `days` with the incoming rows, skipping those with matching counts unless forced.

    `incoming` must include ``partition_date``. `days` defaults to the dates in `incoming`; a requested partition
    with no incoming rows is cleared. All partitions are written by one Spark job and share one ingestion timestamp.
    No separate checkpoint is needed: after an interruption, a rerun skips completed partitions and loads the rest.
    """
    incoming_counts = count_rows_by_day(incoming)
    days = sorted(incoming_counts if days is None else days)
    stored_counts = count_rows_by_day(table.read_days(days))
    counts = (
        (day, stored_counts.get(day, 0), incoming_counts.get(day, 0)) for day in days
    )
    results = [
        DayLoadResult(
            day, n_stored, n_incoming, choose_load_action(n_stored, n_incoming, force)
        )
        for day, n_stored, n_incoming in counts
    ]
    if days_to_write := get_changed_days(
        result for result in results if result.stored_rows or result.incoming_rows
    ):
        timestamped = incoming.withColumn(
            "ingestion_date", lit(loaded_at or datetime.now(UTC))
        )
        table.replace(
            timestamped.filter(is_in_dates("partition_date", days_to_write)),
            days_to_write,
        )
    log.info(
        "%s: days by action: %s",
        table.path,
        dict(Counter(result.action for result in results)),
    )
    return results


def build_load_report(
    table: Table, results: Iterable[DayLoadResult], control_metric: Column
) -> DataFrame:
    """Return one row per requested or stored day, with its action and its post-load row count and `control_metric`."""
    load_actions = create_literal_df(
        table.spark,
        results,
        "partition_date DATE, stored_rows BIGINT, incoming_rows BIGINT, action STRING",
    )
    stats_after = (
        table.read()
        .groupBy("partition_date")
        .agg(count("*").alias("rows_after"), control_metric)
    )
    return load_actions.join(stats_after, "partition_date", "full").selectExpr(
        "partition_date",
        "coalesce(stored_rows, rows_after) AS stored_rows",
        "coalesce(incoming_rows, 0) AS incoming_rows",
        "coalesce(action, 'untouched') AS action",
        "coalesce(rows_after, 0) AS rows_after",
        stats_after.columns[-1],
    )
