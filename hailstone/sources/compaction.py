"""Compact the small files created by appends to a day-partitioned table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract

from hailstone.sources import files
from hailstone.sources.table import Table

TARGET_FILE_BYTES = 128 * 2**20


class DayFileStats(NamedTuple):
    """File count and total size in bytes of one day partition."""

    day: date | None
    files: int
    size: int

    def allowance(self, target_bytes: int) -> int:
        """Return the number of files needed to hold the partition at the target file size."""
        return -(-self.size // target_bytes)


def get_day_file_stats(table: Table) -> list[DayFileStats]:
    """Return file stats per day partition. Spark lists the files without opening them and collects only totals."""
    partition_column = table.partition_by[0]
    if not files.count_matches(table.spark, f"{table.path}/{partition_column}=*"):
        return []
    files_df = table.spark.read.format("binaryFile").load(
        f"{table.path}/{partition_column}=*", recursiveFileLookup=True
    )
    day = regexp_extract("path", r"=([^/=]*)/[^/]*$", 1).try_cast("date")
    return [
        DayFileStats(*row)
        for row in files_df.groupBy(day).agg(count("*"), F.sum("length")).collect()
    ]


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    tidy: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[DayFileStats]:
    """Rewrite partitions that exceed their target file count, and return pre-compaction stats for all partitions.

    Rows are unchanged unless `tidy` transforms them. If interrupted, the next call completes the compaction.
    """
    if target_bytes < 1 or len(table.partition_by) != 1:
        raise ValueError(
            "Compaction needs a positive target size, and a table that is partitioned by day alone."
        )
    table.recover()
    stats_before = get_day_file_stats(table)
    if target_counts := {
        stats.day: stats.allowance(target_bytes)
        for stats in stats_before
        if stats.files > stats.allowance(target_bytes)
    }:
        table.rewrite(
            tidy(table.read_days(target_counts)),
            target_counts,
            files_per_day=target_counts,
        )
    return stats_before
