"""Partitioned Parquet tables with append, overwrite and upsert operations.

Every write uses Spark's commit protocol, so a lost executor leaves no partial output. Plain Parquet has
no transactions, so a table must have only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hailstone import scratch
from hailstone.functions.values import quoted
from hailstone.operators.layout import rebalance_for_write
from hailstone.operators.ranking import latest
from hailstone.periods import ALL_DAYS, Period, is_in_dates
from hailstone.schemas import DATE, struct
from hailstone.sources import files
from hailstone.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_STAGING = "_rewrite"
# Spark's encoding of partition values in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_PATHS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

Days = Iterable[date | None]


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema. Columns are matched by name on write.

    Methods that operate on days require the first partition column to be a date. Write methods return the
    number of rows written. They rebalance the data so that a small partition becomes one file and a large one
    is split across tasks, unless `clustered` indicates that the data is already clustered by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def is_stream_sink(self) -> bool:
        """Whether the table is a streaming sink.

        A sink's metadata log determines which files are visible, so only its stream may write to it.
        """
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(self, period: Period = ALL_DAYS) -> DataFrame:
        """Read the rows in a period. Return an empty DataFrame if the table has never been written."""
        if period != ALL_DAYS:
            return self.read_days(self.days(period))
        return self._scan([self.path] if files.exists(self.spark, self.path) else [])

    def read_days(self, days: Days) -> DataFrame:
        """Read the given date partitions without listing the files in other partitions."""
        requested_days = set(days)
        if self.is_stream_sink:
            return self.read().filter(is_in_dates(self.partition_by[0], requested_days))
        return self._scan(
            [self._folder(day) for day in self.days() if day in requested_days]
        )

    def days(self, period: Period = ALL_DAYS) -> list[date | None]:
        """List the dates in a period that have a partition directory, including empty partitions."""
        folders = files.glob_paths(self.spark, f"{self.path}/{self.partition_by[0]}=*")
        days = (_parse_day(folder.rpartition("=")[2]) for folder in folders)
        return [day for day in days if day in period]

    def within(self, value: object) -> Table:
        """Return the top-level partition for `value` as a table without that partition column."""
        sub_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by[0]]
        )
        return Table(self.spark, self._folder(value), sub_schema, self.partition_by[1:])

    def append(self, df: DataFrame) -> int:
        """Append rows to the table."""
        self.recover()
        return self._write(df, "append")["rows"]

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once. The table must be new or already that stream's sink."""
        if self.days() and not self.is_stream_sink:
            raise ValueError(
                f"{self.path} holds rows of batch jobs, which a stream's log would hide."
            )
        writer = self._arranged(df).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option("path", self.path)

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> int:
        """Overwrite the entire table."""
        files.check_replaceable(self.spark, self.path)
        return self._write(df, "overwrite", clustered, partitionOverwriteMode="static")[
            "rows"
        ]

    def replace(
        self, df: DataFrame, days: Days = (), *, clustered: bool = False
    ) -> int:
        """Overwrite the partitions present in `df`, and truncate any other partitions for `days`.

        Safe to retry after a failure at any point, provided `df` is not derived from this table.
        """
        self.recover()
        return self._swap(df, days, clustered)

    def rewrite(
        self,
        df: DataFrame,
        days: Days = (),
        *,
        files_per_day: Mapping[date | None, int] | None = None,
    ) -> int:
        """Overwrite partitions like `replace`, with rows derived from this table.

        A failure while Spark swaps directories could lose the only copy of a partition, so the new rows are
        staged first and `recover` completes the swap. Call `recover` before reading the table for a rewrite.
        `files_per_day` sets the maximum number of output files for each of `days`.
        """
        self._check_is_batch_table()
        staging_dir = scratch.new_staging_folder(self.path, _STAGING)
        Table(self.spark, f"{staging_dir}/rows", self.schema).overwrite(df)
        plan = {
            _format_partition_value(day): files_per_day and files_per_day[day]
            for day in days
        }
        files.write_sidecar(self.spark, f"{staging_dir}/pending", json.dumps(plan))
        return self.recover()

    def recover(self) -> int:
        """Commit the staged rows of any unfinished `rewrite`."""
        count = 0
        for staging_dir in files.glob_paths(self.spark, f"{self.path}/{_STAGING}-*"):
            if pending := files.read_sidecar(self.spark, f"{staging_dir}/pending"):
                plan = json.loads(pending)
                df = Table(self.spark, f"{staging_dir}/rows", self.schema).read()
                has_limits = any(plan.values())
                count += self._swap(
                    self._dealt(df, plan) if has_limits else df,
                    map(_parse_day, plan),
                    has_limits,
                )
                files.write_sidecar(self.spark, f"{staging_dir}/pending", "")
            if not scratch.remove_staging_folder(self.spark, staging_dir):
                log.warning(
                    "%s was left by a run that stopped, and can be deleted", staging_dir
                )
        return count

    def _dealt(self, df: DataFrame, files_per_day: Mapping[str, int]) -> DataFrame:
        """Repartition by day and hash bucket so that each day is written to at most `files_per_day` files."""
        day_col = self.partition_by[0]
        file_limits = map_from_arrays(
            lit(list(files_per_day)), lit(list(files_per_day.values()))
        )
        max_files = file_limits[
            coalesce(col(day_col).cast("string"), lit(_NULL_PARTITION))
        ]
        return df.repartition(
            col(day_col), pmod(xxhash64(*map(quoted, df.columns)), max_files)
        )

    def _folder(self, value: object) -> str:
        escaped = _ESCAPED_IN_PATHS.sub(
            lambda match: f"%{ord(match[0]):02X}", _format_partition_value(value)
        )
        return f"{self.path}/{self.partition_by[0]}={escaped}"

    def _stored_partitions(self, days: set[str]) -> set[tuple[str, ...]]:
        """Return the partition values, as strings, of every leaf directory for the given days."""
        folders = files.glob_paths(
            self.spark, self.path + "".join(f"/{name}=*" for name in self.partition_by)
        )
        path_segments = (
            folder.split("/")[-len(self.partition_by) :] for folder in folders
        )
        partitions = (
            tuple(unquote(name.partition("=")[2]) for name in names)
            for names in path_segments
        )
        return {values for values in partitions if values[0] in days}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*map(quoted, self.schema.names))

    def _swap(self, df: DataFrame, days: Days, clustered: bool = False) -> int:
        target_days = {_format_partition_value(day) for day in days}
        existing_partitions = (
            self._stored_partitions(target_days) if target_days else set()
        )
        metrics = [self._written_partitions()] if existing_partitions else []
        write_stats = self._write(
            df, "overwrite", clustered, *metrics, partitionOverwriteMode="dynamic"
        )
        for values in existing_partitions.difference(
            map(tuple, write_stats.get("partitions", ()))
        ):
            self._empty(values)
        return write_stats["rows"]

    def _written_partitions(self) -> Column:
        """Build an aggregate that collects distinct partition values in the format of `_stored_partitions`."""
        exprs = (
            f"coalesce(nullif(string(p.{name}), ''), '{_NULL_PARTITION}')"
            for name in self.partition_by
        )
        distinct_partitions = f"collect_set(struct({', '.join(self.partition_by)}))"
        return expr(
            f"transform({distinct_partitions}, p -> array({', '.join(exprs)}))"
        ).alias("partitions")

    def _empty(self, values: Sequence[str]) -> None:
        """Truncate one partition, which dynamic partition overwrite cannot do."""
        if values:
            self.within(values[0])._empty(values[1:])
        else:
            self.overwrite(create_literal_df(self.spark, [], self.schema))

    def _arranged(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        conformed = df.selectExpr(*map(quoted, self.schema.names)).to(self.schema)
        return (
            rebalance_for_write(conformed, self.partition_by)
            if self.partition_by and not clustered
            else conformed
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        clustered: bool = False,
        *metrics: Column,
        **options: str,
    ) -> dict[str, Any]:
        """Write `df` and return its row count (``rows``) and any additional metrics.

        All metrics are observed in the write stage, where Spark counts a retried task only once.
        """
        self._check_is_batch_table()
        observation = Observation()
        df = self._arranged(df, clustered).observe(
            observation, F.count("*").alias("rows"), *metrics
        )
        df.write.mode(mode).options(**options).partitionBy(*self.partition_by).parquet(
            self.path
        )
        return observation.get

    def _check_is_batch_table(self) -> None:
        if self.is_stream_sink:
            raise ValueError(
                f"{self.path} belongs to a stream; its readers would not see a batch write."
            )


class KeyedTable:
    """A table with one row per key, maintained by upserting batches.

    `period` is a date derived from the key, such as its day or month. The table is partitioned by it, so an
    upsert rewrites only the partitions affected by the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        period: Column,
    ) -> None:
        self.keys = keys
        self.period = period
        self.table = Table(
            spark, path, struct(schema.toNullable(), period=DATE), ("period",)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read().drop("period")

    def upsert(self, batch: DataFrame, version: Sequence[str] = ()) -> None:
        """Insert new keys and update existing ones. The operation is idempotent.

        With `version` columns, the highest version of each key is kept, whether stored or incoming, so batch order
        doesn't matter. Otherwise, the batch must have one row per key, and that row replaces the stored one.
        """
        self.table.recover()
        deduplicated = latest(batch, self.keys, version) if version else batch
        incoming = deduplicated.withColumn("period", self.period).persist()
        try:
            periods = {
                row.period for row in incoming.select("period").distinct().collect()
            }
            if periods.isdisjoint(self.table.days()):
                self.table.replace(incoming)
            else:
                existing = self.table.read_days(periods).withColumn(
                    "_is_new", lit(False)
                )
                combined = existing.unionByName(
                    incoming.withColumn("_is_new", lit(True))
                )
                self.table.rewrite(latest(combined, self.keys, [*version, "_is_new"]))
        finally:
            incoming.unpersist()

    def replace_where(self, predicate: Column, batch: DataFrame) -> None:
        """Replace the rows matching `predicate` with `batch`.

        The predicate must match every existing row that shares a key with the batch.
        """
        self.table.recover()
        incoming = batch.withColumn("period", self.period)
        if periods := self.table.days():
            self.table.rewrite(
                self.table.read()
                .filter(~predicate.eqNullSafe(True))
                .unionByName(incoming),
                periods,
            )
        else:
            self.table.replace(incoming)


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_day(text: str) -> date | None:
    return None if text == _NULL_PARTITION else date.fromisoformat(text)
