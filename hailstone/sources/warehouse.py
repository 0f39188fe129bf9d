"""Access to the warehouse tables that the jobs maintain."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailstone import rules, schemas, scratch
from hailstone.operators.quality import Rule
from hailstone.periods import ALL_DAYS, Period
from hailstone.sources import files
from hailstone.sources.overlay import OverlayTable, get_snapshot_sidecar_path
from hailstone.sources.quarantine import Quarantine
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.table import KeyedTable, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawTable:
    """A raw-layer table definition and its data quality rules."""

    name: str
    schema: StructType
    rules: Sequence[Rule]

    @property
    def is_daily(self) -> bool:
        """Whether the table is partitioned by day, rather than fully refreshed."""
        return "partition_date" in self.schema.names

    def scope(self, period: Period) -> Period:
        """Return the period to process: `period` for a daily table, otherwise `ALL_DAYS`."""
        return period if self.is_daily else ALL_DAYS


TRIPS = RawTable("raw.yellow_trips", schemas.RAW_TRIPS, rules.TRIP_RULES)
WEATHER = RawTable("raw.weather", schemas.RAW_WEATHER, rules.WEATHER_RULES)
ZONES = RawTable("raw.taxi_zones", schemas.RAW_ZONES, rules.ZONE_RULES)
RAW_TABLES = (TRIPS, WEATHER, ZONES)

TABLE_LAYERS = ("raw", "quarantine", "stg", "curated", "mart", "ops", "live")


class Warehouse:
    """Parquet tables named ``layer.table``, each stored at ``<root>/<layer>/<table>``.

    `snapshot_dir` may contain raw table snapshots from earlier loads, named ``<table>.parquet``. Snapshots are
    read in place and never modified: the warehouse stores only the date partitions that a job changes, and records
    the snapshot path for the rest. If `root` is omitted, a new scratch directory is used for a dry run.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot_dir: str | None = None,
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self._snapshot_dir = snapshot_dir
        self.root = root or scratch.new_folder(spark, "warehouse")

    @property
    def quarantine(self) -> Quarantine:
        """The quarantine for rejected rows from all sources."""
        table = self.table(
            "quarantine.dq_failures",
            schemas.QUARANTINE,
            "source_table",
            "ingestion_date",
        )
        return Quarantine(table)

    @property
    def landing(self) -> RawFolder:
        """The raw folder written by the landing jobs. Other jobs can use it as their data directory."""
        return RawFolder(self.spark, self.path("landing"))

    def path(self, name: str) -> str:
        """Return the directory path for a dotted name."""
        return f"{self.root}/{name.replace('.', '/')}"

    def uri(self, name: str) -> str:
        """Return the absolute URI for a dotted name."""
        return files.qualify_path(self.spark, self.path(name))

    def table_names(self) -> list[str]:
        """List the tables that have a directory in the warehouse."""
        folders = files.glob_paths(
            self.spark, f"{self.root}/{{{','.join(TABLE_LAYERS)}}}/[a-z]*"
        )
        return [".".join(folder.split("/")[-2:]) for folder in folders]

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema.toNullable(), partition_by)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], period: Column
    ) -> KeyedTable:
        """Return a handle to a table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), schema, keys, period)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with `df`, and return the data read back from it."""
        table = self.table(name, df.schema)
        rows_written = table.overwrite(df)
        log.info("%s: %d rows written", name, rows_written)
        return table.read()

    def raw_table(self, raw: RawTable) -> Table:
        """Return a raw table. A daily table overlays its snapshot, if any, unless it is a streaming sink."""
        table = self.table(
            raw.name, raw.schema, *(["partition_date"] if raw.is_daily else [])
        )
        if raw.is_daily and not table.is_stream_sink:
            if snapshot := files.read_sidecar(
                self.spark, get_snapshot_sidecar_path(table.path)
            ) or self._snapshot_path(raw):
                return OverlayTable(
                    self.spark, table.path, table.schema, table.partition_by, snapshot
                )
        return table

    def clean_table(self, raw: RawTable) -> Table:
        """Return the staging table for a daily table's valid rows.

        Each day is subpartitioned by ``origin`` to isolate the rows added by each repair.
        """
        schema = schemas.struct(raw.schema, origin=schemas.STRING)
        return self.table(
            raw.name.replace("raw.", "stg.clean_"), schema, "partition_date", "origin"
        )

    def read(self, raw: RawTable, period: Period = ALL_DAYS) -> DataFrame:
        """Read a raw table for a period. An unpartitioned table is always read in full."""
        table = self.raw_table(raw)
        if files.is_write_incomplete(self.spark, table.path):
            raise RuntimeError(
                f"The last load of {raw.name} did not finish; run it again."
            )
        if isinstance(table, OverlayTable) or files.exists(self.spark, table.path):
            return table.read(raw.scope(period))
        if snapshot := self._snapshot_path(raw):
            return self.spark.read.schema(raw.schema).parquet(snapshot)
        raise FileNotFoundError(
            f"{raw.name} is neither in the warehouse nor in {self._snapshot_dir}."
        )

    def writable(self, raw: RawTable) -> Table:
        """Return a daily raw table ready for loading. It starts empty if there is no snapshot."""
        table = self.raw_table(raw)
        if not isinstance(table, OverlayTable):
            files.make_folder(self.spark, table.path)
        table.recover()
        return table

    def _snapshot_path(self, raw: RawTable) -> str | None:
        path = f"{self._snapshot_dir}/{raw.name.partition('.')[2]}.parquet"
        return path if self._snapshot_dir and files.exists(self.spark, path) else None
