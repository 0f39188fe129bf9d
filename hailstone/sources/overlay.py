"""A day-partitioned, copy-on-write table over a read-only snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hailstone.operators.layout import is_clustered
from hailstone.periods import ALL_DAYS, Period, is_in_dates
from hailstone.sources import files
from hailstone.sources.table import Days, Table


def get_snapshot_sidecar_path(table_path: str) -> str:
    """Return the path of the sidecar that records a table's snapshot location on its first write."""
    return files.get_sidecar_path(table_path, "snapshot")


@dataclass(frozen=True)
class OverlayTable(Table):
    """Stores only overwritten or cleared day partitions. All others are read directly from the snapshot."""

    snapshot_path: str = ""

    def read(self, period: Period = ALL_DAYS) -> DataFrame:
        """Read a period, with overlay partitions taking precedence over the snapshot."""
        return (
            super()
            .read_days(self.days(period))
            .union(self._inherited().filter(period.covers(self.partition_by[0])))
        )

    def read_days(self, days: Days) -> DataFrame:
        """Read the given days. The snapshot is not opened if all of them are in the overlay."""
        requested_days = set(days)
        overlay_df = super().read_days(requested_days)
        snapshot_days = requested_days.difference(self.days())
        return (
            overlay_df.union(
                self._inherited().filter(
                    is_in_dates(self.partition_by[0], snapshot_days)
                )
            )
            if snapshot_days
            else overlay_df
        )

    def append(self, df: DataFrame) -> int:
        """Append rows after copying the affected partitions from the snapshot into the overlay."""
        days = frozenset(
            day for (day,) in df.select(self.partition_by[0]).distinct().collect()
        )
        self.take_over(Period(only=days))
        return super().append(df)

    def take_over(self, period: Period = ALL_DAYS) -> None:
        """Copy the partitions in `period` that are still read from the snapshot into the overlay."""
        self.recover()
        snapshot_df = self._inherited().filter(period.covers(self.partition_by[0]))
        self.replace(
            snapshot_df, clustered=is_clustered(snapshot_df, self.partition_by[0])
        )

    def _inherited(self) -> DataFrame:
        snapshot_df = (
            self.spark.read.schema(self.schema)
            .parquet(self.snapshot_path)
            .select(*self.schema.names)
        )
        return snapshot_df.filter(~is_in_dates(self.partition_by[0], self.days()))

    def _swap(self, df: DataFrame, days: Days, clustered: bool = False) -> int:
        if not files.read_sidecar(self.spark, get_snapshot_sidecar_path(self.path)):
            files.write_sidecar(
                self.spark,
                get_snapshot_sidecar_path(self.path),
                files.qualify_path(self.spark, self.snapshot_path),
            )
        return super()._swap(df, days, clustered)

    def _stored_partitions(self, days: set[str]) -> set[tuple[str, ...]]:
        """Treat every day as stored: it may have snapshot rows, so clearing it needs a folder to mask them."""
        return {(day,) for day in days}
