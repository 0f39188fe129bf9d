"""The quarantine table for rejected rows from all sources."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, countDistinct, expr, lit

from hailstone.operators.lookup import LookupTable
from hailstone.operators.quality import to_quarantine_records
from hailstone.periods import ALL_DAYS, Period
from hailstone.sources import files
from hailstone.sources.table import Table


@dataclass(frozen=True)
class Quarantine:
    """Stores rejected rows, partitioned by source and day so that sources can be written concurrently."""

    table: Table

    def read(self) -> DataFrame:
        """Read the quarantine records of all sources."""
        return self.table.read()

    def of(self, source_table: str) -> Table:
        """Return one source's records as a day-partitioned table."""
        return self.table.within(source_table)

    def store(
        self,
        rejected_df: DataFrame | None,
        source_table: str,
        checked_at: datetime,
        replace: Period | None,
    ) -> int:
        """Write tagged rejected rows of any schema, and return the number written.

        If `replace` is set, overwrite the source's partitions in that period, clearing days with no rejected rows.
        Otherwise append. Pass None as `rejected_df` when nothing was rejected, in which case no rows are written.
        """
        target_table = self.of(source_table)
        days_to_replace = target_table.days(replace) if replace else []
        if rejected_df is None:
            return (
                target_table.replace(target_table.read_days([]), days_to_replace)
                if days_to_replace
                else 0
            )
        records_df = to_quarantine_records(rejected_df, source_table, lit(checked_at))
        return (
            target_table.replace(records_df, days_to_replace)
            if replace
            else target_table.append(records_df)
        )

    def append_batch(
        self, rejected_df: DataFrame, source_table: str, batch_id: int
    ) -> None:
        """Append rejected rows from a source's stream, exactly once per micro-batch.

        A batch's records share a timestamp, which is saved to a sidecar before they are written. If one is already
        saved, the batch is a replay and replaces any records with that timestamp.
        """
        spark = self.table.spark
        target_table = self.of(source_table)
        sidecar_path = f"{self._batch_notes(source_table)}/{batch_id}"
        if not (saved_timestamp := files.read_sidecar(spark, sidecar_path)):
            checked_at = datetime.now(UTC)
            files.write_sidecar(spark, sidecar_path, checked_at.isoformat())
            self.store(rejected_df, source_table, checked_at, None)
            return
        target_table.recover()
        checked_at = datetime.fromisoformat(saved_timestamp)
        records_df = to_quarantine_records(
            rejected_df, source_table, lit(checked_at)
        ).drop("source_table")
        days = [
            day for (day,) in records_df.select("ingestion_date").distinct().collect()
        ]
        retained_df = target_table.read_days(days).filter(
            col("ingestion_timestamp") != checked_at
        )
        target_table.rewrite(retained_df.unionByName(records_df))

    def streamed(self, source_table: str) -> DataFrame:
        """Return the records written by a source's stream."""
        return (
            self._marked(source_table, ALL_DAYS)
            .filter("is_streamed")
            .drop("is_streamed")
        )

    def holds_repeats(self, source_table: str, period: Period) -> bool:
        """Return whether any day has records from multiple validation runs. All micro-batches count as one run."""
        run_timestamp = expr(
            "IF(is_streamed, timestamp_seconds(0), ingestion_timestamp)"
        )
        run_counts_df = (
            self._marked(source_table, period)
            .groupBy("ingestion_date")
            .agg(countDistinct(run_timestamp).alias("runs"))
        )
        return not run_counts_df.filter("runs > 1").isEmpty()

    def _marked(self, source_table: str, period: Period) -> DataFrame:
        records_df = self.of(source_table).read(period)
        sidecar_folder = self._batch_notes(source_table)
        if not files.exists(self.table.spark, sidecar_folder):
            return records_df.withColumn("is_streamed", lit(False))
        batch_timestamps_df = self.table.spark.read.text(sidecar_folder).selectExpr(
            "timestamp(value) ingestion_timestamp", "true is_streamed"
        )
        return LookupTable(batch_timestamps_df, "ingestion_timestamp").join(records_df)

    def _batch_notes(self, source_table: str) -> str:
        return f"{files.get_sidecar_path(self.table.path, 'batches')}/{source_table}"
