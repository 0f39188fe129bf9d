"""Track the raw partition versions a derived table was built from, to detect later changes by any job."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailstone.periods import ALL_DAYS, Period
from hailstone.sources import files
from hailstone.sources.table import Table

Versions = Mapping[date, str]


def day_versions(raw_rows: DataFrame) -> Versions:
    """Return each day's version: its row count and latest ingestion time. Any load or repair changes at least one."""
    version = expr("concat_ws('@', count(*), max(unix_micros(ingestion_date)))")
    return dict(
        raw_rows.filter("partition_date IS NOT NULL")
        .groupBy("partition_date")
        .agg(version)
        .collect()
    )


@dataclass(frozen=True)
class VersionLedger:
    """Stores the `day_versions` a day-partitioned table was built from in a sidecar file."""

    table: Table

    def stale(self, current_versions: Versions, period: Period = ALL_DAYS) -> Period:
        """Return the days in `period` added, changed or deleted since the last build, or whose build is incomplete."""
        built_versions = self._read()
        days = (
            day
            for day in {*current_versions, *built_versions, *self.table.days()}
            if day and day in period
        )
        return Period(
            only=frozenset(
                day
                for day in days
                if built_versions.get(day) != current_versions.get(day, "")
            )
        )

    def begin(self, period: Period) -> None:
        """Clear a period's versions before a rebuild, so that an interrupted run leaves its days stale."""
        self._write(
            {day: version for day, version in self._read().items() if day not in period}
        )

    def finish(self, period: Period, current_versions: Versions) -> None:
        """Record that a period is up to date with the current raw partition versions."""
        days = (
            day
            for day in {*current_versions, *self.table.days()}
            if day and day in period
        )
        self._write(
            {**self._read(), **{day: current_versions.get(day, "") for day in days}}
        )

    @property
    def _note(self) -> str:
        return files.get_sidecar_path(self.table.path, "ledger")

    def _read(self) -> Versions:
        spark = self.table.spark
        ledger_json = files.exists(spark, self.table.path) and files.read_sidecar(
            spark, self._note
        )
        return {
            date.fromisoformat(day): version
            for day, version in json.loads(ledger_json or "{}").items()
        }

    def _write(self, versions: Versions) -> None:
        files.write_sidecar(
            self.table.spark,
            self._note,
            json.dumps({str(day): v for day, v in versions.items()}),
        )
