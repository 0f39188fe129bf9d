"""Read source data from the landing zone, before ingestion."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hailstone import schemas
from hailstone.operators.layout import ensure_parallelism
from hailstone.periods import ALL_DAYS, Period
from hailstone.sources import files
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.zones import parse_zone_lines


class LandingZone:
    """Reads landed source data from a data folder.

    Each source is read from its consolidated Parquet table ``<name>.parquet`` if that exists, and
    otherwise from its files in the raw folder layout. Both return the same columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        if not files.is_folder(spark, data_dir):
            raise FileNotFoundError(f"There is no data folder at {data_dir}.")
        self.spark = spark
        self._data_dir = data_dir
        self._files = RawFolder(spark, data_dir)

    def trip_months(self) -> list[str]:
        """Return the sorted months that have a trip file."""
        if not self._has_table("trip_files"):
            return sorted(self._files.trip_month_paths())
        return sorted(
            row.file_month
            for row in self.trip_files().select("file_month").distinct().collect()
        )

    def trip_file(self, month: str) -> DataFrame:
        """Read one month's trip file, raising if it is missing. In a table, a month with no rows counts as missing."""
        trips_df = self.trip_files([month])
        if self._has_table("trip_files") and trips_df.isEmpty():
            raise FileNotFoundError(f"No trip file has landed for {month}.")
        return trips_df

    def trip_files(self, months: Collection[str] | None = None) -> DataFrame:
        """Read all monthly trip files, or only the given months, with a ``file_month`` column.

        Requesting a missing raw file raises FileNotFoundError. A table cannot distinguish missing from empty files.
        """
        if self._has_table("trip_files"):
            trips_df = self._table("trip_files", schemas.TRIP_FILES)
            return (
                trips_df
                if months is None
                else trips_df.filter(col("file_month").isin(list(months)))
            )
        if missing_months := set(months or ()) - self._files.trip_month_paths().keys():
            raise FileNotFoundError(
                f"No trip file has landed for {', '.join(sorted(missing_months))}."
            )
        return self._files.trip_files(months)

    def zones(self) -> DataFrame:
        """Read the latest zone lookup."""
        if self._has_table("zone_csv"):
            return parse_zone_lines(self._table("zone_csv", schemas.ZONE_CSV))
        return self._files.zones()

    def weather_responses(self, start_period: Period = ALL_DAYS) -> DataFrame:
        """Return one row per weather response whose date range starts in `start_period`, with its JSON body."""
        read_raw_files = partial(self._files.weather_responses, start_period)
        responses_df = self._either(
            "weather_responses", schemas.WEATHER_RESPONSES, read_raw_files
        )
        return ensure_parallelism(
            responses_df.filter(start_period.covers("start_date"))
        )

    def permits(self) -> DataFrame:
        """Return one row per occurrence and download of a permitted event."""
        return self._either("permits", schemas.PERMITS, self._files.permits)

    def poi_extracts(self) -> DataFrame:
        """Return one row per map extract, with its JSON body."""
        return ensure_parallelism(
            self._either("poi_extracts", schemas.POI_EXTRACTS, self._files.poi_extracts)
        )

    def areas(self) -> DataFrame:
        """Read the user-supplied table of borough, zone and district polygons."""
        return self._table("areas", schemas.AREAS)

    def _either(
        self, name: str, schema: StructType, read_raw_files: Callable[[], DataFrame]
    ) -> DataFrame:
        return self._table(name, schema) if self._has_table(name) else read_raw_files()

    def _has_table(self, name: str) -> bool:
        return files.exists(self.spark, f"{self._data_dir}/{name}.parquet")

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._data_dir}/{name}.parquet"
        )
