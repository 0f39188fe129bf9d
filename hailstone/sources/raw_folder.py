"""The raw folder, which stores each source's files in their published format.

::

    trips/yellow/2024/yellow_tripdata_2024-01.parquet      a downloaded month
    trips/yellow/folder_year=2024/file_month=2024-01/      a month landed by Spark
    geo/<name>.csv
    weather/<name>[_<lat>_<lon>]_<first day>_<last day>.json
    events/<name>.json
    pois/<name>.json

Downloads are single files. Spark writes a directory of part files under the same name, and writes permits
and points of interest (POIs) as JSON Lines. The readers support both layouts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from hailstone import defaults, schemas
from hailstone.operators.conform import conform_to_schema
from hailstone.periods import ALL_DAYS, Period
from hailstone.sources import files
from hailstone.sources.literal import create_literal_df
from hailstone.sources.table import Table
from hailstone.sources.zones import read_zone_csv

_DATE_GLOB = "????-??-??"
_MONTH_IN_PATH = re.compile(r"(\d{4}-\d\d)(\.parquet)?$")
# Capture groups: latitude, longitude, start date, end date.
_WEATHER_FILENAME_PATTERN = (
    r"(?:_(-?[\d.]+)_(-?[\d.]+))?_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)\.json(?:/[^/]*)?$"
)


@dataclass(frozen=True)
class RawFolder:
    """Resolves source paths under `root` and reads each source with the schema of its landing table."""

    spark: SparkSession
    root: str

    @property
    def trip_table(self) -> Table:
        """The partitioned trip table, into which Spark lands all months in a single pass."""
        schema = schemas.struct(schemas.TRIP_FILES, folder_year=schemas.STRING)
        return Table(
            self.spark,
            f"{self.root}/trips/yellow",
            schema,
            ("folder_year", "file_month"),
        )

    @property
    def zones_path(self) -> str:
        """The path of the single zone lookup CSV, or the default landing path if none exists."""
        csv_paths = files.glob_paths(self.spark, f"{self.root}/geo/*.csv")
        if len(csv_paths) > 1:
            raise ValueError(
                f"There is more than one zone lookup: {', '.join(csv_paths)}."
            )
        return csv_paths[0] if csv_paths else f"{self.root}/geo/zones.csv"

    def trip_file_path(self, month: str) -> str:
        """Return the download path for a monthly trip file."""
        return f"{self.root}/trips/yellow/{month[:4]}/yellow_tripdata_{month}.parquet"

    def weather_path(
        self, lat: float, lon: float, first_day: date, last_day: date, suffix: str
    ) -> str:
        """Return the weather file path for a location and date range."""
        return f"{self.root}/weather/hourly_{lat}_{lon}_{first_day}_{last_day}.{suffix}"

    def permits_path(self, first_day: date, last_day: date) -> str:
        """Return the permit file path for events starting in a date range."""
        return f"{self.root}/events/permits_{first_day}_{last_day}.json"

    def pois_path(self, area_name: str) -> str:
        """Return the file path for an area's selected POIs."""
        safe_name = re.sub(r"\W", "_", area_name)
        return f"{self.root}/pois/pois_{safe_name}.json"

    def trip_month_paths(self) -> dict[str, str]:
        """Map each available month to its path. A downloaded file takes precedence over a landed copy."""
        landed = files.glob_paths(
            self.spark, f"{self.trip_table.path}/folder_year=*/file_month=????-??"
        )
        downloaded = files.glob_paths(self.spark, self.trip_file_path("????-??"))
        return {_MONTH_IN_PATH.search(path)[1]: path for path in landed + downloaded}

    def trip_files(
        self,
        months: Collection[str] | None = None,
        schema: StructType = schemas.SOURCE_TRIP,
    ) -> DataFrame:
        """Read the requested months into one DataFrame with `schema` plus ``file_month``, skipping missing months.

        Column names and types drift between months, so each is read with its own schema and then conformed.
        """
        dfs = (
            conform_to_schema(self.spark.read.parquet(path), schema).withColumn(
                "file_month", lit(month)
            )
            for month, path in self.trip_month_paths().items()
            if months is None or month in months
        )
        return self._union(dfs, schemas.struct(schema, file_month=schemas.STRING))

    def zones(self) -> DataFrame:
        """Read the zone lookup."""
        return read_zone_csv(self.spark, self.zones_path)

    def weather_responses(self, start_period: Period = ALL_DAYS) -> DataFrame:
        """Return one row per weather file. Filenames without coordinates default to the city centre.

        Files are pruned by the start date in their name, using only the common prefix of the bounds of `start_period`.
        """
        prefix = os.path.commonprefix(
            [str(start_period.first or ""), str(start_period.last or "")]
        )
        pattern = f"{self.root}/weather/*_{prefix}{_DATE_GLOB[len(prefix) :]}_{_DATE_GLOB}.json"
        if not files.count_matches(self.spark, pattern):
            return self._union([], schemas.WEATHER_RESPONSES)
        lat, lon, start, end = (
            regexp_extract("_metadata.file_path", _WEATHER_FILENAME_PATTERN, n)
            for n in range(1, 5)
        )
        return self.spark.read.text(pattern, wholetext=True).select(
            xxhash64("_metadata.file_path").alias("response_id"),
            coalesce(lat.try_cast("double"), lit(defaults.CENTRE_LAT)).alias(
                "request_lat"
            ),
            coalesce(lon.try_cast("double"), lit(defaults.CENTRE_LON)).alias(
                "request_lon"
            ),
            start.cast("date").alias("start_date"),
            end.cast("date").alias("end_date"),
            expr("_metadata.file_modification_time AS fetched_at"),
            expr("value AS body"),
        )

    def permits(self) -> DataFrame:
        """Return one row per event record. Downloads are JSON arrays, often with numbers encoded as strings."""
        string_schema = schemas.struct(
            **dict.fromkeys(schemas.PERMITS.names, schemas.STRING)
        )
        fetched_at = expr(
            "coalesce(try_cast(fetched_at AS TIMESTAMP), _metadata.file_modification_time)"
        )
        dfs = (
            reader.json(path, string_schema, multiLine=is_multiline).withColumn(
                "fetched_at", fetched_at
            )
            for reader, path, is_multiline in self._json_scans("events")
        )
        return self._union(
            (conform_to_schema(df, schemas.PERMITS) for df in dfs), schemas.PERMITS
        )

    def poi_extracts(self) -> DataFrame:
        """Return one row per POI extract. Each landed POI is wrapped in a single-element document."""
        dfs = (
            reader.text(path, wholetext=is_multiline).selectExpr(
                "xxhash64(_metadata.file_path, value) AS extract_id",
                "_metadata.file_modification_time AS fetched_at",
                (
                    "value AS body"
                    if is_multiline
                    else """concat('{"elements":[', value, ']}') AS body"""
                ),
            )
            for reader, path, is_multiline in self._json_scans("pois")
        )
        return self._union(dfs, schemas.POI_EXTRACTS)

    def _json_scans(self, source: str) -> Iterator[tuple[DataFrameReader, str, bool]]:
        """Yield ``(reader, path, is_multiline)`` for a source's downloaded documents and landed part files."""
        folder = f"{self.root}/{source}"
        if files.count_matches(self.spark, f"{folder}/*.json"):
            yield self.spark.read.option("pathGlobFilter", "*.json"), folder, True
        if files.count_matches(self.spark, part_glob := f"{folder}/*.json/part-*"):
            yield self.spark.read, part_glob, False

    def _union(self, dfs: Iterable[DataFrame], schema: StructType) -> DataFrame:
        return reduce(
            DataFrame.unionByName, dfs, create_literal_df(self.spark, [], schema)
        )
