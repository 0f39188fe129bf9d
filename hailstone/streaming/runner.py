"""Run file-source streaming queries with idempotent micro-batch writes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from hailstone import schemas
from hailstone.operators.layout import colocate_partitions
from hailstone.operators.ranking import latest
from hailstone.rules import TRIP_RULE_INPUTS
from hailstone.sources import files
from hailstone.sources.compaction import compact
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.table import Table
from hailstone.sources.warehouse import Warehouse

# Split a backlog into several micro-batches, so that a failure loses only part of the progress.
_MIN_BATCHES = 3
_MAX_FILES_PER_CORE = 8
_MONTH_OF_FILE = r"(?:file_month=|tripdata_)(\d{4}-\d\d)"
# Number of batches between compactions, which drop superseded rows from a table of running totals.
TIDY_EVERY_BATCHES = 32
# State is never evicted, so store it on disk rather than on the heap, unless the session config overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write, and is only used for the numRowsTotal metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream:
    """Manages the sources, checkpoint and tables of a streaming job.

    If `every_seconds` is set, the job polls for new files at that interval until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        name: str,
        every_seconds: int | None = None,
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, root=warehouse_dir)
        self.name = name
        self._data_dir = data_dir
        self._every_seconds = every_seconds

    def read(self, source: str, schema: StructType) -> DataFrame:
        """Read the ``<source>.parquet`` directory as a stream.

        Spark cannot split one file across micro-batches, so a single-file source is split into chunks once.
        """
        folder = f"{self._data_dir}/{source}.parquet"
        cores = self.spark.sparkContext.defaultParallelism
        if not files.is_folder(self.spark, folder):
            df = self.spark.read.schema(schema).parquet(folder)
            folder = self.warehouse.path(f"inbox.{self.name}.{source}")
            files.write_once(
                self.spark,
                folder,
                lambda: _write_chunks(df, folder, _MIN_BATCHES * cores),
            )
        return self._reader(schema, f"{folder}/[^_.]*").parquet(folder)

    def read_trip_files(self) -> DataFrame:
        """Stream monthly trip files from the ``trip_files`` table if it exists, otherwise from the raw folder."""
        if files.exists(self.spark, f"{self._data_dir}/trip_files.parquet"):
            return self.read("trip_files", schemas.TRIP_FILES)
        folder = RawFolder(self.spark, self._data_dir).trip_table.path
        trips = self._reader(schemas.SOURCE_TRIP, f"{folder}/*/*").parquet(
            folder, recursiveFileLookup=True
        )
        return trips.withColumn(
            "file_month", regexp_extract("_metadata.file_path", _MONTH_OF_FILE, 1)
        )

    def _reader(self, schema: StructType, backlog_glob: str) -> DataStreamReader:
        files_per_trigger = (
            _MAX_FILES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        if not self._every_seconds and (
            backlog_size := files.count_matches(self.spark, backlog_glob)
        ):
            files_per_trigger = min(
                files_per_trigger, math.ceil(backlog_size / _MIN_BATCHES)
            )
        return self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_trigger
        )

    def read_trips(self, *columns: str) -> DataFrame:
        """Stream raw trips, reading only `columns` and the columns required by the data quality rules."""
        fields = [schemas.RAW_TRIPS[name] for name in (*TRIP_RULE_INPUTS, *columns)]
        return self.read("yellow_trips", StructType(fields))

    def run(self, writer: DataStreamWriter) -> None:
        """Run the streaming query from its checkpoint. After an interruption, the last micro-batch is replayed."""
        checkpoint = self.warehouse.path(f"checkpoints.{self.name}")
        interval = self._every_seconds
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, totals: DataFrame, keys: Sequence[str], time: str
    ) -> DataFrame:
        """Materialize a streaming aggregation in ``live.<name>``, partitioned by day, and return the latest totals.

        Each batch appends only its updated totals in a single write, without reading the table. The row with the
        highest ``batch_id`` is current for each key. Totals are absolute values, so replaying a batch is safe.
        """
        schema = schemas.struct(
            totals.schema, batch_id=schemas.BIGINT, day=schemas.DATE
        )
        table = self.warehouse.table(f"live.{self.name}", schema, "day")
        deduplicate = partial(latest, keys=["day", *keys], version=["batch_id"])

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = batch_df.withColumns(
                {"batch_id": lit(batch_id), "day": col(time).cast("date")}
            )
            # A day has one row per key and time slot regardless of input volume, so it never needs splitting.
            table.append(colocate_partitions(updates, table.partition_by))
            if (batch_id + 1) % TIDY_EVERY_BATCHES == 0:
                compact(table, tidy=deduplicate)

        for key, value in _STATE_SETTINGS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        self.run(totals.writeStream.outputMode("update").foreachBatch(write_batch))
        return deduplicate(table.read()).drop("batch_id", "day")

    def log_table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return a table additionally partitioned by ``batch_id``, for use with `append_once`."""
        log_schema = schemas.struct(schema, batch_id=schemas.BIGINT)
        return self.warehouse.table(name, log_schema, *partition_by, "batch_id")


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch to a `Stream.log_table`. A replayed batch overwrites its earlier output."""
    table.replace(rows.withColumn("batch_id", lit(batch_id)))


def _write_chunks(rows: DataFrame, folder: str, num_chunks: int) -> None:
    rows.write.mode("overwrite").option(
        "maxRecordsPerFile", math.ceil(rows.count() / num_chunks)
    ).parquet(folder)
