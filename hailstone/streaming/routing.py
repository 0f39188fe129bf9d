"""Stateless streaming jobs that ingest and validate incoming rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr

from hailstone import schemas
from hailstone.functions.values import cents
from hailstone.operators import quality
from hailstone.operators.documents import parse_json_documents
from hailstone.plans.loading.ingest import select_loadable_trips
from hailstone.session import run_concurrently
from hailstone.sources.quarantine import Quarantine
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, WEATHER, RawTable
from hailstone.streaming.runner import Stream, append_once

_PARSED_DOWNLOAD = schemas.struct(
    schemas.WEATHER_REQUEST, schemas.WEATHER_DOCUMENT, partition_date=schemas.DATE
)


def route_batch(
    rows: DataFrame,
    batch_id: int,
    *,
    raw: RawTable,
    clean: Table,
    quarantine: Quarantine,
) -> None:
    """Write each row to the clean table or to quarantine. A failure between the two writes replays both.

    Both writes evaluate `rows`. Persist it first unless it is read directly from Parquet, which is cheaper to rescan.
    """
    writes = [
        partial(
            append_once, clean, quality.filter_valid_rows(rows, raw.rules), batch_id
        ),
        partial(
            quarantine.append_batch,
            quality.rejected_rows(rows, raw.rules),
            raw.name,
            batch_id,
        ),
    ]
    run_concurrently(rows.sparkSession, writes)


def stream_ingest_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming trip files to the raw trip table exactly once, and return daily control totals.

    This replaces the daily trip load in a warehouse and starts from an empty table. Other jobs read the table
    as usual. Every new file is ingested as new data, so don't land a month again once it has been read.
    """
    stream = Stream(spark, data_dir, warehouse_dir, "ingest_trips", every_seconds)
    table = stream.warehouse.raw_table(TRIPS)
    trips = select_loadable_trips(stream.read_trip_files())
    stream.run(
        table.stream_writer(trips.withColumn("ingestion_date", current_timestamp()))
    )
    return (
        table.read()
        .groupBy("partition_date")
        .agg(
            count("*").alias("trips"),
            expr("count_if(passenger_count IS NULL) AS null_passenger_rows"),
            F.sum(cents("total_amount")).alias("total_cents"),
        )
    )


def stream_validate_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Route each incoming trip to the clean table or to quarantine, and return counts by day and outcome."""
    stream = Stream(spark, data_dir, warehouse_dir, "validate_trips", every_seconds)
    clean = stream.log_table("live.clean_trips", TRIPS.schema, "partition_date")
    quarantine = stream.warehouse.quarantine
    route = partial(route_batch, raw=TRIPS, clean=clean, quarantine=quarantine)
    stream.run(
        stream.read("yellow_trips", TRIPS.schema).writeStream.foreachBatch(route)
    )
    valid = clean.read().selectExpr("partition_date", "'valid' AS outcome")
    outcomes = valid.union(
        quarantine.streamed(TRIPS.name).select("ingestion_date", "failure_reason")
    )
    return outcomes.groupBy("partition_date", "outcome").agg(count("*").alias("trips"))


def stream_validate_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Route incoming weather responses to separate tables for valid, rejected and unreadable records.

    Returns one row per response with its status, read back from those tables.
    """
    stream = Stream(spark, data_dir, warehouse_dir, "validate_weather", every_seconds)
    clean = stream.log_table("live.clean_weather", _PARSED_DOWNLOAD, "partition_date")
    unreadable = stream.log_table("live.unreadable_weather", schemas.WEATHER_RESPONSES)
    quarantine = stream.warehouse.quarantine

    def route_responses(responses: DataFrame, batch_id: int) -> None:
        parsed = parse_json_documents(responses, schemas.WEATHER_DOCUMENT)
        parsed = parsed.withColumn(
            "body", expr("IF(document IS NULL, body, NULL)")
        ).persist()
        try:
            append_once(unreadable, parsed.filter("document IS NULL"), batch_id)
            documents = parsed.filter("document IS NOT NULL").selectExpr(
                *schemas.WEATHER_REQUEST.names,
                "document.*",
                "start_date AS partition_date",
            )
            route_batch(
                documents, batch_id, raw=WEATHER, clean=clean, quarantine=quarantine
            )
        finally:
            parsed.unpersist()

    stream.run(
        stream.read(
            "weather_responses", schemas.WEATHER_RESPONSES
        ).writeStream.foreachBatch(route_responses)
    )
    hour_count = "coalesce(array_size(hourly.time), 0) AS hour_count"
    rejected = quarantine.streamed(WEATHER.name).select(
        quality.parse_quarantine_record(_PARSED_DOWNLOAD), "failure_reason"
    )
    return (
        rejected.selectExpr(
            "response_id", "'rejected' AS status", "failure_reason", hour_count
        )
        .union(clean.read().selectExpr("response_id", "'valid'", "NULL", hour_count))
        .union(
            unreadable.read().selectExpr("response_id", "'unreadable'", "NULL", "NULL")
        )
    )
