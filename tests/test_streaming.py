"""Test that streaming jobs converge to the batch result regardless of arrival order or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from hailstone import schemas
from hailstone.catalog import JOBS
from hailstone.operators import layout
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, Warehouse
from hailstone.streaming import incidents, routing, runner, sql, totals
from tests import awkward
from tests.builders import (
    NAN,
    arrow_table,
    at,
    list_data_files,
    day,
    append_source_file,
    stopping,
    trip,
    weather,
    write_tables,
)
from tests.compare import assert_matches_sql, to_sorted_tuples

# Maps each streaming job to its source table and the Table method that writes its micro-batches.
SOURCES = {
    "stream_validate_trips": ("yellow_trips", "append"),
    "stream_validate_weather": ("weather_responses", "append"),
    "stream_hourly_zone_demand": ("yellow_trips", "append"),
    "stream_reject_rate_alerts": ("yellow_trips", "append"),
    "stream_reject_incidents": ("yellow_trips", "_swap"),
}


@pytest.mark.parametrize("name", SOURCES)
def test_written_but_uncommitted_batch_is_counted_exactly_once(
    spark, data_dir, warehouse_dir, name
):
    source, write_method = SOURCES[name]
    rows = random.Random(5).sample(awkward.TABLES[source], len(awkward.TABLES[source]))
    append_source_file(data_dir, source, rows[::2])
    JOBS[name](spark, data_dir, warehouse_dir)
    append_source_file(data_dir, source, rows[1::2])
    with stopping(Table, write_method, after=True):
        JOBS[name](spark, data_dir, warehouse_dir)
    assert_matches_sql(
        JOBS[name](spark, data_dir, warehouse_dir), data_dir, getattr(sql, name.upper())
    )


def test_uncommitted_data_files_are_ignored(spark, data_dir, warehouse_dir):
    for _ in range(2):
        append_source_file(data_dir, "trip_files", [trip(), trip("2025-01-02 10:00")])
        routing.stream_ingest_trips(spark, data_dir, warehouse_dir)
    # Simulate the second run crashing after writing its data files but before committing.
    for log_dir in (
        "checkpoints/ingest_trips/commits",
        "raw/yellow_trips/_spark_metadata",
    ):
        for entry in Path(warehouse_dir, log_dir).glob("*1*"):
            entry.unlink()
    assert_matches_sql(
        routing.stream_ingest_trips(spark, data_dir, warehouse_dir),
        data_dir,
        sql.STREAM_INGEST_TRIPS,
    )
    assert len(list_data_files(warehouse_dir)) == 6

    validated_df = JOBS["validate_trips"](
        spark, data_dir, warehouse_dir, run_date=day("2025-01-02")
    )
    assert validated_df.columns == [*schemas.RAW_TRIPS.names, "dq_failures"]
    assert validated_df.filter("ingestion_date IS NOT NULL").count() == 2


@pytest.mark.parametrize(
    "names",
    [("ingest_trips", "stream_ingest_trips"), ("stream_ingest_trips", "ingest_trips")],
)
def test_batch_and_streaming_ingestion_into_same_table_raises(
    spark, data_dir, warehouse_dir, names
):
    append_source_file(data_dir, "trip_files", [trip()])
    JOBS[names[0]](spark, data_dir, warehouse_dir)
    append_source_file(data_dir, "trip_files", [trip()])
    with pytest.raises(ValueError, match="stream"):
        JOBS[names[1]](spark, data_dir, warehouse_dir)


def test_recovers_from_failure_between_clean_and_quarantine_writes(
    spark, data_dir, warehouse_dir
):
    validate = JOBS["stream_validate_trips"]
    append_source_file(
        data_dir, "yellow_trips", [trip(), trip(), trip(passenger_count=0)]
    )
    with stopping(Table, "append", when=lambda table, *_: "dq_failures" in table.path):
        validate(spark, data_dir, warehouse_dir)
    assert spark.read.parquet(f"{warehouse_dir}/live/clean_trips").count() == 2
    assert_matches_sql(
        validate(spark, data_dir, warehouse_dir), data_dir, sql.STREAM_VALIDATE_TRIPS
    )


def test_late_reject_merges_two_incidents_across_month_boundary(
    spark, data_dir, warehouse_dir
):
    def append_and_run(*pickups):
        append_source_file(
            data_dir,
            "yellow_trips",
            [trip(pickup, passenger_count=0, vendorid=None) for pickup in pickups],
        )
        return to_sorted_tuples(
            incidents.stream_reject_incidents(spark, data_dir, warehouse_dir)
        )

    assert len(append_and_run("2025-01-31 23:45", "2025-02-01 00:05")) == 2
    assert append_and_run("2025-01-31 23:55") == [
        (None, 2, at("2025-01-31 23:45"), at("2025-02-01 00:05"), 3)
    ]
    assert append_and_run("2025-02-01 00:15") == [
        (None, 2, at("2025-01-31 23:45"), at("2025-02-01 00:15"), 4)
    ]


@pytest.mark.parametrize("name", ["hourly_zone_demand", "reject_incidents"])
def test_late_rows_do_not_rewrite_other_partitions(
    spark, data_dir, warehouse_dir, name
):
    def append_and_run(*pickups):
        append_source_file(
            data_dir,
            "yellow_trips",
            [trip(pickup, passenger_count=n) for pickup in pickups for n in (0, 1)],
        )
        result_df = JOBS[f"stream_{name}"](spark, data_dir, warehouse_dir)
        assert_matches_sql(result_df, data_dir, getattr(sql, f"STREAM_{name.upper()}"))
        return list_data_files(f"{warehouse_dir}/live/{name}")

    files_before = append_and_run(
        "2025-01-01 23:59", "2025-01-02 12:00", "2025-01-03 00:01"
    )
    assert {
        path.parent.name for path in files_before ^ append_and_run("2025-01-02 12:05")
    } == {"day=2025-01-02"}


def test_periodic_compaction_drops_superseded_totals(
    spark, data_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(runner, "TIDY_EVERY_BATCHES", 3)
    for _ in range(3):
        append_source_file(data_dir, "yellow_trips", [trip()])
    assert to_sorted_tuples(
        totals.stream_hourly_zone_demand(spark, data_dir, warehouse_dir).select("trips")
    ) == [(3,)]
    assert spark.read.parquet(f"{warehouse_dir}/live/hourly_zone_demand").count() == 1


def test_state_store_is_read_once_per_updated_total(spark, data_dir, warehouse_dir):
    for _ in range(2):
        append_source_file(
            data_dir,
            "yellow_trips",
            [trip(pulocationid=zone_id) for zone_id in range(1, 21)],
        )
    with mock.patch.object(
        StreamingQuery, "stop", autospec=True, side_effect=StreamingQuery.stop
    ) as stop_spy:
        totals.stream_hourly_zone_demand(spark, data_dir, warehouse_dir)
    [query] = stop_spy.call_args.args
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert [
        (op.numRowsUpdated, op.customMetrics["rocksdbGetCount"])
        for op in state_operators
    ] == [(20, 20)] * 2


def test_hourly_zone_demand_handles_duplicates_missing_values_and_empty_files(
    spark, data_dir, warehouse_dir
):
    null_pickup_trip = trip(tpep_pickup_datetime=None)
    rows = [
        trip(),
        trip(),
        trip(total_amount=None),
        trip(total_amount=NAN),
        trip(pulocationid=None),
        null_pickup_trip,
    ]
    for batch_rows in (rows, [], rows):
        append_source_file(data_dir, "yellow_trips", batch_rows)
        demand_df = totals.stream_hourly_zone_demand(spark, data_dir, warehouse_dir)
    assert to_sorted_tuples(demand_df) == [
        (1, None, 2, 2, 2000),
        (1, at("2025-01-01 10:00"), 8, 8, 4000),
    ]


@pytest.mark.parametrize("small_bytes", [0, 2**30], ids=["large", "small"])
def test_totals_batch_shuffles_once_and_writes_one_file_per_partition(
    spark, data_dir, warehouse_dir, monkeypatch, small_bytes
):
    def capture_plan(*args, original=Table._arranged):
        df = original(*args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    plans = []
    monkeypatch.setattr(Table, "_arranged", capture_plan)
    monkeypatch.setattr(layout, "_SMALL_INPUT_BYTES", small_bytes)
    append_source_file(
        data_dir,
        "yellow_trips",
        [trip(f"2025-01-0{n} {hour}:30") for n in (1, 2) for hour in range(10, 22)],
    )
    rates_df = totals.stream_reject_rate_alerts(spark, data_dir, warehouse_dir)
    assert_matches_sql(rates_df, data_dir, sql.STREAM_REJECT_RATE_ALERTS)
    assert sorted(path.parent.name for path in list_data_files(warehouse_dir)) == [
        "day=2025-01-01",
        "day=2025-01-02",
    ]
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_late_valid_trips_clear_alert_for_null_vendor(spark, data_dir, warehouse_dir):
    def append_and_run(*rows):
        append_source_file(data_dir, "yellow_trips", list(rows))
        return to_sorted_tuples(
            totals.stream_reject_rate_alerts(spark, data_dir, warehouse_dir)
        )

    valid_trip = trip("2025-01-02 00:15", vendorid=None)
    window_starts = [
        at(f"2025-01-{start}")
        for start in ("01 23:30", "01 23:45", "02 00:00", "02 00:15")
    ]
    assert append_and_run() == []
    assert append_and_run(*[valid_trip | {"passenger_count": None}] * 3) == [
        (None, start, 3, 3, True) for start in window_starts
    ]
    assert append_and_run(*[valid_trip] * 9, trip(tpep_pickup_datetime=None)) == [
        (None, start, 12, 3, False) for start in window_starts
    ]


def test_streamed_rejects_are_written_to_shared_quarantine_and_can_be_replayed(
    spark, data_dir, warehouse_dir
):
    warehouse = Warehouse(spark, root=warehouse_dir)
    for num_batches, expected_clean_count in ((2, 2), (1, 3)):
        for _ in range(num_batches):
            append_source_file(data_dir, "yellow_trips", [trip(passenger_count=0)])
        routing.stream_validate_trips(spark, data_dir, warehouse_dir)
        assert (
            to_sorted_tuples(warehouse.quarantine.read().select("source_table"))
            == [(TRIPS.name,)] * num_batches
        )
        report_df = JOBS["replay_quarantined_trips"](
            spark, data_dir, warehouse_dir, split_first=False
        )
        assert to_sorted_tuples(
            report_df.select("released", "clean_after", "quarantined_after")
        ) == [(num_batches, expected_clean_count, 0)]


def test_stream_ingests_landed_and_downloaded_monthly_files(
    spark, data_dir, warehouse_dir
):
    write_tables(
        data_dir, trip_files=[trip(), trip("2025-02-01 10:00", file_month="2025-01")]
    )
    JOBS["land_trip_months"](
        spark, data_dir, warehouse_dir, first_month="2025-01", last_month="2025-01"
    )
    landing = Warehouse(spark, root=warehouse_dir).landing
    assert to_sorted_tuples(
        routing.stream_ingest_trips(spark, landing.root, warehouse_dir)
    ) == [(day("2025-01-01"), 1, 0, 1000)]
    download_path = Path(landing.trip_file_path("2025-03"))
    download_path.parent.mkdir()
    pq.write_table(
        arrow_table("trip_files", [trip("2025-03-05 10:00")]).drop_columns(
            "file_month"
        ),
        download_path,
    )
    assert [
        row[:2]
        for row in to_sorted_tuples(
            routing.stream_ingest_trips(spark, landing.root, warehouse_dir)
        )
    ] == [
        (day("2025-01-01"), 1),
        (day("2025-03-05"), 1),
    ]


def test_hourly_trips_and_weather_are_combined_regardless_of_arrival_order(
    spark, data_dir, warehouse_dir
):
    def append_and_run(pickup, utc_hour):
        append_source_file(data_dir, "yellow_trips", [trip(pickup)])
        append_source_file(data_dir, "weather", [weather(utc_hour, [4.0])])
        return [
            row[1:]
            for row in to_sorted_tuples(
                totals.stream_trips_with_weather(spark, data_dir, warehouse_dir)
            )
        ]

    assert append_and_run("2025-01-01 10:30", "2025-01-01T16:00") == [
        (1, 0, None, None),
        (0, 1, 4.0, 0.0),
    ]
    assert (
        append_and_run("2025-01-01 11:30", "2025-01-01T15:00") == [(1, 1, 4.0, 0.0)] * 2
    )


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, awkward_dir, warehouse_dir
):
    totals.stream_hourly_zone_demand(spark, awkward_dir, warehouse_dir)
    rerun_df = totals.stream_hourly_zone_demand(spark, awkward_dir, warehouse_dir)
    assert_matches_sql(rerun_df, awkward_dir, sql.STREAM_HOURLY_ZONE_DEMAND)
    assert (
        len(
            list(
                Path(warehouse_dir, "checkpoints/hourly_zone_demand/commits").glob(
                    "[0-9]"
                )
            )
        )
        == 3
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, data_dir, warehouse_dir
):
    append_source_file(data_dir, "trip_files", [trip()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            routing.stream_ingest_trips, spark, data_dir, warehouse_dir, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        append_source_file(data_dir, "trip_files", [trip()])
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
            finally:
                query.stop()
    assert to_sorted_tuples(future.result().select("trips")) == [(2,)]
