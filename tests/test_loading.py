"""Loads choose an action from row counts, write only their target partitions, and can resume after a failure."""

from datetime import timedelta
from pathlib import Path

import pytest

from hailstone.operators.layout import is_clustered
from hailstone.plans.exploration import estimates
from hailstone.plans.loading import daily, ingest, repair
from hailstone.plans.loading.reconcile import choose_load_action
from hailstone.plans.marts import curated, revenue
from hailstone.plans.quality import metrics
from hailstone.sources.quarantine import Quarantine
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse
from tests.builders import (
    LOADED_AT,
    csv_lines,
    list_data_files,
    day,
    append_source_file,
    document,
    make_df,
    hours_after_load,
    response,
    stopping,
    trip,
    weather,
    write_tables,
    zone,
)
from tests.compare import to_sorted_tuples

STORED_FARE, INCOMING_FARE = 1.0, 2.0


def make_daily_trips(counts_by_day, fare):
    return [
        trip(f"2025-01-0{n} 10:00", fare_amount=fare)
        for n, count in counts_by_day.items()
        for _ in range(count)
    ]


@pytest.fixture
def warehouse(spark, data_dir, warehouse_dir):
    """Build a warehouse that covers each load scenario.

    January 1 is incomplete, January 2 has matching row counts, January 3 was removed from the source,
    and January 4 is new. February has no source file.
    """
    write_tables(
        data_dir,
        yellow_trips=[
            *make_daily_trips({1: 1, 2: 2, 3: 1}, STORED_FARE),
            trip("2025-02-01 10:00", passenger_count=0),
        ],
        trip_files=make_daily_trips({1: 3, 2: 2, 4: 1}, INCOMING_FARE),
        weather=[weather(), weather(), weather("2025-01-02T00:00")],
        weather_responses=[
            response(1, document(timezone="")),
            response(2, "", "2025-01-02"),
        ],
        taxi_zones=[zone(1), zone(2)],
        zone_csv=csv_lines(
            "1,Midholm,Old Town,Core", "7,N/A,Outside,N/A", "8,Aerlund,Strand,Outer"
        ),
    )
    return Warehouse(spark, data_dir, warehouse_dir)


def count_trips_by_date_and_fare(warehouse):
    return to_sorted_tuples(
        warehouse.read(TRIPS).groupBy("partition_date", "fare_amount").count()
    )


def list_partition_files(table, *partition_dates):
    return [
        list_data_files(f"{table.path}/partition_date={partition_date}")
        for partition_date in partition_dates
    ]


EXPECTED_AFTER_BACKFILL = [
    (day("2025-01-01"), INCOMING_FARE, 3),
    (day("2025-01-02"), STORED_FARE, 2),
    (day("2025-01-04"), INCOMING_FARE, 1),
    (day("2025-02-01"), 10.0, 1),
]


@pytest.mark.parametrize(
    ("stored", "incoming", "action"),
    [
        (0, 5, "load"),
        (0, 0, "load"),
        (5, 5, "skip"),
        (3, 5, "reload"),
        (5, 0, "reload"),
    ],
)
def test_load_action_is_chosen_from_row_counts(stored, incoming, action):
    assert choose_load_action(stored, incoming) == action


def test_backfill_writes_only_stale_partitions_and_is_idempotent(
    spark, warehouse, data_dir
):
    table = warehouse.writable(TRIPS)
    untouched_files = list_partition_files(table, "2025-01-02", "2025-02-01")
    ingest.backfill_trips(spark, data_dir, warehouse.root)
    assert count_trips_by_date_and_fare(warehouse) == EXPECTED_AFTER_BACKFILL
    assert list_partition_files(table, "2025-01-02", "2025-02-01") == untouched_files
    [(loaded_at,)] = to_sorted_tuples(
        table.read().filter("fare_amount = 2").select("ingestion_date").distinct()
    )
    assert loaded_at > LOADED_AT

    files_before_rerun = list_data_files(table.path)
    ingest.backfill_trips(spark, data_dir, warehouse.root)
    assert list_data_files(table.path) == files_before_rerun


def test_out_of_order_daily_loads_match_backfill(spark, warehouse, data_dir):
    for day_of_month in (4, 2, 1, 3):
        ingest.ingest_trips(
            spark, data_dir, warehouse.root, run_date=day(f"2025-01-0{day_of_month}")
        )
    assert count_trips_by_date_and_fare(warehouse) == EXPECTED_AFTER_BACKFILL


def test_forced_backfill_reloads_date_range_despite_matching_counts(
    spark, warehouse, data_dir
):
    target_date = day("2025-01-02")
    ingest.backfill_trips(
        spark,
        data_dir,
        warehouse.root,
        first_day=target_date,
        last_day=target_date,
        force=True,
    )
    assert [fare for _, fare, _ in count_trips_by_date_and_fare(warehouse)] == [
        STORED_FARE,
        INCOMING_FARE,
        STORED_FARE,
        10.0,
    ]


def test_backfill_resumes_without_rewriting_completed_partitions(
    spark, warehouse, data_dir
):
    table = warehouse.raw_table(TRIPS)
    with stopping(Table, "_empty"):
        ingest.backfill_trips(spark, data_dir, warehouse.root)
    completed_files = list_partition_files(table, "2025-01-01", "2025-01-04")
    ingest.backfill_trips(spark, data_dir, warehouse.root)
    assert count_trips_by_date_and_fare(warehouse) == EXPECTED_AFTER_BACKFILL
    assert list_partition_files(table, "2025-01-01", "2025-01-04") == completed_files


def test_skip_writes_nothing_and_load_writes_only_target_partition(
    spark, warehouse, data_dir
):
    ingest.ingest_trips(spark, data_dir, warehouse.root, run_date=day("2025-01-02"))
    ingest.ingest_weather(spark, data_dir, warehouse.root, run_date=day("2025-01-02"))
    assert not Path(warehouse.root).exists()
    ingest.ingest_trips(spark, data_dir, warehouse.root)
    ingest.ingest_weather(spark, data_dir, warehouse.root)
    assert [path.parent.name for path in list_data_files(warehouse.root)] == [
        "partition_date=2025-01-01"
    ] * 2
    assert [
        count
        for *_, count in count_trips_by_date_and_fare(
            Warehouse(spark, root=warehouse.root)
        )
    ] == [3, 2, 1, 1]


def test_append_to_snapshot_partition_preserves_existing_rows(spark, warehouse):
    warehouse.writable(TRIPS).append(
        make_df(spark, "yellow_trips", make_daily_trips({2: 1}, STORED_FARE))
    )
    assert [count for *_, count in count_trips_by_date_and_fare(warehouse)] == [
        1,
        3,
        1,
        1,
    ]


def test_missing_monthly_file_fails_load_without_writing(spark, warehouse, data_dir):
    with pytest.raises(FileNotFoundError, match="2025-02"):
        ingest.ingest_trips(spark, data_dir, warehouse.root, run_date=day("2025-02-01"))
    assert not Path(warehouse.root).exists()


def test_read_after_incomplete_zone_load_raises_instead_of_using_stale_snapshot(
    spark, warehouse, data_dir
):
    with stopping(Table, "overwrite"):
        ingest.ingest_zones(spark, data_dir, warehouse.root)
    with pytest.raises(RuntimeError, match="did not finish"):
        warehouse.read(ZONES)
    assert ingest.ingest_zones(spark, data_dir, warehouse.root).count() == 3


def test_copying_date_clustered_snapshot_preserves_rows_and_file_count(
    spark, data_dir, warehouse_dir
):
    num_files = 2 * spark.sparkContext.defaultParallelism
    for offset in range(num_files):
        append_source_file(
            data_dir,
            "yellow_trips",
            [trip(partition_date=day("2025-01-01") + timedelta(offset))] * 3,
        )
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    snapshot_df = warehouse.read(TRIPS)
    assert is_clustered(snapshot_df, "partition_date")
    warehouse.writable(TRIPS).take_over()
    assert to_sorted_tuples(warehouse.read(TRIPS)) == to_sorted_tuples(snapshot_df)
    assert len(list_data_files(warehouse_dir)) == num_files


def test_weather_reload_is_idempotent_and_skips_unparseable_response(
    spark, warehouse, data_dir
):
    def load(run_date):
        result_df = ingest.ingest_weather(
            spark, data_dir, warehouse.root, run_date=day(run_date)
        )
        return to_sorted_tuples(result_df.select("timezone", "action"))

    assert load("2025-01-01") == [("", "reload")]
    files_before_rerun = list_data_files(warehouse.raw_table(WEATHER).path)
    assert load("2025-01-01") == [("", "skip")]
    assert load("2025-01-02") == [("GMT", "skip")]
    assert list_data_files(warehouse.raw_table(WEATHER).path) == files_before_rerun


def test_daily_run_validates_only_after_all_loads_and_recovers_from_failures(
    spark, warehouse, data_dir
):
    with stopping(daily, "load_zones"):
        daily.daily_run(spark, data_dir, warehouse.root)
    assert not Path(warehouse.quarantine.table.path).exists()
    with stopping(Quarantine, "store", after=True):
        daily.daily_run(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(daily.daily_run(spark, data_dir, warehouse.root)) == [
        ("raw.taxi_zones", "replace", 3, 3, 2, 1),
        ("raw.weather", "skip", 2, 2, 1, 1),
        ("raw.yellow_trips", "skip", 7, 7, 6, 1),
    ]


def test_repair_rewrites_only_partitions_with_duplicate_loads(
    spark, warehouse, data_dir
):
    reloaded_trip = trip(ingestion_date=hours_after_load(1))
    write_tables(
        data_dir,
        yellow_trips=[
            trip(),
            trip(),
            trip(),
            reloaded_trip,
            reloaded_trip,
            trip("2025-01-02 10:00"),
        ],
    )
    table = warehouse.writable(TRIPS)
    untouched_files = list_partition_files(table, "2025-01-02")
    assert to_sorted_tuples(
        repair.drop_repeated_loads(spark, data_dir, warehouse.root)
    )[0][1:] == (2, 5, 2, 1)
    assert list_partition_files(table, "2025-01-02") == untouched_files
    files_before_rerun = list_data_files(table.path)
    assert to_sorted_tuples(
        repair.drop_repeated_loads(spark, data_dir, warehouse.root)
    )[0][1:] == (1, 2, 2, 1)
    assert list_data_files(table.path) == files_before_rerun


def test_repair_counts_nulls_nans_and_signed_zeros_as_one_distinct_value_each(
    spark, warehouse, data_dir
):
    tips = [None, None, float("nan"), -float("nan"), 0.0, -0.0, 1.0]
    write_tables(data_dir, yellow_trips=[trip(tip_amount=tip) for tip in tips])
    assert to_sorted_tuples(
        repair.drop_repeated_loads(spark, data_dir, warehouse.root)
    )[0][1:] == (1, 7, 7, 3)


def test_revenue_mart_recovers_from_failure_between_load_and_refresh(
    spark, warehouse, data_dir
):
    with stopping(revenue, "refresh_days"):
        revenue.refresh_daily_revenue(spark, data_dir, warehouse.root)
    mart_df = revenue.refresh_daily_revenue(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(mart_df.select("partition_date", "trips")) == [
        (d, n) for d, _, n in EXPECTED_AFTER_BACKFILL[:3]
    ]


def test_derived_tables_refresh_when_upstream_partitions_are_changed_or_emptied(
    spark, warehouse, data_dir
):
    def refresh_derived_tables():
        mart_df = revenue.refresh_daily_revenue(spark, data_dir, warehouse.root)
        routes_df = estimates.approx_routes_by_period(
            spark, data_dir, warehouse.root
        ).filter("grain != 'week'")
        metrics_df = metrics.dq_daily_metrics(spark, data_dir, warehouse.root).filter(
            f"source_table = '{TRIPS.name}'"
        )
        return (
            to_sorted_tuples(
                mart_df.selectExpr(
                    "day(partition_date)", "trips", "revenue_cents", "refreshed"
                )
            ),
            to_sorted_tuples(
                routes_df.selectExpr("grain", "day(period_start)", "trips")
            ),
            to_sorted_tuples(
                metrics_df.selectExpr("dayofyear(metric_date)", "valid_rows")
            ),
        )

    write_tables(data_dir, trip_files=make_daily_trips({1: 1, 2: 2, 3: 1}, STORED_FARE))
    assert refresh_derived_tables()[0] == [
        (1, 1, 1000, False),
        (2, 2, 2000, False),
        (3, 1, 1000, False),
    ]
    untouched_partition = Path(
        warehouse.path("mart.daily_revenue"), "partition_date=2025-01-02"
    )
    untouched_files = list_data_files(untouched_partition)

    write_tables(data_dir, trip_files=make_daily_trips({1: 3, 2: 2}, STORED_FARE))
    ingest.backfill_trips(spark, data_dir, warehouse.root)
    assert refresh_derived_tables() == (
        [(1, 3, 3000, True), (2, 2, 2000, False)],
        [("day", 1, 3), ("day", 2, 2), ("month", 1, 5)],
        [(1, 3), (2, 2), (32, 0)],
    )

    corrected_trips = [
        trip(total_amount=7.0),
        trip(passenger_count=0),
        trip(passenger_count=0),
    ]
    write_tables(
        data_dir, trip_files=[*corrected_trips, *make_daily_trips({2: 2}, STORED_FARE)]
    )
    repair.reload_changed_days(spark, data_dir, warehouse.root)
    assert refresh_derived_tables() == (
        [(1, 1, 700, True), (2, 2, 2000, False)],
        [("day", 1, 1), ("day", 2, 2), ("month", 1, 3)],
        [(1, 1), (2, 2), (32, 0)],
    )
    assert list_data_files(untouched_partition) == untouched_files


def test_curating_date_range_joins_weather_from_earlier_partition(spark, data_dir):
    early_weather = weather("2025-01-10T15:00", [4.0]) | {
        "partition_date": day("2025-01-05")
    }
    write_tables(
        data_dir,
        yellow_trips=[trip("2025-01-10 10:30")],
        weather=[early_weather],
        taxi_zones=[zone(1)],
    )
    assert to_sorted_tuples(
        curated.curated_trips(spark, data_dir, first_day=day("2025-01-10")).select(
            "temp_c"
        )
    ) == [(4.0,)]


def test_curating_date_range_overwrites_only_its_partitions(spark, warehouse, data_dir):
    curated.curated_trips(spark, data_dir, warehouse.root)
    ingest.backfill_trips(spark, data_dir, warehouse.root)
    curated.curated_trips(spark, data_dir, warehouse.root, first_day=day("2025-01-02"))
    counts_df = (
        spark.read.parquet(warehouse.path("curated.trips"))
        .groupBy("partition_date")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (day("2025-01-01"), 1),
        (day("2025-01-02"), 2),
        (day("2025-01-04"), 1),
    ]


def test_missing_inputs_raise_instead_of_returning_empty_results(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="data folder"):
        ingest.ingest_zones(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError, match="2025-01"):
        ingest.ingest_trips(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=TRIPS.name):
        Warehouse(spark, str(tmp_path)).read(TRIPS)
