"""Tests for validation runs and for storing, replaying and reviewing quarantined rows."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hailstone.operators.quality import Rule
from hailstone.periods import ALL_DAYS, Period
from hailstone.plans.quality import metrics, named_tables, review, sql, validation
from hailstone.plans.quality.review import ASSUME_ONE_PASSENGER, Repair
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS, ZONES, Warehouse
from tests.builders import (
    list_data_files,
    day,
    make_df,
    hours_after_load,
    permit,
    stopping,
    trip,
    weather,
    write_tables,
    zone,
)
from tests.compare import records, run_sql, to_sorted_tuples

FIRST = day("2025-01-01")
SECOND = day("2025-01-02")
TWO_DAY_TRIPS = [
    trip(),
    trip(passenger_count=0),
    trip(passenger_count=0),
    trip(passenger_count=None, trip_distance=-3.0),
    trip("2025-01-02 10:00", passenger_count=None),
]


@pytest.fixture
def warehouse(spark, data_dir, warehouse_dir):
    write_tables(
        data_dir, yellow_trips=TWO_DAY_TRIPS, weather=[weather()], taxi_zones=[zone(0)]
    )
    return Warehouse(spark, data_dir, warehouse_dir)


def count_quarantined_rows(warehouse):
    return Counter(
        to_sorted_tuples(
            warehouse.quarantine.read().select("source_table", "ingestion_date")
        )
    )


def test_validation_returns_counts_and_clean_and_rejected_rows(warehouse, caplog):
    with caplog.at_level(logging.INFO, "hailstone"):
        result = validation.validate_table(warehouse, TRIPS, Period(FIRST, FIRST))
    assert (
        result.input_rows,
        result.valid_rows,
        result.invalid_rows,
        result.written_rows,
    ) == (4, 1, 3, 3)
    assert (result.clean.columns, result.clean.count()) == (TRIPS.schema.names, 1)
    assert (result.rejected.columns[-1], result.rejected.count()) == ("dq_failures", 3)
    assert "4 rows checked, 1 valid, 3 invalid, 3 written" in caplog.text


def test_nothing_is_written_without_rejects(spark, warehouse, data_dir, warehouse_dir):
    validation.validate_weather(spark, data_dir, warehouse_dir)
    assert not Path(warehouse.root).exists()


def test_unknown_task_raises(spark, data_dir):
    with pytest.raises(
        ValueError, match="validate_trips, validate_weather, validate_zones"
    ):
        validation.validate_task(spark, data_dir, task="validate_fares", run_date=FIRST)


def test_append_keeps_history_and_overwrite_replaces_only_matching_partitions(
    warehouse, data_dir
):
    zones_partition = (ZONES.name, day("2025-04-01"))
    validation.validate_all(warehouse, ALL_DAYS, append=True)
    assert (
        warehouse.quarantine.read().select("ingestion_timestamp").distinct().count()
        == 1
    )
    validation.validate_all(warehouse, ALL_DAYS, append=True)
    assert count_quarantined_rows(warehouse) == {
        (TRIPS.name, FIRST): 6,
        (TRIPS.name, SECOND): 2,
        zones_partition: 2,
    }

    validation.validate_table(warehouse, TRIPS, Period(SECOND))
    assert count_quarantined_rows(warehouse) == {
        (TRIPS.name, FIRST): 6,
        (TRIPS.name, SECOND): 1,
        zones_partition: 2,
    }

    write_tables(data_dir, yellow_trips=[trip()])
    validation.validate_table(warehouse, TRIPS, Period(FIRST))
    assert count_quarantined_rows(warehouse) == {zones_partition: 2}


def test_zone_rejects_from_previous_load_are_overwritten(warehouse, data_dir):
    validation.validate_table(warehouse, ZONES, Period(FIRST))
    write_tables(
        data_dir, taxi_zones=[zone(0) | {"ingestion_date": hours_after_load(24)}]
    )
    validation.validate_table(warehouse, ZONES, Period(day("2030-01-01")))
    assert count_quarantined_rows(warehouse) == {(ZONES.name, day("2025-04-02")): 1}


def test_custom_rule_rejects_are_quarantined_once_with_null_date(
    spark, warehouse, data_dir, warehouse_dir
):
    write_tables(data_dir, permits=[permit(1), permit(2)])
    for _ in range(2):
        validation.validate_permits(
            spark, data_dir, warehouse_dir, rules=[Rule("Withdrawn", "event_id = 2")]
        )
    assert count_quarantined_rows(warehouse) == {("raw.permits", None): 1}


def split(warehouse):
    validation.validate_table(warehouse, TRIPS, ALL_DAYS, write_clean=True)


def get_replay_state(warehouse):
    clean_df = warehouse.clean_table(TRIPS).read()
    return to_sorted_tuples(
        clean_df.select("partition_date", "passenger_count")
    ), count_quarantined_rows(warehouse)


EXPECTED_AFTER_REPLAY = ([(FIRST, 1)] * 3 + [(SECOND, 1)], {(TRIPS.name, FIRST): 1})


def test_replay_moves_repaired_rows_once_and_leaves_the_rest_unchanged(warehouse):
    split(warehouse)
    clean_files = list_data_files(warehouse.clean_table(TRIPS).path)
    distance_rejects = records(
        warehouse.quarantine.read().filter("failure_reason LIKE '%distance%'")
    )

    assert review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER) == {
        FIRST: 2,
        SECOND: 1,
    }
    assert review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER) == {}
    assert get_replay_state(warehouse) == EXPECTED_AFTER_REPLAY
    assert records(warehouse.quarantine.read()) == distance_rejects
    assert clean_files < list_data_files(warehouse.root)

    combined_repair = Repair(
        "both", {"passenger_count": "2L", "trip_distance": "abs(trip_distance)"}
    )
    assert review.replay_quarantined_rows(warehouse, TRIPS, combined_repair) == {
        FIRST: 1
    }
    assert get_replay_state(warehouse) == (
        sorted([*EXPECTED_AFTER_REPLAY[0], (FIRST, 2)]),
        {},
    )

    validation.validate_table(warehouse, TRIPS, ALL_DAYS)
    assert get_replay_state(warehouse) == (
        [(FIRST, 1)],
        {(TRIPS.name, FIRST): 3, (TRIPS.name, SECOND): 1},
    )


@pytest.mark.parametrize("step", ["rewrite", "_empty"])
def test_retrying_interrupted_replay_causes_no_data_loss_or_duplicates(warehouse, step):
    split(warehouse)
    with stopping(Table, step):
        review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER)
    review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER)
    assert get_replay_state(warehouse) == EXPECTED_AFTER_REPLAY


def test_interrupted_replay_does_not_undo_later_validation(warehouse):
    split(warehouse)
    with stopping(Table, "_empty"):
        review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER)
    split(warehouse)
    assert review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER) == {
        FIRST: 2,
        SECOND: 1,
    }
    assert get_replay_state(warehouse) == EXPECTED_AFTER_REPLAY


def test_replay_raises_when_rows_were_quarantined_by_multiple_runs(warehouse):
    split(warehouse)
    validation.validate_table(warehouse, TRIPS, ALL_DAYS, append=True)
    with pytest.raises(ValueError, match="several times"):
        review.replay_quarantined_rows(warehouse, TRIPS, ASSUME_ONE_PASSENGER)


def test_replay_and_restore_are_idempotent_and_only_reloaded_days_are_revalidated(
    spark, warehouse, data_dir
):
    def replay(**options):
        return to_sorted_tuples(
            review.replay_quarantined_trips(spark, data_dir, warehouse.root, **options)
        )

    def list_trip_files():
        return list_data_files(warehouse.clean_table(TRIPS).path) | list_data_files(
            warehouse.quarantine.of(TRIPS.name).path
        )

    assert replay() == [(FIRST, 1, 2, 3, 1), (SECOND, 0, 1, 1, 0)]
    files_before = list_trip_files()
    assert (
        replay()
        == replay(split_first=False)
        == [(FIRST, 3, 0, 3, 1), (SECOND, 1, 0, 1, 0)]
    )
    restored_df = review.restore_quarantined_trips(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(restored_df.select("trip_distance")) == [(-3.0,)]
    assert list_trip_files() == files_before

    write_tables(data_dir, yellow_trips=[*TWO_DAY_TRIPS, trip("2025-01-02 11:00")])
    assert replay() == [(FIRST, 3, 0, 3, 1), (SECOND, 1, 1, 2, 0)]


def test_metrics_overwrite_only_recomputed_days(spark, warehouse, data_dir):
    def compute_trip_metrics(**options):
        metrics_df = metrics.dq_daily_metrics(
            spark, data_dir, warehouse.root, **options
        )
        trip_metrics_df = metrics_df.filter(f"source_table = '{TRIPS.name}'")
        return to_sorted_tuples(
            trip_metrics_df.select("metric_date", "input_rows", "reject_rate")
        )

    assert compute_trip_metrics() == [(FIRST, 4, 0.75), (SECOND, 1, 1)]
    write_tables(data_dir, yellow_trips=[trip()])
    assert compute_trip_metrics(first_day=SECOND) == [(FIRST, 4, 0.75)]
    assert compute_trip_metrics() == [(FIRST, 1, 0)]


def test_catalog_run_preserves_existing_rows_and_appends_rejects(
    spark, warehouse, data_dir
):
    def run_and_count_first_day_trips():
        report_df = named_tables.catalog_quality_run(
            spark, data_dir, warehouse.root, prefix="team_"
        )
        first_day_df = report_df.filter(
            f"source_table = '{TRIPS.name}' AND partition_day = '{FIRST}'"
        )
        return dict(to_sorted_tuples(first_day_df.select("table_name", "row_count")))

    assert run_and_count_first_day_trips() == {
        TRIPS.name: 4,
        "quarantine.dq_failures": 3,
    }
    spark.sql(
        "INSERT INTO team_raw.yellow_trips (vendorid, partition_date) VALUES (9, DATE '2025-01-01')"
    )
    assert run_and_count_first_day_trips() == {
        TRIPS.name: 5,
        "quarantine.dq_failures": 7,
    }
    assert all(
        spark.catalog.databaseExists(f"team_{name}") for name in named_tables.NAMESPACES
    )


def test_validation_resolves_columns_by_name_in_user_created_tables(spark, tmp_path):
    spark.sql("CREATE DATABASE others LOCATION :path", {"path": str(tmp_path)})
    make_df(spark, "taxi_zones", [zone(0), zone(1)]).select(
        *ZONES.schema.names[::-1]
    ).write.saveAsTable("others.zones")
    columns = "record_content STRING, note STRING, failure_reason STRING, ingestion_date DATE, source_table STRING"
    spark.sql(
        f"CREATE TABLE others.rejects ({columns}, ingestion_timestamp TIMESTAMP) USING parquet"
    )
    assert (
        named_tables.validate_catalog_table(
            spark, "others.zones", "others.rejects", "validate_zones", FIRST
        ).valid_rows
        == 1
    )
    quarantine_df = spark.table("others.rejects").selectExpr(
        "source_table", "failure_reason", "left(record_content, 15)"
    )
    assert to_sorted_tuples(quarantine_df) == [
        (ZONES.name, "Missing or invalid LocationID", '{"locationid":0')
    ]
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        named_tables.validate_catalog_table(
            spark, "others.absent", "others.rejects", "validate_zones", FIRST
        )
    with pytest.raises(ValueError, match="Unknown task"):
        named_tables.validate_catalog_table(
            spark, "others.zones", "others.rejects", "validate_fares", FIRST
        )


def test_review_sample_is_subset_of_rejects_stratified_by_reason(spark, sample_dir):
    columns = ", ".join(review.REVIEW_COLUMNS)
    query = f"SELECT array_to_string(dq_failures, '; ') AS failure_reason, {columns} FROM ({sql.VALIDATE_TRIPS})"
    rejects = run_sql(sample_dir, f"{query} WHERE len(dq_failures) > 0").to_pylist()
    reason_counts = Counter(row["failure_reason"] for row in rejects)

    sample_df = review.quarantine_review_sample(spark, sample_dir)
    expected = [
        (reason, n, count)
        for reason, count in reason_counts.items()
        for n in range(1, min(count, 20) + 1)
    ]
    assert to_sorted_tuples(
        sample_df.select("failure_reason", "sample_no", "reason_rows")
    ) == sorted(expected)
    assert Counter(
        map(str, records(sample_df.drop("sample_no", "reason_rows")))
    ) <= Counter(map(str, rejects))
