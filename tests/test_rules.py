"""Tests for data quality rule boundary values and the quarantine record format."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from hailstone import rules, schemas
from hailstone.operators import quality
from hailstone.operators.quality import Rule
from tests.builders import LOADED_AT, NAN, make_df, permit, trip, weather, zone
from tests.compare import assert_same_rows, records

TRIP_CASES = [
    (trip(dolocationid=1, trip_distance=0.0), [1, 3]),
    (trip(dolocationid=1), []),
    *((trip(passenger_count=count), [2]) for count in (None, 0, -1)),
    *((trip(trip_distance=miles), [3]) for miles in (None, 0.0, -1.0)),
    (trip(trip_distance=NAN), []),
    (trip(seconds=-120), [4, 5]),
    *((trip(seconds=seconds), [5]) for seconds in (0, 59, 59.999, 43_201)),
    *((trip(seconds=seconds), []) for seconds in (60, 43_200, 43_200.999, None)),
    (trip("2025-01-01 00:00:00.9", 59.2), []),
    (trip("2025-03-09 01:59:30", 3645), []),
    *(
        (trip(**{column: zone_id}), [6])
        for column in schemas.ROUTE_KEY
        for zone_id in (None, 0)
    ),
    (trip(pulocationid=9999, fare_amount=-5.0), []),
    (
        trip(
            seconds=-1,
            passenger_count=0,
            trip_distance=0.0,
            pulocationid=0,
            dolocationid=0,
        ),
        [1, 2, 3, 4, 5, 6],
    ),
]
WEATHER_CASES = [
    (
        weather(
            latitude=90.0, longitude=-180.0, temperatures=[-60.0, 60.0], timezone=" "
        ),
        [],
    ),
    *((weather(latitude=latitude), [1]) for latitude in (90.1, None, NAN)),
    (weather(longitude=-180.1), [1]),
    *((weather(timezone=name), [2]) for name in (None, "")),
    *(
        (weather(temperatures=readings), [3])
        for readings in ([61.0, None], [-60.1], [NAN])
    ),
    *((weather(temperatures=readings), []) for readings in ([1.0, None], [])),
    (weather(hourly=None), []),
    (weather(rain=[NAN, None, -0.1]), [4]),
    (weather(rain=[NAN, -0.0, 0.0]), []),
]
ZONE_CASES = [
    (zone(0, ""), [1, 2]),
    (zone(None), [1]),
    (zone(1, name=None), [2]),
    (zone(1, " ", "Unknown", None), []),
]


@pytest.mark.parametrize(
    ("table", "rule_set", "cases"),
    [
        ("yellow_trips", rules.TRIP_RULES, TRIP_CASES),
        ("weather", rules.WEATHER_RULES, WEATHER_CASES),
        ("taxi_zones", rules.ZONE_RULES, ZONE_CASES),
    ],
    ids=["trips", "weather", "zones"],
)
def test_rows_fail_expected_rules_and_split_into_valid_and_rejected(
    spark, table, rule_set, cases
):
    df = make_df(spark, table, [row for row, _ in cases])
    tagged_rows = records(quality.tag_failures(df, rule_set))
    assert [row["dq_failures"] for row in tagged_rows] == [
        [rule_set[n - 1].label for n in rule_numbers] for _, rule_numbers in cases
    ]

    valid_df = quality.filter_valid_rows(df, rule_set)
    rejected_df = quality.rejected_rows(df, rule_set)
    assert_same_rows(
        records(rejected_df), [row for row in tagged_rows if row["dq_failures"]]
    )
    assert_same_rows(
        records(valid_df) + records(rejected_df.drop("dq_failures")), records(df)
    )


def test_trip_rules_require_only_declared_input_columns(spark):
    trips_df = make_df(spark, "yellow_trips", [trip()]).select(*rules.TRIP_RULE_INPUTS)
    assert rules.filter_valid_trips(trips_df).count() == 1


def test_column_rules_and_empty_rule_sets_are_allowed_but_duplicate_labels_raise(spark):
    df = spark.range(3)
    odd_rule = Rule("odd", col("id") % 2 == 1)
    assert records(quality.rejected_rows(df, [odd_rule])) == [
        {"id": 1, "dq_failures": ["odd"]}
    ]
    assert quality.filter_valid_rows(df, []).count() == 3
    assert quality.rejected_rows(df, []).count() == 0
    with pytest.raises(ValueError, match="label"):
        quality.tag_failures(df, [odd_rule, Rule("odd", "id > 0")])


def make_quarantine_record(df):
    rejected_df = quality.rejected_rows(
        df, [Rule("first", "true"), Rule("second", "true")]
    )
    return records(
        quality.to_quarantine_records(rejected_df, "raw.example", lit(LOADED_AT))
    )[0]


def test_quarantine_record_preserves_column_order_omits_nulls_and_truncates_to_milliseconds(
    spark,
):
    row = trip("2025-03-09 02:30:00.123999", passenger_count=None)
    record = make_quarantine_record(make_df(spark, "yellow_trips", [row]))
    content = json.loads(record.pop("record_content"))
    assert record == {
        "source_table": "raw.example",
        "failure_reason": "first; second",
        "ingestion_date": date(2025, 3, 9),
        "ingestion_timestamp": LOADED_AT,
    }
    assert list(content) == [
        name for name in schemas.RAW_TRIPS.names if name != "passenger_count"
    ]
    assert content["tpep_pickup_datetime"] == "2025-03-09T02:30:00.123"
    assert content["ingestion_date"] == "2025-04-01T02:03:04.567Z"


def test_quarantine_record_preserves_nested_fields_and_null_array_elements(spark):
    row = weather(temperatures=[61.0, None])
    assert (
        json.loads(
            make_quarantine_record(make_df(spark, "weather", [row]))["record_content"]
        )["hourly"]
        == row["hourly"]
    )


def test_quarantine_record_date_depends_on_available_columns(spark):
    assert (
        make_quarantine_record(make_df(spark, "taxi_zones", [zone(1)]))[
            "ingestion_date"
        ]
        == LOADED_AT.date()
    )
    assert (
        make_quarantine_record(make_df(spark, "permits", [permit()]))["ingestion_date"]
        is None
    )
    assert (
        make_quarantine_record(
            make_df(spark, "yellow_trips", [trip(partition_date=None)])
        )["ingestion_date"]
        is None
    )
