"""Test jobs on small datasets against hand-calculated results."""

import pytest

from hailstone.catalog import JOBS
from hailstone.operators.quality import Rule
from tests.builders import (
    NAN,
    at,
    day,
    document,
    hours_after_load,
    permit,
    response,
    trip,
    weather,
    write_tables,
    zone,
)
from tests.compare import assert_same_rows, to_sorted_tuples

FIRST, SECOND, THIRD = (day(f"2025-01-0{n}") for n in (1, 2, 3))


@pytest.fixture
def run(spark, data_dir):
    def run_job(name, options=None, **tables):
        return to_sorted_tuples(
            JOBS[name](spark, write_tables(data_dir, **tables), **(options or {}))
        )

    return run_job


def test_changed_partitions_are_detected_and_reloaded_when_row_counts_match(run):
    base_trips = [trip("2025-01-02 10:00", tip_amount=None), trip()]
    tables = {
        "yellow_trips": [*base_trips, trip()],
        "trip_files": [
            trip("2025-01-02 10:00", tip_amount=NAN),
            trip(),
            trip(total_amount=12.5),
        ],
    }
    differences = run("partition_content_diff", **tables)
    assert len(differences) == 31
    assert differences[:3] == [
        (FIRST, 1, 1, 1, True),
        (SECOND, 1, 0, 0, False),
        (THIRD, 0, 0, 0, False),
    ]
    assert run("reload_changed_days") == [
        (FIRST, 2, 2, "reload", 2, 2250),
        (SECOND, 1, 0, "untouched", 1, 1000),
    ]


def test_multi_day_response_fills_only_missing_days(run):
    two_day_response = response(
        1, document("2025-01-01T23:00", [30.0, 5.0, 6.0]), end="2025-01-02"
    )
    actual = run(
        "fill_weather_days", weather=[weather()], weather_responses=[two_day_response]
    )
    assert actual == [
        (FIRST, 1, 0, "untouched", 1, 2.0),
        (SECOND, 0, 1, "load", 1, 6.0),
    ]


def test_weather_backfill_uses_latest_parseable_response_per_site(run):
    existing_weather = [weather(), weather(), weather("2025-01-02T00:00", [NAN, 3.0])]
    responses = [
        response(1, document(temperatures=[7.0])),
        response(2, document(temperatures=[8.0])),
        response(3, "", fetched_at=hours_after_load(1)),
        response(4, document(temperatures=[9.0]), "2025-01-02"),
        response(5, document(temperatures=[None]), "2025-01-03"),
    ]
    assert run(
        "backfill_weather", weather=existing_weather, weather_responses=responses
    ) == [
        (FIRST, 2, 1, "reload", 1, 8.0),
        (SECOND, 1, 1, "skip", 1, 3.0),
        (THIRD, 0, 1, "load", 1, None),
    ]


def test_site_bias_flags_only_the_outlier_site(run):
    responses = [
        response(n, document(temperatures=[t]), request_lat=n)
        for n, t in enumerate([5.0, 5.0, 45.0, 4.0, 6.0])
    ]
    actual = run("weather_site_bias", weather_responses=responses)
    assert [(row[4], row[6]) for row in actual] == [
        (0, False),
        (0, False),
        (40, True),
        (-1, False),
        (1, False),
    ]


def test_refetch_list_covers_date_gaps_but_excludes_unrequested_periods(run):
    def make_response(response_id, date, latitude, temperatures=(1.0,) * 24):
        return response(
            response_id,
            document(f"{date}T00:00", temperatures),
            date,
            request_lat=latitude,
        )

    responses = [
        make_response(1, "2024-01-31", 1.0),
        make_response(2, "2024-12-16", 1.0, [None, 99.0] + [1.0] * 21),
        make_response(3, "2024-12-17", 2.0),
        make_response(4, "2024-12-18", 1.0),
    ]
    actual = run("weather_refetch_list", weather_responses=responses)
    assert actual == [(1.0, -74.01, day("2024-12-16"), day("2024-12-17"), 3 + 24)]


def test_rule_change_counts_newly_rejected_and_newly_accepted_trips(run):
    trips = [
        trip(),
        trip(total_amount=500.0),
        trip(passenger_count=0, total_amount=7.25),
    ]
    actual = run(
        "dq_rule_change_impact",
        {"rules": [Rule("Too dear", "total_amount > 100")]},
        yellow_trips=trips,
    )
    assert actual == [(FIRST, 3, 1, 1, 1, 725 - 50_000)]


def test_revalidation_appends_to_or_replaces_initial_rejects(run):
    existing_trips = [
        trip(passenger_count=0),
        trip("2025-01-02 10:00", passenger_count=0),
    ]
    incoming_trips = [trip(passenger_count=0)] * 2 + [trip("2025-01-02 10:00")] * 2
    actual = run(
        "revalidate_after_reload",
        yellow_trips=existing_trips,
        trip_files=incoming_trips,
    )
    assert actual == [(FIRST, 1, 3, 2), (SECOND, 1, 1, 0)]


def test_volume_alerts_compare_against_trailing_week_median(run):
    trips = [
        trip(f"2025-01-0{n} 10:00")
        for n, count in enumerate([4, 6, 0, 2, 7], 1)
        for _ in range(count)
    ]
    actual = [
        row[2:]
        for row in run("partition_volume_alerts", yellow_trips=trips, weather=[])
    ]
    assert actual == [
        (4, None, "ok"),
        (6, 4, "ok"),
        (0, 5, "missing"),
        (2, 5, "low"),
        (7, 4, "high"),
    ]


def test_drift_is_ks_statistic_between_monthly_distributions(run):
    baseline_trips = [
        trip("2024-01-01 10:00", fare_amount=fare, tip_amount=None)
        for fare in (1.0, 2.0, 3.0, 4.0)
    ]
    actual = run(
        "monthly_value_drift",
        trip_files=baseline_trips
        + [trip(fare_amount=fare) for fare in (3.0, 5.0, NAN)],
    )
    assert {row[1]: row[3:] for row in actual} == {
        "fare_amount": (2, 4, 0.5),
        "tip_amount": (3, 0, None),
        "total_amount": (3, 4, 0),
        "trip_distance": (3, 4, 0),
    }


def test_peak_concurrency_includes_overnight_trips_and_treats_dropoff_as_exclusive(run):
    trips = [
        trip("2025-01-01 23:50", 1800),
        trip("2025-01-02 00:00"),
        *[trip("2025-01-02 00:10")] * 2,
    ]
    assert run("peak_trips_in_progress", yellow_trips=trips) == [
        (FIRST, 1, 1, at("2025-01-01 23:50")),
        (SECOND, 3, 3, at("2025-01-02 00:10")),
    ]


def test_event_windows_include_start_and_exclude_end(run):
    pickups = [
        "2025-01-08 09:00",
        "2025-01-08 11:59:59",
        "2025-01-08 12:00",
        "2025-01-01 10:00",
    ]
    events = [
        permit(n, pickups[0], pickups[2], event_borough=name)
        for n, name in enumerate([" MIDHOLM", ""])
    ] * 2
    actual = run(
        "permit_window_pickups",
        permits=events,
        yellow_trips=list(map(trip, pickups)),
        taxi_zones=[zone(1)],
    )
    assert [row[4:] for row in actual] == [(2, 1), (0, 0)]


def test_rain_lift_counts_dry_hours_without_pickups(run):
    hourly_weather = [
        weather(f"2025-01-0{n}T15:00", [1.0], [rain])
        for n, rain in enumerate([0.5, 0.0, 0.0, 0.0], 1)
    ]
    trips = [trip()] * 3 + [trip("2025-01-02 10:00"), trip("2025-01-03 18:00")]
    actual = run(
        "rain_demand_lift",
        yellow_trips=trips,
        weather=hourly_weather,
        taxi_zones=[zone(1)],
    )
    assert actual == [("Midholm", 10, 1, 2, 3, 1, 6.0)]


def test_city_weather_skips_dst_gap_and_merges_dst_overlap(run):
    rows = [
        weather("2025-03-09T06:00", [1.0, 2.0]),
        weather("2025-11-02T05:00", [10.0, 20.0, 30.0]),
    ]
    assert [row[:3] for row in run("city_hourly_weather", weather=rows)] == [
        (at("2025-03-09 01:00"), 1, 1.0),
        (at("2025-03-09 03:00"), 1, 2.0),
        (at("2025-11-02 01:00"), 2, 15.0),
        (at("2025-11-02 02:00"), 1, 30.0),
    ]


def test_congestion_fee_routes_are_compared_by_weighted_medians(run):
    baseline_data = [(2, 500), (2, 700), (3, 300), (4, 200)]
    baseline_trips = [
        trip("2024-01-05 10:00", seconds, dolocationid=zone_id)
        for zone_id, seconds in baseline_data
    ]
    current_data = [
        (2, 400, 0.75),
        (2, 500, 0.75),
        (2, 900, NAN),
        (3, 330, 0.75),
        (4, 100, 0.75),
        (4, 400, None),
        (5, 99, 1),
    ]
    trips = [
        trip(seconds=seconds, dolocationid=zone_id, cbd_congestion_fee=fee)
        for zone_id, seconds, fee in current_data
    ]
    assert_same_rows(
        run(
            "congestion_fee_impact",
            trip_files=[
                *baseline_trips,
                *trips,
                trip(seconds=None),
                trip(passenger_count=1.5),
            ],
        ),
        [
            ("2025-01", False, 1, 2, 1, 75, 250 / 200),
            ("2025-01", True, 2, 4, 3, 225, (3 * 500 + 330) / (3 * 600 + 300)),
        ],
    )
