"""Models are accurate on the holdout set, avoid data leakage, and score edge-case rows."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hailstone.defaults import TEST_FROM
from hailstone.periods import days_in_month
from hailstone.plans.models import anomalies, trips, zones
from hailstone.plans.sql import VALID_TRIPS
from hailstone.sources.warehouse import TRIPS, Warehouse
from tests.builders import NAN, make_df, trip
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples

IS_TRAINING = "tpep_pickup_datetime < '2025-03-01'"
HOLDOUT_PICKUP_TIME = "2025-03-03 10:00"


def read_valid_trips(data_dir, condition="true"):
    query = f"SELECT *, {IS_TRAINING} AS trains FROM ({VALID_TRIPS}) WHERE {condition}"
    return run_sql(data_dir, query).to_pandas()


def test_fare_model_matches_least_squares_fit(spark, sample_dir):
    inlier_filter = "ratecodeid = 1 AND trip_distance <= 100 AND fare_amount BETWEEN 0.01 AND 500 AND seconds <= 7200"
    trips_pdf = read_valid_trips(sample_dir, inlier_filter)
    features = np.column_stack(
        [np.ones(len(trips_pdf)), trips_pdf.trip_distance, trips_pdf.seconds / 60]
    )
    coefficients = np.linalg.lstsq(
        features[trips_pdf.trains], trips_pdf.fare_amount[trips_pdf.trains]
    )[0]
    errors = (features @ coefficients - trips_pdf.fare_amount)[~trips_pdf.trains]
    expected = (
        *coefficients,
        trips_pdf.trains.sum(),
        len(errors),
        math.sqrt((errors**2).mean()),
    )
    assert to_sorted_tuples(trips.fare_model(spark, sample_dir)) == [
        pytest.approx(expected, rel=1e-9)
    ]


@pytest.mark.parametrize(
    "training",
    [[], [(0.1, 300), (0.1, 400), (0.1, 900)], [(1.1, 300), (2.2, 600), (3.3, 900)]],
    ids=["no trips", "one distance", "one speed"],
)
def test_fare_coefficients_are_null_for_rank_deficient_training_data(spark, training):
    rows = [trip(trip_distance=miles, seconds=seconds) for miles, seconds in training]
    result_df = trips.evaluate_tariff(
        make_df(spark, "yellow_trips", [*rows, trip(HOLDOUT_PICKUP_TIME)]), TEST_FROM
    )
    assert to_sorted_tuples(result_df) == [(None, None, None, len(training), 1, None)]


def test_duration_model_beats_training_median_baseline(spark, sample_dir):
    trips_pdf = read_valid_trips(
        sample_dir, "seconds IS NOT NULL AND trip_distance <= 100"
    )
    scored_pdf = trips.trip_duration_model(spark, sample_dir).toArrow().to_pandas()
    assert sorted(scored_pdf.actual_seconds) == sorted(
        trips_pdf.seconds[~trips_pdf.trains]
    )
    baseline_mae = (
        (scored_pdf.actual_seconds - trips_pdf.seconds[trips_pdf.trains].median())
        .abs()
        .mean()
    )
    assert (
        scored_pdf.actual_seconds - scored_pdf.predicted_seconds
    ).abs().mean() <= 0.5 * baseline_mae


def test_duration_model_avoids_target_leakage_and_scores_unseen_zones_without_weather(
    spark,
):
    train_rows = [trip(trip_distance=n / 4, seconds=60 * n) for n in range(1, 60)] * 20
    unseen_route = {"pulocationid": 2**40, "dolocationid": 9999, "trip_distance": 5.0}
    test_rows = [
        trip(HOLDOUT_PICKUP_TIME, 100, **unseen_route),
        trip(HOLDOUT_PICKUP_TIME, 9000, fare_amount=99.0, **unseen_route),
    ]
    trips_df = make_df(spark, "yellow_trips", train_rows + test_rows)
    empty_weather_df = make_df(spark, "weather", [])
    first, second = (
        row[-1]
        for row in to_sorted_tuples(
            trips.predict_durations(trips_df, empty_weather_df, TEST_FROM)
        )
    )
    assert first == second == pytest.approx(1200, rel=0.1)


def test_unseen_zone_ids_do_not_collide_with_known_zones(spark):
    rows = [trip(pulocationid=1, seconds=3000), trip(pulocationid=3, seconds=300)] * 200
    rows += [
        trip(HOLDOUT_PICKUP_TIME, pulocationid=zone_id)
        for zone_id in (1, 3, 513, 515, 600)
    ]
    scored_df = trips.predict_durations(
        make_df(spark, "yellow_trips", rows), make_df(spark, "weather", []), TEST_FROM
    )
    predictions = dict(
        to_sorted_tuples(scored_df.select("pulocationid", "predicted_seconds"))
    )
    assert (
        predictions[3]
        < predictions[513]
        == predictions[515]
        == predictions[600]
        < predictions[1]
    )


def test_generous_tip_model_meets_minimum_auc(spark, sample_dir):
    card_filter = "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 AND NOT isnan(fare_amount + tip_amount)"
    test_pdf = read_valid_trips(sample_dir, f"{card_filter} AND NOT {IS_TRAINING}")
    scored_pdf = trips.generous_tip_model(spark, sample_dir).toArrow().to_pandas()
    positives = scored_pdf.generous.sum()
    negatives = (~scored_pdf.generous).sum()
    assert len(scored_pdf) == len(test_pdf)
    assert (
        positives
        == (
            5 * (test_pdf.tip_amount * 100).round()
            >= (test_pdf.fare_amount * 100).round()
        ).sum()
    )
    assert scored_pdf.probability.between(0, 1).all()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.7


def test_tip_probabilities_match_training_rates(spark):
    rates = {None: 0.9, 1: 0.2, 2: 0.6}
    rows = [
        trip(vendorid=v, tip_amount=2.0 * (n < 500 * rate))
        for v, rate in rates.items()
        for n in range(500)
    ]
    rows += [
        trip(vendorid=1, tip_amount=NAN),
        trip(vendorid=1, payment_type=2, tip_amount=9.0),
    ] * 300
    rows += [
        trip(HOLDOUT_PICKUP_TIME, vendorid=vendor, tip_amount=50.0) for vendor in rates
    ]
    scored_df = trips.predict_generous_tips(
        make_df(spark, "yellow_trips", rows), TEST_FROM
    )
    assert dict(
        to_sorted_tuples(scored_df.select("vendorid", "probability"))
    ) == pytest.approx(rates, abs=0.02)


@pytest.mark.parametrize(
    ("tips", "probability"), [([], 0.5), ([2.0, 5.0], 1.0), ([1.99], 0.0)]
)
def test_tip_model_handles_null_features_and_single_class_or_empty_training_set(
    spark, tips, probability
):
    rows = [
        *(trip(tip_amount=tip) for tip in tips),
        trip(HOLDOUT_PICKUP_TIME, None, vendorid=None, ratecodeid=None),
    ]
    [prediction] = records(
        trips.predict_generous_tips(make_df(spark, "yellow_trips", rows), TEST_FROM)
    )
    assert prediction["probability"] == probability


@pytest.mark.parametrize(("scale", "error_share"), [("sf0.001", 1.02), ("sf0.1", 0.75)])
def test_forecast_covers_every_hour_with_error_bounded_relative_to_mean_baseline(
    spark, scale, error_share
):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], scale))
    trips_pdf = read_valid_trips(data_dir)
    train_pdf = trips_pdf[trips_pdf.trains]
    test_pdf = trips_pdf[~trips_pdf.trains]
    baseline = train_pdf.groupby("pulocationid").size() / (
        24 * train_pdf.partition_date.nunique()
    )

    forecast_pdf = zones.zone_demand_forecast(spark, data_dir).toArrow().to_pandas()
    assert len(forecast_pdf) == len(baseline) * 24 * test_pdf.partition_date.nunique()
    assert (
        forecast_pdf.actual_trips.sum()
        == test_pdf.pulocationid.isin(baseline.index).sum()
    )
    assert (forecast_pdf.forecast_trips >= 0).all()
    mse = ((forecast_pdf.actual_trips - forecast_pdf.forecast_trips) ** 2).mean()
    assert (
        mse
        <= error_share**2
        * (
            (forecast_pdf.actual_trips - forecast_pdf.pulocationid.map(baseline)) ** 2
        ).mean()
    )


def test_forecast_learns_weekly_seasonality_despite_duplicated_day_and_invalid_rows(
    spark,
):
    def make_pickups(pickup_date):
        hour, count = ("22", 10) if pickup_date.weekday() >= 5 else ("08", 30)
        return [trip(f"{pickup_date} {hour}:15")] * count + [
            trip(f"{pickup_date} 03:00", passenger_count=None)
        ] * 20

    rows = [
        row
        for pickup_date in days_in_month("2025-02") + days_in_month("2025-03")[:3]
        for row in make_pickups(pickup_date)
    ]
    rows += [
        *make_pickups(days_in_month("2025-02")[2]),
        trip(HOLDOUT_PICKUP_TIME, pulocationid=99),
    ]
    forecasts = to_sorted_tuples(
        zones.forecast_demand(make_df(spark, "yellow_trips", rows), TEST_FROM)
    )
    assert len(forecasts) == 3 * 24
    assert [row[3] for row in forecasts] == pytest.approx(
        [row[2] for row in forecasts], abs=2
    )


def test_forecast_does_not_depend_on_test_trips(spark, sample_dir):
    trips_df = Warehouse(spark, sample_dir).read(TRIPS)
    augmented_df = trips_df.union(
        trips_df.where(f"NOT {IS_TRAINING}").withColumn("pulocationid", lit(7))
    )
    before_df, after_df = (
        zones.forecast_demand(df, TEST_FROM).where("pulocationid < 10")
        for df in (trips_df, augmented_df)
    )
    assert to_sorted_tuples(before_df.drop("actual_trips")) == to_sorted_tuples(
        after_df.drop("actual_trips")
    )


def test_zone_clusters_are_a_converged_k_means_solution(spark, sample_dir):
    trips_pdf = read_valid_trips(sample_dir)
    counts = (
        trips_pdf.groupby(["pulocationid", trips_pdf.tpep_pickup_datetime.dt.hour])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    actual = to_sorted_tuples(zones.zone_demand_clusters(spark, sample_dir))
    labels = np.array([row[3] for row in actual])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels - 1]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    expected_columns = (
        counts.index,
        counts.sum(axis=1),
        profiles.argmax(axis=1),
        labels,
        assigned_distances,
    )
    assert_same_rows(
        actual, zip(*(column.tolist() for column in expected_columns), strict=True)
    )


def test_clustering_recovers_synthetic_hourly_patterns(spark):
    rows = [trip(pulocationid=None), trip(pulocationid=50, trip_distance=0.0)]
    for zone_id in range(1, 21):
        rows += [
            trip(f"2025-01-01 {6 * (zone_id % 4):02d}:00", pulocationid=zone_id)
        ] * 30
        rows += [
            trip(
                f"2025-01-01 {zone_id:02d}:30",
                None,
                pulocationid=zone_id,
                trip_distance=NAN,
            )
        ]
    clusters_df = zones.cluster_hourly_profiles(
        make_df(spark, "yellow_trips", rows), 4
    ).select("pulocationid", "cluster_no")
    assert to_sorted_tuples(clusters_df) == [
        (zone_id, (zone_id - 1) % 4 + 1) for zone_id in range(1, 21)
    ]


def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark):
    pickup_hours = {5: ["08"], 6: ["20", "09"], 7: ["08", "08"]}
    rows = [
        trip(f"2025-01-01 {hour}:00", pulocationid=z)
        for z, hours in pickup_hours.items()
        for hour in hours
    ]
    clusters_df = zones.cluster_hourly_profiles(make_df(spark, "yellow_trips", rows), 4)
    assert to_sorted_tuples(clusters_df) == [
        (5, 1, 8, 1, 0),
        (6, 2, 9, 2, 0),
        (7, 2, 8, 1, 0),
    ]


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = random.Random(4)

    def make_realistic_trip(miles, **overrides):
        seconds = 120 + miles * 240 * rng.lognormvariate(0, 0.25)
        fields = {
            "fare_amount": round(3 + 2.5 * miles + seconds / 170, 2),
            "extra": 1.0,
            "seconds": seconds,
        }
        fields["tip_amount"] = round(
            fields["fare_amount"] * rng.choice([0, 0.15, 0.25]), 2
        )
        fields |= overrides
        total = fields["fare_amount"] + fields["tip_amount"] + fields["extra"]
        return trip(**{"trip_distance": miles, "total_amount": total} | fields)

    # Synthetic outliers, each identified by a unique vendorid.
    injected_anomalies = [
        ("fare", make_realistic_trip(2.0, vendorid=10, fare_amount=400.0)),
        ("duration", make_realistic_trip(1.0, vendorid=11, seconds=30_000)),
        ("distance", make_realistic_trip(3.0, vendorid=12, trip_distance=40_000.0)),
        ("tip", make_realistic_trip(1.0, vendorid=13, tip_amount=900.0)),
        ("surcharges", make_realistic_trip(2.0, vendorid=14, extra=250.0)),
        ("fare", make_realistic_trip(2.0, vendorid=15, fare_amount=-4e12)),
        ("distance", make_realistic_trip(3.0, vendorid=16, trip_distance=1e200)),
    ]
    incomplete_rows = [
        make_realistic_trip(2.0, seconds=None),
        make_realistic_trip(2.0, trip_distance=NAN, ratecodeid=None, fare_amount=NAN),
    ]
    rows = [
        make_realistic_trip(round(rng.lognormvariate(0.7, 0.6), 2)) for _ in range(3000)
    ]
    rows += [
        *(row for _, row in injected_anomalies),
        *incomplete_rows,
        trip(passenger_count=0),
    ]

    scored_df = anomalies.score_trips(make_df(spark, "yellow_trips", rows), 6.0)
    assert (
        scored_df.where("anomaly_score >= 0 AND NOT isnan(anomaly_score)").count()
        == len(rows) - 1
    )
    flagged = to_sorted_tuples(
        scored_df.where("is_anomaly").select("vendorid", "reason")
    )
    assert flagged == [(row["vendorid"], reason) for reason, row in injected_anomalies]


def test_anomaly_scores_change_smoothly_with_peer_group_size(spark):
    high_fare_rows = [
        trip(ratecodeid=n, fare_amount=70.0, total_amount=70.0)
        for n in (28, 29, 30, 31)
        for _ in range(n)
    ]
    scored_df = anomalies.score_trips(
        make_df(spark, "yellow_trips", [trip()] * 3000 + high_fare_rows), 6.0
    )
    scores = list(
        dict(
            to_sorted_tuples(
                scored_df.where("ratecodeid > 1").select("ratecodeid", "anomaly_score")
            )
        ).values()
    )
    assert all(
        0 < 1 - current / previous < 0.02
        for previous, current in zip(scores, scores[1:], strict=False)
    )


def test_every_valid_generated_trip_is_scored_and_anomaly_rate_is_low(
    spark, sample_dir
):
    scored_pdf = anomalies.trip_anomaly_scores(spark, sample_dir).toArrow().to_pandas()
    assert (
        len(scored_pdf) == len(read_valid_trips(sample_dir))
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert 0 < scored_pdf.is_anomaly.mean() < 0.05
    assert (
        scored_pdf.is_anomaly[
            (scored_pdf.fare_amount < 0) | (scored_pdf.trip_distance > 1000)
        ].mean()
        > 0.9
    )
