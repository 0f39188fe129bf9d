"""Trip-level models for fare, duration and tip."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, expr, hour, lit, sqrt, when

from hailstone import defaults
from hailstone.functions.clock import hour_start, is_weekend
from hailstone.functions.values import cents, all_positive
from hailstone.plans.marts.curated import build_weather_lookup
from hailstone.plans.models.training import fit_linear_scorer, is_test
from hailstone.rules import get_trips_with_duration, filter_valid_trips
from hailstone.schemas import ROUTE_KEY
from hailstone.sources.warehouse import TRIPS, WEATHER, Warehouse

MAX_MILES = 100

_PRIOR_TRIPS = 10
# Fallback prediction when the training set is empty.
_TYPICAL_SECONDS = 900.0


def fit_tariff(trips: DataFrame) -> tuple[float, float, float] | None:
    """Fit the base fare and per-mile and per-minute rates by least squares.

    Computes centred moments in a single pass, then solves the two normal equations directly.
    Returns None if there is no unique solution.
    """
    stats = trips.selectExpr(
        "avg(trip_distance) AS miles",
        "avg(minutes) AS minutes",
        "avg(fare_amount) AS fare",
        "var_pop(trip_distance) AS miles_miles",
        "var_pop(minutes) AS minutes_minutes",
        "covar_pop(trip_distance, minutes) AS miles_minutes",
        "covar_pop(trip_distance, fare_amount) AS miles_fare",
        "covar_pop(minutes, fare_amount) AS minutes_fare",
        "min(trip_distance) < max(trip_distance) AND min(minutes) < max(minutes) AS both_vary",
    ).first()
    if not stats.both_vary:
        return None
    determinant = stats.miles_miles * stats.minutes_minutes - stats.miles_minutes**2
    if determinant <= 1e-12 * stats.miles_miles * stats.minutes_minutes:
        return None
    per_mile = (
        stats.miles_fare * stats.minutes_minutes
        - stats.minutes_fare * stats.miles_minutes
    ) / determinant
    per_minute = (
        stats.minutes_fare * stats.miles_miles - stats.miles_fare * stats.miles_minutes
    ) / determinant
    return (
        stats.fare - per_mile * stats.miles - per_minute * stats.minutes,
        per_mile,
        per_minute,
    )


def evaluate_tariff(trips: DataFrame, test_from: date) -> DataFrame:
    """Fit the tariff on standard-rate trips, excluding outliers. Returns one row of coefficients and test RMSE."""
    standard_trips = (
        get_trips_with_duration(trips)
        .withColumns({"minutes": expr("seconds / 60"), "is_test": is_test(test_from)})
        .filter(f"ratecodeid = 1 AND trip_distance <= {MAX_MILES} AND minutes <= 120")
        .filter("fare_amount > 0 AND fare_amount <= 500")
    )
    tariff = fit_tariff(standard_trips.filter("NOT is_test")) or (None, None, None)
    intercept, per_mile, per_minute = (lit(value).cast("double") for value in tariff)
    residual = (
        col("fare_amount")
        - intercept
        - per_mile * col("trip_distance")
        - per_minute * col("minutes")
    )
    return standard_trips.agg(
        intercept.alias("intercept"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        expr("count_if(NOT is_test) AS train_rows"),
        expr("count_if(is_test) AS test_rows"),
        sqrt(avg(when(col("is_test"), residual**2))).alias("test_rmse"),
    )


def predict_durations(
    trips: DataFrame, weather: DataFrame, test_from: date
) -> DataFrame:
    """Score the test trips with a ridge regression of log duration.

    The log transform makes the effects of distance, zones, time of day and rain multiplicative. It also puts
    predictions near the median, which minimises absolute error.
    """
    trips_with_duration = get_trips_with_duration(trips).filter(
        f"trip_distance <= {MAX_MILES}"
    )
    features = {
        "log_miles": expr("rint(ln(trip_distance + 0.25) * 20) / 20"),
        "hour_slot": hour("tpep_pickup_datetime")
        + 24 * is_weekend("tpep_pickup_datetime").cast("int"),
        "is_wet": expr("IF(precip_mm > 0, 1D, 0D)"),
        "label": expr("ln(seconds)"),
    }
    features_df = (
        build_weather_lookup(weather)
        .join(trips_with_duration, hour_start("tpep_pickup_datetime"))
        .withColumns(features)
    )
    predict_log_seconds = fit_linear_scorer(
        features_df.filter(~is_test(test_from)),
        [*ROUTE_KEY, "hour_slot"],
        ["log_miles", "is_wet"],
        LinearRegression(),
        prior_rows=_PRIOR_TRIPS,
        untrained=math.log(_TYPICAL_SECONDS),
    )
    return predict_log_seconds(features_df.filter(is_test(test_from))).select(
        "tpep_pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        col("seconds").alias("actual_seconds"),
        exp("score").alias("predicted_seconds"),
    )


def predict_generous_tips(trips: DataFrame, test_from: date) -> DataFrame:
    """Score card-paid test trips with a logistic regression on vendor, rate code, zone, hour and fare."""
    features = {
        "log_fare": expr("rint(ln(fare_amount) * 10) / 10"),
        "pickup_hour": hour("tpep_pickup_datetime"),
        "label": (5 * cents("tip_amount") >= cents("fare_amount")).cast("double"),
    }
    card_trips = filter_valid_trips(trips).filter(
        "payment_type = 1 AND nanvl(tip_amount, NULL) >= 0"
    )
    features_df = card_trips.filter(all_positive("fare_amount")).withColumns(features)
    predict_log_odds = fit_linear_scorer(
        features_df.filter(~is_test(test_from)),
        ["vendorid", "ratecodeid", "pulocationid", "pickup_hour"],
        ["log_fare"],
        LogisticRegression(family="binomial", tol=1e-4),
        # A binary label carries at most a quarter of the weight of a continuous one.
        prior_rows=_PRIOR_TRIPS / 4,
        untrained=0.0,
    )
    return predict_log_odds(features_df.filter(is_test(test_from))).select(
        "vendorid",
        "tpep_pickup_datetime",
        *ROUTE_KEY,
        "fare_amount",
        expr("label = 1 AS generous"),
        (1 / (1 + exp(-col("score")))).alias("probability"),
    )


def fare_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_from: date = defaults.TEST_FROM,
) -> DataFrame:
    """Estimate the base fare and per-mile and per-minute rates from standard-rate trips.

    Returns one row with the least-squares coefficients from the training period and the RMSE on the test period.
    """
    return evaluate_tariff(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), test_from
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_from: date = defaults.TEST_FROM,
) -> DataFrame:
    """Predict the duration of each test trip from features known at pickup.

    Returns the predicted and actual durations.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return predict_durations(warehouse.read(TRIPS), warehouse.read(WEATHER), test_from)


def generous_tip_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    test_from: date = defaults.TEST_FROM,
) -> DataFrame:
    """Return each card-paid test trip's predicted probability of a tip of 20% or more, with the actual label."""
    return predict_generous_tips(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), test_from
    )
