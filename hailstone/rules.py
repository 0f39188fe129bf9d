"""Data quality rules for each source. Rule labels and their order are persisted in quarantine records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailstone.operators.quality import Rule, filter_valid_rows

# Trip duration. Both timestamps are truncated to whole seconds first, and no time zone is applied.
TRIP_SECONDS = (
    "(unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime))"
)

# Spark orders NaN above every number, so NaN passes lower-bound checks and fails upper-bound checks.
TRIP_RULES = (
    Rule(
        "Same pickup/dropoff with zero distance",
        "pulocationid = dolocationid AND trip_distance = 0",
    ),
    Rule("Invalid passenger count (<=0 or NULL)", "(passenger_count > 0) IS NOT TRUE"),
    Rule("Invalid trip distance (<=0 or NULL)", "(trip_distance > 0) IS NOT TRUE"),
    Rule("Dropoff before pickup time", "tpep_dropoff_datetime < tpep_pickup_datetime"),
    Rule(
        "Unrealistic trip duration (<1 min or >720 minutes)",
        f"{TRIP_SECONDS} NOT BETWEEN 60 AND 720 * 60",
    ),
    Rule(
        "Invalid pickup/dropoff location ID (<=0 or NULL)",
        "(pulocationid > 0 AND dolocationid > 0) IS NOT TRUE",
    ),
)

# For comparison only, not enforced: allows a null passenger count and adds fare and speed checks.
PROPOSED_TRIP_RULES = (
    TRIP_RULES[0],
    Rule("Invalid passenger count (<=0)", "passenger_count <= 0"),
    *TRIP_RULES[2:],
    Rule("Negative fare", "fare_amount < 0"),
    Rule(
        "Unrealistic speed (>100 mph)",
        f"nanvl(trip_distance, NULL) * 3600 > 100 * {TRIP_SECONDS}",
    ),
)

TRIP_RULE_INPUTS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
)

WEATHER_RULES = (
    Rule(
        "Invalid or missing latitude/longitude",
        "(abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE",
    ),
    Rule("Missing timezone", "coalesce(timezone, '') = ''"),
    Rule(
        "Temperature out of expected range (-60, 60)",
        "exists(hourly.temperature_2m, t -> abs(t) > 60)",
    ),
    Rule("Negative precipitation value", "array_min(hourly.precipitation) < 0"),
)

ZONE_RULES = (
    Rule("Missing or invalid LocationID", "(locationid > 0) IS NOT TRUE"),
    Rule(
        "Missing Borough or Zone",
        "coalesce(borough, '') = '' OR coalesce(zone, '') = ''",
    ),
)

PERMIT_RULES = (
    Rule("Missing event id", "event_id IS NULL"),
    Rule("Missing start date", "start_date IS NULL"),
    Rule("End before start", "end_date < start_date"),
    Rule("Missing borough", "coalesce(event_borough, '') = ''"),
)


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that pass every trip rule."""
    return filter_valid_rows(trips, TRIP_RULES)


def get_trips_with_duration(trips: DataFrame) -> DataFrame:
    """Return valid trips that have a dropoff time, with their duration in a ``seconds`` column."""
    return (
        filter_valid_trips(trips)
        .withColumn("seconds", expr(TRIP_SECONDS))
        .filter("seconds IS NOT NULL")
    )
