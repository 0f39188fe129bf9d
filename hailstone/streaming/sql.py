"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from hailstone.plans.sql import (
    CITY_HOURLY_WEATHER,
    LOADABLE_TRIPS,
    CHECKED_TRIPS,
    TRIP_LABELS,
    VALID_TRIPS,
    WEATHER_DOCUMENTS,
    WEATHER_FAILURES,
    cents,
)

STREAM_INGEST_TRIPS = f"""
SELECT partition_date, count(*) AS trips, count(*) - count(passenger_count) AS null_passenger_rows,
    sum({cents("total_amount")})::BIGINT AS total_cents
FROM ({LOADABLE_TRIPS}) GROUP BY ALL"""

STREAM_VALIDATE_TRIPS = f"""
SELECT partition_date,
    CASE WHEN len(dq_failures) = 0 THEN 'valid' ELSE array_to_string(dq_failures, '; ') END AS outcome,
    count(*) AS trips
FROM ({CHECKED_TRIPS}) GROUP BY ALL"""

STREAM_VALIDATE_WEATHER = f"""
WITH readable AS (
    SELECT response_id, {WEATHER_FAILURES} AS failures, coalesce(len(hourly.time), 0)::INT AS hour_count
    FROM ({WEATHER_DOCUMENTS}))
SELECT response_id,
    CASE WHEN failures IS NULL THEN 'unreadable' WHEN len(failures) > 0 THEN 'rejected' ELSE 'valid' END AS status,
    CASE WHEN len(failures) > 0 THEN array_to_string(failures, '; ') END AS failure_reason, hour_count
FROM weather_responses LEFT JOIN readable USING (response_id)"""

STREAM_HOURLY_ZONE_DEMAND = f"""
SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, sum({cents("total_amount")})::BIGINT AS revenue_cents
FROM ({VALID_TRIPS}) GROUP BY ALL"""

STREAM_REJECT_RATE_ALERTS = f"""
SELECT vendorid, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(back) AS window_start,
    count(*) AS trips, count(*) FILTER (len(dq_failures) > 0) AS rejected,
    rejected >= 3 AND 4 * rejected > trips AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({CHECKED_TRIPS})) GROUP BY 1, 2"""

STREAM_REJECT_INCIDENTS = f"""
WITH failures AS (
    SELECT vendorid, list_position({TRIP_LABELS}, label)::INT AS rule_no, tpep_pickup_datetime AS instant
    FROM (SELECT *, unnest(dq_failures) AS label FROM ({CHECKED_TRIPS}))),
gaps AS (
    SELECT *, (instant > lag(instant) OVER (PARTITION BY vendorid, rule_no ORDER BY instant)
        + INTERVAL 10 MINUTE) IS TRUE AS opens
    FROM failures),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY vendorid, rule_no ORDER BY instant) AS incident FROM gaps)
SELECT vendorid, rule_no, min(instant) AS first_pickup, max(instant) AS last_pickup, count(*) AS failures
FROM numbered GROUP BY vendorid, rule_no, incident"""

STREAM_TRIPS_WITH_WEATHER = f"""
SELECT local_hour, coalesce(trips, 0) AS trips, coalesce(readings, 0) AS readings, temp_c, precip_mm
FROM (SELECT date_trunc('hour', tpep_pickup_datetime) AS local_hour, count(*) AS trips
    FROM ({VALID_TRIPS}) GROUP BY ALL)
FULL JOIN ({CITY_HOURLY_WEATHER}) USING (local_hour)"""
