"""DuckDB SQL equivalents of the exploration jobs."""

from hailstone.plans.sql import (
    CSV_ZONES,
    ARRAY_LENGTHS_MATCH,
    MAP_ELEMENTS,
    WEATHER_DOCUMENTS,
    cents,
    number,
)
from hailstone.schemas import CHARGE_COLUMNS, DOUBLE, SOURCE_TRIP

IS_MISSING = {
    field.name: f"({number(field.name) if field.dataType == DOUBLE else field.name}) IS NULL"
    for field in SOURCE_TRIP
}
MISSING_NAMES = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END" for name, condition in IS_MISSING.items()
)
MISSING_COLUMNS = f"""[name FOR name IN [{MISSING_NAMES}]
    IF name IS NOT NULL AND (name <> 'cbd_congestion_fee' OR file_month >= '2025')]"""
IS_POSITIVE = f"({number('fare_amount')}) > 0 AND ({number('trip_distance')}) > 0"

EXPLORE_TRIP_FILES = f"""
SELECT file_month, count(*) AS row_count, count(*) FILTER (len({MISSING_COLUMNS}) > 0) AS incomplete_rows,
    count(*) FILTER (fare_amount < 0) AS negative_fares, count(*) FILTER ({IS_POSITIVE}) AS positive_trips,
    quantile_cont(fare_amount, 0.25) FILTER ({IS_POSITIVE}) AS fare_q1,
    quantile_cont(fare_amount, 0.75) FILTER ({IS_POSITIVE}) AS fare_q3, fare_q3 - fare_q1 AS fare_iqr
FROM trip_files GROUP BY file_month"""

TRIP_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT file_month, '{field.name}' AS column_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type,
        count(*) FILTER ({IS_MISSING[field.name]}) AS missing_rows, count(*) - missing_rows AS present_rows
    FROM trip_files GROUP BY file_month"""
    for position, field in enumerate(SOURCE_TRIP, 1)
)

TRIPS_WITH_MISSING_VALUES = f"""
SELECT *, array_to_string({MISSING_COLUMNS}, ',') AS missing_columns
FROM trip_files WHERE len({MISSING_COLUMNS}) > 0"""

NEGATIVE_FARE_TRIPS = f"SELECT * FROM trip_files WHERE ({number('fare_amount')}) < 0"

PREVIEW_TRIPS = f"""
SELECT *, (row_number() OVER (PARTITION BY file_month ORDER BY tpep_pickup_datetime NULLS LAST,
    {", ".join(f"{name} NULLS LAST" for name in SOURCE_TRIP.names)}))::INT AS row_no
FROM trip_files QUALIFY row_no <= 25"""

SOURCE_SHAPES = f"""
WITH elements AS ({MAP_ELEMENTS})
SELECT 'trips' AS dataset, count(*) AS row_count, 20::BIGINT AS column_count FROM trip_files
UNION ALL SELECT 'zones', count(*), 4 FROM ({CSV_ZONES})
UNION ALL SELECT 'weather_hourly', coalesce(sum(len(hourly.time)), 0)::BIGINT, 3
FROM ({WEATHER_DOCUMENTS}) WHERE {ARRAY_LENGTHS_MATCH}
UNION ALL SELECT 'pois', count(*),
    4 + (SELECT count(DISTINCT tag) FROM (SELECT unnest(map_keys(tags)) AS tag FROM elements))
FROM elements"""

FARE_OUTLIERS = f"""
WITH priced AS (
    SELECT file_month, vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
        {cents("fare_amount")} AS fare_cents
    FROM trip_files WHERE {IS_POSITIVE}),
routes AS (
    SELECT pulocationid, dolocationid,
        quantile_cont(fare_cents, 0.25) AS q1_cents, quantile_cont(fare_cents, 0.75) AS q3_cents
    FROM priced GROUP BY ALL)
SELECT priced.*, q1_cents, q3_cents, CASE WHEN fare_cents < q1_cents THEN 'low' ELSE 'high' END AS side
FROM priced JOIN routes USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 1.5 * (q3_cents - q1_cents)"""

FARE_REVERSALS = f"""
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    abs(fare) AS fare_cents, count(*) FILTER (fare < 0) AS refunds, count(*) FILTER (fare > 0) AS charges,
    greatest(refunds - charges, 0) AS unmatched_refunds
FROM (SELECT *, {cents("fare_amount")} AS fare FROM trip_files)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING refunds > 0"""

MONTHLY_VALUE_DRIFT = f"""
WITH pairs AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM trip_files) QUALIFY previous_month IS NOT NULL),
measured AS (
    SELECT file_month AS month,
        unnest(['trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
        unnest([trip_distance, fare_amount, tip_amount, total_amount]) AS raw
    FROM trip_files),
sides AS (
    SELECT file_month, previous_month, column_name, {number("raw")} AS x, month = file_month AS is_new
    FROM pairs JOIN measured ON month IN (file_month, previous_month)),
shares AS (
    SELECT *, count(x) FILTER (is_new) OVER rising AS new_below,
        count(x) FILTER (NOT is_new) OVER rising AS old_below,
        count(x) FILTER (is_new) OVER pair AS value_count, count(x) FILTER (NOT is_new) OVER pair AS previous_count
    FROM sides WINDOW pair AS (PARTITION BY file_month, column_name), rising AS (pair ORDER BY x))
SELECT file_month, column_name, previous_month, value_count, previous_count,
    max(abs(new_below / nullif(value_count, 0) - old_below / nullif(previous_count, 0))) AS ks_distance
FROM shares GROUP BY ALL"""

FARE_TOTAL_MISMATCHES = f"""
SELECT vendorid, payment_type, count(*) AS trips, count(*) FILTER (gap > 0) AS over_trips,
    count(*) FILTER (gap < 0) AS under_trips, sum(gap)::BIGINT AS gap_cents
FROM (SELECT *, {cents("total_amount")} - ({" + ".join(map(cents, CHARGE_COLUMNS))}) AS gap FROM yellow_trips)
WHERE NOT isnan(total_amount) GROUP BY ALL"""
