"""DuckDB SQL equivalents of the landing and export jobs."""

from hailstone.plans.permits.sql import LATEST_PERMITS
from hailstone.plans.places.sql import SELECT_POIS
from hailstone.plans.sql import (
    CSV_ZONES,
    UNNEST_HOURLY,
    ARRAY_LENGTHS_MATCH,
    VALID_TRIPS,
    WEATHER_DOCUMENTS,
    cents,
)

LAND_ALL_SOURCES = f"""
WITH newest AS (
    SELECT * FROM ({WEATHER_DOCUMENTS})
    WHERE request_lat = 40.71 AND request_lon = -74.01 AND start_date = '2024-01-01' AND end_date = '2024-01-31'
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
SELECT 'trips' AS dataset, 'parquet' AS file_format, count(*) AS records
FROM trip_files WHERE file_month = '2024-01'
UNION ALL SELECT 'zones', 'csv', count(*) FROM ({CSV_ZONES})
UNION ALL SELECT 'weather', 'json', count(*) FROM newest
UNION ALL SELECT 'weather_hourly', 'parquet', count(*) FROM (SELECT {UNNEST_HOURLY} FROM newest WHERE {ARRAY_LENGTHS_MATCH})
UNION ALL SELECT 'permits', 'json', count(*) FROM ({LATEST_PERMITS})
UNION ALL SELECT 'pois', 'json', count(*) FROM ({SELECT_POIS})"""

LAND_TRIP_MONTHS = """
SELECT strftime(first_day, '%Y-%m') AS file_month, year(first_day)::INT AS folder_year,
    CASE WHEN count(t.file_month) > 0 THEN 'landed' ELSE 'skipped' END AS status,
    count(t.file_month) AS row_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM generate_series(DATE '2024-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) months(first_day)
LEFT JOIN trip_files t ON t.file_month = strftime(first_day, '%Y-%m')
GROUP BY first_day"""

LAND_WEATHER_HOURLY = f"""
SELECT response_id, hour_index, time_text AS ts_utc, temp_c, precip_mm
FROM (SELECT response_id, {UNNEST_HOURLY} FROM ({WEATHER_DOCUMENTS}) WHERE {ARRAY_LENGTHS_MATCH})"""

EXPORT_CLEAN_TRIPS = f"""
SELECT partition_date, count(*) AS trips, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup, sum({cents("total_amount")})::BIGINT AS total_cents
FROM ({VALID_TRIPS}) GROUP BY ALL"""

EXPORT_PERMITS_TEXT = "SELECT unnest(['csv', 'json']) AS file_format, * FROM permits"
