"""DuckDB SQL queries for the expected output of the weather jobs."""

from hailstone.plans import sql
from hailstone.plans.sql import (
    UNNEST_HOURLY,
    ARRAY_LENGTHS_MATCH,
    WEATHER_DOCUMENTS,
    parse_timestamp,
)

CITY_HOURLY_WEATHER = sql.CITY_HOURLY_WEATHER

RAW_READINGS = f"""
SELECT *, {parse_timestamp("time_text")} AS ts_utc
FROM (SELECT * EXCLUDE (body, hourly), {UNNEST_HOURLY} FROM ({WEATHER_DOCUMENTS}) WHERE {ARRAY_LENGTHS_MATCH})
WHERE ts_utc IS NOT NULL"""

SLICE_WEATHER_DAYS = f"""
SELECT response_id, ts_utc::DATE AS weather_date, latitude, longitude,
    list(time_text ORDER BY hour_index) AS times, list(temp_c ORDER BY hour_index) AS temperatures,
    list(precip_mm ORDER BY hour_index) AS precipitations
FROM ({RAW_READINGS}) WHERE ts_utc::DATE BETWEEN start_date AND end_date GROUP BY ALL"""

FLATTEN_WEATHER_TYPED = f"""
SELECT partition_date, latitude, longitude, {parse_timestamp("time_text")} AS ts_utc, temp_c, precip_mm
FROM (
    SELECT partition_date, latitude, longitude, {UNNEST_HOURLY} FROM weather
    WHERE {ARRAY_LENGTHS_MATCH} AND len([t FOR t IN hourly.time IF ({parse_timestamp("t")}) IS NULL]) = 0)"""

UPSERT_WEATHER_HOURLY = f"""
SELECT request_lat, request_lon, ts_utc, temp_c, precip_mm, response_id FROM ({RAW_READINGS})
QUALIFY row_number() OVER (PARTITION BY request_lat, request_lon, ts_utc
    ORDER BY fetched_at DESC, response_id DESC, hour_index DESC) = 1"""

FILL_WEATHER_GAPS = f"""
WITH known AS (
    SELECT *, date_diff('hour', ts_utc, lead(ts_utc) OVER site) AS apart, lead(temp_c) OVER site AS next_temp
    FROM ({UPSERT_WEATHER_HOURLY}) WHERE minute(ts_utc) = 0 AND temp_c BETWEEN -60 AND 60
    WINDOW site AS (PARTITION BY request_lat, request_lon ORDER BY ts_utc))
SELECT request_lat, request_lon, ts_utc + to_hours(step) AS ts_utc, (apart - 1)::INT AS gap_hours,
    round(temp_c + (next_temp - temp_c) * step / apart, 6) AS temp_c
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart BETWEEN 2 AND 48)"""

DAILY_WEATHER_SUMMARY = f"""
WITH readings AS (
    SELECT request_lat, request_lon, ts_utc::DATE AS weather_date, ts_utc,
        CASE WHEN temp_c BETWEEN -60 AND 60 THEN temp_c END AS temp,
        CASE WHEN precip_mm >= 0 THEN precip_mm END AS rain
    FROM ({UPSERT_WEATHER_HOURLY})),
breaks AS (
    SELECT *, (rain > 0 AND lag(rain) OVER days > 0 AND lag(ts_utc) OVER days = ts_utc - INTERVAL 1 HOUR)
        IS NOT TRUE AS is_break
    FROM readings WINDOW days AS (PARTITION BY request_lat, request_lon, weather_date ORDER BY ts_utc)),
spells AS (
    SELECT *, count_if(is_break) OVER (PARTITION BY request_lat, request_lon ORDER BY ts_utc) AS spell
    FROM breaks),
lengths AS (
    SELECT *, count(*) FILTER (rain > 0) OVER (PARTITION BY request_lat, request_lon, spell) AS wet FROM spells)
SELECT request_lat, request_lon, weather_date, count(*) AS readings, min(temp) AS min_temp_c,
    max(temp) AS max_temp_c, sum(rain) AS precip_total_mm, max(wet)::INT AS longest_wet_hours
FROM lengths GROUP BY ALL"""

WEATHER_SITE_BIAS = f"""
SELECT request_lat, request_lon, ts_utc::DATE AS weather_date, count(*) AS readings, avg(gap) AS bias_c,
    max(abs(gap)) AS largest_gap_c, round(abs(bias_c), 6) > 3 AS is_suspect
FROM (
    SELECT *, temp_c - median(temp_c) OVER (PARTITION BY ts_utc) AS gap, count(*) OVER (PARTITION BY ts_utc) AS sites
    FROM ({UPSERT_WEATHER_HOURLY}) WHERE temp_c BETWEEN -60 AND 60)
WHERE sites >= 3 GROUP BY 1, 2, 3"""

WEATHER_REFETCH_LIST = f"""
WITH usable AS (
    SELECT request_lat, request_lon, ts_utc::DATE AS day, ts_utc FROM ({RAW_READINGS})
    QUALIFY minute(ts_utc) = 0 AND temp_c BETWEEN -60 AND 60 AND precip_mm >= 0 AND row_number() OVER (
        PARTITION BY request_lat, request_lon, ts_utc ORDER BY fetched_at DESC, response_id DESC, hour_index DESC) = 1),
days AS (
    SELECT request_lat, request_lon,
        unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS day
    FROM weather_responses GROUP BY 1, 2),
judged AS (
    SELECT request_lat, request_lon, day, 24 - count(ts_utc) AS missing
    FROM days LEFT JOIN usable USING (request_lat, request_lon, day)
    WHERE EXISTS (FROM weather_responses WHERE day BETWEEN start_date AND end_date) GROUP BY 1, 2, 3),
opened AS (
    SELECT *, lag(day) OVER (PARTITION BY request_lat, request_lon ORDER BY day) IS DISTINCT FROM day - 1 AS opens
    FROM judged WHERE missing > 0)
SELECT request_lat, request_lon, min(day) AS start_date, max(day) AS end_date, sum(missing)::BIGINT AS missing_hours
FROM (SELECT *, count_if(opens) OVER (PARTITION BY request_lat, request_lon ORDER BY day) AS run FROM opened)
GROUP BY request_lat, request_lon, run"""
