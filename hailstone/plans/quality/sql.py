"""DuckDB reference queries for the expected output of the data quality jobs."""

from hailstone.plans.sql import (
    SECONDS,
    CHECKED_TRIPS,
    CHECKED_WEATHER,
    CHECKED_ZONES,
    TRIP_LABELS,
    WEATHER_LABELS,
    ZONE_LABELS,
    cents,
)

VALIDATE_TRIPS = f"{CHECKED_TRIPS} WHERE partition_date >= '2025-01-01'"
VALIDATE_WEATHER = f"{CHECKED_WEATHER} WHERE partition_date >= '2025-01-01'"
VALIDATE_ZONES = CHECKED_ZONES

VALIDATE_PERMITS = """
SELECT *, 'raw.permits' AS source_table,
    concat_ws('; ',
        CASE WHEN event_id IS NULL THEN 'Missing event id' END,
        CASE WHEN start_date IS NULL THEN 'Missing start date' END,
        CASE WHEN end_date < start_date THEN 'End before start' END,
        CASE WHEN event_borough IS NULL OR event_borough = '' THEN 'Missing borough' END) AS failure_reason,
    NULL::DATE AS ingestion_date
FROM permits WHERE failure_reason <> ''"""

CHECKED_SOURCES = f"""
SELECT 'raw.yellow_trips' AS source_table, partition_date AS day, dq_failures FROM ({CHECKED_TRIPS})
UNION ALL SELECT 'raw.weather', partition_date, dq_failures FROM ({CHECKED_WEATHER})
UNION ALL SELECT 'raw.taxi_zones', timezone('UTC', ingestion_date)::DATE, dq_failures FROM ({CHECKED_ZONES})"""

# Excludes the JSON record, whose exact formatting is unspecified, and the run timestamp.
QUARANTINE_ALL_SOURCES = f"""
SELECT source_table, array_to_string(dq_failures, '; ') AS failure_reason, day AS ingestion_date
FROM ({CHECKED_SOURCES})
WHERE len(dq_failures) > 0 AND (day >= '2025-01-01' OR source_table = 'raw.taxi_zones')"""

CATALOG_QUALITY_RUN = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT source_table AS table_name, source_table,
        CASE WHEN source_table <> 'raw.taxi_zones' THEN day END AS partition_day
    FROM ({CHECKED_SOURCES})
    UNION ALL SELECT 'quarantine.dq_failures', source_table, ingestion_date FROM ({QUARANTINE_ALL_SOURCES}))
GROUP BY ALL"""

RESTORE_QUARANTINED_TRIPS = f"""
SELECT * EXCLUDE (dq_failures) REPLACE (
        date_trunc('millisecond', tpep_pickup_datetime) AS tpep_pickup_datetime,
        date_trunc('millisecond', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
        date_trunc('millisecond', ingestion_date) AS ingestion_date),
    array_to_string(dq_failures, '; ') AS failure_reason
FROM ({VALIDATE_TRIPS}) WHERE len(dq_failures) > 0"""

REPLAY_QUARANTINED_TRIPS = f"""
SELECT partition_date, count(*) FILTER (len(dq_failures) = 0) AS clean_before,
    count(*) FILTER (dq_failures = ['Invalid passenger count (<=0 or NULL)']) AS released,
    clean_before + released AS clean_after, count(*) - clean_after AS quarantined_after
FROM ({VALIDATE_TRIPS}) GROUP BY partition_date"""

DQ_DAILY_METRICS = f"""
SELECT source_table, day AS metric_date, count(*) AS input_rows,
    count(*) FILTER (len(dq_failures) = 0) AS valid_rows, count(*) FILTER (len(dq_failures) > 0) AS invalid_rows,
    invalid_rows / input_rows AS reject_rate
FROM ({CHECKED_SOURCES}) GROUP BY source_table, day"""

DQ_RULE_COUNTS = f"""
WITH rules AS (
    SELECT source_table, generate_subscripts(labels, 1)::INT AS rule_no, unnest(labels) AS rule_label
    FROM (VALUES ('raw.yellow_trips', {TRIP_LABELS}), ('raw.weather', {WEATHER_LABELS}),
        ('raw.taxi_zones', {ZONE_LABELS})) sources(source_table, labels))
SELECT source_table, rule_no, rule_label,
    count(*) FILTER (list_contains(dq_failures, rule_label)) AS failed_rows,
    count(*) FILTER (dq_failures = [rule_label]) AS sole_failures
FROM rules LEFT JOIN ({CHECKED_SOURCES}) USING (source_table) GROUP BY source_table, rule_no, rule_label"""

DQ_REASONS_BY_VENDOR = f"""
WITH reasons AS (
    SELECT vendorid, array_to_string(dq_failures, '; ') AS failure_reason, count(*) AS rejected_rows
    FROM ({CHECKED_TRIPS}) WHERE len(dq_failures) > 0 GROUP BY ALL)
SELECT *,
    rejected_rows / (SELECT count(*) FROM yellow_trips t WHERE t.vendorid IS NOT DISTINCT FROM r.vendorid)
        AS vendor_share,
    (row_number() OVER (PARTITION BY vendorid ORDER BY rejected_rows DESC, failure_reason))::INT AS reason_rank
FROM reasons r"""

DQ_RULE_CHANGE_IMPACT = f"""
WITH judged AS (
    SELECT partition_date, {cents("total_amount")} AS amount, len(dq_failures) = 0 AS valid_now,
        (valid_now OR (len(dq_failures) = 1 AND passenger_count IS NULL))
        AND (fare_amount < 0 OR (NOT isnan(trip_distance) AND trip_distance * 3600 > 100 * {SECONDS})) IS NOT TRUE
        AS valid_then
    FROM ({CHECKED_TRIPS}))
SELECT partition_date, count(*) AS trips, count(*) FILTER (NOT valid_now) AS rejected_now,
    count(*) FILTER (valid_now > valid_then) AS newly_rejected, count(*) FILTER (valid_now < valid_then) AS newly_valid,
    (sum(amount * valid_then::INT) - sum(amount * valid_now::INT))::BIGINT AS revenue_change_cents
FROM judged GROUP BY ALL"""

UNKNOWN_ZONE_IDS = """
WITH uses AS (
    SELECT 'pickup' AS trip_end, pulocationid AS id, partition_date FROM yellow_trips
    UNION ALL SELECT 'dropoff', dolocationid, partition_date FROM yellow_trips)
SELECT trip_end, id AS locationid,
    CASE WHEN EXISTS (FROM taxi_zones z WHERE z.locationid = id) THEN 'rejected' ELSE 'absent' END AS problem,
    count(*) AS trips, min(partition_date) AS first_date, max(partition_date) AS last_date
FROM uses
WHERE id > 0 AND NOT EXISTS (FROM taxi_zones z WHERE z.locationid = id AND borough <> '' AND zone <> '')
GROUP BY trip_end, id"""
