"""Expected results of the loading jobs, as DuckDB SQL. Ingestion timestamps are excluded because they vary by run."""

from hailstone.plans.sql import (
    CONFORMED_VALUES,
    CSV_ZONES,
    LOADABLE_TRIPS,
    TRIP_FAILURES,
    WEATHER_DOCUMENTS,
    WEATHER_FAILURES,
    ZONE_FAILURES,
    cents,
)
from hailstone.plans.weather.sql import SLICE_WEATHER_DAYS

FILE_MONTH_DAYS = """
SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS partition_date
FROM (SELECT DISTINCT (file_month || '-01')::DATE AS first_day FROM trip_files)"""
RUN_DAY = "SELECT DATE '2025-01-01' AS partition_date"
INCOMING_DAYS = "SELECT DISTINCT partition_date FROM incoming"
ROW_COUNTS_MATCH = "stored_rows = incoming_rows AND stored_rows > 0"

LOADABLE_WEATHER = f"""
SELECT latitude, longitude, generationtime_ms, utc_offset_seconds, timezone, timezone_abbreviation, elevation,
    hourly_units, hourly, start_date AS partition_date
FROM ({WEATHER_DOCUMENTS}) WHERE start_date = end_date
QUALIFY row_number() OVER (
    PARTITION BY start_date, request_lat, request_lon ORDER BY fetched_at DESC, response_id DESC) = 1"""


def load(
    table: str,
    incoming_sql: str,
    partitions_sql: str,
    skip_when: str = ROW_COUNTS_MATCH,
) -> str:
    """Build a WITH clause defining ``decided`` (the action per partition) and ``loaded`` (the resulting table)."""
    return f"""
    WITH incoming AS ({incoming_sql}),
    counted AS (
        SELECT partition_date,
            (SELECT count(*) FROM {table} s WHERE s.partition_date = d.partition_date) AS stored_rows,
            (SELECT count(*) FROM incoming i WHERE i.partition_date = d.partition_date) AS incoming_rows
        FROM ({partitions_sql}) d),
    decided AS (
        SELECT *, CASE WHEN {skip_when} THEN 'skip' WHEN stored_rows > 0 THEN 'reload' ELSE 'load' END AS action
        FROM counted),
    changed AS (SELECT partition_date FROM decided WHERE action <> 'skip'),
    loaded AS (
        SELECT * EXCLUDE (ingestion_date) FROM {table} ANTI JOIN changed USING (partition_date)
        UNION ALL SELECT * FROM incoming SEMI JOIN changed USING (partition_date))"""


TRIP_DAY_LOAD = load("yellow_trips", LOADABLE_TRIPS, RUN_DAY)
TRIP_BACKFILL = load("yellow_trips", LOADABLE_TRIPS, FILE_MONTH_DAYS)
WEATHER_DAY_LOAD = load(
    "weather", LOADABLE_WEATHER, RUN_DAY, "incoming_rows IN (0, stored_rows)"
)
WEATHER_BACKFILL = load("weather", LOADABLE_WEATHER, INCOMING_DAYS)

DAY_AFTER_LOAD = (
    "SELECT loaded.*, action FROM loaded JOIN decided USING (partition_date)"
)
INGEST_TRIPS = f"{TRIP_DAY_LOAD} {DAY_AFTER_LOAD}"
INGEST_WEATHER = f"{WEATHER_DAY_LOAD} {DAY_AFTER_LOAD}"
INGEST_ZONES = CSV_ZONES

LOAD_REPORT = """partition_date, coalesce(stored_rows, rows_after) AS stored_rows,
    coalesce(incoming_rows, 0) AS incoming_rows, coalesce(action, 'untouched') AS action,
    coalesce(rows_after, 0) AS rows_after"""

TRIP_REPORT = f"""
SELECT {LOAD_REPORT}, coalesce(total, 0)::BIGINT AS total_cents_after
FROM decided FULL JOIN (
    SELECT partition_date, count(*) AS rows_after, sum({cents("total_amount")}) AS total
    FROM loaded GROUP BY ALL) USING (partition_date)"""

WEATHER_REPORT = f"""
SELECT {LOAD_REPORT}, max_temp_after
FROM decided FULL JOIN (
    SELECT partition_date, count(*) AS rows_after,
        max(list_max([t FOR t IN hourly.temperature_2m IF NOT isnan(t)])) AS max_temp_after
    FROM loaded GROUP BY ALL) USING (partition_date)"""

BACKFILL_TRIPS = TRIP_BACKFILL + TRIP_REPORT
BACKFILL_WEATHER = WEATHER_BACKFILL + WEATHER_REPORT

DAILY_RUN = f"""
WITH sources AS (
    ({TRIP_DAY_LOAD}
    SELECT 'raw.yellow_trips' AS source_table, (SELECT action FROM decided) AS action, count(*) AS table_rows,
        count(*) FILTER (partition_date >= '2025-01-01') AS checked_rows,
        count(*) FILTER (partition_date >= '2025-01-01' AND len({TRIP_FAILURES}) = 0) AS valid_rows
    FROM loaded)
    UNION ALL
    ({WEATHER_DAY_LOAD}
    SELECT 'raw.weather', (SELECT action FROM decided), count(*),
        count(*) FILTER (partition_date >= '2025-01-01'),
        count(*) FILTER (partition_date >= '2025-01-01' AND len({WEATHER_FAILURES}) = 0)
    FROM loaded)
    UNION ALL
    SELECT 'raw.taxi_zones', 'replace', count(*), count(*), count(*) FILTER (len({ZONE_FAILURES}) = 0)
    FROM ({CSV_ZONES}))
SELECT *, checked_rows - valid_rows AS quarantined_rows FROM sources"""

REVALIDATE_AFTER_RELOAD = f"""{TRIP_BACKFILL},
rejects AS (
    SELECT partition_date, 1 AS run FROM yellow_trips WHERE len({TRIP_FAILURES}) > 0
    UNION ALL SELECT partition_date, 2 FROM loaded WHERE len({TRIP_FAILURES}) > 0)
SELECT partition_date AS ingestion_date, count(*) FILTER (run = 1) AS first_run_rows,
    count(*) AS rows_after_append, count(*) FILTER (run = 2) AS rows_after_replace
FROM rejects WHERE partition_date >= '2025-01-01' GROUP BY ALL"""

DROP_REPEATED_LOADS = """
WITH kept AS (
    SELECT * FROM yellow_trips QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY partition_date))
SELECT partition_date, loads, rows_before, rows_after, rows_after - different AS repeats_kept
FROM (SELECT partition_date, count(DISTINCT ingestion_date) AS loads, count(*) AS rows_before
    FROM yellow_trips GROUP BY ALL)
JOIN (SELECT partition_date, count(*) AS rows_after FROM kept GROUP BY ALL) USING (partition_date)
JOIN (SELECT partition_date, count(*) AS different FROM (SELECT DISTINCT * FROM kept) GROUP BY ALL)
    USING (partition_date)"""

UNLOADABLE_TRIPS = f"""
SELECT file_month, pickup_month,
    CASE WHEN pickup_month IS NULL THEN 'no pickup' WHEN pickup_month < file_month THEN 'before file month'
        ELSE 'after file month' END AS reason,
    count(*) AS trips, sum({cents("total_amount")})::BIGINT AS total_cents
FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM trip_files)
WHERE pickup_month IS DISTINCT FROM file_month GROUP BY ALL"""

PARTITION_CONTENT_DIFF = f"""
WITH incoming AS ({LOADABLE_TRIPS}),
held AS (SELECT * EXCLUDE (ingestion_date) REPLACE ({CONFORMED_VALUES}) FROM yellow_trips),
sides AS (
    SELECT partition_date, 'both' AS side FROM (FROM held INTERSECT ALL FROM incoming)
    UNION ALL SELECT partition_date, 'stored' FROM (FROM held EXCEPT ALL FROM incoming)
    UNION ALL SELECT partition_date, 'incoming' FROM (FROM incoming EXCEPT ALL FROM held))
SELECT partition_date, count(*) FILTER (side = 'both') AS matched_rows,
    count(*) FILTER (side = 'stored') AS stored_only, count(*) FILTER (side = 'incoming') AS incoming_only,
    stored_only = incoming_only AND stored_only > 0 AS missed_by_count
FROM ({FILE_MONTH_DAYS}) LEFT JOIN sides USING (partition_date) GROUP BY partition_date"""

PARTITION_VOLUME_ALERTS = """
WITH counts AS (
    SELECT 'raw.yellow_trips' AS source_table, partition_date, count(*) AS n FROM yellow_trips GROUP BY ALL
    UNION ALL SELECT 'raw.weather', partition_date, count(*) FROM weather GROUP BY ALL),
days AS (
    SELECT source_table,
        unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE AS partition_date
    FROM counts GROUP BY source_table),
judged AS (
    SELECT source_table, partition_date, coalesce(n, 0) AS row_count,
        (SELECT median(n) FROM counts c WHERE c.source_table = days.source_table
            AND days.partition_date - c.partition_date BETWEEN 1 AND 7) AS baseline
    FROM days LEFT JOIN counts USING (source_table, partition_date))
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < 0.5 * baseline THEN 'low'
    WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'ok' END AS status
FROM judged"""

ZONE_LOOKUP_CHANGES = f"""
WITH stored_zones AS (SELECT * EXCLUDE (ingestion_date) FROM taxi_zones), new_zones AS ({CSV_ZONES}),
ids AS (
    SELECT DISTINCT locationid AS id
    FROM ((FROM stored_zones EXCEPT FROM new_zones) UNION (FROM new_zones EXCEPT FROM stored_zones))
    WHERE locationid IS NOT NULL)
SELECT id AS locationid,
    CASE WHEN NOT EXISTS (FROM stored_zones WHERE locationid = id) THEN 'added'
        WHEN NOT EXISTS (FROM new_zones WHERE locationid = id) THEN 'removed' ELSE 'changed' END AS change_type,
    (SELECT min(zone) FROM stored_zones WHERE locationid = id) AS old_zone,
    (SELECT min(zone) FROM new_zones WHERE locationid = id) AS new_zone,
    (SELECT count(*) FROM yellow_trips WHERE pulocationid = id OR dolocationid = id) AS trips
FROM ids"""

DIFFERING_DAYS = f"SELECT partition_date FROM ({PARTITION_CONTENT_DIFF}) WHERE stored_only + incoming_only > 0"
RELOAD_CHANGED_DAYS = (
    load("yellow_trips", LOADABLE_TRIPS, DIFFERING_DAYS, "false") + TRIP_REPORT
)

MISSING_WEATHER = f"""
SELECT d.latitude, d.longitude, generationtime_ms, utc_offset_seconds, timezone, timezone_abbreviation,
    elevation, hourly_units, {{time: times, temperature_2m: temperatures, precipitation: precipitations}},
    weather_date AS partition_date
FROM ({SLICE_WEATHER_DAYS}) JOIN ({WEATHER_DOCUMENTS}) d USING (response_id)
WHERE weather_date NOT IN (SELECT partition_date FROM weather)
QUALIFY row_number() OVER (
    PARTITION BY weather_date, request_lat, request_lon ORDER BY fetched_at DESC, response_id DESC) = 1"""
FILL_WEATHER_DAYS = load("weather", MISSING_WEATHER, INCOMING_DAYS) + WEATHER_REPORT
