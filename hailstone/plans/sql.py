"""DuckDB reference SQL for inputs shared by several jobs, using views named after the landed and raw tables.

The SQL in this package and its subpackages is written for readability rather than performance. It shares no code
with the Spark jobs, so it serves as an independent check of their results.
"""


def cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents, or 0 if it is null or NaN."""
    return f"coalesce(CASE WHEN NOT isnan({amount}) THEN round({amount} * 100)::BIGINT END, 0)"


def number(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def whole(expr: str) -> str:
    """Return SQL that casts a whole number to BIGINT and yields null for any other value."""
    return f"CASE WHEN {expr} = floor({expr}) THEN TRY_CAST({expr} AS BIGINT) END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a valid YYYY-MM-DDTHH:MM string as a timestamp and yields null otherwise."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M') = {expr} THEN {parsed} END"


def parse_json_bodies(table: str, schema: str) -> str:
    """Return a query that selects rows whose body is a valid JSON object and adds its fields as columns."""
    return f"""
        SELECT * EXCLUDE (document), unnest(document) FROM (
            SELECT *, CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT' THEN from_json(body, '{schema}') END END AS document
            FROM {table})
        WHERE document IS NOT NULL"""


DOUBLE_COLUMNS = (
    "trip_distance fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount "
    "congestion_surcharge airport_fee cbd_congestion_fee"
).split()

CONFORMED_VALUES = ", ".join(
    [f"{number(name)} AS {name}" for name in DOUBLE_COLUMNS]
    + [f"{whole(name)} AS {name}" for name in ("passenger_count", "ratecodeid")]
)

SECONDS = """date_diff('second', date_trunc('second', tpep_pickup_datetime),
    date_trunc('second', tpep_dropoff_datetime))"""

TRIP_LABELS = """[
    'Same pickup/dropoff with zero distance',
    'Invalid passenger count (<=0 or NULL)',
    'Invalid trip distance (<=0 or NULL)',
    'Dropoff before pickup time',
    'Unrealistic trip duration (<1 min or >720 minutes)',
    'Invalid pickup/dropoff location ID (<=0 or NULL)']"""
TRIP_FAILURES = f"""list_where({TRIP_LABELS}, [
    coalesce(pulocationid = dolocationid AND trip_distance = 0, false),
    coalesce(passenger_count <= 0, true),
    coalesce(NOT isnan(trip_distance) AND trip_distance <= 0, true),
    coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false),
    coalesce({SECONDS} < 60 OR {SECONDS} > 43200, false),
    coalesce(pulocationid <= 0 OR dolocationid <= 0, true)])"""

WEATHER_LABELS = """[
    'Invalid or missing latitude/longitude',
    'Missing timezone',
    'Temperature out of expected range (-60, 60)',
    'Negative precipitation value']"""
WEATHER_FAILURES = f"""list_where({WEATHER_LABELS}, [
    coalesce(isnan(latitude) OR isnan(longitude) OR abs(latitude) > 90 OR abs(longitude) > 180, true),
    coalesce(timezone = '', true),
    coalesce(len([t FOR t IN hourly.temperature_2m IF isnan(t) OR t < -60 OR t > 60]) > 0, false),
    coalesce(len([p FOR p IN hourly.precipitation IF p < 0]) > 0, false)])"""

ZONE_LABELS = "['Missing or invalid LocationID', 'Missing Borough or Zone']"
ZONE_FAILURES = f"""list_where({ZONE_LABELS}, [
    coalesce(locationid <= 0, true), coalesce(borough = '' OR zone = '', true)])"""

CHECKED_TRIPS = f"SELECT *, {TRIP_FAILURES} AS dq_failures FROM yellow_trips"
CHECKED_WEATHER = f"SELECT *, {WEATHER_FAILURES} AS dq_failures FROM weather"
CHECKED_ZONES = f"SELECT *, {ZONE_FAILURES} AS dq_failures FROM taxi_zones"

VALID_TRIPS = (
    f"SELECT *, {SECONDS} AS seconds FROM yellow_trips WHERE len({TRIP_FAILURES}) = 0"
)

BOROUGHS = "SELECT locationid, min(borough) FILTER (borough <> '') AS borough FROM taxi_zones GROUP BY ALL"

ARRAY_LENGTHS_MATCH = """len(hourly.time) = len(hourly.temperature_2m)
    AND len(hourly.time) = len(hourly.precipitation)"""
UNNEST_HOURLY = """generate_subscripts(hourly.time, 1)::INT - 1 AS hour_index, unnest(hourly.time) AS time_text,
    unnest(hourly.temperature_2m) AS temp_c, unnest(hourly.precipitation) AS precip_mm"""

CITY_HOURLY_WEATHER = f"""
WITH hours AS (SELECT {UNNEST_HOURLY} FROM weather WHERE len({WEATHER_FAILURES}) = 0 AND {ARRAY_LENGTHS_MATCH}),
readings AS (SELECT *, {parse_timestamp("time_text")} AS ts_utc FROM hours)
SELECT date_trunc('hour', timezone('America/New_York', timezone('UTC', ts_utc))) AS local_hour,
    count(*) AS readings,
    round(avg({number("temp_c")}), 9) AS temp_c,
    round(avg({number("precip_mm")}), 9) AS precip_mm
FROM readings WHERE ts_utc IS NOT NULL GROUP BY 1"""

WEATHER_DOCUMENTS = parse_json_bodies(
    "weather_responses",
    """{"latitude": "DOUBLE", "longitude": "DOUBLE", "generationtime_ms": "DOUBLE",
    "utc_offset_seconds": "BIGINT", "timezone": "VARCHAR", "timezone_abbreviation": "VARCHAR",
    "elevation": "DOUBLE",
    "hourly_units": {"time": "VARCHAR", "temperature_2m": "VARCHAR", "precipitation": "VARCHAR"},
    "hourly": {"time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"]}}""",
)

MAP_DOCUMENTS = parse_json_bodies(
    "poi_extracts",
    """{"elements": [{"type": "VARCHAR", "id": "BIGINT", "lat": "DOUBLE", "lon": "DOUBLE",
    "tags": "MAP(VARCHAR, VARCHAR)"}]}""",
)
MAP_ELEMENTS = f"""
SELECT extract_id, fetched_at, element_index, e.type AS element_type, e.id, e.lat, e.lon, e.tags
FROM (SELECT extract_id, fetched_at, generate_subscripts(elements, 1)::INT - 1 AS element_index,
    unnest(elements) AS e FROM ({MAP_DOCUMENTS}))"""

CSV_ZONES = """
WITH lines AS (
    SELECT regexp_replace(line_text, '\\r$', '') AS line FROM zone_csv
    WHERE line_no > (SELECT min(line_no) FROM zone_csv)),
split AS (
    SELECT [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines WHERE trim(line) <> ''),
present AS (
    SELECT [CASE WHEN f NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN f END
        FOR f IN fields] AS fields
    FROM split)
SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END
        AS locationid,
    fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM present"""

LOADABLE_TRIPS = f"""
SELECT * EXCLUDE (file_month) REPLACE ({CONFORMED_VALUES}), tpep_pickup_datetime::DATE AS partition_date
FROM trip_files WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month"""
