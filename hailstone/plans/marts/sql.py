"""Expected results of the mart jobs, as DuckDB SQL."""

from hailstone.plans.loading.sql import TRIP_BACKFILL
from hailstone.plans.sql import (
    BOROUGHS,
    CITY_HOURLY_WEATHER,
    LOADABLE_TRIPS,
    SECONDS,
    TRIP_FAILURES,
    VALID_TRIPS,
    cents,
)

TRIPS_WITH_BOROUGHS = f"""
SELECT t.*, p.borough AS pickup_borough, d.borough AS dropoff_borough,
    date_trunc('hour', tpep_pickup_datetime) AS local_hour
FROM ({VALID_TRIPS}) t
LEFT JOIN ({BOROUGHS}) p ON p.locationid = pulocationid
LEFT JOIN ({BOROUGHS}) d ON d.locationid = dolocationid"""

CURATED_TRIPS = f"""
SELECT partition_date, vendorid, tpep_pickup_datetime, pulocationid, dolocationid, passenger_count,
    trip_distance, fare_amount, total_amount, seconds / 60 AS duration_minutes,
    pickup_borough, dropoff_borough, temp_c, precip_mm
FROM ({TRIPS_WITH_BOROUGHS}) LEFT JOIN ({CITY_HOURLY_WEATHER}) USING (local_hour)"""

ZONE_DAILY_REVENUE = f"""
WITH days AS (
    SELECT partition_date, pulocationid, pickup_borough AS borough, count(*) AS trips,
        sum(passenger_count)::BIGINT AS passengers, sum({cents("total_amount")})::BIGINT AS revenue_cents,
        sum({cents("tip_amount")})::BIGINT AS tip_cents
    FROM ({TRIPS_WITH_BOROUGHS}) GROUP BY ALL)
SELECT *, (SELECT sum(revenue_cents) FROM days w WHERE w.pulocationid = d.pulocationid
    AND d.partition_date - w.partition_date BETWEEN 0 AND 6)::BIGINT AS week_revenue_cents
FROM days d"""

REFRESH_DAILY_REVENUE = f"""{TRIP_BACKFILL}
SELECT partition_date, pulocationid, count(*) AS trips, sum({cents("total_amount")})::BIGINT AS revenue_cents,
    partition_date IN (FROM changed) AS refreshed
FROM loaded WHERE len({TRIP_FAILURES}) = 0 GROUP BY partition_date, pulocationid"""

BOROUGH_FLOW_TOTALS = f"""
SELECT grain, CASE WHEN grain IN ('pair', 'pickup') THEN pickup_borough END AS pickup_borough,
    CASE WHEN grain IN ('pair', 'dropoff') THEN dropoff_borough END AS dropoff_borough,
    count(*) AS trips, sum({cents("total_amount")})::BIGINT AS revenue_cents
FROM (SELECT *, unnest(['pair', 'pickup', 'dropoff']) AS grain FROM ({TRIPS_WITH_BOROUGHS})) GROUP BY 1, 2, 3
UNION ALL
SELECT 'all', NULL, NULL, count(*), coalesce(sum({cents("total_amount")}), 0)::BIGINT FROM ({VALID_TRIPS})"""

HOURLY_DEMAND_WITH_WEATHER = f"""
WITH trips AS ({VALID_TRIPS}),
leaving AS (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS local_hour, count(*) AS n
    FROM trips GROUP BY ALL),
arriving AS (
    SELECT dolocationid AS locationid, date_trunc('hour', tpep_dropoff_datetime) AS local_hour, count(*) AS n
    FROM trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY ALL),
demand AS (
    SELECT locationid, local_hour, coalesce(leaving.n, 0) AS pickups, coalesce(arriving.n, 0) AS dropoffs
    FROM leaving FULL JOIN arriving USING (locationid, local_hour))
SELECT demand.*, dropoffs - pickups AS net_inflow, temp_c, precip_mm
FROM demand LEFT JOIN ({CITY_HOURLY_WEATHER}) USING (local_hour)"""

PEAK_TRIPS_IN_PROGRESS = f"""
WITH trips AS (SELECT * FROM ({VALID_TRIPS}) WHERE seconds IS NOT NULL),
starts AS (SELECT tpep_pickup_datetime AS instant, count(*) AS starting FROM trips GROUP BY ALL),
levels AS (
    SELECT instant, starting, count(*) AS under_way
    FROM starts JOIN trips ON tpep_pickup_datetime <= instant AND instant < tpep_dropoff_datetime GROUP BY ALL)
SELECT instant::DATE AS pickup_date, sum(starting)::BIGINT AS trips, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels GROUP BY ALL"""

RAIN_DEMAND_LIFT = f"""
WITH pickups AS (SELECT pickup_borough, local_hour, count(*) AS n FROM ({TRIPS_WITH_BOROUGHS}) GROUP BY ALL),
grid AS (
    SELECT unnest((SELECT list(DISTINCT pickup_borough) FROM pickups)) AS borough,
        local_hour, precip_mm > 0 AS wet
    FROM ({CITY_HOURLY_WEATHER})
    WHERE precip_mm IS NOT NULL AND local_hour::DATE IN (SELECT local_hour::DATE FROM pickups))
SELECT borough, hour(grid.local_hour)::INT AS hour_of_day,
    count(*) FILTER (wet) AS wet_hours, count(*) FILTER (NOT wet) AS dry_hours,
    coalesce(sum(n) FILTER (wet), 0)::BIGINT AS wet_trips,
    coalesce(sum(n) FILTER (NOT wet), 0)::BIGINT AS dry_trips,
    CASE WHEN wet_hours > 0 AND dry_trips > 0 THEN (wet_trips / wet_hours) / (dry_trips / dry_hours) END AS lift
FROM grid LEFT JOIN pickups ON pickup_borough IS NOT DISTINCT FROM borough AND pickups.local_hour = grid.local_hour
GROUP BY 1, 2"""

PERMIT_WINDOW_PICKUPS = f"""
WITH pickups AS (
    SELECT nullif(lower(trim(pickup_borough, ' ')), '') AS borough, tpep_pickup_datetime AS instant
    FROM ({TRIPS_WITH_BOROUGHS})),
events AS (SELECT DISTINCT event_id, event_borough, start_date, end_date FROM permits WHERE end_date > start_date)
SELECT *,
    (SELECT count(*) FROM pickups WHERE borough = lower(trim(event_borough, ' '))
        AND instant >= start_date AND instant < end_date) AS pickups,
    (SELECT count(*) FROM pickups WHERE borough = lower(trim(event_borough, ' '))
        AND instant >= start_date - INTERVAL 7 DAY AND instant < end_date - INTERVAL 7 DAY)
        AS week_before_pickups
FROM events"""

TOP_DESTINATIONS = f"""
WITH routes AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, pulocationid, dolocationid, count(*) AS trips
    FROM ({VALID_TRIPS}) GROUP BY ALL)
SELECT pickup_month, pulocationid,
    (row_number() OVER (origin ORDER BY trips DESC, dolocationid))::INT AS destination_rank,
    dolocationid, trips, trips / sum(trips) OVER origin AS trip_share
FROM routes WINDOW origin AS (PARTITION BY pickup_month, pulocationid) QUALIFY destination_rank <= 3"""

ROUTE_TRAVEL_TIMES = f"""
SELECT pulocationid, dolocationid, hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
    quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM ({VALID_TRIPS}) WHERE seconds IS NOT NULL GROUP BY ALL"""

CONGESTION_FEE_IMPACT = f"""
WITH routes AS (
    SELECT date_trunc('month', partition_date) AS month, pulocationid, dolocationid, count(*) AS trips,
        avg(coalesce(cbd_congestion_fee > 0, false)::INT) > 0.5 AS charged,
        sum({cents("cbd_congestion_fee")}) AS fee_cents, median({SECONDS}) AS seconds
    FROM ({LOADABLE_TRIPS}) WHERE len({TRIP_FAILURES}) = 0 AND tpep_dropoff_datetime IS NOT NULL GROUP BY ALL)
SELECT strftime(later.month, '%Y-%m') AS file_month, later.charged, count(*) AS routes,
    sum(later.trips)::BIGINT AS trips, sum(earlier.trips)::BIGINT AS trips_year_before,
    sum(later.fee_cents)::BIGINT AS fee_cents,
    sum(later.trips * later.seconds) / sum(later.trips * earlier.seconds) AS time_ratio
FROM routes later JOIN routes earlier USING (pulocationid, dolocationid)
WHERE later.month = earlier.month + INTERVAL 1 YEAR GROUP BY ALL"""
