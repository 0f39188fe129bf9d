"""DuckDB reference queries for the map jobs. The spatial queries use brute-force pairwise comparison."""

from hailstone.plans.sql import MAP_ELEMENTS, VALID_TRIPS

FLATTEN_POIS = f"""
SELECT extract_id, element_index, element_type, id, lat, lon,
    'tags.' || tag.key AS column_name, tag.value AS tag_value
FROM (SELECT *, unnest(CASE WHEN cardinality(tags) > 0 THEN map_entries(tags) ELSE [NULL] END) AS tag
    FROM ({MAP_ELEMENTS}))"""

POI_TAG_PROFILE = f"""
WITH elements AS ({MAP_ELEMENTS}),
counts AS (
    SELECT tag.key AS tag_key, tag.value AS tag_value, count(*) AS n
    FROM (SELECT unnest(map_entries(tags)) AS tag FROM elements) WHERE tag.value IS NOT NULL GROUP BY ALL)
SELECT tag_key, sum(n)::BIGINT AS elements, sum(n) / (SELECT count(*) FROM elements) AS fill_rate,
    count(*) AS distinct_values, first(tag_value ORDER BY n DESC, tag_value) AS top_value,
    max(n) AS top_value_elements
FROM counts GROUP BY tag_key"""

LATEST_PLACES = f"""
SELECT *, count(*) OVER (PARTITION BY element_type, id) AS times_seen
FROM ({MAP_ELEMENTS}) WHERE element_type IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY element_type, id ORDER BY fetched_at DESC, extract_id DESC, element_index DESC) = 1"""

MERGE_POI_EXTRACTS = f"""
SELECT element_type, id, extract_id, lat, lon, tags['name'] AS name, tags['amenity'] AS amenity,
    coalesce(cardinality(tags), 0)::INT AS tag_count, times_seen
FROM ({LATEST_PLACES})"""

NODES = f"""
SELECT id, lat, lon, tags, contains(tags['amenity'], 'theatre') AS theatre,
    contains(tags['amenity'], 'bus_station') OR contains(tags['amenity'], 'ferry_terminal') AS stop,
    tags['aeroway'] = 'aerodrome' AS airfield
FROM ({LATEST_PLACES}) WHERE element_type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL"""

POIS_IN_AREAS = f"""
WITH edges AS (
    SELECT area_id, area_name, area_kind, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM areas WHERE len(ring) >= 3)
SELECT id, area_id, area_name, area_kind
FROM (SELECT id, lat, lon FROM ({NODES})) n
JOIN edges ON n.lat >= least(a.lat, b.lat) AND n.lat < greatest(a.lat, b.lat)
WHERE n.lon < a.lon + (n.lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
GROUP BY ALL HAVING count(*) % 2 = 1"""

SELECT_POIS = f"""
SELECT id, lat, lon, tags['name'] AS name, tags['amenity'] AS amenity, tags['aeroway'] AS aeroway
FROM ({NODES})
WHERE (theatre OR stop OR airfield) AND id IN (SELECT id FROM ({POIS_IN_AREAS}) WHERE area_name = 'Midholm')"""

ZONE_POI_DEMAND = f"""
WITH trips AS ({VALID_TRIPS}),
zones AS (SELECT area_id, locationid FROM areas WHERE area_kind = 'zone' AND locationid IS NOT NULL),
held AS (
    SELECT DISTINCT locationid, id, theatre, stop, airfield
    FROM zones LEFT JOIN ({POIS_IN_AREAS}) USING (area_id) LEFT JOIN ({NODES}) USING (id))
SELECT locationid, count(*) FILTER (theatre) AS theatres, count(*) FILTER (stop) AS transit_stops,
    count(*) FILTER (airfield) AS airfields,
    (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
    (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM held GROUP BY locationid"""

HAVERSINE_METRES = """2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

NEAREST_TRANSIT_STOP = f"""
WITH nodes AS (SELECT * EXCLUDE (tags) FROM ({NODES}))
SELECT a.id AS theatre_id, b.id AS stop_id, CASE WHEN b.id IS NOT NULL THEN {HAVERSINE_METRES} END AS distance_m
FROM (FROM nodes WHERE theatre) a
LEFT JOIN (FROM nodes WHERE stop) b ON a.id <> b.id AND {HAVERSINE_METRES} <= 2000
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id) = 1"""

POI_CLUSTERS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT id, lat, lon FROM ({NODES}) WHERE theatre OR stop OR airfield),
links AS MATERIALIZED (
    SELECT a.id AS src, b.id AS dst FROM nodes a JOIN nodes b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE {HAVERSINE_METRES} <= 100),
reached(id, origin) AS (
    SELECT id, id FROM nodes UNION SELECT dst, origin FROM reached JOIN links ON src = id AND origin < dst)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)"""
