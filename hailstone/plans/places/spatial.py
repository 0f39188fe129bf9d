"""Point-in-polygon and proximity queries for points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from hailstone import defaults, schemas, scratch
from hailstone.operators.places import (
    IS_TRIP_ATTRACTOR,
    IS_AIRFIELD,
    IS_THEATRE,
    IS_TRANSIT_STOP,
    get_latest_located_nodes,
)
from hailstone.operators.polygons import join_points_to_polygons
from hailstone.operators.proximity import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from hailstone.rules import filter_valid_trips
from hailstone.sources.landed import LandingZone
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.text import read_text, write_text
from hailstone.sources.warehouse import TRIPS, Warehouse

POI_CATEGORIES = {
    "theatres": IS_THEATRE,
    "transit_stops": IS_TRANSIT_STOP,
    "airfields": IS_AIRFIELD,
}


def find_pois_in_area(
    extracts: DataFrame, areas: DataFrame, area_name: str
) -> DataFrame:
    """Return the distinct airfields, theatres and transit stops in any polygon named `area_name`, with all tags."""
    nodes = get_latest_located_nodes(
        extracts, f"IF({IS_TRIP_ATTRACTOR}, tags, NULL) AS tags"
    ).filter("tags IS NOT NULL")
    polygons = areas.filter(col("area_name") == area_name).select("area_id", "ring")
    matches = join_points_to_polygons(nodes, polygons).dropDuplicates(["id"])
    return matches.selectExpr("'node' AS type", "id", "lat", "lon", "tags")


def land_pois(landed: LandingZone, folder: RawFolder, area_name: str) -> DataFrame:
    """Write an area's POIs to the raw folder as JSON, then read them back."""
    path = folder.pois_path(area_name)
    write_text(
        find_pois_in_area(landed.poi_extracts(), landed.areas(), area_name),
        path,
        "json",
    )
    return read_text(folder.spark, path, "json", schemas.MAP_ELEMENT)


def count_pois_by_zone(extracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per mapped zone with its POI count for each category."""
    zones = areas.filter("area_kind = 'zone' AND locationid IS NOT NULL").select(
        "area_id", "locationid", "ring"
    )
    nodes = get_latest_located_nodes(
        extracts,
        *(
            f"{predicate} AS {category}"
            for category, predicate in POI_CATEGORIES.items()
        ),
    )
    matches = join_points_to_polygons(nodes.filter(" OR ".join(POI_CATEGORIES)), zones)
    distinct_zone_pois = matches.select("locationid", "id", *POI_CATEGORIES).distinct()
    with_all_zones = distinct_zone_pois.unionByName(
        zones.select("locationid"), allowMissingColumns=True
    )
    return with_all_zones.groupBy("locationid").agg(
        *(count_if(category).alias(category) for category in POI_CATEGORIES)
    )


def select_pois(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    area_name: str = defaults.CORE_AREA,
) -> DataFrame:
    """Write the POIs that attract taxi trips in a named area to the raw folder, and return them.

    These are nodes tagged as an airfield, theatre, bus station or ferry terminal in their latest version.
    """
    landed = land_pois(
        LandingZone(spark, data_dir),
        Warehouse(spark, data_dir, warehouse_dir).landing,
        area_name,
    )
    tag_exprs = [f"tags['{key}'] AS {key}" for key in ("name", "amenity", "aeroway")]
    return landed.selectExpr("id", "lat", "lon", *tag_exprs)


def pois_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest version of each map node to every polygon that contains it."""
    landed = LandingZone(spark, data_dir)
    matches = join_points_to_polygons(
        get_latest_located_nodes(landed.poi_extracts()),
        landed.areas().drop("locationid"),
    )
    return matches.select("id", "area_id", "area_name", "area_kind")


def zone_poi_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count theatres, transit stops, airfields, and valid pickups and dropoffs for each mapped zone."""
    landed = LandingZone(spark, data_dir)
    trips = filter_valid_trips(Warehouse(spark, data_dir, warehouse_dir).read(TRIPS))
    trip_ends = trips.selectExpr(
        "stack(2, pulocationid, true, dolocationid, false) AS (locationid, is_pickup)"
    )
    demand = trip_ends.groupBy("locationid").agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    return (
        count_pois_by_zone(landed.poi_extracts(), landed.areas())
        .join(demand, "locationid", "left")
        .fillna(0)
    )


def nearest_transit_stop(
    spark: SparkSession, data_dir: str, *, radius_m: float = 2000.0
) -> DataFrame:
    """Find the nearest bus station or ferry terminal to each theatre, or null if none is within the radius.

    Distances are great-circle metres. A theatre that is also a transit stop is never matched to itself.
    """
    extracts = LandingZone(spark, data_dir).poi_extracts()
    flagged_nodes = get_latest_located_nodes(
        extracts, f"{IS_THEATRE} AS is_theatre", f"{IS_TRANSIT_STOP} AS is_stop"
    )
    nodes = scratch.save(flagged_nodes.filter("is_theatre OR is_stop"))
    nearest = find_nearest_within_radius(
        nodes.filter("is_theatre"), nodes.filter("is_stop"), radius_m
    )
    return nearest.toDF("theatre_id", "stop_id", "distance_m")


def poi_clusters(
    spark: SparkSession, data_dir: str, *, radius_m: float = 100.0
) -> DataFrame:
    """Cluster theatres, transit stops and airfields into connected components, linking POIs within the radius.

    Each POI is labelled with its cluster's lowest id and size. A POI with no neighbours forms a singleton cluster.
    """
    nodes = get_latest_located_nodes(
        LandingZone(spark, data_dir).poi_extracts(),
        f"{IS_TRIP_ATTRACTOR} AS draws_trips",
    )
    return cluster_within_radius(nodes.filter("draws_trips"), radius_m)
