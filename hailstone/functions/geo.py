"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000


def haversine_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points, in metres."""
    sin_half_dlat = f"sin(radians({lat_b} - {lat_a}) / 2)"
    sin_half_dlon = f"sin(radians({lon_b} - {lon_a}) / 2)"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlon}, 2)"
    return expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, greatest(0, {haversine}))))"
    )


def to_ecef(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred, Earth-fixed (ECEF) ``x``, ``y`` and ``z`` in metres.

    A grid on these coordinates has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }
