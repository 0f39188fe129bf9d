"""Point-in-polygon spatial join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

from hailstone.operators.lookup import LookupTable

# Approximate maximum number of strips per polygon, and also the width-to-height ratio of a grid cell.
_STRIPS = 32

_EXTENT = "greatest(array_max(ring.lon) - array_min(ring.lon), array_max(ring.lat) - array_min(ring.lat))"
_EDGES = """zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
    (a, b) -> struct(a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b))"""
_CROSSINGS = """size(filter(_edges, e -> (e.lat_a > lat) != (e.lat_b > lat)
    AND lon < e.lon_a + (e.lon_b - e.lon_a) * (lat - e.lat_a) / (e.lat_b - e.lat_a)))"""


def join_points_to_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (``lat``, ``lon``) to every polygon (``ring``) that contains it, using the even-odd rule.

    The result has the columns of both inputs except ``ring``. The other columns of `polygons` must form a unique key.
    Rings are closed implicitly, and those with fewer than three vertices match no points.

    This is an equi-join on grid cells. Each point is tested only against nearby polygons, and only against the edges
    at its latitude, regardless of vertex count. The grid resolution is chosen per polygon based on its extent.
    """
    strips = LookupTable(_split_into_strips(polygons), "_height", "_row", "_column")
    cell_heights = strips.rows.select(collect_set("_height")).scalar()
    probes = points.withColumn("_heights", cell_heights).withColumn(
        "_height", explode("_heights")
    )
    grid_row = expr("floor(lat / _height)")
    grid_column = expr(f"floor(lon / _height / {_STRIPS})")
    candidates = strips.join(probes, "_height", grid_row, grid_column, how="inner")
    matches = candidates.filter(f"lon BETWEEN _west AND _east AND {_CROSSINGS} % 2 = 1")
    return matches.drop("_heights", "_height", "_west", "_east", "_edges")


def _split_into_strips(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon and grid cell it spans, with the edges that cross the cell's latitude range."""
    key_cols = [name for name in polygons.columns if name != "ring"]
    cell_height = f"pow(4, ceil(log(4, {_EXTENT} / {_STRIPS})))"
    grid_rows = "sequence(floor(_edge.lat_a / _height), floor(_edge.lat_b / _height))"
    grid_columns = f"sequence(floor(_west / _height / {_STRIPS}), floor(_east / _height / {_STRIPS}))"
    return (
        polygons.filter(f"size(ring) >= 3 AND nanvl({_EXTENT}, 0) > 0")
        .withColumn("_height", expr(cell_height))
        .selectExpr(*key_cols, "_height", f"explode({_EDGES}) AS _edge")
        .selectExpr("*", f"explode({grid_rows}) AS _row")
        .groupBy(*key_cols, "_height", "_row")
        .agg(
            expr("collect_list(_edge) AS _edges"),
            expr("min(least(_edge.lon_a, _edge.lon_b)) AS _west"),
            expr("max(greatest(_edge.lon_a, _edge.lon_b)) AS _east"),
        )
        .selectExpr("*", f"explode({grid_columns}) AS _column")
    )
