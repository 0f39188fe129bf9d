"""Exact spatial searches that avoid quadratic cost in dense areas.

Points have a unique ``id``, plus ``lat`` and ``lon``. Both searches compare the bounding boxes of grid cells
first, and refine the grid only where that comparison is inconclusive. Pairwise point comparisons are
limited to sparse cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from hailstone import scratch
from hailstone.functions.geo import EARTH_RADIUS_M, to_ecef, haversine_distance_m
from hailstone.operators.graph import connected_components
from hailstone.operators.lookup import LookupTable
from hailstone.operators.ranking import top_n_per_group

LEAF_POINTS = 32

_AXES = "xyz"
# Ratio of parent to child cell size. A power of two, so that grids nest exactly.
_SUBDIVISION_FACTOR = 4
# Well above the floating-point error of a coordinate, and well below the precision of map data.
_TOLERANCE_M = 1e-6


def find_nearest_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Return the ``nearest_id`` and ``distance_m`` for each origin ``id``, excluding self-matches.

    Ties are broken by lowest id. Both columns are null if no target is within the radius.
    """
    # Keep two targets per location: the lowest id, and a fallback in case that one is the origin itself.
    candidates = scratch.save(
        _with_ecef_coordinates(
            top_n_per_group(targets, ["lat", "lon"], ["id"], 2, "_place")
        )
    )

    cell_size = 2.01 * radius_m
    queries = _with_ecef_coordinates(origins).withColumn("bound", lit(float(radius_m)))
    queries = queries.withColumn(
        "cell", _explode_nearby_cells("", "", radius_m, cell_size)
    )
    while True:
        cell_size /= _SUBDIVISION_FACTOR
        cells, max_points = scratch.save_and_measure(
            _aggregate_cells(candidates, cell_size), expr("coalesce(max(points), 0)")
        )
        queries = _descend_to_child_cells(queries, cells)
        if max_points <= leaf_points or cell_size < _TOLERANCE_M:
            break

    cell_points = candidates.withColumn("cell", _grid_cell(cell_size))
    pairs = _join_on_cell(queries, cell_points, "cell").filter("a.id != b.id")
    nearest = (
        pairs.select(
            "a.id", expr("b.id AS nearest_id"), _pair_distance_m().alias("distance_m")
        )
        .filter(col("distance_m") <= radius_m)
        .groupBy("id")
        .agg(expr("min(struct(distance_m, nearest_id)) AS best"))
    )
    return origins.join(nearest, "id", "left").select(
        "id", "best.nearest_id", "best.distance_m"
    )


def cluster_within_radius(
    points: DataFrame, radius_m: float, leaf_points: int = LEAF_POINTS
) -> DataFrame:
    """Return each point's ``cluster_id`` (the lowest id) and ``cluster_size``, using single linkage within the radius.

    Cells are sized so that all points in a cell are linked, so connected components can run on cells instead of points.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cell_size = (chord_m - _TOLERANCE_M) / math.sqrt(3)
    ecef_points = scratch.save(_with_ecef_coordinates(points))
    cells = scratch.save(_aggregate_cells(ecef_points, cell_size))
    components = connected_components(
        _find_cell_links(ecef_points, cells, cell_size, radius_m, leaf_points)
    )
    joined = cells.join(components, expr("id = node"), "left")
    labels = LookupTable(
        joined.selectExpr(
            "cell", "id lowest", "points", "coalesce(component, id) label"
        ),
        "cell",
    )
    agg_exprs = [expr("min(lowest) AS cluster_id"), expr("sum(points) AS cluster_size")]
    clusters = LookupTable(labels.rows.groupBy("label").agg(*agg_exprs), "label")
    return clusters.join(labels.join(ecef_points, _grid_cell(cell_size))).select(
        "id", "cluster_id", "cluster_size"
    )


def _descend_to_child_cells(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each query to its child cells, pruning those farther away than its best distance so far."""
    min_distance = _min_distance_to_cell("a.", "a.")
    children = _join_on_cell(queries, cells, "parent").filter(
        min_distance <= col("a.bound")
    )
    candidates = children.select(
        *(f"a.{name}" for name in ("id", "lat", "lon", *_AXES)),
        "b.cell",
        min_distance.alias("gap"),
        least("a.bound", when(expr("a.id != b.id"), _pair_distance_m())).alias("bound"),
    )
    bounded = candidates.withColumn(
        "bound", F.min("bound").over(Window.partitionBy("id"))
    )
    return bounded.filter("gap <= bound").drop("gap")


def _join_on_cell(queries: DataFrame, members: DataFrame, cell_col: str) -> DataFrame:
    """Join each query ``a`` to the members ``b`` of its cell, using a lookup because the join key can be skewed."""
    lookup = LookupTable(
        members.select(col(cell_col).alias("cell"), struct("*").alias("b")), "cell"
    )
    return lookup.join(queries.select(struct("*").alias("a")), "a.cell", how="inner")


def _find_cell_links(
    points: DataFrame,
    cells: DataFrame,
    cell_size: float,
    radius_m: float,
    leaf_points: int,
) -> DataFrame:
    """Return ``src``/``dst`` edges between cells that have a pair of points within the radius.

    Each cell is identified by its lowest point id. Comparing one representative point per cell resolves most
    pairs, including all pairs of single-location cells. Of the rest, sparse pairs are compared exhaustively
    and dense pairs are subdivided into pairs of child cells.
    """
    in_range = _min_distance_to_cell("a.min_", "a.max_") <= radius_m
    is_linked = _pair_distance_m() <= radius_m
    probes = cells.withColumn(
        "near",
        _explode_nearby_cells(
            "min_", "max_", radius_m, cell_size * _SUBDIVISION_FACTOR
        ),
    )
    neighbours = probes.alias("a").join(
        cells.alias("b"), expr("a.near = b.parent AND a.id < b.id")
    )
    pairs = neighbours.withColumns({"src": col("a.id"), "dst": col("b.id")})
    edges = []
    while True:
        is_dense = expr(f"a.points * double(b.points) > {leaf_points**2}") & lit(
            cell_size >= _TOLERANCE_M
        )
        state = when(is_linked, "linked").when(is_dense, "crowded").otherwise("sparse")
        candidates = pairs.filter(
            in_range & (is_linked | expr("a.is_spread OR b.is_spread"))
        )
        classified, dense_count = scratch.save_and_measure(
            candidates.withColumn("state", state).selectExpr(
                "src", "dst", "a.cell cell_a", "b.cell cell_b", "state"
            ),
            expr("count_if(state = 'crowded')"),
        )
        confirmed_edges = classified.filter("state = 'linked'").select("src", "dst")
        unresolved = classified.join(confirmed_edges, ["src", "dst"], "left_anti")
        positions = points.select(
            _grid_cell(cell_size).alias("cell"), "lat", "lon"
        ).distinct()
        point_pairs = _join_cell_pairs(
            unresolved.filter("state = 'sparse'"), positions, "cell"
        )
        edges += [confirmed_edges, point_pairs.filter(is_linked).select("src", "dst")]
        if not dense_count:
            return reduce(DataFrame.union, edges)
        cell_size /= _SUBDIVISION_FACTOR
        pairs = _join_cell_pairs(
            unresolved.filter("state = 'crowded'"),
            _aggregate_cells(points, cell_size),
            "parent",
        )


def _join_cell_pairs(pairs: DataFrame, members: DataFrame, cell_col: str) -> DataFrame:
    """Join each cell pair to the members of its first cell (``a``) and its second cell (``b``)."""
    with_first = pairs.join(members.alias("a"), expr(f"cell_a = a.{cell_col}"))
    return with_first.join(members.alias("b"), expr(f"cell_b = b.{cell_col}"))


def _with_ecef_coordinates(points: DataFrame) -> DataFrame:
    return points.select("id", "lat", "lon").withColumns(to_ecef("lat", "lon"))


def _aggregate_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the parent, point count, bounding box and lowest-id point of each non-empty cell."""
    bbox = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in _AXES
    ]
    return points.groupBy(
        _grid_cell(cell_size).alias("cell"),
        _grid_cell(cell_size * _SUBDIVISION_FACTOR).alias("parent"),
    ).agg(
        expr("count(*) AS points"),
        expr("min(lat) < max(lat) OR min(lon) < max(lon) AS is_spread"),
        expr("min(id) AS id"),
        expr("min_by(lat, id) AS lat"),
        expr("min_by(lon, id) AS lon"),
        *bbox,
    )


def _grid_cell(cell_size: float, position: Iterable[str] = _AXES) -> Column:
    """Return the grid cell containing `position`, given as one SQL expression per axis."""
    indices = (
        f"floor(({value}) / {cell_size!r}D) AS {axis}"
        for axis, value in zip(_AXES, position, strict=True)
    )
    return expr(f"struct({', '.join(indices)})")


def _explode_nearby_cells(
    min_prefix: str, max_prefix: str, radius_m: float, cell_size: float
) -> Column:
    """Explode to the cells that overlap a bounding box padded by `radius_m`.

    The padded box must span at most two cells per axis. `min_prefix` and `max_prefix` are the prefixes of the
    columns that hold the box's corners.
    """
    padding = f"{radius_m + _TOLERANCE_M!r}D"
    corners = product(
        *(
            (f"{min_prefix}{axis} - {padding}", f"{max_prefix}{axis} + {padding}")
            for axis in _AXES
        )
    )
    return explode(
        array_distinct(array(*(_grid_cell(cell_size, corner) for corner in corners)))
    )


def _min_distance_to_cell(min_prefix: str, max_prefix: str) -> Column:
    """Return a lower bound on the distance from a bounding box to any point in cell ``b``.

    The box is specified as in `_explode_nearby_cells`.
    """
    gaps = (
        f"greatest(0, {min_prefix}{axis} - b.max_{axis}, b.min_{axis} - {max_prefix}{axis})"
        for axis in _AXES
    )
    sum_of_squares = " + ".join(f"pow({gap}, 2)" for gap in gaps)
    return expr(f"sqrt({sum_of_squares}) - {_TOLERANCE_M!r}D")


def _pair_distance_m() -> Column:
    return haversine_distance_m("a.lat", "a.lon", "b.lat", "b.lon")
