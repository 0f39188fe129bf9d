"""Test the spatial operators against brute-force reference implementations."""

import math
import random

import numpy as np
import pytest

from hailstone.operators.polygons import join_points_to_polygons
from hailstone.operators.proximity import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from hailstone.sources.literal import create_literal_df
from tests.builders import area, make_df
from tests.compare import assert_same_rows, to_sorted_tuples


def make_points_df(spark, positions, first_id=0):
    rows = [
        (point_id, lat, lon) for point_id, (lat, lon) in enumerate(positions, first_id)
    ]
    return create_literal_df(spark, rows, "id BIGINT, lat DOUBLE, lon DOUBLE")


def compute_haversine_distances(positions):
    lat, lon = np.radians(np.array(positions)).T
    sin_half_dlat = np.sin((lat[:, None] - lat) / 2)
    sin_half_dlon = np.sin((lon[:, None] - lon) / 2)
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                sin_half_dlat**2 + np.cos(lat[:, None]) * np.cos(lat) * sin_half_dlon**2
            )
        )
    )


def make_skewed_positions(seed):
    """Generate sparse points, dense clusters about 100 m apart, duplicates, and points near the antimeridian and a pole."""
    rng = random.Random(seed)

    def sample_box(lat, lon, max_offset, count):
        return [
            (
                lat + rng.uniform(-max_offset, max_offset),
                lon + rng.uniform(-max_offset, max_offset),
            )
            for _ in range(count)
        ]

    def sample_circle(lat, lon, count):
        angles = (rng.uniform(0, math.tau) for _ in range(count))
        return [
            (lat + 1e-4 * math.sin(angle), lon + 1e-4 * math.cos(angle))
            for angle in angles
        ]

    positions = [
        *sample_box(40.7, -74.0, 0.008, 250),
        *sample_box(40.7, -74.0, 0.1, 60),
        *sample_box(40.72, -74.0, 1e-5, 120),
        *[(40.721, -74.0)] * 70,
        *(
            p
            for n in range(6)
            for p in sample_circle(0, n / 10, 40)
            + sample_circle(7.76e-4, n / 10 + 7.74e-4 + n * 2e-6, 40)
        ),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_box(-16.5, 180.0, 0.002, 30)
        ),
        *((90 - rng.uniform(0, 0.002), rng.uniform(-180, 180)) for _ in range(20)),
    ]
    rng.shuffle(positions)
    return positions


@pytest.mark.parametrize("leaf_points", [4, 1000])
def test_nearest_neighbour_matches_brute_force(spark, leaf_points):
    positions = make_skewed_positions(1)
    num_origins, first_target_id = 700, 500
    distances = compute_haversine_distances(positions)
    np.fill_diagonal(distances, np.inf)
    expected = []
    for origin_id, row in enumerate(distances[:num_origins, first_target_id:]):
        nearest = int(row.argmin())
        expected.append(
            (origin_id, first_target_id + nearest, float(row[nearest]))
            if row[nearest] <= 2000
            else (origin_id, None, None)
        )

    origins_df = make_points_df(spark, positions[:num_origins])
    targets_df = make_points_df(spark, positions[first_target_id:], first_target_id)
    assert_same_rows(
        to_sorted_tuples(
            find_nearest_within_radius(origins_df, targets_df, 2000, leaf_points)
        ),
        expected,
    )


@pytest.mark.parametrize("leaf_points", [3, 1000])
def test_clusters_match_brute_force(spark, leaf_points):
    positions = make_skewed_positions(2)
    adjacency = compute_haversine_distances(positions) <= 100
    labels = np.arange(len(positions))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(positions)).min(axis=1)
    ):
        labels = next_labels
    expected = [
        (point_id, int(label), int((labels == label).sum()))
        for point_id, label in enumerate(labels)
    ]
    assert (
        to_sorted_tuples(
            cluster_within_radius(make_points_df(spark, positions), 100, leaf_points)
        )
        == expected
    )


def holds(vertices, lat, lon):
    """Check point-in-polygon containment with the even-odd rule, casting the ray north (the operator casts it east)."""
    edges = zip(vertices, vertices[1:] + vertices[:1], strict=True)
    crossings = (
        lat < a[1] + (b[1] - a[1]) * (lon - a[0]) / (b[0] - a[0])
        for a, b in edges
        if (a[0] > lon) != (b[0] > lon)
    )
    return sum(crossings) % 2 == 1


def test_point_in_polygon_join_handles_varied_sizes_and_shapes(spark):
    rng = random.Random(3)

    def make_star_polygon(size, num_vertices):
        polar_coords = (
            (n * math.tau / num_vertices, size * rng.uniform(0.2, 1))
            for n in range(num_vertices)
        )
        return [
            (radius * math.cos(angle), radius * math.sin(angle))
            for angle, radius in polar_coords
        ]

    sizes = (0.001, 0.05, 3, 80)
    rings = [
        make_star_polygon(size, num_vertices)
        for size in sizes
        for num_vertices in (3, 9, 400)
    ]
    rings += [
        rings[4][::-1],
        rings[4][3:] + rings[4][:4],
        rng.sample(rings[7], 9),
        rings[1][:2],
        [(1, 1)] * 3,
    ]
    positions = [
        (rng.uniform(-s, s), rng.uniform(-s, s)) for s in sizes for _ in range(150)
    ]
    positions += [(lat, lon - 1e-4) for lon, lat in rings[4]]

    polygons_df = make_df(
        spark, "areas", [area(n, ring) for n, ring in enumerate([*rings, None, []])]
    )
    joined_df = join_points_to_polygons(
        make_points_df(spark, positions), polygons_df.select("area_id", "ring")
    )
    expected = [
        (point_id, area_id)
        for point_id, point in enumerate(positions)
        for area_id, ring in enumerate(rings)
        if holds(ring, *point)
    ]
    assert joined_df.columns == ["id", "lat", "lon", "area_id"]
    assert to_sorted_tuples(joined_df.select("id", "area_id")) == expected
