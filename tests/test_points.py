"""Test nearest-neighbour search, point set diameter, clustering and site placement against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from geopadron.operators.gazetteer import find_nearest_entries
from geopadron.reports.geocoders import find_conflicting_entries
from geopadron.spatial.settlements import find_settlements
from geopadron.spatial.sites import LONGITUDE_SCALE, place_sites
from tests.support import (
    GAZETTEER,
    assert_same_rows,
    frame,
    great_circle_distance,
    collect_sorted_rows,
)

DEGREES_PER_METRE = 1 / 111_195
PEOPLE = "lat double, lon double, records bigint"


def random_point_cloud(rng, count, lat, lon, metres):
    """Generate random points around a centre, capping latitude at 90 and wrapping longitude."""
    offsets = (
        (
            rng.uniform(-metres, metres) * DEGREES_PER_METRE,
            rng.uniform(-metres, metres) * DEGREES_PER_METRE,
        )
        for _ in range(count)
    )
    return [
        (min(lat + dlat, 90.0), (lon + dlon + 180) % 360 - 180)
        for dlat, dlon in offsets
    ]


def test_nearest_entries_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, any_size
):
    rng = random.Random(1)

    def generate_points(count):
        clusters = [
            (20.5, -100.4, 600),
            (20.5, -100.4, 0.5),
            (0, 180, 300),
            (89.9995, 0, 100),
        ]
        return [
            point
            for cluster in clusters
            for point in random_point_cloud(rng, count, *cluster)
        ]

    entry_points = [*generate_points(120), (10.0, 9.999), (10.0, 10.001), (10.0, 9.999)]
    query_points = [*generate_points(40), (10.0, 10.0), (5.0, 5.0)]
    expected = []
    for point in query_points:
        distances = [great_circle_distance(*point, *entry) for entry in entry_points]
        nearest_id = next(
            gaz_id
            for gaz_id, distance in enumerate(distances)
            if distance <= min(distances) + 1e-6
        )
        expected.append(
            (*point, nearest_id, distances[nearest_id])
            if min(distances) <= 200
            else (*point, None, None)
        )
    gazetteer_df = frame(
        spark,
        [
            (-1, "no point"),
            *((n, None, *point) for n, point in enumerate(entry_points)),
        ],
        GAZETTEER,
    )
    nearest_df = find_nearest_entries(
        frame(spark, query_points, "lat double, lon double"), gazetteer_df
    )
    assert_same_rows(nearest_df.drop("nearest_address"), expected)


def test_conflicting_entry_spread_equals_max_pairwise_distance(spark, any_size):
    rng = random.Random(2)
    points_by_key = {
        "CROWD": random_point_cloud(rng, 400, 20.5, -100.4, 900),
        "OUTLIER": [*random_point_cloud(rng, 150, 20.5, -100.4, 5), (-20.5, 100.4)],
        "CLOSE": random_point_cloud(rng, 50, 20.5, -100.4, 34),
        "COPIES": [(20.5, -100.4)] * 200,
    }
    entries = [
        (key.title() + ".", *point)
        for key, points in points_by_key.items()
        for point in points
    ]
    gazetteer_df = frame(
        spark, [(gaz_id, *entry) for gaz_id, entry in enumerate(entries)], GAZETTEER
    )
    diameters = {
        key: max(great_circle_distance(*a, *b) for a, b in combinations(points, 2))
        for key, points in points_by_key.items()
    }
    expected = [
        ("CROWD", 400, 0, diameters["CROWD"]),
        ("OUTLIER", 151, 400, diameters["OUTLIER"]),
    ]
    assert_same_rows(find_conflicting_entries(gazetteer_df), expected)


def brute_force_settlements(locations):
    neighbours = {
        address: [
            other
            for other in locations
            if great_circle_distance(*locations[address], *locations[other]) <= 50
        ]
        for address in locations
    }
    core_points = {address for address in locations if len(neighbours[address]) >= 8}
    cluster_labels = {}
    for seed in sorted(core_points):
        frontier = [seed]
        while frontier:
            if (core_point := frontier.pop()) not in cluster_labels:
                cluster_labels[core_point] = seed
                frontier += core_points.intersection(neighbours[core_point])
    for address in locations:
        label = min(
            (
                cluster_labels[other]
                for other in neighbours[address]
                if other in core_points
            ),
            default=None,
        )
        yield address, (
            "core" if address in core_points else "edge" if label else "noise"
        ), label


def test_settlements_match_brute_force_dbscan(spark, any_size):
    rng = random.Random(3)
    points = [
        *random_point_cloud(rng, 350, 20.5, -100.4, 320),
        *[(20.6, -100.4)] * 8,
        *[(20.7, -100.4)] * 7,
    ]
    # Dense clusters separated by gaps just under or just over the DBSCAN radius.
    for offset_metres in (0, 57, 114, 176):
        points += random_point_cloud(
            rng, 60, 21 + offset_metres * DEGREES_PER_METRE, -100.4, 5
        )
    rng.shuffle(points)
    locations = {f"home {index}": point for index, point in enumerate(points)}
    locations_df = frame(
        spark,
        [(address, *point) for address, point in locations.items()],
        "address string, lat double, lon double",
    )
    expected = list(brute_force_settlements(locations))
    assert {kind for _, kind, _ in expected} == {"core", "edge", "noise"}
    assert_same_rows(find_settlements(locations_df), expected)


def test_place_sites_finds_every_cluster_despite_distant_outlier(spark):
    rng = random.Random(4)
    clusters = [
        random_point_cloud(rng, 400, 20 + n % 3 / 50, -100 + n // 3 / 50, 300)
        for n in range(11)
    ] + [[(-40.0, 60.0)]]
    weighted_points = np.array(
        [(*point, rng.randint(1, 4)) for cluster in clusters for point in cluster]
    )
    points_df = frame(
        spark,
        [(lat, lon, int(record_count)) for lat, lon, record_count in weighted_points],
        PEOPLE,
    )
    sites = np.array(collect_sorted_rows(place_sites(points_df)))
    assert sites[:, 0].tolist() == list(range(1, 13))
    assert sites[:, 2].tolist() == sorted(sites[:, 2])

    xy = weighted_points[:, :2] * [1, LONGITUDE_SCALE]
    weights = weighted_points[:, 2]
    squared_distances = ((xy[:, None] - sites[:, 1:3] * [1, LONGITUDE_SCALE]) ** 2).sum(
        axis=2
    )

    def compute_inertia(labels):
        centroids = np.array(
            [
                np.average(xy[labels == n], axis=0, weights=weights[labels == n])
                for n in range(12)
            ]
        )
        return weights @ ((xy - centroids[labels]) ** 2).sum(axis=1)

    inertia = weights @ squared_distances.min(axis=1)
    assert (
        np.bincount(squared_distances.argmin(axis=1), weights).tolist()
        == sites[:, 3].tolist()
    )
    assert compute_inertia(squared_distances.argmin(axis=1)) >= 0.999 * inertia
    assert inertia <= 1.01 * compute_inertia(
        np.repeat(range(12), list(map(len, clusters)))
    )


@pytest.mark.parametrize(
    "points", [[], [(20.5, -100.1, 2), (20.5, -100.1, 3), (20.1, -100.7, 1)]]
)
def test_small_input_gets_one_site_per_distinct_point(spark, points):
    expected = [(1, 20.1, -100.7, 1), (2, 20.5, -100.1, 5)] if points else []
    assert collect_sorted_rows(place_sites(frame(spark, points, PEOPLE))) == expected
