"""Tests for point-in-polygon joins, geometry validation, overlap areas and zone layer repair."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from geopadron.functions.geometry import GEOMETRY_TYPE
from geopadron.plans import zones as plans
from geopadron.plans.inputs import load_previous_layer
from geopadron.plans.statements import expand_sql
from geopadron.sources.tables import read_table
from geopadron.spatial.borders import find_nearest_boundaries, add_nearest_zone
from geopadron.spatial.overlay import compute_area_weights, find_zone_overlaps
from geopadron.spatial.repair import repair_layer
from geopadron.spatial.validation import (
    filter_defective_zones,
    find_candidate_edge_pairs,
    validate_zones,
)
from geopadron.spatial.zones import ZoneIndex, point_in_zone
from tests.shapes import (
    intersection_area,
    distance_between,
    edges_of,
    is_inside,
    random_integer_ring,
    random_star_ring,
)
from tests.support import (
    ZONES,
    assert_same_rows,
    run_duckdb,
    frame,
    make_zones_df,
    rectangle,
    collect_sorted_rows,
)

POINTS = "lon double, lat double"
BOW_TIE = [[0, 0], [2, 2], [2, 0], [0, 2]]


def test_point_in_zone_excludes_boundaries_and_holes_and_picks_first_match(spark):
    zones_df = make_zones_df(
        spark,
        [
            [[rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)]],
            [[rectangle(4, 0, 8, 4)]],
            [[rectangle(6, 2, 10, 6)]],
            [
                [[[0, 6], [2, 6], [0, 8]]],
                [[[13, 0], [14, 1], [13, 2], [12, 1], [13, 0]]],
            ],
        ],
    )
    cases = {
        "interior": (3, 3, "1"),
        "same point again": (3, 3, "1"),
        "ray along an edge of the hole": (0.5, 1, "1"),
        "in the hole": (1.5, 1.5, None),
        "on the hole's border": (1, 1.5, None),
        "on a shared border": (4, 2, None),
        "on a vertex": (0, 0, None),
        "in two zones": (7, 3, "2"),
        "on one border, inside another": (8, 3, "3"),
        "in an unclosed ring": (0.5, 6.5, "4"),
        "on a slanted edge": (1, 7, None),
        "in the bounding box only": (1.5, 7.5, None),
        "ray through a vertex": (13, 1, "4"),
        "far away": (20, 20, None),
        "missing": (None, 3, None),
        "not a number": (3, float("nan"), None),
        "off the globe": (363, 3, None),
    }
    rows = [(lon, lat, name, "stale") for name, (lon, lat, _) in cases.items()]
    points_df = frame(spark, rows, f"{POINTS}, `a.b` string, s string")
    result_df = point_in_zone(points_df, zones_df, out="s").select("`a.b`", "s")
    assert collect_sorted_rows(result_df) == sorted(
        (name, case[2]) for name, case in cases.items()
    )


@pytest.mark.parametrize(
    ("point", "shapes"),
    [
        ((None, None), [[[rectangle(0, 0, 2, 2)]]]),
        ((1, 1), []),
        ((1, 1), [None, [], [[[]]]]),
    ],
)
def test_row_is_unmatched_without_coordinates_or_zones(spark, point, shapes):
    result_df = point_in_zone(
        frame(spark, [point], POINTS), make_zones_df(spark, shapes)
    )
    assert collect_sorted_rows(result_df.drop("lon", "lat")) == [(None, None)]


def test_zone_index_matches_brute_force_for_shapes_of_any_size(spark, any_size, capsys):
    rng = random.Random(1)
    shapes = [
        *(
            [[random_integer_ring(rng, 12, 9), random_integer_ring(rng, 12, 3)]]
            for _ in range(8)
        ),
        *(
            [[random_star_ring(rng, 6, 6, radius, num_vertices)]]
            for radius, num_vertices in ((1e-7, 5), (0.6, 7), (7, 400), (80, 30))
        ),
        [[rectangle(-1e300, -1e9, 1e9, 1e9)]],
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-2, 26), repeat=2)]
    matches_df = ZoneIndex.of(make_zones_df(spark, shapes), keep_copies=True).matches(
        frame(spark, points, POINTS)
    )
    expected = [
        (x, y, n, str(n))
        for x, y in points
        for n, shape in enumerate(shapes, 1)
        if is_inside(x, y, shape)
    ]
    assert_same_rows(matches_df, expected)
    matches_df.explain()
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        capsys.readouterr().out.split()
    )


def test_nearest_zone_distance_accounts_for_point_latitude(spark):
    zones_df = make_zones_df(
        spark, [[[rectangle(0.004, 59, 1, 61)]], [[rectangle(-1, 59, -0.004, 61)]]]
    )
    points_df = frame(spark, [(0, 60), (-0.001, 60), (0.004, 60), (0, 61.01)], POINTS)
    assert_same_rows(
        add_nearest_zone(points_df, zones_df, 250).select(
            "lon", "lat", "zone_id", "distance_m"
        ),
        [
            (0.0, 60.0, "1", 222.39),
            (-0.001, 60.0, "2", 166.7925),
            (0.004, 60.0, "1", 0.0),
            (0.0, 61.01, None, None),
        ],
    )


def test_validation_reports_geometry_defects(spark):
    shape_by_reason = {
        "": [
            [rectangle(0, 0, 4, 4), [[0, 0], [2, 0], [1, 1], [0, 0]]],
            [rectangle(4, 2, 5, 6)],
        ],
        "no_geometry": None,
        "open_ring": [[rectangle(0, 0, 1, 1)[:-1]]],
        "short_ring": [[[[0, 0], [1, 1], [1, 1], [0, 0]]]],
        "open_ring,self_crossing": [[BOW_TIE]],
        "self_crossing": [[rectangle(0, 0, 2, 2)], [rectangle(1, 1, 3, 3)]],
    }
    defective_df = filter_defective_zones(
        validate_zones(make_zones_df(spark, shape_by_reason.values()))
    )
    assert (
        collect_sorted_rows(defective_df.select("zone_pos", "reasons"))
        == list(enumerate(shape_by_reason, 1))[1:]
    )


def test_dense_ring_in_large_polygon_yields_few_candidate_edge_pairs(spark):
    angles = [math.tau * n / 32_000 for n in range(32_000)]
    hole = [
        [1 + 9e-5 * math.cos(angle), 1 + 9e-5 * math.sin(angle)] for angle in angles
    ]
    zones_df = make_zones_df(spark, [[[rectangle(0, 0, 2, 2), hole]]])
    assert find_candidate_edge_pairs(zones_df).count() < 2 * len(hole)
    assert validate_zones(zones_df).first().sound


def test_overlaps_match_known_areas(spark):
    shapes = [
        [[rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)]],
        [[rectangle(1, 1, 3, 3)]],
        [[rectangle(4, 0, 8, 4)[::-1]]],
        [[rectangle(4, 0, 8, 4)]],
        [[[[-1, 0], [1, 0], [1, 2]]]],
        [[BOW_TIE]],
    ]
    assert_same_rows(
        find_zone_overlaps(make_zones_df(spark, shapes)),
        [(1, 5, 1.5 / 12, 1.5 / 2), (3, 4, 1.0, 1.0)],
        1e-12,
    )


def expected_overlaps(shapes):
    areas = {position: intersection_area(shape) for position, shape in shapes.items()}
    pairs = (
        (a, b, intersection_area(shapes[a], shapes[b]))
        for a, b in combinations(sorted(shapes), 2)
    )
    return [
        (a, b, area / areas[a], area / areas[b])
        for a, b, area in pairs
        if area > 0.001 * min(areas[a], areas[b])
    ]


def assert_weights(weights_df, previous_shapes, current_shapes):
    weights = {
        (old_pos, new_pos): weight for old_pos, new_pos, weight in weights_df.collect()
    }
    for old_pos, shape in previous_shapes.items():
        area = intersection_area(shape)
        for new_pos in current_shapes:
            expected = area and intersection_area(shape, current_shapes[new_pos]) / area
            if (old_pos, new_pos) in weights:
                assert weights.pop((old_pos, new_pos)) == pytest.approx(
                    expected, abs=5e-4
                )
            else:
                assert expected < 0.008
    assert weights == {}


def test_overlaps_match_brute_force(spark, any_size):
    rng = random.Random(2)
    sizes = [(rng.uniform(0.5, 4), rng.randint(4, 30)) for _ in range(12)] + [
        (30, 300),
        (0.01, 5),
    ]
    shapes = [
        [[random_star_ring(rng, rng.uniform(0, 8), rng.uniform(0, 8), *size)]]
        for size in sizes
    ]
    assert_same_rows(
        find_zone_overlaps(make_zones_df(spark, shapes)),
        expected_overlaps(dict(enumerate(shapes, 1))),
        1e-4,
    )


def test_weights_use_even_odd_rule_for_self_intersecting_previous_zones(spark):
    rng = random.Random(3)
    previous_shapes = [
        [[BOW_TIE]],
        [[[[0, 0], [5, 5], [0, 0]]]],
        *([[random_integer_ring(rng, 8, 8)]] for _ in range(6)),
    ]
    current_shapes = [
        [[rectangle(0, 0, 1, 8)]],
        [[rectangle(1, 0, 8, 3)]],
        [[random_star_ring(rng, 4, 4, 5, 40)]],
    ]
    weights_df = compute_area_weights(
        make_zones_df(spark, [*previous_shapes, None]),
        make_zones_df(spark, current_shapes),
    )
    assert_weights(
        weights_df,
        dict(enumerate(previous_shapes, 1)),
        dict(enumerate(current_shapes, 1)),
    )


def test_stored_layer_overlaps_and_weights_match_brute_force(spark, data_dir):
    valid_zones_sql = "SELECT zone_pos, geometry FROM zones JOIN checked_zones USING (zone_pos) WHERE sound"
    current_shapes = dict(
        collect_sorted_rows(run_duckdb(data_dir, expand_sql(valid_zones_sql)))
    )
    previous_shapes = dict(
        collect_sorted_rows(
            load_previous_layer(spark, data_dir)
            .filter("geometry IS NOT NULL")
            .drop("zone_id")
        )
    )
    assert_same_rows(
        plans.zone_overlaps(spark, data_dir), expected_overlaps(current_shapes), 5e-4
    )
    assert_weights(
        plans.section_crosswalk(spark, data_dir), previous_shapes, current_shapes
    )


def test_repair_resolves_overlaps_fills_gaps_and_fixes_rings(spark):
    shapes = [
        [[rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)]],
        [[rectangle(1.5, 1.5, 2, 2)]],
        [[rectangle(3.5, 0, 8, 4)[::-1][:-1]]],
        [[rectangle(3.5, 0, 8, 4)]],
        [[[[x + 10, y] for x, y in BOW_TIE]]],
        [[[[0, 0], [9, 9]]]],
        None,
    ]
    repaired_shapes = {
        row.zone_pos: row.geometry
        for row in repair_layer(make_zones_df(spark, shapes)).zones.collect()
    }
    areas = {
        position: intersection_area(shape)
        for position, shape in repaired_shapes.items()
    }
    assert areas == pytest.approx({1: 15.75, 2: 0.25, 3: 16, 5: 2}, abs=1e-3)
    assert {
        position: [len(polygon) for polygon in shape]
        for position, shape in repaired_shapes.items()
    } == {
        1: [2],
        2: [1],
        3: [1],
        5: [1, 1],
    }


def assert_repaired(original_df, repaired_df, points_df):
    """Assert that geometries are valid and closed, no point matches two zones, and assigned points keep their section."""
    assert validate_zones(repaired_df).filter("NOT sound OR open_ring").count() == 0
    matches = ZoneIndex.of(repaired_df, keep_copies=True).matches(points_df).collect()
    assignments_after = {(row.lon, row.lat): row.zone_pos for row in matches}
    original_rows = point_in_zone(points_df, original_df).collect()
    assignments_before = {
        (row.lon, row.lat): row.zone_pos
        for row in original_rows
        if row.seccion_electoral
    }
    assert len(assignments_after) == len(matches)
    assert assignments_before.items() < assignments_after.items()


def test_repairs_overlapping_self_intersecting_zones(spark):
    rng = random.Random(4)
    zones_df = make_zones_df(
        spark, [[[random_integer_ring(rng, 12, 6)]] for _ in range(6)]
    )
    points_df = frame(
        spark, [(rng.uniform(0, 12), rng.uniform(0, 12)) for _ in range(3_000)], POINTS
    )
    assert_repaired(zones_df, repair_layer(zones_df).zones, points_df)


def test_repairs_stored_layer(spark, data_dir):
    points_df = spark.range(20_000).select(
        (F.rand(1) / 20 - 100.5).alias("lon"), (F.rand(2) / 25 + 20.5).alias("lat")
    )
    zones_df = read_table(spark, data_dir, "zones")
    repaired_df = plans.repair_zone_layer(spark, data_dir)
    points_df = points_df.checkpoint()
    assert_repaired(zones_df, repaired_df, points_df)
    territory_df = read_table(spark, data_dir, "territory").selectExpr(
        "territory_id zone_pos", "'' zone_id", "geometry"
    )
    territory_points_df = (
        point_in_zone(points_df, territory_df)
        .filter("zone_pos IS NOT NULL")
        .select("lon", "lat")
        .checkpoint()
    )
    assert collect_sorted_rows(
        point_in_zone(territory_points_df, repaired_df)
        .selectExpr("seccion_electoral != ''")
        .distinct()
    ) == [(True,)]


def test_repair_covers_territory_with_numbered_zones_and_preserves_its_holes(spark):
    hole = rectangle(1, 1, 2, 2)
    zone_rows = [
        (1, None, [[rectangle(3, 0, 5, 4)]]),
        (2, "a", [[rectangle(0, 0, 4, 4), hole]]),
        (3, "b", [[rectangle(6, 0, 7, 1)]]),
        (4, "c", [[rectangle(6, 0, 7, 1)]]),
    ]
    territory_rows = [
        ([[rectangle(-1, -1, 8, 5), hole]],),
        ([[rectangle(20, 0, 22, 1)]],),
    ]
    result = repair_layer(
        frame(spark, zone_rows, ZONES),
        frame(spark, territory_rows, f"geometry {GEOMETRY_TYPE}"),
    )
    areas = {
        row.zone_id: intersection_area(row.geometry) for row in result.zones.collect()
    }
    assert areas == pytest.approx({"a": 9 * 6 - 1 - 1, "b": 1 + 2}, abs=1e-2)
    assert collect_sorted_rows(result.dropped) == [
        (1, "no section number"),
        (4, "keeps no ground"),
    ]


def test_repair_assigns_islands_to_nearest_zone_and_breaks_ties_by_position(spark):
    shapes = [
        [[rectangle(0, 0, 20, 1)]],
        [[rectangle(9, 6, 11, 7)]],
        [[rectangle(30, 0, 31, 0.7)]],
        [[[[32, 0], [33, 0], [33, 0.7], *([32, 0.7 - n / 10] for n in range(7))]]],
    ]
    # Cases: nearest to the middle of a long edge; touching at a corner; tied on distance; tied on shared boundary length.
    territory_rings = (
        rectangle(9, 2, 11, 3),
        rectangle(11, 7, 12, 8),
        rectangle(31.25, 3, 31.75, 4),
        rectangle(31, 0, 32, 0.7),
    )
    territory_df = frame(
        spark, [([[ring]],) for ring in territory_rings], f"geometry {GEOMETRY_TYPE}"
    )
    repaired_df = repair_layer(make_zones_df(spark, shapes), territory_df).zones
    areas = {
        row.zone_pos: intersection_area(row.geometry) for row in repaired_df.collect()
    }
    assert areas == pytest.approx(
        {1: 20 + 2, 2: 2 + 1, 3: 0.7 + 0.5 + 0.7, 4: 0.7}, abs=2e-2
    )


def test_nearest_boundaries_match_brute_force(spark):
    def make_edges_df(shapes, id_col):
        rows = [
            (shape_id, edge)
            for shape_id, shape in enumerate(shapes)
            for edge in edges_of(shape)
        ]
        return frame(
            spark,
            rows,
            f"{id_col} long, edge struct<x1: double, y1: double, x2: double, y2: double>",
        )

    rng = random.Random(9)
    centers = [(70, -40), *rng.sample(list(product(range(0, 24, 3), repeat=2)), 40)]
    shapes = [
        [[random_star_ring(rng, x, y, rng.uniform(0.1, 1.4), rng.choice([3, 4, 30]))]]
        for x, y in centers
    ]
    queries, targets = shapes[:15], shapes[15:]
    nearest = [
        min(
            (distance_between(query_shape, target_shape), n)
            for n, target_shape in enumerate(targets)
        )
        for query_shape in queries
    ]
    result_df = find_nearest_boundaries(
        make_edges_df(queries, "query"), make_edges_df(targets, "target")
    )
    assert_same_rows(
        result_df,
        [(query, target, distance) for query, (distance, target) in enumerate(nearest)],
    )


def test_repair_drops_only_zones_with_unresolvable_intersections(spark, monkeypatch):
    def stub_nonconverging_contacts(edges_df):
        return edges_df.filter("edge.x1 = 5").selectExpr(
            "edge", "array(struct(0D along, edge.x1 x, edge.y1 y)) AS stops"
        )

    monkeypatch.setattr(
        "geopadron.spatial.repair._contacts", stub_nonconverging_contacts
    )
    zones_df = make_zones_df(
        spark, [[[rectangle(0, 0, 1, 1)]], [[rectangle(5, 0, 6, 1)]]]
    )
    result = repair_layer(zones_df, territory=zones_df.limit(0))
    assert collect_sorted_rows(result.zones.select("zone_pos")) == [(1,)]
    assert collect_sorted_rows(result.dropped) == [(2, "edges cannot be untangled")]
