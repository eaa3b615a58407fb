"""Check the orientation of points within floating-point error of an edge against exact rational arithmetic."""

import math
import random
from fractions import Fraction

from geopadron.functions.geometry import exact_orientation_sql
from geopadron.spatial.zones import point_in_zone
from tests.support import frame, make_zones_df, collect_sorted_rows


def reference_orientation(*coordinates, number=Fraction):
    x1, y1, x2, y2, x, y = map(number, coordinates)
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (cross_product > 0) - (cross_product < 0)


def random_near_collinear_point(rng, x1, y1, x2, y2):
    edge_fraction = rng.choice([0.5, 0.25, rng.uniform(0.1, 0.9)])
    x = x1 + edge_fraction * (x2 - x1)
    y = y1 + edge_fraction * (y2 - y1)
    return x + rng.randint(-1, 1) * math.ulp(x or 1e-20), y


def test_orientation_is_exact_for_near_collinear_points(spark):
    rng, cases = random.Random(1), []
    for scale in [1e-6, 1, 80] * 700:
        edge = [
            rng.choice([rng.uniform(-scale, scale), rng.randint(-8, 8) / 8])
            for _ in range(4)
        ]
        cases.append((len(cases), *edge, *random_near_collinear_point(rng, *edge)))
    expected = [(case_id, reference_orientation(*case)) for case_id, *case in cases]
    assert (
        sum(
            reference_orientation(*case, number=float) != reference_orientation(*case)
            for _, *case in cases
        )
        > 100
    )
    points_df = frame(
        spark,
        cases,
        "id int, x1 double, y1 double, x2 double, y2 double, x double, y double",
    )
    orientations_df = points_df.selectExpr(
        "*", "struct(x1, y1, x2, y2) AS edge"
    ).selectExpr("id", exact_orientation_sql("edge", "x", "y"))
    assert collect_sorted_rows(orientations_df) == expected and {
        sign for _, sign in expected
    } == {-1, 0, 1}


def test_points_near_diagonal_boundary_are_assigned_to_correct_section(spark):
    rng, (start, end) = random.Random(2), ([-100.3, -7.1], [33.7, 20.9])
    zones_df = make_zones_df(
        spark, [[[[start, end, [-90.0, 60.0]]]], [[[start, end, [20.0, -50.0]]]]]
    )
    points = [
        (point_id, *random_near_collinear_point(rng, *start, *end))
        for point_id in range(1_000)
    ]
    assigned_df = point_in_zone(
        frame(spark, points, "id int, lon double, lat double"), zones_df
    )
    expected = [
        (
            point_id,
            {1: "1", -1: "2", 0: None}[reference_orientation(*start, *end, *point)],
        )
        for point_id, *point in points
    ]
    assert any(
        reference_orientation(*start, *end, *point, number=float)
        != reference_orientation(*start, *end, *point)
        for _, *point in points
    )
    assert (
        collect_sorted_rows(assigned_df.select("id", "seccion_electoral")) == expected
    )
