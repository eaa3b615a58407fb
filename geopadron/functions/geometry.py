"""Expressions on points and shapes. They take column names.

A shape is ``array<array<array<array<double>>>>``: polygons, rings (outline first), vertices, [x, y].
Every ring closes from its last vertex to its first, whether or not that vertex is repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<array<double>>>>"

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0

# The most that rounding can change ``side_sql`` by, relative to its two products (Shewchuk, 1997).
_ORIENTATION_ERROR_BOUND = (3 + 16 * 2.0**-53) * 2.0**-53
# Multiplying by this splits a double into two halves whose products are exact.
_SPLITTER = 2**27 + 1


def is_valid_point(lat: str = "lat", lon: str = "lon") -> Column:
    """True if the coordinates lie on the globe; false for null, NaN and out-of-range values."""
    return F.expr(f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180) IS TRUE")


def great_circle_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """The distance between two points on the sphere, in metres (haversine formula)."""
    haversine = f"""
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return F.expr(
        f"2 * {EARTH_RADIUS_M}D * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Columns x, y and z: the point in metres from the centre of the Earth.

    Straight distances between such points sort like great-circle distances, and a grid over them
    has no special cases at the poles or the date line.
    """
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    }


def chord_m(great_circle: float) -> float:
    """The straight distance between points that are ``great_circle`` metres apart on the sphere."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(great_circle / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def vertex_count(geometry: str = "geometry") -> Column:
    """How many vertices are stored; 0 for a null shape."""
    return F.expr(f"coalesce(array_size(flatten(flatten({geometry}))), 0)")


def bounding_box(geometry: str = "geometry") -> Column:
    """``struct<west, south, east, north>`` around the vertices of a shape."""
    xs, ys = (
        f"transform(flatten(flatten({geometry})), vertex -> vertex[{axis}])"
        for axis in (0, 1)
    )
    return F.expr(
        f"struct(array_min({xs}) west, array_min({ys}) south, array_max({xs}) east, array_max({ys}) north)"
    )


def edges(geometry: str = "geometry") -> Column:
    """``array<struct<x1, y1, x2, y2>>`` with the edges of all rings, closing edges included."""
    return F.expr(
        f"""
        flatten(transform(flatten({geometry}), ring -> transform(ring, (vertex, i) -> named_struct(
            'x1', vertex[0], 'y1', vertex[1],
            'x2', ring[(i + 1) % size(ring)][0], 'y2', ring[(i + 1) % size(ring)][1]))))"""
    )


def edge_bounding_box(margin_x: str = "0", margin_y: str = "0") -> Column:
    """The bounding box of the edge in columns x1, y1, x2, y2, widened by two SQL expressions."""
    return F.expr(
        f"""
        struct(least(x1, x2) - {margin_x} west, least(y1, y2) - {margin_y} south,
               greatest(x1, x2) + {margin_x} east, greatest(y1, y2) + {margin_y} north)"""
    )


def orientation_sql(edge: str, x: str, y: str) -> str:
    """SQL that is positive if the point lies left of the edge struct, negative if right, 0 if in line."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def exact_orientation_sql(edge: str, x: str, y: str) -> str:
    """SQL for the true sign of ``side_sql``: 1, -1 or 0.

    Rounded arithmetic decides unless its result lies within its own error bound. Only then is the determinant
    multiplied out into exact terms, and those are added up without loss as a list of doubles that do not overlap,
    of which the last has the sign. Coordinates must be zero or between 1e-100 and 1e100 in size.
    """
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    factors = (x2, y), (f"-{x2}", y1), (f"-{x1}", y), (f"-{y2}", x), (y2, x1), (y1, x)
    high = f"({_SPLITTER}D * factor - ({_SPLITTER}D * factor - factor))"
    halves = f"""transform(array({", ".join(f"array({one}, {other})" for one, other in factors)}),
        pair -> flatten(transform(pair, factor -> array({high}, factor - {high}))))"""
    terms = f"flatten(transform({halves}, h -> array(h[0] * h[2], h[0] * h[3], h[1] * h[2], h[1] * h[3])))"
    taken = "(grown.total + part - grown.total)"
    lost = f"grown.total - (grown.total + part - {taken}) + (part - {taken})"
    added = f"""aggregate(parts, named_struct('total', term, 'lost', array(0D)),
        (grown, part) -> named_struct('total', grown.total + part, 'lost', array_append(grown.lost, {lost})),
        grown -> filter(array_append(grown.lost, grown.total), part -> part != 0))"""
    exact = f"aggregate({terms}, array(0D), (parts, term) -> {added}, parts -> coalesce(try_element_at(parts, -1), 0))"
    bound = f"{_ORIENTATION_ERROR_BOUND}D * (abs(({x2} - {x1}) * ({y} - {y1})) + abs(({y2} - {y1}) * ({x} - {x1})))"
    return f"int(signum(if(abs({orientation_sql(edge, x, y)}) >= {bound}, {orientation_sql(edge, x, y)}, {exact})))"


def is_strictly_inside(edge_array: str, x: str, y: str) -> Column:
    """True if the point is on none of the edges and a ray to the east crosses an odd number of them.

    The test needs no division (Hormann and Agathos, 2001) and is exact, however close a point lies to an edge.
    Edges that do not reach the point's latitude have no effect and may be left out of the array.
    """
    downward = f"int(edge.y1 > {y} AND edge.y2 <= {y})"
    upward = f"int(edge.y1 <= {y} AND edge.y2 > {y})"
    return F.expr(
        f"""
        (aggregate({edge_array}, 0, (crossings, edge) -> crossings + CASE
            WHEN {y} < least(edge.y1, edge.y2) OR {y} > greatest(edge.y1, edge.y2) THEN 0
            WHEN {x} > greatest(edge.x1, edge.x2) THEN 0
            WHEN {x} < least(edge.x1, edge.x2) THEN {downward} + {upward}
            ELSE get(array({downward}, NULL, {upward}), {exact_orientation_sql("edge", x, y)} + 1) END) % 2 = 1) IS TRUE"""
    )


def edge_distance_m(lat: str = "lat", lon: str = "lon") -> Column:
    """Metres from a point to the edge in columns x1, y1, x2, y2, on a flat map true to scale at the point."""
    shrink = f"cos(radians({lat}))"
    start_x = f"(x1 - {lon}) * {shrink}"
    start_y = f"(y1 - {lat})"
    run, rise = f"(x2 - x1) * {shrink}", "(y2 - y1)"
    foot = f"try_divide(-({start_x} * {run} + {start_y} * {rise}), pow({run}, 2) + pow({rise}, 2))"
    along = f"least(greatest({foot}, 0), 1)"
    return F.expr(
        f"{METRES_PER_DEGREE}D * hypot({start_x} + {along} * {run}, {start_y} + {along} * {rise})"
    )


def edge_to_edge_distance_sql(one: str, other: str) -> str:
    """SQL for the distance in the plane between two edge structs that do not cross: from an end to the other edge."""

    def from_end(edge: str, x: str, y: str) -> str:
        east = f"({x} - {edge}.x1)"
        north = f"({y} - {edge}.y1)"
        run = f"({edge}.x2 - {edge}.x1)"
        rise = f"({edge}.y2 - {edge}.y1)"
        foot = f"try_divide({east} * {run} + {north} * {rise}, {run} * {run} + {rise} * {rise})"
        along = f"least(greatest({foot}, 0), 1)"
        return f"hypot({east} - {along} * {run}, {north} - {along} * {rise})"

    both_ways = (one, other), (other, one)
    gaps = (
        from_end(edge, f"{ends}.x{end}", f"{ends}.y{end}")
        for edge, ends in both_ways
        for end in (1, 2)
    )
    return f"least({', '.join(gaps)})"


def ground_area_km2(geometry: str = "geometry") -> Column:
    """Outlines minus holes, measured on a cylindrical equal-area map of the sphere."""
    following = "ring[(i + 1) % size(ring)]"
    # Heights count from the ring's first vertex, which keeps the digits of small shapes.
    strips = f"""transform(ring, (vertex, i) -> radians({following}[0] - vertex[0])
        * (sin(radians(vertex[1])) + sin(radians({following}[1])) - 2 * sin(radians(ring[0][1]))) / 2)"""
    ring_areas = f"""flatten(transform({geometry}, polygon -> transform(polygon, (ring, ring_no) ->
        if(ring_no = 0, 1, -1) * abs(aggregate({strips}, 0D, (area, strip) -> area + strip)))))"""
    return F.expr(
        f"pow({EARTH_RADIUS_M / 1000}D, 2) * aggregate({ring_areas}, 0D, (total, area) -> total + area)"
    )
