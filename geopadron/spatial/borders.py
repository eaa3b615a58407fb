"""Distances from points and polygon boundaries to zone borders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize
from geopadron.scaling.windows import first_rows
from geopadron.spatial.grid import BoxIndex, join_boxes_by_level
from geopadron.spatial.neighbours import find_best_targets
from geopadron.spatial.zones import deduplicate_shapes

MILLIMETRE = 0.001
# Upper bound on the floating-point rounding error of a coordinate.
ROUNDING_DEGREES = 1e-12


def add_nearest_zone(points: DataFrame, zones: DataFrame, radius_m: float) -> DataFrame:
    """Add zone_pos, zone_id and distance_m of the nearest border within ``radius_m`` of (lat, lon), or nulls.

    Zones within a millimetre of the minimum distance are tied, and ties are broken by the lowest zone_pos.
    """
    shapes = deduplicate_shapes(zones)
    distances = _border_distances(
        points.select("lat", "lon").distinct(), shapes, radius_m
    )
    with_min = distances.withColumn(
        "least", F.min("distance").over(Window.partitionBy("lat", "lon"))
    )
    tied = with_min.filter(F.col("distance") <= F.col("least") + MILLIMETRE)
    nearest = first_rows(tied, ["lat", "lon"], ["zone_pos"])
    matches = nearest.selectExpr(
        "lat", "lon", "zone_pos", "zone_id", _reported_distance_sql("least")
    )
    return skew_join(points, matches, ["lat", "lon"], "left")


def filter_near_own_border(
    points: DataFrame, zones: DataFrame, radius_m: float
) -> DataFrame:
    """Keep rows whose (lat, lon) is less than ``radius_m`` from the border of their zone_pos, and add distance_m."""
    join_keys = ["lat", "lon", "zone_pos"]
    distances = _border_distances(
        points.select(*join_keys).distinct(), zones, radius_m, by=["zone_pos"]
    )
    matches = distances.filter(F.col("distance") < radius_m).selectExpr(
        *join_keys, _reported_distance_sql("distance")
    )
    return skew_join(points, matches, join_keys)


def find_nearest_boundaries(
    queries: DataFrame, targets: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Return (query, target, distance) for each query's nearest targets, including ties within ``tolerance``.

    Boundaries are given as (query, edge) and (target, edge) rows; the two sides may touch but must not cross.
    Distances are planar, in degrees of longitude and latitude, with no maximum. The nearest vertex pair gives an
    upper bound on a query's distance, so only edges within that radius are compared.
    """
    vertices = _distinct_vertices(
        queries,
        "struct(query AS outline, edge.x1, edge.y1) AS query",
        "double('inf') AS reach",
    )
    nearest = find_best_targets(
        vertices, _distinct_vertices(targets, "struct(edge.x1, edge.y1) AS target")
    )
    radius = F.expr(
        f"min(hypot(query.x1 - target.x1, query.y1 - target.y1)) + {tolerance + ROUNDING_DEGREES}D AS reach"
    )
    with_radius = skew_join(
        queries,
        nearest.groupBy(F.col("query.outline").alias("query")).agg(radius),
        "query",
    )

    def add_bounding_boxes(edges: DataFrame, key: str, margin: str) -> DataFrame:
        box = geometry.edge_bounding_box(margin, margin).alias("box")
        return materialize(edges.select("*", "edge.*").select(key, "edge", box))

    query_boxes = add_bounding_boxes(with_radius, "query", "reach")
    target_boxes = add_bounding_boxes(targets, "target", "0")
    distance_sql = (
        f"{geometry.edge_to_edge_distance_sql('small.edge', 'large.edge')} AS distance"
    )
    pairs = join_boxes_by_level(query_boxes, target_boxes, "true").selectExpr(
        "small.query", "large.target", distance_sql
    )
    pairs = pairs.union(
        join_boxes_by_level(target_boxes, query_boxes, "false").selectExpr(
            "large.query", "small.target", distance_sql
        )
    )
    pairs = materialize(
        pairs.groupBy("query", "target").agg(F.min("distance").alias("distance"))
    )
    with_min = skew_join(
        pairs, pairs.groupBy("query").agg(F.min("distance").alias("least")), "query"
    )
    return with_min.filter(F.col("distance") <= F.col("least") + tolerance).drop(
        "least"
    )


def _distinct_vertices(edges: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct start vertices of the edges as planar points in a single block."""
    return materialize(
        edges.selectExpr(
            *columns, "0 AS block", "edge.x1 AS x", "edge.y1 AS y", "0D AS z"
        ).distinct()
    )


def _border_distances(
    points: DataFrame, zones: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return (lat, lon, zone_pos, zone_id, distance) for each zone with an edge within ``radius_m`` of a point."""
    margin_y = f"{(radius_m + MILLIMETRE) / geometry.METRES_PER_DEGREE}D"
    margin_x = f"least({margin_y} / cos(radians(least(greatest(abs(y1), abs(y2)) + {margin_y}, 90))), 360)"
    edges = zones.select("zone_pos", "zone_id", F.inline(geometry.edges()))
    index = BoxIndex(
        edges.withColumn("box", geometry.edge_bounding_box(margin_x, margin_y)), by
    )
    candidates = index.containing(points).withColumn(
        "distance", geometry.edge_distance_m()
    )
    by_zone = candidates.filter(F.col("distance") <= radius_m).groupBy(
        "lat", "lon", "zone_pos", "zone_id"
    )
    return by_zone.agg(F.min("distance").alias("distance"))


def _reported_distance_sql(distance: str) -> str:
    return f"if({distance} < {MILLIMETRE}D, 0D, {distance}) AS distance_m"
