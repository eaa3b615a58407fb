"""Rebuild a zone layer so that it covers its territory without gaps or overlaps.

1. Split all edges wherever they cross or touch (noding), so that segments meet only at their endpoints.
2. Test a probe point on each side of every segment to find the zone that owns that side.
   The first zone with a section number takes precedence, so points already in a section stay in it.
3. Merge each unassigned patch into the zone with the longest shared border, or the nearest zone for an island.
   Lengths and distances are measured in the lon/lat plane, and ties go to the first zone.
4. Chain the segments between different owners into each zone's new rings.

An area is unassigned if it is covered only by the territory or by a shape without a section number. If no
territory boundary is given, the territory is the whole area that the layer covers or encloses.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.functions.geometry import orientation_sql
from geopadron.scaling.components import connected_components
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.spatial.borders import find_nearest_boundaries
from geopadron.spatial.grid import find_intersecting_pairs
from geopadron.spatial.validation import crossing_sql
from geopadron.spatial.zones import ZoneIndex, deduplicate_shapes

# Vertices are snapped to a grid of about 0.1 mm, so that a crossing has the same coordinates in every shape.
SNAP_GRID_SIZE = 2.0**-30
PROBE_OFFSET = SNAP_GRID_SIZE / 256
# Lengths and distances within 1e-9 degrees count as tied; the extra margin absorbs endpoint snapping error.
TIE_TOLERANCE = 1e-9 + 3 * SNAP_GRID_SIZE
# Sentinel owner for unassigned areas; sorts after every zone.
UNASSIGNED = 2**63 - 1

Point = tuple[float, float]

_LENGTH = "hypot(edge.x2 - edge.x1, edge.y2 - edge.y1)"
_REVERSED = "struct(edge.x2 AS x1, edge.y2 AS y1, edge.x1 AS x2, edge.y1 AS y2)"


@dataclass(frozen=True)
class RepairedLayer:
    """``zones`` has zone_pos, zone_id and geometry; ``dropped`` has zone_pos and reason for all other shapes."""

    zones: DataFrame
    dropped: DataFrame


def repair_layer(zones: DataFrame, territory: DataFrame | None = None) -> RepairedLayer:
    """Rebuild the layer without overlaps, gaps, invalid rings or unnumbered shapes.

    ``territory`` is a table of shapes. Zones are not clipped to it, and its holes, such as lakes,
    are not filled. Exterior rings run anticlockwise and holes clockwise.
    """
    # The rank prevents key collisions between numbered zones, unnumbered shapes and territory shapes.
    shapes = deduplicate_shapes(zones.where("zone_id != ''")).selectExpr(
        "struct(0 AS rank, zone_pos)", "geometry"
    )
    unnumbered = zones.where("coalesce(zone_id, '') = ''")
    shapes = shapes.union(
        unnumbered.selectExpr("struct(1 AS rank, zone_pos)", "geometry")
    )
    if territory is not None:
        territory_shapes = territory.selectExpr(
            "struct(2 AS rank, xxhash64(to_json(geometry)) AS zone_pos) AS piece",
            "geometry",
        )
        shapes = shapes.union(territory_shapes.dropDuplicates(["piece"]))
    edges, failed_shapes = _split_at_intersections(
        _snapped_edges(shapes.toDF("zone_pos", "geometry"))
    )

    half_edges = _assign_edge_owners(edges)
    half_edges = materialize(
        _assign_patches_to_zones(
            half_edges if territory is not None else _mark_enclosed_gaps(half_edges)
        )
    )
    borders = half_edges.where(
        "owner IS NOT NULL AND NOT owner <=> neighbour"
    ).selectExpr("owner AS zone_pos", "edge.*")
    rebuilt = borders.groupBy("zone_pos").applyInPandas(
        _assemble_polygons, f"zone_pos long, geometry {geometry.GEOMETRY_TYPE}"
    )
    results = materialize(
        zones.select("zone_pos", "zone_id").join(rebuilt, "zone_pos", "left")
    )
    noding_errors = failed_shapes.where("zone_pos.rank = 0").selectExpr(
        "zone_pos.zone_pos", "'edges cannot be untangled' AS knot"
    )
    reason = "coalesce(knot, if(zone_id != '', 'keeps no ground', 'no section number')) AS reason"
    dropped = (
        results.where("geometry IS NULL")
        .join(noding_errors, "zone_pos", "left")
        .selectExpr("zone_pos", reason)
    )
    return RepairedLayer(results.where("geometry IS NOT NULL"), dropped)


def _snap_sql(coordinate: str) -> str:
    return f"rint(({coordinate}) / {SNAP_GRID_SIZE}) * {SNAP_GRID_SIZE} + 0D"


def _snapped_edges(zones: DataFrame) -> DataFrame:
    snapped = ", ".join(
        f"{_snap_sql(name)} AS {name}" for name in ("x1", "y1", "x2", "y2")
    )
    return zones.select("zone_pos", F.inline(geometry.edges())).selectExpr(
        "zone_pos", f"struct({snapped}) AS edge"
    )


def _split_at_intersections(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (zone_pos, edge) rows until no edge crosses another or passes through another's endpoint.

    Snapping a crossing shifts its edges slightly, which can create new intersections, so this iterates. If the
    same set of intersections recurs, the affected shapes are dropped and returned as the second DataFrame.
    """
    failed_shapes = edges.select("zone_pos").limit(0)
    seen_checksums = set()
    while True:
        edges = materialize(
            edges.where(f"{_LENGTH} > 0").selectExpr(
                "zone_pos", f"least(edge, {_REVERSED}) AS edge"
            )
        )
        split_points = materialize_with_metrics(
            _contacts(edges.select("edge").distinct()),
            checksum=F.expr("bit_xor(xxhash64(edge, stops))"),
        )
        if not split_points.rows:
            return edges, failed_shapes
        if split_points.metrics["checksum"] in seen_checksums:
            unconverged = materialize_with_metrics(
                skew_join(edges, split_points, "edge", "left_semi")
                .select("zone_pos")
                .distinct()
            )
            edges = skew_join(edges, unconverged, "zone_pos", "left_anti")
            failed_shapes = failed_shapes.union(unconverged.frame)
            continue
        seen_checksums.add(split_points.metrics["checksum"])
        interior_points = (
            "coalesce(transform(stops, stop -> struct(stop.x, stop.y)), array())"
        )
        path = f"concat(array(struct(edge.x1 x, edge.y1 y)), {interior_points}, array(struct(edge.x2 x, edge.y2 y)))"
        segments = """transform(slice(path, 2, size(path)), (next, i) ->
            struct(path[i].x AS x1, path[i].y AS y1, next.x AS x2, next.y AS y2))"""
        paths = skew_join(edges, split_points, "edge", "left").selectExpr(
            "zone_pos", f"{path} AS path"
        )
        edges = paths.selectExpr("zone_pos", f"explode({segments}) AS edge")


def _contacts(edges: DataFrame) -> DataFrame:
    """Return (edge, stops): the interior points of each edge where other edges end or cross, ordered along it."""

    def touch_point_sql(edge: str, other: str, endpoint: int) -> str:
        x = f"{other}.x{endpoint}"
        y = f"{other}.y{endpoint}"
        dx = f"({edge}.x2 - {edge}.x1)"
        dy = f"({edge}.y2 - {edge}.y1)"
        on_line = f"abs({orientation_sql(edge, x, y)}) <= {SNAP_GRID_SIZE / 2} * (abs({dx}) + abs({dy}))"
        from_start, from_end = (
            f"({x} - {edge}.x{i}) * {dx} + ({y} - {edge}.y{i}) * {dy}" for i in (1, 2)
        )
        return f"if({on_line} AND {from_start} > 0 AND {from_end} < 0, struct({edge} edge, {x} x, {y} y), NULL)"

    edge_boxes = edges.select("edge", "edge.*").select(
        "edge",
        geometry.edge_bounding_box(str(SNAP_GRID_SIZE), str(SNAP_GRID_SIZE)).alias(
            "box"
        ),
    )
    touch_points = ", ".join(
        touch_point_sql(edge, other, endpoint)
        for edge, other in ("ab", "ba")
        for endpoint in (1, 2)
    )
    crossing_coords = f"{_snap_sql('a.x1 + share * (a.x2 - a.x1)')} x, {_snap_sql('a.y1 + share * (a.y2 - a.y1)')} y"
    crossing_points = (
        f"array(struct(a edge, {crossing_coords}), struct(b edge, {crossing_coords}))"
    )
    sort_key = (
        "(x - edge.x1) * (edge.x2 - edge.x1) + (y - edge.y1) * (edge.y2 - edge.y1)"
    )
    return (
        find_intersecting_pairs(materialize(edge_boxes), "edge")
        .selectExpr("small.edge AS a", "large.edge AS b")
        .selectExpr(
            "*",
            f"array({touch_points}) AS touches",
            f"{crossing_sql('a', 'b')} AS share",
        )
        .selectExpr(
            f"inline(if(share IS NULL OR array_max(touches) IS NOT NULL, touches, {crossing_points}))"
        )
        .where("(x != edge.x1 OR y != edge.y1) AND (x != edge.x2 OR y != edge.y2)")
        .groupBy("edge")
        .agg(
            F.expr(
                f"sort_array(collect_set(struct({sort_key} AS along, x, y))) AS stops"
            )
        )
    )


def _build_edge_index(edges: DataFrame) -> ZoneIndex:
    """Build a ``ZoneIndex`` from (zone_pos, zone_id, edge) rows."""
    box = """struct(min(least(edge.x1, edge.x2)) west, min(least(edge.y1, edge.y2)) south,
                    max(greatest(edge.x1, edge.x2)) east, max(greatest(edge.y1, edge.y2)) north) AS box"""
    shape_stats = edges.groupBy("zone_pos").agg(
        F.expr(box), F.expr("avg(abs(edge.y2 - edge.y1)) AS mean_rise")
    )
    return ZoneIndex(skew_join(edges, shape_stats, "zone_pos"))


def _probe_points(half_edges: DataFrame) -> DataFrame:
    """Return a point offset slightly to the left of each half-edge's midpoint."""
    return half_edges.selectExpr(
        "edge",
        f"(edge.x1 + edge.x2) / 2 - {PROBE_OFFSET} * (edge.y2 - edge.y1) / {_LENGTH} AS lon",
        f"(edge.y1 + edge.y2) / 2 + {PROBE_OFFSET} * (edge.x2 - edge.x1) / {_LENGTH} AS lat",
    )


def _build_half_edges(left_owners: DataFrame) -> DataFrame:
    """Expand (edge, owner) rows, with the owner on the left, into (edge, owner, neighbour) in both directions."""
    half_edges = left_owners.selectExpr(
        f"inline(array(struct(edge, owner, NULL AS neighbour), struct({_REVERSED} edge, NULL owner, owner neighbour)))"
    )
    return half_edges.groupBy("edge").agg(
        F.min("owner").alias("owner"), F.min("neighbour").alias("neighbour")
    )


def _assign_edge_owners(edges: DataFrame) -> DataFrame:
    """Return (edge, owner, neighbour): the zones to the left and right of each half-edge."""
    half_edges = (
        edges.select("edge")
        .distinct()
        .selectExpr(f"explode(array(edge, {_REVERSED})) AS edge")
    )
    matches = _build_edge_index(edges.withColumn("zone_id", F.col("zone_pos"))).matches(
        materialize(_probe_points(half_edges))
    )
    left_owners = matches.selectExpr(
        "edge", f"if(zone_pos.rank = 0, zone_pos.zone_pos, {UNASSIGNED}) AS owner"
    )
    return materialize(_build_half_edges(left_owners))


def _find_enclosed_patches(gap_edges: DataFrame) -> DataFrame:
    """Return (edge, neighbour, patch) for the half-edges that bound an enclosed area owned by no zone."""
    # Taking the sharpest left turn at each vertex separates patches that touch only at that vertex.
    turn_angle = "pmod(atan2(edge.y1 - edge.y2, edge.x1 - edge.x2) - atan2(next.y2 - next.y1, next.x2 - next.x1), 2 * pi())"
    incoming = gap_edges.selectExpr("edge.x2 AS x", "edge.y2 AS y", "edge")
    outgoing = gap_edges.selectExpr("edge.x1 AS x", "edge.y1 AS y", "edge AS next")
    links = (
        skew_join(incoming, outgoing, ["x", "y"])
        .groupBy("edge")
        .agg(F.expr(f"min_by(next, {turn_angle})"))
    )
    rings = materialize(connected_components(links).toDF("edge", "ring"))

    # An anticlockwise ring is the exterior of a patch; a clockwise ring is a hole in it.
    area = F.expr(
        f"struct(sum({orientation_sql('edge', 'ring.x1', 'ring.y1')}) AS area, ring) AS zone_id"
    )
    exteriors = rings.groupBy("ring").agg(area).where("zone_id.area > 0")
    index = _build_edge_index(
        materialize(
            skew_join(rings, exteriors, "ring").selectExpr(
                "ring AS zone_pos", "zone_id", "edge"
            )
        )
    )
    innermost = (
        index.matches(_probe_points(gap_edges))
        .groupBy("edge")
        .agg(F.expr("min(zone_id).ring AS patch"))
    )
    return materialize(innermost.join(gap_edges.select("edge", "neighbour"), "edge"))


def _mark_enclosed_gaps(half_edges: DataFrame) -> DataFrame:
    """Mark areas that are enclosed by shapes but not covered by any as ``UNASSIGNED``."""
    gaps = _find_enclosed_patches(half_edges.where("owner IS NULL")).selectExpr(
        "edge", f"{UNASSIGNED} AS owner"
    )
    return materialize(
        _build_half_edges(
            half_edges.where("owner IS NOT NULL").select("edge", "owner").union(gaps)
        )
    )


def _assign_patches_to_zones(half_edges: DataFrame) -> DataFrame:
    """Assign each unassigned patch to the zone with the longest shared border, falling back to the nearest zone."""
    assigned_edges = half_edges.where(f"owner < {UNASSIGNED}")
    patch_edges = _find_enclosed_patches(
        half_edges.where(f"owner = {UNASSIGNED} AND NOT owner <=> neighbour")
    )
    shared_borders = patch_edges.where("neighbour IS NOT NULL").groupBy(
        "patch", F.col("neighbour").alias("owner")
    )
    patch_owners = materialize(
        _select_min_cost_owner(shared_borders.agg(F.expr(f"-sum({_LENGTH}) AS cost")))
    )
    island_edges = materialize_with_metrics(
        skew_join(patch_edges, patch_owners, "patch", "left_anti").selectExpr(
            "patch AS query", "edge"
        )
    )
    if island_edges.rows:
        borders = assigned_edges.where("NOT owner <=> neighbour").selectExpr(
            "owner AS target", "edge"
        )
        patch_owners = patch_owners.union(
            _select_min_cost_owner(
                find_nearest_boundaries(
                    island_edges.frame, borders, TIE_TOLERANCE
                ).toDF("patch", "owner", "cost")
            )
        )
    return _build_half_edges(
        assigned_edges.select("edge", "owner").union(
            skew_join(patch_edges, patch_owners, "patch").select("edge", "owner")
        )
    )


def _select_min_cost_owner(candidates: DataFrame) -> DataFrame:
    """Select each patch's lowest-cost owner from (patch, owner, cost) rows; ties go to the first zone."""
    candidates = materialize(candidates)
    with_min_cost = skew_join(
        candidates,
        candidates.groupBy("patch").agg(F.min("cost").alias("least")),
        "patch",
    )
    return (
        with_min_cost.where(F.col("cost") <= F.col("least") + TIE_TOLERANCE)
        .groupBy("patch")
        .agg(F.min("owner").alias("owner"))
    )


def _assemble_polygons(borders: pd.DataFrame) -> pd.DataFrame:
    """Chain the directed border segments of one zone into polygons."""
    rings = [
        np.array(ring)
        for ring in _trace_rings(borders[["x1", "y1", "x2", "y2"]].to_numpy().tolist())
    ]
    exteriors = sorted(
        (ring for ring in rings if _signed_area(ring) > 0), key=_signed_area
    )
    polygons = [[exterior] for exterior in exteriors]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        next(
            polygon
            for polygon in polygons
            if _contains_point(polygon[0], hole[:2].mean(axis=0))
        ).append(hole)
    multipolygon = [
        [ring.tolist() for ring in polygon] for polygon in reversed(polygons)
    ]
    return pd.DataFrame(
        {"zone_pos": borders["zone_pos"][:1], "geometry": [multipolygon]}
    )


def _trace_rings(segments: list[list[float]]) -> list[list[Point]]:
    """Traverse segments, taking the sharpest left turn, and close a ring whenever a vertex is revisited."""
    adjacency: dict[Point, list[Point]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(segments):
        adjacency[x1, y1].append((x2, y2))

    def angle(start: Point, end: Point) -> float:
        return math.atan2(end[1] - start[1], end[0] - start[0])

    rings = []
    for start in list(adjacency):
        path, path_index = [start], {start: 0}
        while successors := adjacency[current := path[-1]]:
            reverse_angle = angle(current, path[-2]) if len(path) > 1 else 0.0
            next_vertex = min(
                successors,
                key=lambda end: (reverse_angle - angle(current, end)) % math.tau,
            )
            successors.remove(next_vertex)
            if next_vertex in path_index:
                rings.append([*path[path_index[next_vertex] :], next_vertex])
                while path[-1] != next_vertex:
                    del path_index[path.pop()]
            else:
                path_index[next_vertex] = len(path)
                path.append(next_vertex)
    return rings


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    straddles = (y[:-1] > 0) != (y[1:] > 0)
    return bool(
        (straddles & ((x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1]))).sum() % 2
    )
