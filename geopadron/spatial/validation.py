"""Geometry and ID validation for a zone layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.functions.geometry import orientation_sql
from geopadron.scaling.joins import skew_join
from geopadron.spatial.grid import find_intersecting_pairs

DEFECTS = (
    "missing_id",
    "repeated_id",
    "no_geometry",
    "open_ring",
    "short_ring",
    "self_crossing",
)

_OPEN_RING = "exists(flatten(geometry), ring -> get(ring, 0) != get(ring, size(ring) - 1)) IS TRUE"
_SHORT_RING = """exists(flatten(geometry), ring -> size(ring) < 3 OR exists(
    array(array_remove(ring, ring[0])), rest -> size(rest) = 0 OR array_min(rest) = array_max(rest))) IS TRUE"""


def crossing_sql(edge: str, other: str) -> str:
    """Build SQL for the fraction along struct ``edge`` at which ``other`` crosses it, or null if they do not cross.

    Touching at a vertex and collinear overlap do not count as crossings.
    """
    start = orientation_sql(other, f"{edge}.x1", f"{edge}.y1")
    end = orientation_sql(other, f"{edge}.x2", f"{edge}.y2")
    other_start = orientation_sql(edge, f"{other}.x1", f"{other}.y1")
    other_end = orientation_sql(edge, f"{other}.x2", f"{other}.y2")
    crosses = f"sign({start}) * sign({end}) < 0 AND sign({other_start}) * sign({other_end}) < 0"
    return f"if({crosses}, try_divide({start}, {start} - {end}), NULL)"


def find_candidate_edge_pairs(zones: DataFrame) -> DataFrame:
    """Return (zone_pos, edge, other) for each pair of edges in the same shape whose bounding boxes intersect.

    Each edge is indexed at a grid level matching its size, so fine detail in a large shape costs no extra.
    """
    edges = zones.select("zone_pos", F.explode(geometry.edges()).alias("edge")).select(
        "*", "edge.*"
    )
    edge_boxes = edges.filter("x1 != x2 OR y1 != y2").select(
        "zone_pos", "edge", geometry.edge_bounding_box().alias("box")
    )
    return find_intersecting_pairs(edge_boxes, "edge", by=["zone_pos"]).selectExpr(
        "zone_pos", "small.edge", "large.edge AS other"
    )


def find_self_crossings(zones: DataFrame) -> DataFrame:
    """Return (zone_pos, x) for each point where two edges of a shape cross; the result may contain duplicates."""
    edge_pairs = find_candidate_edge_pairs(zones).selectExpr(
        "zone_pos", "edge", f"{crossing_sql('edge', 'other')} AS share"
    )
    return edge_pairs.filter("share IS NOT NULL").selectExpr(
        "zone_pos", "edge.x1 + share * (edge.x2 - edge.x1) AS x"
    )


def filter_sound_zones(zones: DataFrame) -> DataFrame:
    """Return the rows of a layer that ``validate_zones`` flags as ``sound``."""
    return _check_shapes(zones).filter("sound").select(*zones.columns)


def validate_zones(zones: DataFrame) -> DataFrame:
    """Add a vertex count, a flag for each of ``DEFECTS`` and a ``sound`` flag to each zone.

    A shape is sound if its area is well defined: it has vertices, no ring with fewer than three
    distinct vertices, and no crossing edges.
    """
    duplicate_ids = (
        zones.filter("zone_id != ''").groupBy("zone_id").count().filter("count > 1")
    )
    flagged = skew_join(
        _check_shapes(zones),
        duplicate_ids.selectExpr("zone_id", "true AS repeated_id"),
        "zone_id",
        "left",
    )
    id_flags = {
        "missing_id": F.expr("coalesce(zone_id, '') = ''"),
        "repeated_id": F.expr("repeated_id IS TRUE"),
    }
    return flagged.withColumns(id_flags).select(
        *zones.columns, "vertices", *DEFECTS, "sound"
    )


def filter_defective_zones(validated_zones: DataFrame) -> DataFrame:
    """Return the shapes of a validated layer that have any defect, with the defect names in ``reasons``."""
    reasons = F.concat_ws(",", *(F.when(F.col(defect), defect) for defect in DEFECTS))
    return (
        validated_zones.withColumn("reasons", reasons)
        .filter("reasons != ''")
        .drop(*DEFECTS)
    )


def _check_shapes(zones: DataFrame) -> DataFrame:
    self_crossing_zones = (
        find_self_crossings(zones)
        .selectExpr("zone_pos", "true AS self_crossing")
        .distinct()
    )
    flags = {
        "vertices": geometry.vertex_count(),
        "no_geometry": geometry.vertex_count() == 0,
        "open_ring": F.expr(_OPEN_RING),
        "short_ring": F.expr(_SHORT_RING),
        "self_crossing": F.expr("self_crossing IS TRUE"),
    }
    flagged = skew_join(zones, self_crossing_zones, "zone_pos", "left").withColumns(
        flags
    )
    return flagged.withColumn(
        "sound", F.expr("NOT (no_geometry OR short_ring OR self_crossing)")
    )
