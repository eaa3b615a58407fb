"""Exact intersection areas between shapes, in the lon/lat plane.

Each shape is decomposed into trapezoids at the longitude of every vertex. The intersection area of
two shapes is the sum over their trapezoid pairs, which has a closed form, so no polygon clipping is
needed and shared borders or touching corners need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.session import run_concurrently, task_count
from geopadron.spatial.grid import join_boxes_by_level, find_intersecting_pairs
from geopadron.spatial.validation import find_self_crossings, filter_sound_zones

# About a square millimetre, in square degrees; anything less is floating-point noise.
AREA_EPSILON = 1e-16


def find_zone_overlaps(zones: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return (pos_a, pos_b, share_a, share_b) for sound zones overlapping by more than ``min_share`` of the smaller."""
    shapes = _prepare_shapes(
        filter_sound_zones(zones).selectExpr(
            "zone_pos AS shape", "geometry", "array() AS cuts"
        )
    )
    overlaps = _compute_overlap_shares(
        shapes, lambda: find_intersecting_pairs(_select_bounds(shapes), "shape")
    )
    return overlaps.filter(F.greatest("share_a", "share_b") > min_share).toDF(
        "pos_a", "pos_b", "share_a", "share_b"
    )


def compute_area_weights(
    former: DataFrame, current: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return (former_pos, zone_pos, share): the fraction of each former zone's area in each sound current zone.

    Both layers are in degrees and keyed by zone_pos. Shares below ``min_share`` are dropped because
    they are slivers from digitising differences rather than real boundary changes.
    """
    crossing_lons = (
        find_self_crossings(former)
        .groupBy("zone_pos")
        .agg(F.collect_set("x").alias("cuts"))
    )
    old = former.join(crossing_lons, "zone_pos", "left").selectExpr(
        "struct(0 AS layer, zone_pos) AS shape",
        "geometry",
        "coalesce(cuts, array()) AS cuts",
    )
    new = filter_sound_zones(current).selectExpr(
        "struct(1 AS layer, zone_pos) AS shape", "geometry", "array() AS cuts"
    )
    shapes = _prepare_shapes(old.unionByName(new))
    old, new = (
        _select_bounds(shapes.filter(f"shape.layer = {layer}")) for layer in (0, 1)
    )
    overlaps = _compute_overlap_shares(
        shapes,
        lambda: join_boxes_by_level(old, new, "true").union(
            join_boxes_by_level(new, old, "false")
        ),
    )
    weights = overlaps.filter(F.col("share_a") >= min_share)
    return weights.selectExpr(
        "a.zone_pos AS former_pos", "b.zone_pos", "share_a AS share"
    )


def _prepare_shapes(shapes: DataFrame) -> DataFrame:
    """Add each shape's bounding box and a vertical strip width that gives a few vertices per strip."""
    with_bounds = shapes.withColumns(
        {"box": geometry.bounding_box(), "vertices": geometry.vertex_count()}
    )
    nonzero_width = with_bounds.filter("box.east > box.west")
    return materialize(
        nonzero_width.withColumn(
            "strip_width", F.expr("(box.east - box.west) / ceil(vertices / 3)")
        )
    )


def _select_bounds(shapes: DataFrame) -> DataFrame:
    return shapes.select("shape", "box", "strip_width")


def _strip_index_sql(x: str, prefix: str = "") -> str:
    return f"floor(({x} - {prefix}box.west) / {prefix}strip_width)"


def _decompose_into_trapezoids(shapes: DataFrame) -> DataFrame:
    """Return (shape, first_strip, last_strip, piece): trapezoids that tile the even-odd region of each shape.

    No edges end or cross within a slab, so when sorted by latitude they pair up as lower and upper bounds.
    """
    longitudes = "transform(flatten(flatten(geometry)), vertex -> vertex[0])"
    slabs = (
        shapes.selectExpr("*", f"sort_array(array_union({longitudes}, cuts)) AS xs")
        .selectExpr(
            "*",
            "inline(arrays_zip(slice(xs, 1, size(xs) - 1), slice(xs, 2, size(xs)))) AS (west, east)",
        )
        .selectExpr(
            "shape",
            "west",
            "east",
            f"{_strip_index_sql('west')} AS strip",
            f"{_strip_index_sql('east')} AS last_strip",
        )
    )
    edges = shapes.select(
        "shape", "box", "strip_width", F.inline(geometry.edges())
    ).filter("x1 != x2")
    edges = edges.selectExpr(
        "shape",
        "x1",
        "y1",
        "x2",
        "y2",
        f"explode(sequence({_strip_index_sql('x1')}, {_strip_index_sql('x2')})) AS strip",
    )
    latitudes = ", ".join(
        f"y1 + (y2 - y1) * try_divide({side} - x1, x2 - x1) AS {side}"
        for side in ("west", "east")
    )
    slab_edges = (
        slabs.join(edges.hint("merge"), ["shape", "strip"])
        .filter("least(x1, x2) <= west AND east <= greatest(x1, x2)")
        .selectExpr(
            "shape",
            "strip",
            "last_strip",
            "west",
            "east",
            f"struct({latitudes}) AS bottom",
        )
    )
    slab_window = Window.partitionBy("shape", "strip", "west").orderBy(
        F.expr("bottom.west + bottom.east")
    )
    paired = slab_edges.repartition(
        task_count(shapes.sparkSession), "shape", "strip"
    ).withColumns(
        {
            "place": F.row_number().over(slab_window),
            "top": F.lead("bottom").over(slab_window),
        }
    )
    return paired.filter("place % 2 = 1").selectExpr(
        "shape",
        "strip AS first_strip",
        "last_strip",
        "struct(west, east, bottom, top) AS piece",
    )


def _compute_overlap_shares(
    shapes: DataFrame, find_pairs: Callable[[], DataFrame]
) -> DataFrame:
    """Return (a, b, share_a, share_b) with a < b for candidate pairs; the smaller shape probes the larger's strips."""
    trapezoids, pairs = run_concurrently(
        shapes.sparkSession,
        lambda: materialize(_decompose_into_trapezoids(shapes)),
        lambda: materialize_with_metrics(
            find_pairs().selectExpr("small.shape", "large")
        ),
    )
    west = "greatest(piece.west, large.box.west)"
    east = "least(piece.east, large.box.east)"
    intersects_box = f"""{west} < {east} AND least(piece.bottom.west, piece.bottom.east) < large.box.north
        AND greatest(piece.top.west, piece.top.east) > large.box.south"""
    probes = (
        skew_join(trapezoids, pairs, "shape")
        .filter(intersects_box)
        .selectExpr(
            "shape AS guest",
            "piece AS p",
            "large.shape",
            f"{_strip_index_sql(west, 'large.')} AS entry_strip",
            f"explode(sequence({_strip_index_sql(west, 'large.')}, {_strip_index_sql(east, 'large.')})) AS strip",
        )
    )
    strips = trapezoids.selectExpr(
        "shape",
        "piece AS q",
        "first_strip",
        "explode(sequence(first_strip, last_strip)) AS strip",
    )
    trapezoid_pairs = (
        skew_join(probes, strips, ["shape", "strip"], many_to_many=True)
        .selectExpr(
            "*", "greatest(p.west, q.west) AS west", "least(p.east, q.east) AS east"
        )
        .filter("strip = greatest(entry_strip, first_strip) AND west < east")
    )
    pair_keys = F.least("guest", "shape").alias("a"), F.greatest(
        "guest", "shape"
    ).alias("b")
    overlaps = materialize(
        _with_intersection_area(trapezoid_pairs)
        .groupBy(*pair_keys)
        .agg(F.sum("common").alias("common"))
    )
    area = F.expr(
        "sum((east - west) * (top.west - bottom.west + (top.east - bottom.east)) / 2) AS area"
    )
    areas = materialize_with_metrics(
        trapezoids.select("shape", "piece.*")
        .groupBy("shape")
        .agg(area)
        .filter(F.col("area") > AREA_EPSILON)
    )
    for side in "ab":
        overlaps = skew_join(
            overlaps, replace(areas, frame=areas.frame.toDF(side, f"area_{side}")), side
        )
    return overlaps.selectExpr(
        "a", "b", *(f"least(common / area_{side}, 1) AS share_{side}" for side in "ab")
    )


def _with_intersection_area(trapezoid_pairs: DataFrame) -> DataFrame:
    """Add the intersection area of trapezoids p and q between the longitudes west and east.

    Two intervals overlap by (|top - bottom'| + |bottom - top'| - |top - top'| - |bottom - bottom'|) / 2,
    and each of these differences is linear in longitude.
    """

    def latitude_sql(trapezoid: str, edge: str, x: str) -> str:
        fraction = f"(({x} - {trapezoid}.west) / ({trapezoid}.east - {trapezoid}.west))"
        return f"({trapezoid}.{edge}.west + ({trapezoid}.{edge}.east - {trapezoid}.{edge}.west) * {fraction})"

    diffs, terms = [], []
    for p_edge, q_edge in (
        ("top", "bottom"),
        ("bottom", "top"),
        ("top", "top"),
        ("bottom", "bottom"),
    ):
        start, end = (f"{p_edge}_{q_edge}_{x}" for x in ("west", "east"))
        diffs += [
            f"{latitude_sql('p', p_edge, x)} - {latitude_sql('q', q_edge, x)} AS {p_edge}_{q_edge}_{x}"
            for x in ("west", "east")
        ]
        sign_change_term = f"({start} * {start} + {end} * {end}) / abs({start} - {end})"
        terms.append(
            f"{'-' if p_edge == q_edge else '+'} if({start} * {end} < 0, {sign_change_term}, abs({start} + {end}))"
        )
    return trapezoid_pairs.selectExpr("*", *diffs).selectExpr(
        "*", f"(east - west) * ({' '.join(terms)}) / 4 AS common"
    )
