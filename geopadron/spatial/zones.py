"""Point-in-polygon join.

A layer has columns zone_pos (unique; the lowest takes precedence where shapes overlap), zone_id and geometry.
A point is inside a shape by the even-odd rule over all its rings; borders and holes are outside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.scaling.joins import skew_join, size_aware_join
from geopadron.scaling.lineage import evaluated_once, materialize_with_metrics
from geopadron.scaling.windows import first_rows
from geopadron.schema import quoted, require_columns
from geopadron.spatial.grid import BoxIndex

LAYER_COLUMNS = ("zone_pos", "zone_id", "geometry")
# Band height as a multiple of the shape's mean edge height; keeps the index only slightly larger than the layer.
EDGES_PER_BAND = 4


class ZoneIndex:
    """Spatial index over a zone layer for point-in-polygon lookups; build it once and reuse it.

    Candidate shapes are found by bounding box. Each shape is split into horizontal bands of a few
    edges, and a point is tested only against its own band, however many vertices the shape has.
    """

    def __init__(self, edges: DataFrame):
        """Index (zone_pos, zone_id, box, mean_rise, edge) rows; box and mean_rise describe the whole shape."""
        with_band_height = edges.withColumn(
            "band_height", F.expr(f"greatest({EDGES_PER_BAND} * mean_rise, 1e-12)")
        )
        spanned_bands = f"explode(sequence({_band_index_sql('least(edge.y1, edge.y2)')}, {_band_index_sql('greatest(edge.y1, edge.y2)')}))"
        self._bands = materialize_with_metrics(
            with_band_height.withColumn("band", F.expr(spanned_bands))
            .groupBy(
                "zone_pos",
                "band",
                F.struct("zone_id", "box", "band_height").alias("shape"),
            )
            .agg(F.collect_list("edge").alias("edges"))
        )
        self._boxes = BoxIndex(
            self._bands.frame.filter("band = 0").select("zone_pos", "shape.*")
        )

    @classmethod
    def of(cls, zones: DataFrame, keep_copies: bool = False) -> ZoneIndex:
        """Index a layer. Shapes are deduplicated unless ``keep_copies``, as points are assigned to the first copy."""
        require_columns(zones.columns, LAYER_COLUMNS, "the zone layer")
        shapes = (zones if keep_copies else deduplicate_shapes(zones)).select(
            *LAYER_COLUMNS
        )
        with_edges = shapes.withColumns(
            {"box": geometry.bounding_box(), "edges": geometry.edges()}
        )
        mean_rise = "try_divide(aggregate(edges, 0D, (total, edge) -> total + abs(edge.y2 - edge.y1)), size(edges))"
        with_edges = evaluated_once(with_edges.drop("geometry")).withColumn(
            "mean_rise", F.expr(mean_rise)
        )
        return cls(with_edges.withColumn("edge", F.explode("edges")))

    def matches(
        self, points: DataFrame, lat: str = "lat", lon: str = "lon"
    ) -> DataFrame:
        """Join each point to the zone_pos and zone_id of every shape that contains it."""
        candidates = self._boxes.containing(points, lon, lat).selectExpr(
            *points.columns, "zone_pos", f"{_band_index_sql(lat)} AS band"
        )
        joined = size_aware_join(
            candidates, self._bands, ["zone_pos", "band"], unique=True
        )
        return joined.filter(geometry.is_strictly_inside("edges", lon, lat)).select(
            *points.columns, "zone_pos", "shape.zone_id"
        )

    def place(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Assign zones to checkpointed rows with a unique ``key``; like ``point_in_zone`` without the join back."""
        matches = self.matches(df.filter(geometry.is_valid_point())).withColumnRenamed(
            "zone_id", "seccion_electoral"
        )
        return keep_first_zone(union_unlocated(matches, df), key)


def deduplicate_shapes(zones: DataFrame) -> DataFrame:
    """Keep the first of each set of identical shapes, compared by a 96-bit hash rather than vertex by vertex."""
    ring_sizes = F.expr("transform(flatten(geometry), ring -> size(ring))")
    return first_rows(
        zones, [F.xxhash64("geometry", ring_sizes), F.hash("geometry")], ["zone_pos"]
    )


def with_point(
    df: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "point"
) -> DataFrame:
    """Add a ``struct<lon, lat>`` column; null where the coordinates are missing, NaN or out of range."""
    point = F.expr(f"struct(double({lon}) AS lon, double({lat}) AS lat)")
    return df.withColumn(out, F.when(geometry.is_valid_point(lat, lon), point))


def keep_first_zone(matches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the match with the lowest zone_pos for each ``key``, falling back to its unmatched row."""
    return first_rows(matches, key, [F.asc_nulls_last("zone_pos")])


def union_unlocated(located: DataFrame, unlocated: DataFrame) -> DataFrame:
    """Append the rows that skipped the spatial join, with null in the columns it added."""
    return located.unionByName(unlocated, allowMissingColumns=True)


def point_in_zone(
    df: DataFrame,
    zones: DataFrame | ZoneIndex,
    lat: str = "lat",
    lon: str = "lon",
    out: str = "seccion_electoral",
    position: str = "zone_pos",
) -> DataFrame:
    """Add the ID (``out``) and layer position (``position``) of the first shape containing each row's point.

    Every input row appears exactly once; both columns are null if the point is invalid or unmatched. Each
    distinct point is tested once, and rows without a valid point are not shuffled. The input is read more
    than once, so pass a scan or a checkpoint.
    """
    index = zones if isinstance(zones, ZoneIndex) else ZoneIndex.of(zones)
    base = df.drop(out, position)
    with_points = with_point(base, lat, lon, "_point")
    located = with_points.filter("_point IS NOT NULL")
    matches = index.matches(located.select("_point.*").distinct())
    zone_lookup = keep_first_zone(matches, ["lon", "lat"]).selectExpr(
        "struct(lon, lat) AS _point",
        f"zone_pos AS {quoted(position)}",
        f"zone_id AS {quoted(out)}",
    )
    with_zones = union_unlocated(
        skew_join(located, zone_lookup, "_point", "left"),
        with_points.filter("_point IS NULL"),
    )
    return with_zones.selectExpr(*map(quoted, [*base.columns, position, out]))


def _band_index_sql(latitude: str) -> str:
    return f"floor(({latitude} - box.south) / band_height)"
