"""Plans that load and validate the electoral section layer and run spatial joins against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.plans.inputs import load_previous_layer
from geopadron.scaling.lineage import ensure_parallelism
from geopadron.sources.archives import restore_zone_files
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.geojson import locate_features, read_zones
from geopadron.sources.tables import read_table
from geopadron.spatial import overlay, reprojection, validation
from geopadron.spatial.borders import add_nearest_zone
from geopadron.spatial.repair import repair_layer
from geopadron.spatial.zones import ZoneIndex, point_in_zone


def load_zone_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the source GeoJSON files into a single lon/lat layer and return a summary of each geometry."""
    folder = restore_zone_files(read_table(spark, data_dir, "zone_files"))
    parsed = read_zones(spark, folder.path, delivery_log=folder.log)
    with OutputFolder.at(spark, output, "zones").commit() as commit:
        layer, _ = commit.write_all(zones=parsed.zones, rejected=parsed.rejected)
    return layer.withColumns(
        {"vertices": geometry.vertex_count(), "box": geometry.bounding_box()}
    ).selectExpr(
        "file_id",
        "feature_no",
        "zone_pos",
        "zone_id",
        "size(geometry) AS polygons",
        "size(flatten(geometry)) AS rings",
        "vertices",
        "box.west AS min_lon",
        "box.south AS min_lat",
        "box.east AS max_lon",
        "box.north AS max_lat",
    )


def locate_zone_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each feature's position in its source file, using byte-range reads to handle files of any size."""
    folder = restore_zone_files(read_table(spark, data_dir, "zone_files"))
    return publish(
        locate_features(spark, folder.path, delivery_log=folder.log),
        output,
        "feature_catalogue",
    )


def reproject_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reproject the previous layer to lon/lat, write it and return one row per vertex."""
    reprojected = reprojection.reproject_zones(
        ensure_parallelism(read_table(spark, data_dir, "former_zones"), "former_pos")
    )
    with OutputFolder.at(spark, output, "former_zones").commit() as commit:
        layer = commit.write(
            "former_zones", reprojected.withColumnRenamed("crs", "source_crs")
        )
        commit.write(
            "unsupported",
            layer.filter("NOT supported").select("former_pos", "zone_id", "source_crs"),
        )
    return (
        layer.selectExpr("former_pos", "posexplode(geometry) AS (polygon_no, polygon)")
        .selectExpr(
            "former_pos", "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
        )
        .selectExpr(
            "former_pos",
            "polygon_no",
            "ring_no",
            "posexplode(ring) AS (vertex_no, vertex)",
        )
        .selectExpr(
            "former_pos",
            "polygon_no",
            "ring_no",
            "vertex_no",
            "vertex[0] AS lon",
            "vertex[1] AS lat",
        )
    )


def assign_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gazetteer entry the section that contains its point, or null if there is none."""
    assigned = point_in_zone(
        _read_gazetteer_points(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return assigned.select("gaz_id", "zone_pos", "seccion_electoral")


def ambiguous_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for entries that fall in multiple zones; rank 1 is the assigned zone."""
    index = ZoneIndex.of(read_table(spark, data_dir, "zones"), keep_copies=True)
    matches = index.matches(
        _read_gazetteer_points(spark, data_dir).filter(geometry.is_valid_point())
    ).drop("lat", "lon")
    window = Window.partitionBy("gaz_id")
    rank = F.row_number().over(window.orderBy("zone_pos"))
    count = F.count("*").over(window).cast("int")
    return matches.withColumns({"match_rank": rank, "matches": count}).filter(
        "matches > 1"
    )


def nearest_section(
    spark: SparkSession, data_dir: str, reach_m: float = 250.0
) -> DataFrame:
    """Find the nearest section for entries on a boundary, in a gap or just outside the layer."""
    zones = read_table(spark, data_dir, "zones")
    assigned = point_in_zone(
        _read_gazetteer_points(spark, data_dir).filter(geometry.is_valid_point()), zones
    )
    unmatched = assigned.filter("zone_pos IS NULL").select("gaz_id", "lat", "lon")
    return add_nearest_zone(unmatched, zones, reach_m).select(
        "gaz_id", "zone_pos", "zone_id", "distance_m"
    )


def validate_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every geometry and quarantine the invalid ones with their failure reasons."""
    validated = validation.validate_zones(_read_zone_layer(spark, data_dir))
    publish(validation.filter_defective_zones(validated), output, "quarantine")
    return validated.select("zone_pos", "vertices", *validation.DEFECTS, "sound")


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping sections and measure how much of each the overlap covers."""
    return overlay.find_zone_overlaps(_read_zone_layer(spark, data_dir))


def section_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an area-weighted crosswalk for reallocating figures from former to current sections."""
    return publish(
        overlay.compute_area_weights(
            load_previous_layer(spark, data_dir), _read_zone_layer(spark, data_dir)
        ),
        output,
        "crosswalk",
    )


def repair_zone_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the layer to cover the territory without gaps or overlaps, and write it with a per-zone change log."""
    zones = _read_zone_layer(spark, data_dir)
    layer = repair_layer(zones, read_table(spark, data_dir, "territory"))
    with OutputFolder.at(spark, output, "zones").commit() as commit:
        repaired = commit.write("zones", layer.zones)
        before = zones.select(
            "zone_pos", "zone_id", geometry.ground_area_km2().alias("km2_before")
        )
        after = repaired.select(
            "zone_pos", geometry.ground_area_km2().alias("km2_after")
        )
        commit.write(
            "changes",
            before.join(after, "zone_pos", "left").join(
                layer.dropped, "zone_pos", "left"
            ),
        )
    return repaired


def _read_gazetteer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer").select("gaz_id", "lat", "lon")


def _read_zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "zones"), "zone_pos")
