"""Read and write section layers as GeoJSON."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.functions.geometry import GEOMETRY_TYPE
from geopadron.functions.projections import COORDINATE_SYSTEMS, WGS84, Projection
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import with_window_columns
from geopadron.schema import quoted
from geopadron.session import task_count
from geopadron.sources.files import list_files, open_files, write_files
from geopadron.sources.json_ranges import build_file_outlines, read_segments
from geopadron.spatial.reprojection import reproject_zones

SUFFIX = ".geojson"
ID_PROPERTY = "SECCION"
FEATURES_PER_FILE = 500
RANGE_BYTES = 16 << 20

_COLLECTION_SCHEMA = "struct<type: string, crs: string, features: array<string>>"
_INCOMPLETE_REASON = "not a complete GeoJSON FeatureCollection"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


@dataclass(frozen=True)
class ZoneDelivery:
    """The zones and rejected records parsed from a set of GeoJSON files.

    ``zones`` has zone_pos, zone_id, geometry in WGS 84, file_id, file_path and feature_no.
    ``rejected`` has file_id, file_path, feature_no (null if the whole file was rejected) and reason.
    """

    zones: DataFrame
    rejected: DataFrame


def read_zones(
    spark: SparkSession,
    path: str,
    id_property: str = ID_PROPERTY,
    crs: str = WGS84,
    delivery_log: DataFrame | None = None,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
    range_bytes: int = RANGE_BYTES,
) -> ZoneDelivery:
    """Load one GeoJSON FeatureCollection, or all those under a folder, as a single layer.

    ``crs`` is assumed for files that name no coordinate system. A delivery log (stored_as, file_id,
    file_path) tells the id and original path of a stored file; without one its own path is used.
    A file of more than ``range_bytes`` is read by many tasks, with the same result.
    """

    def read_whole_files(listing: MeasuredDataFrame) -> DataFrame:
        geojson_df = open_files(listing, path).selectExpr(
            "file_path", "nvl(string(file_bytes), '') AS geojson"
        )
        return _explode_features(_with_file_ids(geojson_df, delivery_log), crs, systems)

    listing = list_files(spark, path, SUFFIX)
    if listing.metrics["largest"] <= range_bytes:
        return _load_features(read_whole_files(listing), id_property, systems)
    is_small = F.col("size") <= range_bytes
    small_files, large_files = (
        materialize_with_metrics(listing.frame.filter(predicate), size=F.sum("size"))
        for predicate in (is_small, ~is_small)
    )
    range_features_df = _read_features_by_range(
        large_files, path, range_bytes, delivery_log, crs, systems
    ).drop("first_byte", "bytes")
    return _load_features(
        read_whole_files(small_files).unionByName(range_features_df),
        id_property,
        systems,
    )


def locate_features(
    spark: SparkSession,
    path: str,
    id_property: str = ID_PROPERTY,
    delivery_log: DataFrame | None = None,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return (file_id, file_path, feature_no, zone_id, shape_type, first_byte, bytes) for each feature in valid files.

    This byte-offset index lets callers fetch one section, exactly as delivered, from a file of any size.
    """
    features_df = _read_features_by_range(
        list_files(spark, path, SUFFIX), path, range_bytes, delivery_log, WGS84, systems
    )
    return _parse_features(features_df.filter("reason IS NULL"), id_property).select(
        "file_id",
        "file_path",
        "feature_no",
        "zone_id",
        "shape_type",
        "first_byte",
        "bytes",
    )


def parse_zone_files(
    geojson_df: DataFrame,
    id_property: str = ID_PROPERTY,
    crs: str = WGS84,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
) -> ZoneDelivery:
    """Parse rows (file_id, file_path, geojson) into zones, numbered by path, file id and position in the file."""
    return _load_features(
        _explode_features(geojson_df, crs, systems), id_property, systems
    )


def read_zone_lines(
    spark: SparkSession,
    path: str,
    id_property: str = ID_PROPERTY,
    crs: str = WGS84,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
) -> ZoneDelivery:
    """Load line-delimited GeoJSON, one feature per line. Unlike a FeatureCollection, this format is splittable."""
    if crs not in systems:
        raise ValueError(f"unsupported coordinate system: {crs}")
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        "value",
    )
    lines_df = materialize(lines_df.filter("trim(value) != ''"))
    features_df = with_window_columns(
        lines_df,
        ["file_path"],
        ["file_block_start", "line"],
        running={"place": F.lit(1)},
    ).selectExpr(
        "xxhash64(file_path) AS file_id",
        "file_path",
        "string(NULL) AS reason",
        "int(place - 1) AS feature_no",
        r"trim(LEADING '\u001E' FROM value) AS feature",
    )
    return _load_features(
        features_df.withColumn("crs", F.lit(crs)), id_property, systems
    )


def feature_json(
    properties: Mapping[str, str], geometry_col: str = "geometry"
) -> Column:
    """Serialize a row as a GeoJSON MultiPolygon Feature; ``properties`` maps property names to columns."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            *(F.col(column).alias(name) for name, column in properties.items())
        ).alias("properties"),
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            F.col(geometry_col).alias("coordinates"),
        ).alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_feature_collections(
    features_df: DataFrame, folder: str, features_per_file: int = FEATURES_PER_FILE
) -> DataFrame:
    """Write rows (zone_pos, feature) as FeatureCollections of at most ``features_per_file`` consecutive positions."""
    grouped_by_file = features_df.groupBy(
        F.expr(
            f"(zone_pos - pmod(zone_pos, {features_per_file})) div {features_per_file} AS sheet"
        )
    )
    collections_df = grouped_by_file.agg(
        F.expr(
            "sort_array(collect_list(struct(zone_pos, feature))).feature AS features"
        )
    )
    collection_expr = """concat('{"type":"FeatureCollection","features":[', array_join(features, ',\\n'), ']}')"""
    files_df = collections_df.selectExpr(
        "format_string('sections_%09d.geojson', sheet) AS name",
        f"{collection_expr} AS content",
    )
    return write_files(files_df, folder)


def _with_file_ids(files_df: DataFrame, delivery_log: DataFrame | None) -> DataFrame:
    """Add each file's file_id and original file_path, keeping its path within the folder as stored_as."""
    defaults_df = files_df.withColumns(
        {"stored_as": F.col("file_path"), "file_id": F.xxhash64("file_path")}
    )
    if delivery_log is None:
        return defaults_df
    log_df = delivery_log.selectExpr(
        "stored_as", "file_id AS logged_id", "file_path AS logged_path"
    )
    resolved_cols = {
        "file_id": F.coalesce("logged_id", "file_id"),
        "file_path": F.coalesce("logged_path", "file_path"),
    }
    return (
        defaults_df.join(log_df, "stored_as", "left")
        .withColumns(resolved_cols)
        .drop("logged_id", "logged_path")
    )


def _validate_documents(
    geojson_df: DataFrame, crs: str, systems: Mapping[str, Projection]
) -> DataFrame:
    """Replace ``geojson`` with the parsed ``document``, its ``crs`` and a rejection ``reason`` (null if valid)."""
    # Spark's parser ignores anything after the first JSON value. Append a sentinel and check that the parser
    # reaches it, which confirms that the entire text was consumed.
    sentinel = uuid.uuid4().hex
    wrapped_json = F.expr(
        rf"""concat('[', trim(LEADING '﻿' FROM geojson), ', {{"type": "{sentinel}"}}]')"""
    )
    documents = F.from_json(
        wrapped_json, f"array<{_COLLECTION_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    parsed_df = evaluated_once(
        geojson_df.withColumn("documents", documents).drop("geojson")
    )
    document_expr = (
        f"if(get(documents, 1).type = '{sentinel}', documents[0], NULL) AS document"
    )
    files_df = parsed_df.selectExpr("* EXCEPT (documents)", document_expr)
    crs_name = F.get_json_object("document.crs", "$.properties.name")
    epsg_code = F.concat(
        F.lit("EPSG:"), F.regexp_extract(crs_name, r"(?i)EPSG\b.*?[:/](\d+)\z", 1)
    )
    files_df = files_df.withColumn(
        "crs",
        F.when(crs_name.isNull(), crs)
        .when(crs_name.endswith("CRS84"), WGS84)
        .otherwise(epsg_code),
    )
    is_incomplete = F.expr(
        "NOT document.type <=> 'FeatureCollection' OR document.features IS NULL"
    )
    unsupported_reason = F.concat(F.lit("unsupported coordinate system: "), crs_name)
    reason = F.when(is_incomplete, _INCOMPLETE_REASON).when(
        ~F.col("crs").isin(*systems), unsupported_reason
    )
    return files_df.withColumn("reason", reason)


def _explode_features(
    geojson_df: DataFrame, crs: str, systems: Mapping[str, Projection]
) -> DataFrame:
    """Explode whole documents into (file_id, file_path, crs, reason, feature_no, feature).

    An invalid document produces a single row with its rejection reason and no feature.
    """
    features_df = _validate_documents(
        geojson_df.select("file_id", "file_path", "geojson"), crs, systems
    ).selectExpr(
        "* EXCEPT (document)",
        "posexplode_outer(if(reason IS NULL, document.features, NULL)) AS (feature_no, feature)",
    )
    # Repartition by feature to avoid skew, since one file may contain most of the layer.
    features_df = features_df.repartition(
        task_count(geojson_df.sparkSession), "file_id", "feature_no"
    )
    return features_df.filter("reason IS NOT NULL OR feature_no IS NOT NULL")


def _read_features_by_range(
    listing: MeasuredDataFrame,
    path: str,
    range_bytes: int,
    delivery_log: DataFrame | None,
    crs: str,
    systems: Mapping[str, Projection],
) -> DataFrame:
    """Read features by byte range, so that no task has to load a whole file.

    Returns the columns of ``_explode_features`` plus each feature's first_byte and bytes.
    A file is valid if its outline is a FeatureCollection and every item in its arrays is a single JSON value.
    """
    sentinel = uuid.uuid4().hex
    whitespace = r"' \t\r\n'"
    is_item = "opener IN ('[', ',')"
    values = F.from_json(
        F.expr(f"""concat('[', string(text), ', "{sentinel}"]')"""),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    segments = materialize_with_metrics(
        evaluated_once(
            read_segments(listing, path, range_bytes).withColumn("values", values)
        ).selectExpr(
            "* EXCEPT (text, values)",
            f"if({is_item}, NULL, text) AS text",
            f"octet_length(trim({whitespace} FROM string(text))) AS bytes",
            f"offset + length(text) - octet_length(trim(LEADING {whitespace} FROM string(text))) AS first_byte",
            f"get(values, 1) <=> '{sentinel}' AS is_value",
            "get(values, 0) AS feature",
        )
    )
    items_df = segments.frame.filter(
        f"{is_item} AND NOT (opener = '[' AND closer = ']' AND bytes <=> 0)"
    )
    item_aggs = (
        F.count("*").alias("records"),
        F.expr("every(is_value) AS sound"),
        F.expr("any(bytes IS NULL) AS vast"),
    )
    outlines_df = build_file_outlines(segments.frame).join(
        items_df.groupBy("file_path").agg(*item_aggs), "file_path", "left"
    )
    geojson_df = outlines_df.selectExpr(
        "file_path",
        "records",
        "vast OR outline IS NULL AS vast",
        "if(NOT sound, NULL, outline) AS geojson",
    )
    validated_files = materialize_with_metrics(
        _validate_documents(
            _with_file_ids(geojson_df, delivery_log), crs, systems
        ).selectExpr(
            "* EXCEPT (document, reason, vast)",
            "if(vast, 'holds a single value that is too large to read', reason) AS reason",
            "try_cast(document.features AS array<long>) AS extent",
        )
    )

    item_cols = "file_path AS stored_as", "first_byte", "bytes", "feature"
    joined_df = skew_join(
        items_df.selectExpr(*item_cols),
        validated_files,
        "stored_as",
        sizes=validated_files.frame.filter("records > 0"),
    )
    features_df = joined_df.filter(
        "reason IS NULL AND first_byte BETWEEN get(extent, 0) AND get(extent, 1)"
    )
    numbered_df = with_window_columns(
        replace(segments, frame=features_df),
        ["stored_as"],
        ["first_byte"],
        running={"no": F.lit(1)},
    )
    file_cols = "file_id", "file_path", "crs", "reason"
    valid_df = numbered_df.selectExpr(
        *file_cols, "int(no - 1) AS feature_no", "feature", "first_byte", "bytes"
    )
    return valid_df.unionByName(
        validated_files.frame.filter("reason IS NOT NULL").select(*file_cols),
        allowMissingColumns=True,
    )


def _parse_features(features_df: DataFrame, id_property: str) -> DataFrame:
    """Parse each ``feature`` into a struct, and add its zone_id and shape_type."""
    # Read the id as a variant to distinguish the string "12.0" from the number 12.0. Keep coordinates as a string
    # for now, because their nesting depth depends on the geometry type.
    feature_schema = f"properties struct<{quoted(id_property)}: variant>, geometry struct<type: string, coordinates: string>"
    raw_id = f"feature.properties.{quoted(id_property)}"
    id_type = f"schema_of_variant({raw_id})"
    integer_id = f"try_cast({raw_id} AS decimal(38, 0))"
    zone_id_expr = f"""CASE
        WHEN {id_type} = 'STRING' THEN string({raw_id})
        WHEN {id_type} != 'BOOLEAN' AND {integer_id} = try_cast({raw_id} AS double) THEN string({integer_id}) END"""
    parsed_df = features_df.withColumn(
        "feature", F.from_json("feature", feature_schema)
    )
    return parsed_df.selectExpr(
        "*", f"{zone_id_expr} AS zone_id", "feature.geometry.type AS shape_type"
    )


def _load_features(
    features_df: DataFrame, id_property: str, systems: Mapping[str, Projection]
) -> ZoneDelivery:
    """Convert rows (file_id, file_path, feature_no, crs, reason, feature) into valid zones and rejected records."""
    coordinates_expr = """CASE feature.geometry.type
        WHEN 'MultiPolygon' THEN feature.geometry.coordinates
        WHEN 'Polygon' THEN concat('[', feature.geometry.coordinates, ']') END"""
    reason_expr = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN shape_type IS NULL THEN 'no geometry'
        WHEN shape_type NOT IN ('Polygon', 'MultiPolygon') THEN 'not a polygon: ' || shape_type
        WHEN forall(flatten(flatten(shape)), vertex -> abs(get(vertex, 0) + get(vertex, 1)) < double('inf'))
            IS NOT TRUE THEN 'malformed coordinates'
        WHEN size(flatten(flatten(shape))) = 0 THEN 'no vertices' END"""
    shape_2d_expr = "transform(shape, polygon -> transform(polygon, ring -> transform(ring, vertex -> slice(vertex, 1, 2))))"

    source_cols = ("file_id", "file_path", "feature_no")
    shapes_df = (
        _parse_features(features_df, id_property)
        .withColumn(
            "shape", F.expr(f"from_json({coordinates_expr}, '{GEOMETRY_TYPE}')")
        )
        .withColumn("reason", F.expr(reason_expr))
        .selectExpr(
            *source_cols,
            "crs",
            "reason",
            "zone_id",
            f"if(reason IS NULL, {shape_2d_expr}, NULL) AS geometry",
        )
    )
    reprojected_df = materialize(reproject_zones(shapes_df, systems=systems))
    valid_df = reprojected_df.filter("reason IS NULL")
    numbered_df = with_window_columns(
        valid_df,
        [],
        ["file_path", "file_id", "feature_no"],
        running={"zone_pos": F.lit(1)},
    )
    return ZoneDelivery(
        zones=numbered_df.select("zone_pos", "zone_id", "geometry", *source_cols),
        rejected=reprojected_df.filter("reason IS NOT NULL").select(
            *source_cols, "reason"
        ),
    )
