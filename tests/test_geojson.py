"""Tests for reading, reprojecting and exporting GeoJSON zone layers."""

import json
import math

import numpy as np
import pytest

from geopadron.functions.geometry import GEOMETRY_TYPE
from geopadron.functions.projections import COORDINATE_SYSTEMS, TransverseMercator
from geopadron.plans import sections, zones
from geopadron.plans.statements import expand_sql
from geopadron.sources.commits import OutputFolder
from geopadron.sources.geojson import read_zone_lines, read_zones
from geopadron.spatial.reprojection import reproject_zones
from tests.sheets import fill_folder
from tests.support import run_duckdb, frame, rectangle, collect_sorted_rows

SQUARE = {"type": "Polygon", "coordinates": [rectangle(0, 0, 1, 1)]}
RADIUS, E2 = 6_378_137, 0.00669438


def feature(section="1", geometry=SQUARE):
    return {
        "geometry": geometry,
        "properties": {"TIPO": [1], "SECCION": section},
        "type": "Feature",
    }


def make_feature_collection(*features, crs=None):
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"features": features, "type": "FeatureCollection", **crs_member}, indent=1
    ).encode()


def test_read_zones_combines_files_with_sequential_positions(spark, any_size, tmp_path):
    ids = ["0012", "12.0", 12, 12.0, 1.2e21, 12.5, True, None, [1]]
    geometry_3d = {"type": "MultiPolygon", "coordinates": [[[[500000, 0, 1800]]], [[]]]}
    files = {
        "b.geojson": b"\xef\xbb\xbf"
        + make_feature_collection(
            *map(feature, ids), crs="urn:ogc:def:crs:OGC:1.3:CRS84"
        ),
        "a/z.geojson": make_feature_collection(
            {"geometry": None},
            {"geometry": geometry_3d},
            crs="urn:ogc:def:crs:EPSG::32614",
        ),
        "none.geojson": make_feature_collection(),
    }
    zone_rows = (
        read_zones(spark, fill_folder(tmp_path, files))
        .zones.orderBy("zone_pos")
        .collect()
    )
    assert [(zone.zone_pos, zone.feature_no) for zone in zone_rows] == [
        (1, 1),
        *((n + 2, n) for n in range(len(ids))),
    ]
    assert [zone.zone_id for zone in zone_rows] == [
        None,
        "0012",
        "12.0",
        "12",
        "12",
        "12" + "0" * 20,
        *[None] * 4,
    ]
    assert zone_rows[0].geometry == [[[[-99, 0]]], [[]]]
    assert zone_rows[1].geometry == [SQUARE["coordinates"]]


def test_invalid_files_and_features_are_rejected_with_reasons(spark, tmp_path):
    # These inputs are intentionally invalid.
    invalid_geometries = [
        {"type": "Point", "coordinates": [0, 0]},
        None,
        {"type": "Polygon", "coordinates": []},
        {"type": "Polygon", "coordinates": [[[0]]]},
        {"type": "MultiPolygon", "coordinates": [[[0, 0]]]},
    ]
    files = {
        "cut.geojson": make_feature_collection(feature())[:-3],
        "doubled.geojson": make_feature_collection(feature()) * 2,
        "empty.geojson": b"",
        "feature.geojson": json.dumps(feature()).encode(),
        "junk.geojson": make_feature_collection(feature()) + b"] junk",
        "lax.geojson": make_feature_collection(feature()).replace(b'"', b"'"),
        "local.geojson": make_feature_collection(feature(), crs="LOCAL:4326"),
        "mixed.geojson": make_feature_collection(
            *(feature(geometry=geometry) for geometry in invalid_geometries), feature()
        ),
    }
    result = read_zones(spark, fill_folder(tmp_path, files))
    incomplete_reason = "not a complete GeoJSON FeatureCollection"
    reasons = [
        "not a polygon: Point",
        "no geometry",
        "no vertices",
        "malformed coordinates",
        "malformed coordinates",
    ]
    assert collect_sorted_rows(result.rejected.drop("file_id")) == [
        *(
            (f"{name}.geojson", None, incomplete_reason)
            for name in ("cut", "doubled", "empty", "feature", "junk", "lax")
        ),
        ("local.geojson", None, "unsupported coordinate system: LOCAL:4326"),
        *(
            ("mixed.geojson", feature_no, reason)
            for feature_no, reason in enumerate(reasons)
        ),
    ]
    assert collect_sorted_rows(result.zones.select("zone_pos", "feature_no")) == [
        (1, 5)
    ]


def test_read_zone_lines_preserves_feature_order(spark, tmp_path):
    (tmp_path / "layer.geojsonl").write_text(
        "\n".join(json.dumps(feature(n)) for n in range(30)) + "\n\n"
    )
    zones_df = read_zone_lines(spark, str(tmp_path)).zones
    assert collect_sorted_rows(zones_df.select("zone_pos", "zone_id")) == [
        (n + 1, str(n)) for n in range(30)
    ]


def to_web_mercator(lon, lat):
    return RADIUS * math.radians(lon), RADIUS * math.log(
        math.tan(math.radians(45 + lat / 2))
    )


def to_utm(lon, lat, meridian=-99):
    """Project to UTM using Snyder's forward series, with the meridian arc integrated numerically."""
    phi = math.radians(lat)
    steps = np.linspace(0, math.radians(lat), 2001)
    arc = np.trapezoid(RADIUS * (1 - E2) / (1 - E2 * np.sin(steps) ** 2) ** 1.5, steps)
    n = RADIUS / math.sqrt(1 - E2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = E2 / (1 - E2) * math.cos(phi) ** 2
    a = math.radians(lon - meridian) * math.cos(phi)
    easting = n * (
        a + (1 - t + c) * a**3 / 6 + (5 - 18 * t + t**2 + 72 * c - 58 * E2) * a**5 / 120
    )
    northing = arc + n * math.tan(phi) * (
        a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24
    )
    return 500_000 + 0.9996 * easting, 0.9996 * float(northing)


def to_national_conic(lon, lat):
    def isometric_latitude(degrees):
        sine = math.sin(math.radians(degrees))
        return math.atanh(sine) - math.sqrt(E2) * math.atanh(math.sqrt(E2) * sine)

    def parallel_radius(degrees):
        return (
            RADIUS
            * math.cos(math.radians(degrees))
            / math.sqrt(1 - E2 * math.sin(math.radians(degrees)) ** 2)
        )

    cone_constant = math.log(parallel_radius(17.5) / parallel_radius(29.5)) / (
        isometric_latitude(29.5) - isometric_latitude(17.5)
    )
    rho, rho0 = (
        parallel_radius(17.5)
        / cone_constant
        * math.exp(cone_constant * (isometric_latitude(17.5) - isometric_latitude(y)))
        for y in (lat, 12)
    )
    angle = cone_constant * math.radians(lon + 102)
    return 2_500_000 + rho * math.sin(angle), rho0 - rho * math.cos(angle)


@pytest.mark.parametrize(
    ("crs", "forward"),
    [
        ("EPSG:3857", to_web_mercator),
        ("EPSG:32614", to_utm),
        ("EPSG:6372", to_national_conic),
        ("my own", lambda lon, lat: to_utm(lon, lat, -100)),
        (None, lambda lon, lat: (lon, lat)),
    ],
)
def test_reprojection_round_trip(spark, crs, forward):
    ring = [
        [lon, lat]
        for lon in (-102.0, -100.4, -99.0, -97.0)
        for lat in (0.0, 14.5, 20.55, 32.7)
    ]
    zones_df = frame(
        spark,
        [(crs, [[[forward(*point) for point in ring]]])],
        f"crs string, geometry {GEOMETRY_TYPE}",
    )
    reprojected = reproject_zones(
        zones_df, systems={**COORDINATE_SYSTEMS, "my own": TransverseMercator(-100)}
    ).first()
    assert reprojected.supported
    np.testing.assert_allclose(reprojected.geometry, [[ring]], rtol=0, atol=2e-7)


def test_unsupported_crs_nulls_coordinates_and_preserves_nesting(spark):
    zones_df = frame(
        spark,
        [("LOCAL:7", [[[[1, 2], [3, 4]]]])],
        f"crs string, geometry {GEOMETRY_TYPE}",
    )
    assert collect_sorted_rows(reproject_zones(zones_df)) == [
        ("LOCAL:7", [[[[None, None], [None, None]]]], False)
    ]


def test_load_zone_files_matches_reference_json_parser(spark, data_dir):
    expected = []
    for file_id, text in collect_sorted_rows(
        run_duckdb(
            data_dir,
            "SELECT file_id, geojson FROM zone_files WHERE json_valid(geojson)",
        )
    ):
        document = json.loads(text)
        crs = document["crs"]["properties"]["name"] if "crs" in document else "CRS84"
        if crs.endswith(("CRS84", ":4326", ":3857", ":32614", ":6372")):
            for feature_no, geometry in enumerate(
                item["geometry"] for item in document["features"]
            ):
                if geometry and geometry["type"].endswith("Polygon"):
                    polygons = (
                        geometry["coordinates"]
                        if geometry["type"] == "MultiPolygon"
                        else [geometry["coordinates"]]
                    )
                    rings = [ring for polygon in polygons for ring in polygon]
                    expected.append(
                        (
                            file_id,
                            feature_no,
                            len(polygons),
                            len(rings),
                            sum(map(len, rings)),
                        )
                    )
    zones_df = zones.load_zone_files(spark, data_dir)
    assert (
        collect_sorted_rows(
            zones_df.select("file_id", "feature_no", "polygons", "rings", "vertices")
        )
        == expected
    )
    assert (
        zones_df.filter(
            "min_lon < -101 OR max_lon > -100 OR min_lat < 20 OR max_lat > 21"
        ).count()
        == 0
    )


def test_exported_section_map_contains_geometries_and_counts(
    spark, small_dir, tmp_path
):
    sections.export_section_map(spark, small_dir, str(tmp_path))
    assert len(OutputFolder(spark, str(tmp_path)).commits()) == 1
    collections = [
        json.loads(path.read_text()) for path in sorted(tmp_path.rglob("*.geojson"))
    ]
    features = [item for collection in collections for item in collection["features"]]
    expected_sql = """
        SELECT zone_id AS SECCION, count(record_id) AS records,
            count(*) FILTER (id_parentesco = 'BENEFICIARIO') AS beneficiaries, geometry
        FROM zones LEFT JOIN located_rows r
            ON r.zone_pos = zones.zone_pos AND direccion_homologada != 'CORREGIDORA, QUERETARO'
        WHERE len(flatten(flatten(geometry))) > 0 GROUP BY zones.zone_pos, zone_id, geometry ORDER BY zones.zone_pos"""
    actual = [
        {**item["properties"], "geometry": item["geometry"]["coordinates"]}
        for item in features
    ]
    assert actual == run_duckdb(small_dir, expand_sql(expected_sql)).to_pylist()
