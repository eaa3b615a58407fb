"""End-to-end tests of file-based queries with no SQL equivalent, checked against per-step and brute-force results."""

from collections import Counter

import numpy as np
import pytest

from geopadron.plans import sections, workbooks, zones
from geopadron.plans.statements import load_statement, expand_sql
from geopadron.schema import SHEET_HEADERS, published_name
from geopadron.sources import xlsx
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.sites import LONGITUDE_SCALE
from tests.shapes import is_inside
from tests.support import assert_same_rows, run_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def section_at(spark, small_dir, tmp_path_factory):
    """Provide a brute-force point-in-polygon section lookup over the layer loaded from the zone files."""
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("layer")))
    zones.load_zone_files(spark, small_dir, output.path)
    zone_rows = output.read("zones").orderBy("zone_pos").collect()

    def find_section(lat, lon):
        return next(
            (
                zone.zone_id
                for zone in zone_rows
                if lat is not None and is_inside(lon, lat, zone.geometry)
            ),
            None,
        )

    return find_section


def test_offline_georeferencing_matches_reference(spark, small_dir, section_at):
    cleaned_by_id = {
        row[0]: row
        for row in collect_sorted_rows(
            run_duckdb(small_dir, load_statement("clean_registry"))
        )
    }
    points = collect_sorted_rows(
        run_duckdb(small_dir, load_statement("geocode_registry"))
    )
    expected = [
        (*cleaned_by_id[record_id], lat, lon, section_at(lat, lon))
        for record_id, _, lat, lon in points
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(sections.georeference_offline_job(spark, small_dir), expected)


def test_workbook_georeferencing_matches_reference(spark, small_dir, section_at):
    replies = run_duckdb(
        small_dir,
        expand_sql(
            "SELECT query_text, lat, lon FROM replayed_calls WHERE provider = 'alfa'"
        ),
    )
    location_by_address = {
        address: (lat, lon, section_at(lat, lon))
        for address, lat, lon in collect_sorted_rows(replies)
    }
    cleaned_rows = collect_sorted_rows(workbooks.clean_workbooks_job(spark, small_dir))
    expected = [
        (*row, *location_by_address.get(row[-1].lower(), [None] * 3))
        for row in cleaned_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(workbooks.georeference_workbooks_job(spark, small_dir), expected)


def test_uploaded_headers_map_to_published_names(spark, small_dir):
    readable_df = workbooks.validate_workbooks(spark, small_dir).filter(
        "status != 'unreadable'"
    )
    content_by_id = dict(
        collect_sorted_rows(
            run_duckdb(small_dir, "SELECT workbook_id, file_bytes FROM workbooks")
        )
    )
    expected = []
    for (workbook_id,) in collect_sorted_rows(readable_df.select("workbook_id")):
        header_cells = dict(xlsx.read_sheet(content_by_id[workbook_id]))[1]
        for index, cell in enumerate(header_cells):
            header = f"{cell}.{header_cells[:index].count(cell)}".removesuffix(".0")
            expected += (
                [(workbook_id, index + 1, header, published_name(header))]
                if cell
                else []
            )
    assert_same_rows(workbooks.canonical_headers(spark, small_dir), expected)


def test_preview_matches_ingested_rows(spark, small_dir):
    preview = collect_sorted_rows(workbooks.preview_workbooks(spark, small_dir))
    preview_cells = {
        (workbook_id, source_row, header): text
        for workbook_id, source_row, _, header, text in preview
    }
    ingested_rows = collect_sorted_rows(
        workbooks.read_workbooks(spark, small_dir).filter("source_row <= 11")
    )
    assert ingested_rows and max(source_row for _, source_row, _ in preview_cells) == 11
    for workbook_id, source_row, *cells in ingested_rows:
        assert (workbook_id, source_row, "Calle") in preview_cells
        assert all(
            preview_cells.get((workbook_id, source_row, header), cell) == cell
            for header, cell in zip(SHEET_HEADERS, cells)
        )


def test_service_sites_are_cluster_centroids(spark, small_dir):
    points_sql = """SELECT longitud, latitud FROM located_rows
                WHERE seccion_electoral IS NOT NULL AND direccion_homologada != 'CORREGIDORA, QUERETARO'"""
    points = np.array(
        collect_sorted_rows(run_duckdb(small_dir, expand_sql(points_sql)))
    ) * [LONGITUDE_SCALE, 1]
    site_rows = collect_sorted_rows(sections.service_sites(spark, small_dir))
    sites = np.array([(lon * LONGITUDE_SCALE, lat) for _, lat, lon, _ in site_rows])
    assignments = np.square(points[:, None] - sites).sum(axis=2).argmin(axis=1)
    assert {
        site_id: record_count for site_id, *_, record_count in site_rows
    } == Counter(assignments + 1) and len(sites) == 12
    centroids = np.array(
        [points[assignments == site].mean(axis=0) for site in range(len(sites))]
    )
    assert (
        np.square(points - centroids[assignments]).sum()
        >= 0.999 * np.square(points - sites[assignments]).sum()
    )
