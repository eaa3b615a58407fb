"""Read, validate and write XLSX workbooks. The ``workbooks`` table is the archive of past uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geopadron.jobs.workbooks import workbook_job
from geopadron.operators.calls import DEFAULT_PROVIDER
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.columns import with_published_names
from geopadron.operators.resolvers import get_provider
from geopadron.plans.inputs import build_log_resolver
from geopadron.scaling.lineage import ensure_parallelism
from geopadron.schema import CLEAN_COLUMNS, PUBLISHED_COLUMNS, SOURCE_ORDER
from geopadron.session import new_temp_path
from geopadron.sources import workbooks
from geopadron.sources.archives import restore_workbooks, restore_zone_files
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.tables import read_registry, read_table
from geopadron.sources.workbook_export import write_workbooks

DATE_HEADERS = ("FechaNacimiento", "FechaRegistro")


def validate_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each upload for cleaning, and quarantine invalid ones with their rejection reasons."""
    parsed = workbooks.Workbooks.unpack(_read_workbook_archive(spark, data_dir))
    publish(parsed.rejected(), output, "quarantine")
    return parsed.files.select("workbook_id", "status", "missing_headers", "data_rows")


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header in each upload to its normalised column name, or null if the column is dropped."""
    return workbooks.Workbooks.unpack(
        _read_workbook_archive(spark, data_dir)
    ).header_map()


def read_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the uploads to a folder of XLSX files and ingest them into a single raw table."""
    uploads = restore_workbooks(_read_workbook_archive(spark, data_dir))
    parsed = workbooks.read_workbooks(spark, uploads.path, upload_log=uploads.log)
    with OutputFolder.at(spark, output, "raw_rows").commit() as commit:
        rows, _ = commit.write_all(
            raw_rows=parsed.rows("file_path").drop("cells", "kinds"),
            rejected=parsed.rejected(),
        )
    return rows.drop("file_path")


def preview_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None, rows: int = 10
) -> DataFrame:
    """Return the cells in the first rows of each upload, before validation, and write the list of unreadable files."""
    uploads = restore_workbooks(_read_workbook_archive(spark, data_dir))
    cells, unreadable = workbooks.preview_workbooks(
        spark, uploads.path, rows, uploads.log
    )
    publish(unreadable, output, "unreadable")
    return cells.drop("file_path")


def clean_workbooks_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the uploads to a folder of XLSX files and write a folder of cleaned workbooks."""
    uploads = restore_workbooks(_read_workbook_archive(spark, data_dir))
    return workbook_job(
        spark,
        uploads.path,
        output or new_temp_path(spark, "cleaned"),
        upload_log=uploads.log,
    ).records


def carry_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    originals: Sequence[str] = DATE_HEADERS,
) -> DataFrame:
    """Export the uploads, passing through unknown columns and raw dates, and return those cells as written."""
    uploads = restore_workbooks(_read_workbook_archive(spark, data_dir))
    output = output or new_temp_path(spark, "cleaned")
    result = workbook_job(
        spark, uploads.path, output, originals=originals, upload_log=uploads.log
    )
    cells = workbooks.read_workbooks(spark, result.folder).typed_cells(
        without=PUBLISHED_COLUMNS
    )
    workbook_id_expr = (
        f"bigint(replace(file_path, '{workbooks.SUFFIX}')) AS workbook_id"
    )
    return cells.selectExpr(
        workbook_id_expr,
        "source_row",
        "header AS output_name",
        "cell_type",
        "cell_text",
    )


def georeference_workbooks_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Export the uploads as cleaned workbooks enriched with coordinates and a section from the supplied GeoJSON."""
    providers = read_table(spark, data_dir, "providers")
    get_provider(providers, provider)
    uploads = restore_workbooks(_read_workbook_archive(spark, data_dir))
    layer = restore_zone_files(read_table(spark, data_dir, "zone_files"))
    return workbook_job(
        spark,
        uploads.path,
        output or new_temp_path(spark, "georeferenced"),
        georeference=True,
        resolver=build_log_resolver(spark, data_dir),
        provider=provider,
        providers=providers,
        zone_folder=layer.path,
        upload_log=uploads.log,
        zone_log=layer.log,
    ).records


def export_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = 5_000,
) -> DataFrame:
    """Export the cleaned registry as workbooks partitioned by programme, and return the file manifest."""
    records = with_published_names(
        select_cleaned_columns(
            read_registry(spark, data_dir), *SOURCE_ORDER, *CLEAN_COLUMNS
        )
    )
    with OutputFolder.at(spark, output, "export").commit() as commit:
        folder = f"{commit.path}/workbooks"
        manifest = write_workbooks(
            records,
            folder,
            SOURCE_ORDER,
            ["NOMBRE_PROGRAMA"],
            PUBLISHED_COLUMNS,
            rows_per_file,
        )
        return commit.write("files", manifest).selectExpr(
            "NOMBRE_PROGRAMA AS nombre_programa",
            "file_no",
            "data_rows",
            "first_row.record_id AS first_record_id",
            "last_row.record_id AS last_record_id",
        )


def _read_workbook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "workbooks"), "workbook_id")
