"""File-to-file job that reads a folder of uploaded workbooks and writes a folder of cleaned ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron import schema
from geopadron.functions.projections import COORDINATE_SYSTEMS, Projection
from geopadron.jobs.registry import (
    Coverage,
    get_response_cache_folder,
    validate_provider,
    report_coverage,
)
from geopadron.operators.calls import DEFAULT_PROVIDER
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.geocoding import Locator
from geopadron.operators.resolvers import Resolver
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.lineage import materialize
from geopadron.session import run_concurrently
from geopadron.sources.commits import OutputFolder
from geopadron.sources.files import are_nested
from geopadron.sources.geojson import read_zones
from geopadron.sources.workbook_export import to_text_cells, write_sheets
from geopadron.sources.workbooks import read_workbooks

WORKBOOKS_FOLDER = "workbooks"
_NUMBER_COLUMNS = ("LATITUD", "LONGITUD")


@dataclass(frozen=True)
class WorkbookRun:
    """The output folder, the exported rows' standard columns (empty strings as null), rejected files and coverage."""

    folder: str
    records: DataFrame
    rejected: DataFrame
    coverage: Coverage | None


def workbook_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    rules: Rules = DEFAULT_RULES,
    originals: Sequence[str] = (),
    georeference: bool = False,
    resolver: Resolver | None = None,
    provider: str = DEFAULT_PROVIDER,
    providers: DataFrame | None = None,
    zone_folder: str | None = None,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
    upload_log: DataFrame | None = None,
    zone_log: DataFrame | None = None,
) -> WorkbookRun:
    """Write one cleaned workbook for each valid XLSX file under ``input_folder``.

    Each output preserves its input's path, row order and column order. Cells in unknown columns keep their value
    and type, so dates still display as dates. Headers in ``originals`` (case-insensitive) are also appended
    uncleaned as ``<name>_ORIGINAL``, replacing any column of that name. With an upload log, which may contain
    duplicate paths, outputs are named ``<workbook_id>.xlsx``. ``georeference`` appends coordinates and the
    section from the GeoJSON files in ``zone_folder``, which may use any of the coordinate ``systems``.

    Each run is one commit to ``output_folder``, containing the ``workbooks`` subfolder and the exported,
    rejected and coverage tables. The output is therefore atomic and never includes stale results for files since
    removed or corrupted. After an interruption, a rerun does not repeat requests that already have a response.
    """
    if are_nested(spark, input_folder, output_folder):
        raise ValueError("the input and output folders must not contain each other")
    required_args = {"resolver": resolver, "zone_folder": zone_folder}
    provider_config = (
        validate_provider(provider, providers, **required_args)
        if georeference
        else None
    )
    workbooks, zone_batch = run_concurrently(
        spark,
        lambda: read_workbooks(spark, input_folder, upload_log=upload_log),
        lambda: (
            read_zones(spark, zone_folder, delivery_log=zone_log, systems=systems)
            if georeference
            else None
        ),
    )

    published_names = (
        *schema.PUBLISHED_COLUMNS,
        *(schema.APPENDED_BY_GEOREFERENCING if georeference else ()),
    )
    columns = [schema.working_name(name) for name in published_names]
    file_name = (
        F.col("file_path")
        if upload_log is None
        else F.format_string("%d.xlsx", "workbook_id")
    )
    workbooks = replace(
        workbooks,
        files=_plan_columns(
            workbooks.files.withColumn("file_name", file_name),
            published_names,
            originals,
        ),
    )
    extra_columns = {
        "extra_cells": F.expr("transform(extras, place -> get(cells, place))"),
        "extra_kinds": F.expr(
            "array_join(transform(extras, place -> rpad(substr(kinds, place + 1, 1), 1, 's')), '')"
        ),
    }
    rows = workbooks.rows("file_name", "sources", "extras")
    passthrough = ("workbook_id", "source_row", "file_name", "sources")
    records = materialize(
        select_cleaned_columns(
            rows, *passthrough, *schema.CLEAN_COLUMNS, rules=rules, **extra_columns
        )
    )
    store = OutputFolder.at(spark, output_folder, WORKBOOKS_FOLDER)
    reports = {"rejected": workbooks.rejected()}
    if georeference:
        records = Locator(
            resolver,
            zone_batch.zones,
            provider_config,
            get_response_cache_folder(store),
        ).georeference(records)
        reports["rejected_zones"] = zone_batch.rejected

    with store.commit() as commit:
        folder = f"{commit.path}/{WORKBOOKS_FOLDER}"
        numeric_columns = _NUMBER_COLUMNS if georeference else ()
        exported = write_sheets(
            _build_sheet_rows(workbooks.accepted(), records, columns),
            folder,
            numeric=numeric_columns,
        )
        commit.write_all(
            exported=exported.selectExpr(
                "first_tag AS workbook_id", "file_name", "data_rows"
            ),
            **reports,
        )
        coverage = report_coverage(records, commit) if georeference else None
    exported_records = records.select("workbook_id", "source_row", *columns).replace(
        "", None
    )
    return WorkbookRun(folder, exported_records, workbooks.rejected(), coverage)


def _plan_columns(
    files: DataFrame, published_names: Sequence[str], originals: Sequence[str]
) -> DataFrame:
    """Add each file's output ``header``, the input indices of its ``extras``, and ``sources``.

    ``sources`` holds each output column's index in the concatenation of the cleaned values and the extra cells.
    """
    standard_names = tuple(
        schema.published_name(header) or "" for header in schema.SHEET_HEADERS
    )
    appended_names = tuple(
        name for name in published_names if name not in standard_names
    )
    # A column gets a cleaned value if it is the standard column of that name or matches an appended column's name.
    expected_name_sql = (
        f"get(array{standard_names}, int(array_position(places, place + 1)) - 1)"
    )
    cleaned_name_sql = (
        f"if(name IN {appended_names} OR name = {expected_name_sql}, name, NULL)"
    )
    input_columns_sql = f"transform(output_names, (name, place) -> struct(name, place, {cleaned_name_sql} AS shown))"
    added_columns_sql = f"transform(array_except(array{appended_names}, output_names), name -> struct(name, -1 AS place, name AS shown))"
    source_index_sql = f"""int(coalesce(array_position(array{tuple(published_names)}, one.shown),
                              {len(published_names)} + array_position(extras, one.place))) - 1"""
    raw_headers = {
        f"{schema.published_name(header) or header.upper()}_ORIGINAL": header
        for header in originals
    }
    raw_copies = F.array(*(_raw_copy_column(*item) for item in raw_headers.items()))
    retained_columns_sql = f"filter({input_columns_sql}, one -> one.name IS NOT NULL AND NOT array_contains(copies.name, one.name))"
    return (
        files.withColumn(
            "copies",
            F.array_compact(
                raw_copies.cast("array<struct<name string, place int, shown string>>")
            ),
        )
        .selectExpr(
            "*",
            f"concat({retained_columns_sql}, {added_columns_sql}, copies) AS planned",
        )
        .selectExpr(
            "*",
            "planned.name AS header",
            "filter(planned, one -> one.shown IS NULL).place AS extras",
        )
        .selectExpr("*", f"transform(planned, one -> {source_index_sql}) AS sources")
    )


def _raw_copy_column(name: str, header: str) -> Column:
    """Build the column spec for an uncleaned copy of ``header``; null for files without that header."""
    case_insensitive_position = F.array_position(
        F.expr("transform(headers, header -> upper(header))"), header.upper()
    )
    position = F.coalesce(
        F.nullifzero(F.array_position("headers", header)), case_insensitive_position
    )
    return F.when(position > 0, F.struct(F.lit(name), position - 1, F.lit(None)))


def _build_sheet_rows(
    accepted_files: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the rows of all output sheets, with each file's header as row 1."""
    headers = accepted_files.selectExpr(
        "file_name",
        "1L AS row_no",
        "header AS cells",
        "NULL AS kinds",
        "workbook_id AS tag",
    )
    data_rows = records.withColumn(
        "pool", F.concat(to_text_cells(columns), "extra_cells")
    )
    cells_sql = "transform(sources, source -> if(source < size(pool), pool[source], NULL)) AS cells"
    cell_type_sql = f"if(source < {len(columns)}, 's', substr(extra_kinds, source - {len(columns)} + 1, 1))"
    row_types_sql = f"if(extra_kinds RLIKE '[^s]', array_join(transform(sources, source -> {cell_type_sql}), ''), NULL) AS kinds"
    return headers.union(
        data_rows.selectExpr(
            "file_name", "source_row", cells_sql, row_types_sql, "workbook_id"
        )
    )
