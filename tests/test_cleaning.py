"""Tests for table-level cleaning. All personal data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from geopadron.operators import columns
from geopadron.operators.cleaning import (
    clean_registry,
    clean_sheet,
    select_cleaned_columns,
)
from geopadron.operators.geocoding import distinct_addresses
from geopadron.rules import Rules
from geopadron.schema import (
    ADDRESS,
    PUBLISHED_COLUMNS,
    SHEET_HEADERS,
    SchemaError,
    quoted,
)
from geopadron.sources.tables import read_table
from tests.support import frame, make_registry_df, collect_sorted_rows


def make_sheet_df(spark, rows, headers=SHEET_HEADERS, **column_types):
    return frame(
        spark,
        rows,
        ", ".join(
            f"{quoted(header)} {column_types.get(header, 'string')}"
            for header in headers
        ),
    )


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleans_fully_populated_row(spark):
    raw_row = {
        "Nombre": " José  María",
        "ApellidoPaterno": "Peña",
        "ApellidoMaterno": "Núñez",
        "FechaNacimiento": "32874",
        "Calle": "Av. Juárez",
        "NumExt": "12-B",
        "NumInt": "3",
        "Colonia": "Fracc. Los Olivos",
        "CodigoPostal": "C.P. 76900",
        "Telefono": "(442) 000-0001",
        "Celular": "sin tel",
        "Correo": "JM@Example.com ",
        "IdParentesco": "1",
        "FechaRegistro": "45292",
        "Nombre.1": "ZBECAS 2024",
    }
    expected = {
        "NOMBRE_COMPLETO": "Pena Nunez Jose Maria",
        "FECHA_NACIMIENTO": "01/01/1990",
        "FECHA_REGISTRO": "01/01/2024",
        "TELEFONO": "4420000001",
        "CELULAR": "",
        "CORREO": "jm@example.com",
        "ID_PARENTESCO": "BENEFICIARIO",
        "NOMBRE_PROGRAMA": "BECAS",
        "ANO_PROGRAMA": "2024",
        "DIRECCION_HOMOLOGADA": "AVENIDA JUAREZ, 12B, INT.3, FRACCIONAMIENTO LOS OLIVOS, 76900, CORREGIDORA, QUERETARO",
    }
    result = clean_sheet(make_sheet_df(spark, [raw_row]))
    assert tuple(result.columns) == PUBLISHED_COLUMNS
    assert expected.items() <= result.first().asDict().items()


def test_preserves_empty_row(spark):
    row = clean_sheet(make_sheet_df(spark, [{}])).first()
    assert (row.NOMBRE_COMPLETO, row.NOMBRE_PROGRAMA, row.FECHA_REGISTRO) == (
        None,
        None,
        None,
    )
    assert (row.CALLE, row.COLONIA, row.TELEFONO, row.CORREO) == ("", "", "", "")
    assert (row.ID_PARENTESCO, row.DIRECCION_HOMOLOGADA) == (
        "DEPENDIENTE",
        "CORREGIDORA, QUERETARO",
    )


def test_preserves_column_order_and_passes_through_unknown_columns(spark):
    required_headers = [
        header.lower() if header == "Telefono" else header
        for header in reversed(SHEET_HEADERS[3:])
    ]
    raw_df = make_sheet_df(
        spark,
        [{"Estado": "Jalisco", "a.b": " x ", "_row": "7"}],
        ["Estado", "a.b", "_row", *required_headers],
    )
    result = clean_sheet(raw_df, keep=["_row"])
    assert result.columns[:5] == [
        "ESTADO",
        "A.B",
        "_row",
        "NOMBRE_PROGRAMA",
        "FECHA_REGISTRO",
    ]
    assert result.columns[-4:] == [
        "NOMBRE_COMPLETO",
        "MUNICIPIO",
        "ANO_PROGRAMA",
        "DIRECCION_HOMOLOGADA",
    ]
    assert result.first()[:3] == ("QUERETARO", " x ", "7")


def test_schema_error_lists_missing_and_conflicting_columns(spark):
    with pytest.raises(SchemaError, match="Calle, Campo3"):
        clean_sheet(
            make_sheet_df(
                spark,
                [],
                [
                    "CALLE" if header == "Calle" else header
                    for header in SHEET_HEADERS[:-1]
                ],
            )
        )
    with pytest.raises(SchemaError, match="NUM_EXT"):
        clean_sheet(make_sheet_df(spark, [], [*SHEET_HEADERS, "num_ext"]))
    with pytest.raises(SchemaError, match="nombre_1"):
        clean_registry(make_registry_df(spark, []).drop("nombre_1"))


def test_non_string_columns_are_read_as_spreadsheet_display_values(spark):
    raw_row = {
        "Telefono": 4420000001.0,
        "IdParentesco": 1.0,
        "NumExt": 12,
        "FechaRegistro": date(2024, 1, 1),
    }
    column_types = {
        "Telefono": "double",
        "IdParentesco": "double",
        "NumExt": "int",
        "FechaRegistro": "date",
    }
    result = clean_sheet(
        make_sheet_df(spark, [raw_row, {"Telefono": float("nan")}], **column_types)
    )
    assert collect_sorted_rows(
        result.select("TELEFONO", "ID_PARENTESCO", "NUM_EXT", "FECHA_REGISTRO")
    ) == [
        ("", "DEPENDIENTE", "", None),
        ("4420000001", "BENEFICIARIO", "12", "01/01/2024"),
    ]


def test_applies_custom_rules(spark):
    rules = Rules.from_json(
        """{"municipality": "TOLIMAN", "street_words": {"PRIV": "PRIVADA"}, "program_prefixes": "",
            "contact_placeholders": ["0000000000"], "squish_cells": true}"""
    )
    raw_row = {
        "calle": "Priv. a Olmos",
        "nombre_1": "APOYO",
        "telefono": "000 000 0000",
        "idparentesco": " 1 ",
    }
    row = clean_registry(
        make_registry_df(spark, [{**raw_row, "source_file": "a  b"}]), rules
    ).first()
    assert row.direccion_homologada == "PRIVADA A OLMOS, TOLIMAN, QUERETARO"
    assert (row.nombre_programa, row.telefono, row.id_parentesco) == (
        "APOYO",
        "",
        "BENEFICIARIO",
    )
    assert row.source_file == "a  b"


def test_rename_and_drop_matches_exact_column_names(spark):
    df = frame(spark, [("a", "b", "c")], "one string, two string, three string").toDF(
        "Campo3", "campo3", "N.1"
    )
    result = columns.rename_and_drop(df, {"N.1": "N", "absent": "x"}, ["Campo3"])
    assert (result.columns, tuple(result.first())) == (["campo3", "N"], ("b", "c"))


def test_distinct_addresses_deduplicates_exact_matches_and_drops_blanks(spark):
    df = frame(
        spark,
        [(value,) for value in ["a", "a", "A", "a ", "", "\u00a0\t", None]],
        "`my.address` string",
    )
    assert collect_sorted_rows(distinct_addresses(df, "my.address")) == [
        ("A", 1),
        ("a", 2),
        ("a ", 1),
    ]


def test_cleaning_plan_has_no_shuffle_or_python_udfs(spark, small_dir, capsys):
    plan = get_explain_output(
        clean_registry(read_table(spark, small_dir, "registry")), capsys
    )
    assert not any(word in plan for word in ("Exchange", "Python", "Arrow", "campo3"))


def test_filter_does_not_duplicate_expressions_or_break_column_pruning(
    spark, small_dir, capsys
):
    addresses_df = select_cleaned_columns(
        read_table(spark, small_dir, "registry"), ADDRESS
    )
    filtered_plan = get_explain_output(
        addresses_df.filter(F.col(ADDRESS).contains("PINO")).distinct(), capsys
    )
    assert filtered_plan.count("translate(") == get_explain_output(
        addresses_df, capsys
    ).count("translate(")
    assert (
        "struct<calle:string,numext:string,numint:string,colonia:string,codigopostal:string>"
        in filtered_plan
    )
