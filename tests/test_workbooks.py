"""Tests for XLSX ingestion and export. All personal data and corrupt files are synthetic."""

import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from geopadron.jobs.registry import Coverage
from geopadron.jobs.workbooks import workbook_job
from geopadron.operators.resolvers import LogResolver
from geopadron.plans import workbooks as plans
from geopadron.plans.statements import expand_sql
from geopadron.schema import PUBLISHED_COLUMNS
from geopadron.sources import xlsx
from geopadron.sources.commits import OutputFolder
from geopadron.sources.workbook_export import write_workbooks
from geopadron.sources.workbooks import preview_workbooks, read_workbooks
from tests.sheets import (
    HEADERS,
    fill_folder,
    make_xlsx_package,
    read_exported_workbook,
    make_workbook,
)
from tests.support import (
    PROVIDERS,
    REPLIES,
    run_duckdb,
    frame,
    sort_rows,
    rectangle,
    collect_sorted_rows,
)


def test_all_cell_types_are_read_as_text():
    expected_by_xml = {
        '<c t="s"><v>0</v></c>': " shared ",
        '<c t="s"><v>1</v></c>': "bold and plain",
        '<c t="inlineStr"><is><t>a_x001C_b &amp; c</t></is></c>': "a\x1cb & c",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
        "<c><v>4.420000001E9</v></c>": "4420000001",
        "<c><v>76900.0</v></c>": "76900",
        "<c><v>1E-7</v></c>": "0.0000001",
        "<c><v>0.10000000000000001</v></c>": "0.1",
        "<c><v>-0</v></c>": "0",
        '<c s="1"><v>45000.75</v></c>': "45000.75",
        '<c t="d"><v>2024-01-01T12:00:00</v></c>': "45292.5",
        '<c t="e"><v>#REF!</v></c>': "#REF!",
        '<c s="1"/>': None,
        '<c t="b"><v>0</v></c>': "False",
    }
    shared_strings = "<si><t> shared </t></si><si><r><t>bold</t></r><r><t> and plain</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = f'<row>{"".join(expected_by_xml)}</row><row r="5"><c r="AB5"><v>1</v></c></row><row r="9"><c r="A9"/></row>'
    content = make_xlsx_package(rows_xml, shared_strings)
    assert list(xlsx.read_sheet(content)) == [
        (1, list(expected_by_xml.values())),
        (5, [None] * 27 + ["1"]),
    ]
    assert (
        list(xlsx.read_sheet(content, "Notas"))
        == list(xlsx.read_sheet(content, 1))
        == [(1, ["1"])]
    )


def test_1904_date_system_is_converted_to_1900_serials():
    content = make_xlsx_package(
        '<row><c s="1"><v>43830</v></c><c><v>43830</v></c></row>',
        "",
        '<workbookPr date1904="1"/>',
    )
    assert list(xlsx.read_sheet(content)) == [(1, ["45292", "43830"])]


def test_edge_case_strings_round_trip():
    values = [
        "007",
        " x ",
        "=1+1",
        "a<b>&c",
        "line\r\nbreak",
        "\x00\x1c\uffff",
        "_x0041_",
        "_x0041\x1c",
        "🏠",
        "1e5",
    ]
    stream = io.BytesIO()
    xlsx.write_sheet(stream, "A & B", values, [values])
    assert list(xlsx.read_sheet(stream.getvalue(), "A & B")) == [
        (1, values),
        (2, values),
    ]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    valid_workbook = make_workbook(
        {"Calle": "Av. Pino", "NumExt": "7", "Correo": "N/A"},
        {},
        {"IdPersona": "NULL"},
        {},
    )
    reordered_headers = [
        "Nota",
        "Estado",
        None,
        *(header.replace("NumExt", "NUMEXT") for header in HEADERS[:2:-1]),
    ]
    files = {
        "módulo 1/good.xlsx": valid_workbook,
        "shuffled.XLSX": make_workbook(
            {"Nota": " =x ", "Estado": "x", "Calle": "Olmo", "NUMEXT": "8"},
            headers=reordered_headers,
        ),
        "header only.xlsx": make_workbook(),
        "missing.xlsx": make_workbook(
            headers=[
                header.upper() if header == "Calle" else header
                for header in HEADERS[:-1]
            ]
        ),
        "clashing.xlsx": make_workbook(headers=[*HEADERS, "curp"]),
        "no rows.xlsx": make_xlsx_package(""),
        "cut.xlsx": valid_workbook[:-40],
        "broken inside.xlsx": make_xlsx_package("<row><c><v>1</v></c></row><row>"),
        "text.xlsx": b"IdUsuario;IdPersona",
        "empty.xlsx": b"",
        "notes.txt": b"not a workbook",
    }
    return fill_folder(tmp_path_factory.mktemp("inbox"), files)


@pytest.fixture(scope="module")
def books(spark, inbox):
    return read_workbooks(spark, inbox)


def test_reports_validation_status_per_file(books):
    status_by_path = {
        row.file_path: (row.status, row.missing_headers, row.data_rows)
        for row in books.files.collect()
    }
    assert status_by_path.pop("no rows.xlsx")[0] == "missing_columns"
    assert status_by_path == {
        "módulo 1/good.xlsx": ("ok", "", 3),
        "shuffled.XLSX": ("ok", "", 1),
        "header only.xlsx": ("ok", "", 0),
        "missing.xlsx": ("missing_columns", "Calle,Campo3", None),
        "clashing.xlsx": ("clashing_headers", "", None),
        **{
            f"{name}.xlsx": ("unreadable", None, None)
            for name in ("cut", "broken inside", "text", "empty")
        },
    }
    assert books.rejected().filter("reason != ''").count() == 7


def test_aligns_columns_by_header_and_keeps_non_trailing_empty_rows(books):
    rows_df = books.rows("file_path").select(
        "file_path", "source_row", "idpersona", "calle", "numext", "correo"
    )
    assert collect_sorted_rows(rows_df) == [
        ("módulo 1/good.xlsx", 2, None, "Av. Pino", "7", None),
        ("módulo 1/good.xlsx", 3, None, None, None, None),
        ("módulo 1/good.xlsx", 4, None, None, None, None),
        ("shuffled.XLSX", 2, None, "Olmo", "8", None),
    ]


def test_header_map(books):
    header_map_df = books.header_map().join(
        books.files.filter("file_path = 'clashing.xlsx'"), "workbook_id", "left_semi"
    )
    assert collect_sorted_rows(
        header_map_df.filter("column_no IN (3, 4, 18, 21, 22)").drop("workbook_id")
    ) == [
        (3, "Identificador", "CURP"),
        (4, "Nombre", "NOMBRE(S)_DE_PILA"),
        (18, "Nombre.1", "NOMBRE_PROGRAMA"),
        (21, "Campo3", None),
        (22, "curp", "CURP"),
    ]


def test_reads_single_file(spark, inbox):
    assert collect_sorted_rows(
        read_workbooks(spark, f"{inbox}/shuffled.XLSX").files.select("file_path")
    ) == [("shuffled.XLSX",)]


def test_job_writes_one_workbook_per_accepted_file(spark, inbox, tmp_path):
    result = workbook_job(spark, inbox, str(tmp_path))
    output_dir = Path(result.folder)
    written_paths = {
        str(path.relative_to(output_dir))
        for path in tmp_path.rglob("*.xlsx", case_sensitive=False)
    }
    assert written_paths == {"módulo 1/good.xlsx", "shuffled.XLSX", "header only.xlsx"}
    assert read_exported_workbook(output_dir / "header only.xlsx") == (
        ["Limpio"],
        [list(PUBLISHED_COLUMNS)],
    )

    _, (_, *rows) = read_exported_workbook(output_dir / "módulo 1/good.xlsx")
    records_df = result.records.filter("calle IS DISTINCT FROM 'OLMO'").orderBy(
        "source_row"
    )
    assert rows == [list(row[2:]) for row in records_df.collect()]
    assert [row[-1] for row in rows] == [
        "AVENIDA PINO, 7, CORREGIDORA, QUERETARO",
        *["CORREGIDORA, QUERETARO"] * 2,
    ]

    _, (header, row) = read_exported_workbook(output_dir / "shuffled.XLSX")
    assert (header[:3], row[:2]) == (
        ["NOTA", "ESTADO", "NOMBRE(S)_DE_PILA"],
        [" =x ", "QUERETARO"],
    )
    assert header[-4:] == [
        "NOMBRE_COMPLETO",
        "MUNICIPIO",
        "ANO_PROGRAMA",
        "DIRECCION_HOMOLOGADA",
    ]
    assert OutputFolder(spark, str(tmp_path)).read("rejected").count() == 7


def test_job_georeferences_from_geojson(spark, inbox, tmp_path):
    geometry = {"type": "Polygon", "coordinates": [rectangle(-101, 20, -100, 21)]}
    layer = {
        "type": "FeatureCollection",
        "features": [{"properties": {"SECCION": "0012"}, "geometry": geometry}],
    }
    reply = (
        1,
        "alfa",
        "avenida pino, 7, corregidora, queretaro",
        datetime(2024, 1, 1),
        "found",
        20.5,
        -100.25,
    )
    options = {
        "georeference": True,
        "resolver": LogResolver(frame(spark, [reply], REPLIES)),
        "providers": frame(spark, [("alfa", 1, 1, 0.0)], PROVIDERS),
        "zone_folder": fill_folder(
            tmp_path / "zones",
            {"a.geojson": json.dumps(layer).encode(), "b.geojson": b"{"},
        ),
    }
    with pytest.raises(ValueError, match="unknown provider 'omega'"):
        workbook_job(spark, inbox, f"{tmp_path}/out", provider="omega", **options)
    assert not (tmp_path / "out").exists()

    result = workbook_job(spark, inbox, f"{tmp_path}/out", **options)
    assert result.coverage == Coverage(4, 1, 1)
    _, rows = read_exported_workbook(f"{result.folder}/módulo 1/good.xlsx")
    expected = [
        ["LATITUD", "LONGITUD", "SECCION_ELECTORAL"],
        [20.5, -100.25, "0012"],
        [None] * 3,
        [None] * 3,
    ]
    assert [row[-3:] for row in rows] == expected
    assert (
        OutputFolder(spark, f"{tmp_path}/out").read("rejected_zones").first().file_path
        == "b.geojson"
    )


def test_reads_hidden_files_and_matches_headers_case_insensitively(spark, tmp_path):
    uppercase_workbook = make_workbook(
        {"IDENTIFICADOR": "X1"}, headers=["IDENTIFICADOR", *HEADERS[3:]]
    )
    extra_column_workbook = make_workbook(
        {"Curp": "X2"}, headers=["Curp", *HEADERS[3:]]
    )
    files = {
        "_entrega.xlsx": uppercase_workbook,
        "_2024/.b/c.xlsx": extra_column_workbook,
        "_2024/empty.xlsx": b"",
    }
    workbooks = read_workbooks(spark, fill_folder(tmp_path, files))
    actual = collect_sorted_rows(
        workbooks.rows("file_path").select("file_path", "identificador")
    )
    assert actual == [("_2024/.b/c.xlsx", None), ("_entrega.xlsx", "X1")]
    assert collect_sorted_rows(workbooks.rejected().select("file_path")) == [
        ("_2024/empty.xlsx",)
    ]
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, f"{tmp_path}/absent")


def text_row_xml(*texts):
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)


def test_extra_cells_are_exported_unchanged_and_rerun_drops_corrupted_file(
    spark, tmp_path
):
    cells_xml = f'<c><v>12.5</v></c>{text_row_xml("N/A", "12.5")}<c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c>'
    content = make_xlsx_package(
        f'<row>{text_row_xml(*"abcd", "Curp", *HEADERS[3:])}</row><row>{cells_xml}<c t="e"><v>#N/A!</v></c></row>'
    )
    result = workbook_job(
        spark, fill_folder(tmp_path / "in", {"a.xlsx": content}), f"{tmp_path}/out"
    )
    (_, header), (_, row) = xlsx.read_sheet(Path(result.folder, "a.xlsx").read_bytes())
    assert header[:6] == [*"ABCD", "CURP", "NOMBRE(S)_DE_PILA"]
    assert row[:6] == ["12.5", "N/A", "12.5", "True", "#REF!", None]
    assert [type(cell) for cell in row[:5]] == [
        xlsx.Number,
        str,
        str,
        xlsx.Boolean,
        xlsx.Error,
    ]

    rerun_result = workbook_job(
        spark, fill_folder(tmp_path / "in", {"a.xlsx": b"broken"}), f"{tmp_path}/out"
    )
    assert (
        list(Path(rerun_result.folder).iterdir()),
        rerun_result.rejected.count(),
    ) == ([], 1)


def test_preview_is_bounded_by_used_range_of_any_readable_sheet(spark, tmp_path):
    last_row_xml = '<row r="9"><c r="C9" t="e"><v>#REF!</v></c></row>'
    files = {
        "long.xlsx": make_xlsx_package(
            f'<row>{text_row_xml("x", "x")}</row><row r="3">{text_row_xml(" a ", "N/A")}</row>{last_row_xml}'
        ),
        "short.xlsx": make_xlsx_package("<row/><row><c><v>7.0</v></c></row>"),
        "header only.xlsx": make_workbook(),
        "broken.xlsx": b"broken",
    }
    cells_df, unreadable_df = preview_workbooks(
        spark, fill_folder(tmp_path, files), rows=2
    )
    assert collect_sorted_rows(cells_df.drop("workbook_id")) == [
        *(
            ("long.xlsx", 2, *cell)
            for cell in [(1, "x", None), (2, "x.1", None), (3, None, None)]
        ),
        *(
            ("long.xlsx", 3, *cell)
            for cell in [(1, "x", " a "), (2, "x.1", None), (3, None, None)]
        ),
        ("short.xlsx", 2, 1, None, "7"),
    ]
    assert collect_sorted_rows(unreadable_df.select("file_path")) == [("broken.xlsx",)]


def test_export_splits_files_with_microsecond_precision(spark, as_if_large, tmp_path):
    rows = [
        (n % 2 or None, datetime(2024, 1, 1) + timedelta(microseconds=n), -n)
        for n in range(60)
    ]
    df = frame(spark, rows, "team int, at timestamp_ntz, id int")
    manifest_df = write_workbooks(
        df, str(tmp_path), ["at", "id"], ["team"], rows_per_file=7
    )
    expected = [
        (team or None, n + 1, min(30 - 7 * n, 7), -14 * n - team)
        for team in (1, 0)
        for n in range(5)
    ]
    assert (
        collect_sorted_rows(
            manifest_df.select("team", "file_no", "data_rows", "first_row.id")
        )
        == expected
    )


def test_job_rejects_output_path_inside_input_folder(spark, inbox):
    with pytest.raises(ValueError, match="must not contain each other"):
        workbook_job(spark, inbox, f"{inbox}/cleaned")


def test_export_rolls_over_to_new_file_at_row_limit(spark, any_size, tmp_path):
    rows = [
        *(("a/b", n, n / 2) for n in range(25)),
        (None, 30, float("nan")),
        ("", 31, None),
    ]
    df = frame(spark, rows, "team string, id int, half double")
    manifest_df = write_workbooks(df, str(tmp_path), ["id"], ["team"], rows_per_file=10)
    assert collect_sorted_rows(
        manifest_df.selectExpr(
            "team", "file_no", "data_rows", "first_row.id", "last_row.id AS last"
        )
    ) == [
        ("", 1, 1, 31, 31),
        ("a/b", 1, 10, 0, 9),
        ("a/b", 2, 10, 10, 19),
        ("a/b", 3, 5, 20, 24),
        (None, 1, 1, 30, 30),
    ]
    exported_rows = [
        row
        for path in sorted(tmp_path.glob("*a_b*"))
        for row in read_exported_workbook(path)[1][1:]
    ]
    assert exported_rows == [list(row) for row in rows[:25]]
    with pytest.raises(ValueError, match="1048575"):
        write_workbooks(df, str(tmp_path), ["id"], rows_per_file=2**20)


def test_export_matches_cleaned_registry(spark, small_dir, tmp_path):
    plans.export_workbooks(spark, small_dir, str(tmp_path), rows_per_file=50)
    exported_rows = [
        row
        for path in tmp_path.rglob("*.xlsx")
        for row in read_exported_workbook(path)[1][1:]
    ]
    expected = run_duckdb(
        small_dir,
        expand_sql(
            "SELECT nullif(COLUMNS(* EXCLUDE (record_id)), '') FROM cleaned_table"
        ),
    )
    assert sort_rows(exported_rows) == collect_sorted_rows(expected)


def test_reads_all_rows_of_archived_uploads(spark, data_dir):
    expected_counts_df = (
        plans.validate_workbooks(spark, data_dir)
        .filter("data_rows > 0")
        .select("workbook_id", "data_rows")
    )
    assert (
        collect_sorted_rows(
            plans.read_workbooks(spark, data_dir).groupBy("workbook_id").count()
        )
        == collect_sorted_rows(expected_counts_df)
        != []
    )
