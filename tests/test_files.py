"""Tests for file partitioning, output commits and cell types. All workbooks are synthetic."""

import io
import os
import subprocess
import sys
import tracemalloc
import zipfile
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from geopadron.jobs.workbooks import workbook_job
from geopadron.plans.workbooks import carry_extra_columns, validate_workbooks
from geopadron.schema import PUBLISHED_COLUMNS, published_name
from geopadron.sources import workbooks, xlsx
from geopadron.sources.files import read_files, write_files
from tests.sheets import HEADERS, MAIN_XMLNS, fill_folder, make_xlsx_package
from tests.support import frame, sort_rows, collect_sorted_rows
from tests.test_workbooks import text_row_xml

# The first attempt of every task crashes partway through writing a file.
KILLED_TASKS_SCRIPT = """
import os, sys
import pyarrow as pa
from pyspark import TaskContext
from geopadron.session import build_session
from geopadron.sources.files import write_staged

def write(batches, stage):
    def fill(stream):
        stream.write(b"whole")
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
    for batch in batches:
        yield pa.record_batch({"file_name": [f"{batch[0][0]}.txt"], "staged": [stage(fill)]})

rows = build_session("local[2, 2]").range(2, numPartitions=2)
write_staged(rows, sys.argv[1], write, "file_name string, staged string")
"""


def with_formats(content, *formats):
    """Return a copy of the workbook with one cell style per built-in format ID or custom format code."""
    num_formats_xml = "".join(
        f"<numFmt numFmtId='{200 + n}' formatCode='{code}'/>"
        for n, code in enumerate(formats)
    )
    cell_formats_xml = "".join(
        f"<xf numFmtId='{code if isinstance(code, int) else 200 + n}'/>"
        for n, code in enumerate(formats)
    )
    styles_xml = f"<styleSheet {MAIN_XMLNS}><numFmts>{num_formats_xml}</numFmts><cellXfs>{cell_formats_xml}</cellXfs></styleSheet>"
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer := io.BytesIO(), "w"
    ) as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(
                name, styles_xml if name == "xl/styles.xml" else source_zip.read(name)
            )
    return buffer.getvalue()


def test_files_are_packed_into_partitions_by_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("geopadron.sources.files.BYTES_PER_TASK", 100_000)
    files = {
        f"{number}.bin": bytes(200_000 if number % 10 == 0 else 1_000)
        for number in range(60)
    }
    files_df = read_files(spark, fill_folder(tmp_path, files), ".bin")
    by_partition = files_df.selectExpr(
        "spark_partition_id() AS task", "length(file_bytes) AS size"
    ).groupBy("task")
    partition_sizes = [
        size for _, size in collect_sorted_rows(by_partition.sum("size"))
    ]
    assert (
        sum(partition_sizes) == sum(map(len, files.values()))
        and max(partition_sizes) < 300_000
    )


def test_retried_task_leaves_no_staging_files(tmp_path):
    env_overrides = {
        "PYTHONPATH": str(Path(xlsx.__file__).parents[2]),
        "PYSPARK_PYTHON": sys.executable,
    }
    subprocess.run(
        [sys.executable, "-c", KILLED_TASKS_SCRIPT, tmp_path],
        check=True,
        env=os.environ | env_overrides,
        timeout=600,
    )
    assert {path.name: path.read_bytes() for path in tmp_path.rglob("*")} == {
        "0.txt": b"whole",
        "1.txt": b"whole",
    }


def test_failed_write_commits_nothing_and_preserves_existing_files(spark, tmp_path):
    files_df = frame(
        spark, [("good.txt", "a"), ("../bad.txt", "b")], "name string, content string"
    ).coalesce(1)
    with pytest.raises(PythonException, match="leads out of the folder"):
        write_files(files_df, fill_folder(tmp_path, {"earlier.txt": b""}))
    assert [path.name for path in tmp_path.rglob("*")] == ["earlier.txt"]


def test_sheet_at_row_limit_is_parsed_in_bounded_memory():
    content = make_xlsx_package(
        "<row/>" * (xlsx.MAX_ROWS - 50_000) + "<row><c><v>7</v></c></row>" * 50_000
    )
    tracemalloc.start()
    try:
        batch_sizes = [
            len(batch)
            for batch in workbooks._parse_file(
                {"workbook_id": 1}, content, 0, xlsx.MAX_ROWS
            )
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        sum(batch_sizes) == 50_001
        and max(batch_sizes) <= 2_000
        and peak_bytes < 10 << 20
    )


def test_reads_large_shared_strings_table(monkeypatch):
    monkeypatch.setattr("geopadron.sources.xlsx._STRINGS_AS_OBJECTS", 3)
    strings = [f"año {number}" for number in range(9_000)]
    cells = "".join(f'<c t="s"><v>{number}</v></c>' for number in range(9_000))
    content = make_xlsx_package(
        f"<row>{cells}</row>", "".join(f"<si><t>{text}</t></si>" for text in strings)
    )
    assert list(xlsx.read_sheet(content)) == [(1, strings)]


def test_excludes_rows_from_partially_parsed_corrupt_file(spark, tmp_path):
    content = make_xlsx_package(
        f"<row>{text_row_xml(*HEADERS)}</row>"
        + "<row><c><v>1</v></c></row>" * 9_000
        + "<row>"
    )
    parsed = workbooks.read_workbooks(
        spark, fill_folder(tmp_path, {"late.xlsx": content})
    )
    assert (
        parsed.files.first().status == "unreadable" and parsed.filled_rows.count() > 0
    )
    assert (
        parsed.rows().count(),
        parsed.first_cells().count(),
        parsed.typed_cells().count(),
    ) == (0, 0, 0)


def test_infers_date_cells_from_number_format():
    date_formats = [14, 20, 46, 57, "dd/mm/yyyy", "[$-80A]mmmm", "[h]", "HH:MM AM/PM"]
    numeric_formats = [
        0,
        10,
        49,
        "General",
        "0.00E+00",
        '0 "days"',
        "[Red]0\\m",
        "[$MXN]0_d*s",
    ]
    cells = "".join(f'<c s="{style}"><v>1.5</v></c>' for style in range(16))
    ((_, row),) = xlsx.read_sheet(
        with_formats(
            make_xlsx_package(f"<row>{cells}</row>"), *date_formats, *numeric_formats
        )
    )
    assert (
        row == ["1.5"] * 16
        and list(map(type, row)) == [xlsx.Date] * 8 + [xlsx.Number] * 8
    )


def test_extra_and_original_columns_preserve_cell_types(spark, tmp_path):
    extra_headers = [
        "Alta",
        "Hora",
        "Monto",
        "Clave",
        "Activo",
        "Fallo",
        "Fecha_Registro_Original",
        "FECHAREGISTRO",
    ]
    headers = text_row_xml(
        *extra_headers, *(header for header in HEADERS if header != "FechaRegistro")
    )
    cells = f"""<c s="1"><v>45000.75</v></c><c s="1"><v>0.5</v></c><c><v>45000</v></c>{text_row_xml("45000")}
        <c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c>{text_row_xml("replaced")}<c t="d"><v>2024-01-01</v></c>"""
    input_dir = fill_folder(
        tmp_path / "in",
        {"a.xlsx": make_xlsx_package(f"<row>{headers}</row><row>{cells}</row>")},
    )
    run = workbook_job(
        spark,
        input_dir,
        f"{tmp_path}/out",
        originals=["FechaNacimiento", "FechaRegistro", "Absent"],
    )
    exported = workbooks.read_workbooks(spark, run.folder)
    assert exported.files.first().headers[-2:] == [
        "FECHA_NACIMIENTO_ORIGINAL",
        "FECHA_REGISTRO_ORIGINAL",
    ]
    assert collect_sorted_rows(
        exported.typed_cells(PUBLISHED_COLUMNS).select(
            "header", "cell_type", "cell_text"
        )
    ) == [
        ("ACTIVO", "boolean", "True"),
        ("ALTA", "date", "45000.75"),
        ("CLAVE", "text", "45000"),
        ("FALLO", "empty", None),
        ("FECHA_NACIMIENTO_ORIGINAL", "empty", None),
        ("FECHA_REGISTRO_ORIGINAL", "date", "45292"),
        ("HORA", "date", "0.5"),
        ("MONTO", "number", "45000"),
    ]
    with zipfile.ZipFile(f"{run.folder}/a.xlsx") as archive:
        styles, sheet = (
            minidom.parse(archive.open(f"xl/{name}.xml"))
            for name in ("styles", "worksheets/sheet1")
        )
    format_ids = [
        style.getAttribute("numFmtId")
        for style in styles.getElementsByTagName("cellXfs")[0].childNodes
    ]
    style_ids = [
        int(cell.getAttribute("s"))
        for cell in sheet.getElementsByTagName("c")
        if cell.hasAttribute("s")
    ]
    assert [format_ids[style_id] for style_id in style_ids] == ["22", "21", "14"]


def test_stored_uploads_are_exported_with_passthrough_cells(spark, data_dir):
    def iter_passthrough_cells(upload):
        rows = dict(xlsx.read_sheet(upload["file_bytes"]))
        for col_index, header in enumerate(rows[1]):
            duplicate_count = rows[1][:col_index].count(header)
            name = header and published_name(
                f"{header}.{duplicate_count}" if duplicate_count else header
            )
            name = (
                f"{name}_ORIGINAL"
                if name in ("FECHA_NACIMIENTO", "FECHA_REGISTRO")
                else name
            )
            for row_number in (
                range(2, max(rows) + 1)
                if name not in (None, *PUBLISHED_COLUMNS)
                else ()
            ):
                cell = dict(enumerate(rows.get(row_number, []))).get(col_index)
                is_empty = cell in (None, *workbooks.NULL_TEXTS) or isinstance(
                    cell, xlsx.Error
                )
                type_and_text = (
                    ("empty", None)
                    if is_empty
                    else (
                        workbooks.CELL_TYPES[xlsx.CODE_BY_TYPE[type(cell)]],
                        str(cell),
                    )
                )
                yield upload["workbook_id"], row_number, name, *type_and_text

    valid_ids = {
        row.workbook_id
        for row in validate_workbooks(spark, data_dir).filter("status = 'ok'").collect()
    }
    uploads = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    expected = sort_rows(
        cell
        for upload in uploads
        if upload["workbook_id"] in valid_ids
        for cell in iter_passthrough_cells(upload)
    )
    assert collect_sorted_rows(carry_extra_columns(spark, data_dir)) == expected
    assert {"date", "text", "empty"} <= {cell[3] for cell in expected}
