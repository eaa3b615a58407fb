import io
import zipfile

import pyarrow as pa
import pytest

from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import number_rows_in_blocks
from geopadron.sources import xlsx
from geopadron.sources.workbook_export import write_workbooks
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("numeric", [(), ("c",)])
def test_batched_and_row_by_row_writes_produce_identical_sheets(numeric):
    # The control characters and escape sequences are synthetic test data.
    values = ["007", " a ", "=1&2<3>", "ñ\x1c\r\uffff", "_x0041_", "_x", "", None]
    rows = [
        *([a, b, "1.5"] for a in values for b in values),
        [],
        [None],
        ["a"],
        ["a", "b", "2", "beyond"],
    ]

    def render_sheet_xml(items):
        xlsx.write_sheet(stream := io.BytesIO(), "s", ["a", "b", "c"], items, numeric)
        return zipfile.ZipFile(stream).read("xl/worksheets/sheet1.xml")

    batch = pa.array(rows, pa.list_(pa.string()))
    assert render_sheet_xml(
        [batch[:20], rows[20], batch[21:21], batch[21:64], batch[64:66], batch[66:]]
    ) == render_sheet_xml(rows)


def test_block_row_numbering_avoids_interpreted_higher_order_functions(
    spark, as_if_large, capsys
):
    materialized = materialize_with_metrics(
        spark.range(600).selectExpr("id", "nullif(id % 3, 0) AS kind")
    )
    numbered_df = number_rows_in_blocks(materialized, ["kind"], ["id"], 7)
    assert collect_sorted_rows(numbered_df.select("id", "row_no")) == [
        (n, n // 3 + 1) for n in range(600)
    ]
    numbered_df.explain()
    assert "lambda" not in capsys.readouterr().out


def test_files_spanning_arrow_batches_preserve_all_rows_in_order(spark, tmp_path):
    df = spark.range(250).selectExpr("id", "concat('<', id) AS text")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        files = (
            write_workbooks(df, str(tmp_path), ["id"], rows_per_file=100)
            .orderBy("file_no")
            .collect()
        )
    file_stats = [
        (file.data_rows, file.first_row.id, file.last_row.id) for file in files
    ]
    assert file_stats == [(100, 0, 99), (100, 100, 199), (50, 200, 249)]
    sheets = (
        list(xlsx.read_sheet((tmp_path / file.file_name).read_bytes()))[1:]
        for file in files
    )
    assert [row for sheet in sheets for row in sheet] == [
        (n % 100 + 2, [str(n), f"<{n}"]) for n in range(250)
    ]
