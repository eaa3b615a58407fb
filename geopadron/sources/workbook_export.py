"""Export DataFrames as XLSX workbooks. Spark assigns rows to files, and each task streams out its own files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import number_rows_in_blocks
from geopadron.schema import quoted
from geopadron.session import task_count
from geopadron.sources import xlsx
from geopadron.sources.files import Stage, write_staged

SHEET_NAME = "Limpio"
FILE_STEM = "base_limpia"
MAX_DATA_ROWS = xlsx.MAX_ROWS - 1

# Rows are serialized to XML in blocks that fit in the CPU cache. For very small blocks, a plain loop is faster.
_BLOCK_ROWS = 500
_MIN_BLOCK_ROWS = 32


def write_workbooks(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    rows_per_file: int = MAX_DATA_ROWS,
    sheet: str = SHEET_NAME,
) -> DataFrame:
    """Write one series of workbooks per ``partition_by`` key, rolling over after ``rows_per_file`` rows.

    Rows are sorted by ``order_by``, which must be unique. Numeric columns become number cells and all others
    text. Returns a file manifest with the ``partition_by`` columns, file_no, file_name, data_rows, and the
    structs first_row and last_row containing the ``order_by`` columns.
    """
    if not 1 <= rows_per_file <= MAX_DATA_ROWS:
        raise ValueError(f"rows_per_file must be between 1 and {MAX_DATA_ROWS}")
    header = list(columns or df.columns)
    numeric = [
        name for name in header if isinstance(df.schema[name].dataType, NumericType)
    ]
    # Use a struct: Spark sizes and copies struct fields in generated code, but iterates over arrays element by element.
    cells = to_text_cells(header, numeric)
    cells_struct = F.struct(*(cells[i].alias(f"_{i}") for i in range(len(header))))
    rows = materialize_with_metrics(
        df.select(
            *dict.fromkeys([*partition_by, *order_by]), cells_struct.alias("cells")
        )
    )
    file_name = F.format_string("%s_%06d.xlsx", _series_name(partition_by), "file_no")
    assigned_df = (
        number_rows_in_blocks(rows, partition_by, order_by, rows_per_file)
        .withColumn("cells", F.array("cells.*"))
        .withColumn("file_no", F.expr(f"int((row_no - 1) div {rows_per_file} + 1)"))
        .withColumn(
            "file_name", F.when((F.col("row_no") - 1) % rows_per_file == 0, file_name)
        )
        .withColumn(
            "tag",
            F.struct(
                F.struct(*partition_by, "file_no").alias("file"),
                F.struct(*order_by).alias("row"),
            ),
        )
    )
    return _write_sorted_rows(assigned_df, folder, sheet, header, numeric).selectExpr(
        "first_tag.file.*",
        "file_name",
        "data_rows",
        "first_tag.row AS first_row",
        "last_tag.row AS last_row",
    )


def write_sheets(
    df: DataFrame,
    folder: str,
    sheet: str = SHEET_NAME,
    header: Sequence[str] | None = None,
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Eagerly write rows (file_name, row_no, cells, tag) as one workbook per file name, sorted by row_no.

    Without a shared ``header``, the first row of each file is its header. An optional ``kinds`` column gives each
    cell's type code from ``xlsx.TYPE_BY_CODE``. Returns a manifest with one row per file: file_name, data_rows,
    and the tags of its first and last rows, which may be of any type.
    """
    sorted_df = df.repartition(
        task_count(df.sparkSession), "file_name"
    ).sortWithinPartitions("file_name", "row_no")
    return _write_sorted_rows(
        sorted_df,
        folder,
        sheet,
        header,
        numeric,
        "kinds" if "kinds" in df.columns else "NULL",
    )


def _write_sorted_rows(
    df: DataFrame,
    folder: str,
    sheet: str,
    header: Sequence[str] | None,
    numeric: Sequence[str],
    type_codes_expr: str = "NULL",
) -> DataFrame:
    """Write rows that are already contiguous and sorted per file. Only each file's first row needs a file_name."""
    tag_type = df.schema["tag"].dataType
    manifest_schema = (
        StructType()
        .add("file_name", "string")
        .add("staged", "string")
        .add("data_rows", "long")
    )
    manifest_schema = (
        manifest_schema.add("first_tag", tag_type)
        .add("last_tag", tag_type)
        .toNullable()
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], stage_file: Stage
    ) -> Iterator[pa.RecordBatch]:
        for file_name, group in groupby(
            _split_batches_by_file(batches), key=itemgetter(0)
        ):
            yield _write_file(
                stage_file, file_name, sheet, header, numeric, map(itemgetter(1), group)
            )

    contents_df = df.selectExpr(
        "file_name", "cells", f"string({type_codes_expr}) AS kinds", "tag"
    )
    return write_staged(contents_df, folder, write_partition, manifest_schema)


def to_text_cells(columns: Sequence[str], numeric: Sequence[str] = ()) -> Column:
    """Return the columns as an array of strings. XLSX does not support NaN or infinity, so they become empty cells."""
    values = (
        (
            f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
            if name in numeric
            else quoted(name)
        )
        for name in columns
    )
    return F.expr(f"array({', '.join(f'string({value})' for value in values)})")


def _series_name(partition_by: Sequence[str]) -> Column:
    """Build a readable, safe file name prefix. The digest prevents collisions between values such as null and ''."""
    if not partition_by:
        return F.lit(FILE_STEM)
    slug = F.left(
        F.regexp_replace(F.concat_ws(" ", *partition_by), "[^A-Za-z0-9]+", "_"),
        F.lit(60),
    )
    digest = F.left(F.sha2(F.to_json(F.struct(*partition_by)), 256), F.lit(20))
    return F.concat_ws("_", F.lit(FILE_STEM), slug, digest)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at file boundaries, yielding (file name, batch slice) pairs."""
    file_name = None
    for batch in batches:
        name_runs = pc.run_end_encode(batch["file_name"])
        for run_name, (start, end) in zip(
            name_runs.values.to_pylist(), pairwise([0, *name_runs.run_ends.to_pylist()])
        ):
            file_name = run_name or file_name
            yield file_name, batch[start:end]


def _iter_cell_rows(batch: pa.RecordBatch) -> Iterator[xlsx.Cells]:
    # Converting via NumPy is several times faster than to_pylist() for lists of strings.
    for cells, type_codes in zip(
        batch["cells"].to_numpy(zero_copy_only=False), batch["kinds"].to_pylist()
    ):
        yield (
            cells
            if type_codes is None
            else [
                cell and xlsx.TYPE_BY_CODE[code](cell)
                for cell, code in zip(cells, type_codes)
            ]
        )


def _write_file(
    stage_file: Stage,
    file_name: str,
    sheet: str,
    header: Sequence[str] | None,
    numeric: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> pa.RecordBatch:
    first_batch = last_batch = next(batches)
    row_count = 0

    def iter_data_rows() -> Iterator[xlsx.Cells | pa.ListArray]:
        nonlocal row_count, last_batch
        for batch in filter(
            len, chain([first_batch if header else first_batch[1:]], batches)
        ):
            row_count, last_batch = row_count + len(batch), batch
            for block in (
                batch[start : start + _BLOCK_ROWS]
                for start in range(0, len(batch), _BLOCK_ROWS)
            ):
                should_vectorize = (
                    block["kinds"].null_count == len(block) >= _MIN_BLOCK_ROWS
                )
                yield from (
                    [block["cells"]] if should_vectorize else _iter_cell_rows(block)
                )

    header_row = header or next(_iter_cell_rows(first_batch[:1]))
    staged_name = stage_file(
        lambda stream: xlsx.write_sheet(
            stream, sheet, header_row, iter_data_rows(), numeric
        )
    )
    first_tag, last_tag = first_batch["tag"].take([0]), last_batch["tag"].take(
        [len(last_batch) - 1]
    )
    manifest_entry = {
        "file_name": [file_name],
        "staged": [staged_name],
        "data_rows": [row_count],
    }
    return pa.record_batch(
        {**manifest_entry, "first_tag": first_tag, "last_tag": last_tag}
    )
