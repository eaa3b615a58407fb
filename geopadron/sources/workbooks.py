"""Read uploaded XLSX workbooks into DataFrames.

Python tasks only parse each file into rows of cells, one file at a time because a zipped sheet is not
splittable. Header naming, header validation and column alignment across layouts run in Spark over
all files at once. Rows are streamed as they are parsed, and a final status record per file indicates
whether parsing completed; joining on those records filters out partial rows from files that failed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron import schema
from geopadron.scaling.joins import skew_join, size_aware_join
from geopadron.scaling.lineage import materialize
from geopadron.sources import xlsx
from geopadron.sources.files import read_files, small_batches

SUFFIX = ".xlsx"

# Cell values that are treated as null.
NULL_TEXTS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Unlike other rejection reasons, this one is unrelated to the file's content and may be transient.
FILE_ACCESS_ERROR = "the file has gone or may not be read"

CELL_TYPES = {"s": "text", "n": "number", "d": "date", "b": "boolean"}

_BATCH_ROWS = 2_000
_PARSED_SCHEMA = """workbook_id bigint, file_path string, uploaded_at timestamp_ntz, error string, last_row bigint,
                      last_column int, row_no bigint, previous_row bigint, cells array<string>, kinds string"""
_PARSED_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_path": pa.string(),
        "uploaded_at": pa.timestamp("us"),
        "error": pa.string(),
        "last_row": pa.int64(),
        "last_column": pa.int32(),
        "row_no": pa.int64(),
        "previous_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
    }
)


@dataclass(frozen=True)
class Workbooks:
    """A set of parsed and validated workbooks.

    ``files`` has one row per file: workbook_id, file_path, uploaded_at, status, missing_headers, data_rows,
    reason, last_row, last_column, the arrays headers and output_names, which are aligned with the sheet's
    columns, and places, the 1-based column position of each standard header (0 if missing).
    """

    files: DataFrame
    filled_rows: DataFrame
    null_texts: Sequence[str] = NULL_TEXTS

    @classmethod
    def unpack(
        cls,
        uploads: DataFrame,
        sheet: int | str = 0,
        null_texts: Sequence[str] = NULL_TEXTS,
        through_row: int = xlsx.MAX_ROWS,
    ) -> Workbooks:
        """Parse a DataFrame of (workbook_id, file_path, uploaded_at, file_bytes). Invalid files do not fail the job.

        Files are always validated in full, but cells are only kept up to ``through_row``, e.g. for a preview.
        """
        contents = uploads.select(
            "workbook_id", "file_path", "uploaded_at", "file_bytes"
        )
        parse_batches = partial(_unpack_files, sheet=sheet, through_row=through_row)
        with small_batches(uploads.sparkSession):
            parsed = materialize(contents.mapInArrow(parse_batches, _PARSED_SCHEMA))
        filled_rows = parsed.filter("row_no > 1").select(
            "workbook_id", "row_no", "previous_row", "cells", "kinds"
        )
        return cls(
            materialize(_validate_headers(parsed.filter("row_no = 1"))),
            filled_rows,
            null_texts,
        )

    def accepted(self) -> DataFrame:
        """Return the files that passed validation."""
        return self.files.filter("status = 'ok'")

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return self.files.filter("status != 'ok'").select(
            "workbook_id", "file_path", "uploaded_at", "status", "reason"
        )

    def header_map(self) -> DataFrame:
        """Return the headers of all readable files, with their column numbers and cleaned output names."""
        columns = self.files.selectExpr(
            "workbook_id", "output_names", "posexplode(headers) AS (place, header)"
        )
        return columns.filter("header IS NOT NULL").selectExpr(
            "workbook_id",
            "place + 1 AS column_no",
            "header",
            "output_names[place] AS output_name",
        )

    def rows(self, *file_columns: str) -> DataFrame:
        """Return the data rows of accepted files as one raw register, matching headers case-insensitively.

        The columns are workbook_id, source_row, the 21 raw columns, the full row as ``cells`` in sheet order with
        type codes in ``kinds``, and the given columns of ``files``. Empty rows before a non-empty row are kept.
        """
        layouts = self.accepted().select("workbook_id", "places", *file_columns)
        all_rows = self.filled_rows.withColumn(
            "source_row", F.expr("explode(sequence(previous_row + 1, row_no))")
        )
        all_rows = all_rows.withColumn(
            "cells", F.expr("if(source_row = row_no, cells, NULL)")
        )
        raw_columns = (
            self._text_in(F.col("places")[i]).alias(name)
            for i, name in enumerate(schema.RAW_COLUMNS)
        )
        row_counts = self.accepted().selectExpr("workbook_id", "data_rows AS records")
        joined = skew_join(all_rows, layouts, "workbook_id", sizes=row_counts)
        return joined.select(
            "workbook_id", "source_row", *raw_columns, "cells", "kinds", *file_columns
        )

    def first_cells(self, rows: int = 10) -> DataFrame:
        """Return (workbook_id, file_path, source_row, column_no, header, cell_text) for readable files' first rows.

        Empty cells are included, up to the sheet's last non-empty row and column.
        """
        row_numbers_sql = (
            f"explode(sequence(2L, least(last_row, {rows + 1}))) AS row_no"
        )
        non_empty_files = self.files.filter(f"last_row > 1 AND {rows} > 0")
        preview = non_empty_files.selectExpr(
            "workbook_id", "file_path", "headers", "last_column", row_numbers_sql
        )
        joined = preview.join(
            self.filled_rows.filter(F.col("row_no") <= rows + 1),
            ["workbook_id", "row_no"],
            "left",
        )
        cells = joined.withColumn(
            "column_no", F.expr("explode(sequence(1, last_column))")
        )
        header = F.expr("get(headers, column_no - 1)")
        text = self._text_in(F.col("column_no"))
        key_columns = (
            "workbook_id",
            "file_path",
            F.col("row_no").alias("source_row"),
            "column_no",
        )
        return cells.select(
            *key_columns, header.alias("header"), text.alias("cell_text")
        )

    def typed_cells(self, without: Sequence[str] = ()) -> DataFrame:
        """Return (workbook_id, file_path, source_row, header, cell_type, cell_text) for all non-empty rows.

        Covers every readable file, excluding columns whose header is in ``without``. The type is one of
        ``CELL_TYPES``, or "empty" if the text is null.
        """
        indexed_headers = F.expr(
            "transform(headers, (header, place) -> struct(header, place + 1 AS column_no))"
        )
        selected = F.filter(
            indexed_headers,
            lambda x: x["header"].isNotNull() & ~x["header"].isin(list(without)),
        )
        layouts = self.files.select(
            "workbook_id", "file_path", selected.alias("wanted")
        ).filter(F.size("wanted") > 0)
        row_counts = self.files.selectExpr("workbook_id", "last_row AS records").filter(
            "records > 0"
        )
        cells = skew_join(
            self.filled_rows, layouts, "workbook_id", sizes=row_counts
        ).select("*", F.inline("wanted"))
        text = self._text_in(F.col("column_no"))
        type_sql = _case_sql("substr(kinds, column_no, 1)", CELL_TYPES)
        return cells.withColumn("cell_text", text).selectExpr(
            "workbook_id",
            "file_path",
            "row_no AS source_row",
            "header",
            f"nvl2(cell_text, {type_sql}, 'empty') AS cell_type",
            "cell_text",
        )

    def _text_in(self, column_no: Column) -> Column:
        """Return the cell text at a 1-based column number, or null for error cells and ``null_texts`` values."""
        cell = F.get("cells", column_no - 1)
        return F.when(
            ~cell.isin(*self.null_texts)
            & (F.substr("kinds", column_no, F.lit(1)) != "e"),
            cell,
        )


def assign_workbook_ids(
    files: DataFrame, upload_log: DataFrame | None = None
) -> DataFrame:
    """Assign a workbook_id to each file read from a directory.

    The upload log (stored_as, workbook_id, file_path, uploaded_at) maps a stored file name to its id,
    original path and upload time. Files without a log entry keep their own path and modification
    time, and their id is a hash of those and the file size.
    """
    hashed_files = files.withColumn(
        "workbook_id", F.xxhash64("file_path", "uploaded_at", F.length("file_bytes"))
    )
    if upload_log is None:
        return hashed_files
    columns = ("workbook_id", "file_path", "uploaded_at")
    log_entries = upload_log.select(
        F.col("stored_as").alias("file_path"), F.struct(*columns).alias("logged")
    )
    joined = size_aware_join(hashed_files, log_entries, "file_path", "left")
    return joined.select(
        *(F.coalesce(f"logged.{name}", name).alias(name) for name in columns),
        "file_bytes",
    )


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: int | str = 0,
    upload_log: DataFrame | None = None,
    null_texts: Sequence[str] = NULL_TEXTS,
) -> Workbooks:
    """Parse and validate a single XLSX file, or all XLSX files under a directory."""
    return Workbooks.unpack(
        assign_workbook_ids(read_files(spark, path, SUFFIX), upload_log),
        sheet,
        null_texts,
    )


def preview_workbooks(
    spark: SparkSession, path: str, rows: int = 10, upload_log: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``first_cells`` of each XLSX file under ``path``, regardless of headers, and the unreadable files."""
    workbooks = Workbooks.unpack(
        assign_workbook_ids(read_files(spark, path, SUFFIX), upload_log),
        through_row=rows + 1,
    )
    return workbooks.first_cells(rows), workbooks.rejected().filter(
        "status = 'unreadable'"
    )


def _validate_headers(header_rows: DataFrame) -> DataFrame:
    """Derive each file's column names and validation status from its header row."""
    dup_count = "size(filter(slice(cells, 1, place), earlier -> earlier = cell))"
    headers = f"transform(cells, (cell, place) -> if({dup_count} = 0, cell, concat(cell, '.', {dup_count})))"
    upper_case = f"upper({_case_sql('header', schema.EXACT_RENAMES)})"
    renamed = _case_sql(upper_case, schema.UPPER_CASE_RENAMES)
    output_names = f"transform(headers, header -> if(header IN {schema.DROPPED_HEADERS}, NULL, {renamed}))"
    missing = f"""filter(array{tuple(sorted(schema.REQUIRED_HEADERS))}, wanted -> NOT exists(headers, header ->
        header <=> wanted OR wanted IN {schema.CASE_INSENSITIVE_HEADERS} AND upper(header) <=> upper(wanted)))"""
    collisions = "array_distinct(filter(output_names, (name, place) -> array_position(output_names, name) <= place))"
    case_insensitive_position = (
        "array_position(transform(headers, header -> upper(header)), upper(wanted))"
    )
    positions = f"""transform(array{schema.SHEET_HEADERS}, wanted ->
        int(coalesce(nullif(array_position(headers, wanted), 0), {case_insensitive_position})))"""
    status_and_reason = """CASE
        WHEN error IS NOT NULL THEN array('unreadable', error)
        WHEN missing_headers != '' THEN array('missing_columns', 'missing headers: ' || missing_headers)
        WHEN clashes != '' THEN array('clashing_headers', 'several headers would be named: ' || clashes)
        ELSE array('ok', NULL) END"""
    return (
        header_rows.selectExpr("*", f"{headers} AS headers")
        .selectExpr("*", f"{output_names} AS output_names")
        .selectExpr(
            "*",
            f"if(error IS NULL, array_join({missing}, ','), NULL) AS missing_headers",
            f"array_join({collisions}, ',') AS clashes",
        )
        .selectExpr("*", f"{status_and_reason} AS verdict")
        .selectExpr(
            "workbook_id",
            "file_path",
            "uploaded_at",
            "verdict[0] AS status",
            "missing_headers",
            "if(verdict[0] = 'ok', last_row - 1, NULL) AS data_rows",
            "verdict[1] AS reason",
            "last_row",
            "last_column",
            "headers",
            "output_names",
            f"{positions} AS places",
        )
    )


def _case_sql(value: str, mapping: dict[str, str]) -> str:
    branches = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
    return f"CASE {value} {branches} ELSE {value} END"


def _unpack_files(
    batches: Iterator[pa.RecordBatch], sheet: int | str, through_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload, content in zip(
            batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
        ):
            if not content.is_valid:
                yield _error_batch(upload, FILE_ACCESS_ERROR)
                continue
            try:
                yield from _parse_file(upload, content.as_py(), sheet, through_row)
            except MemoryError:
                raise
            except Exception as error:
                yield _error_batch(upload, f"{type(error).__name__}: {error}")


def _error_batch(upload: dict, reason: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{**upload, "row_no": 1, "error": reason}], _PARSED_ARROW_SCHEMA
    )


def _parse_file(
    upload: dict, content: bytes, sheet: int | str, through_row: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's non-empty data rows in batches, followed by its header row with the file metadata."""
    workbook_id = upload["workbook_id"]
    header = []
    last_row = 1
    last_column = 0
    type_codes = {**xlsx.CODE_BY_TYPE, type(None): "s"}
    for rows in batched(xlsx.read_sheet(content, sheet), _BATCH_ROWS):
        records = []
        for row_no, cells in rows:
            if row_no == 1:
                header = [
                    None if isinstance(cell, xlsx.Error) else cell for cell in cells
                ]
            elif row_no <= last_row:
                raise ValueError(f"row {row_no} is stored after row {last_row}")
            elif row_no <= through_row:
                position = {
                    "workbook_id": workbook_id,
                    "row_no": row_no,
                    "previous_row": last_row,
                }
                records.append(
                    {
                        **position,
                        "cells": cells,
                        "kinds": "".join(map(type_codes.get, map(type, cells))),
                    }
                )
            last_row = max(last_row, row_no)
            last_column = max(last_column, len(cells))
        if records:
            yield pa.RecordBatch.from_pylist(records, _PARSED_ARROW_SCHEMA)
    header_row = {
        **upload,
        "row_no": 1,
        "last_row": last_row,
        "last_column": last_column,
        "cells": header,
    }
    yield pa.RecordBatch.from_pylist([header_row], _PARSED_ARROW_SCHEMA)
