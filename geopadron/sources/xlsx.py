"""Minimal XLSX (ECMA-376) reader and writer that converts one sheet to and from rows of strings within a task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from array import array
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

Cells = Sequence[str | None]

_ZIP64_THRESHOLD_BYTES = 128 << 20
_PARSE_CHUNK_SIZE = 1 << 16
_STRINGS_AS_OBJECTS = 50_000

_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904_OFFSET_DAYS = 1462
# Built-in number format ids: those with a date component, and all date or time formats across locales.
_DAY_FORMATS = (14, 15, 16, 17, 22)
_DATE_FORMATS = (
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
)

_ESCAPED = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_UNSAFE = re.compile(r"[&<>\x00-\x08\x0b-\x1f\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4})")
_MAYBE_UNSAFE = r"[&<>\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|_x"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

_SCHEMAS = "http://schemas.openxmlformats.org"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES = (
    f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE}.sheet.main+xml"/>'
    f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE}.styles+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE}.worksheet+xml"/></Types>'
)
# Cell styles 1 to 3 are the date, datetime and time formats.
_STYLES = (
    f'<styleSheet xmlns="{_SCHEMAS}/spreadsheetml/2006/main"><fonts><font><sz val="11"/><name val="Calibri"/></font>'
    '</fonts><fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    "</fills><borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>"
    + "".join(
        f'<xf numFmtId="{format_id}" applyNumberFormat="1"/>'
        for format_id in (14, 22, 21)
    )
    + "</cellXfs></styleSheet>"
)
_WORKBOOK = (
    f'<workbook xmlns="{_SCHEMAS}/spreadsheetml/2006/main" xmlns:r="{_SCHEMAS}/officeDocument/2006/relationships">'
    '<sheets><sheet name={} sheetId="1" r:id="rId1"/></sheets></workbook>'
)


class Number(str):
    """The text of a numeric cell."""


class Date(Number):
    """The serial date of a numeric cell formatted as a date or time."""


class Boolean(str):
    """The text of a boolean cell: True or False."""


class Error(str):
    """The text of an error cell, such as ``#REF!``."""


# XLSX cell type codes.
TYPE_BY_CODE = {"s": str, "n": Number, "d": Date, "b": Boolean, "e": Error}
CODE_BY_TYPE = {cell_type: code for code, cell_type in TYPE_BY_CODE.items()}


def read_sheet(content: bytes, sheet: int | str = 0) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, cells starting at column A) for each row that has a non-empty cell.

    ``sheet`` is an index in tab order or a name. Empty cells are None; the rest have a type from ``TYPE_BY_CODE``.
    The sheet is parsed as it is unzipped, so only the file and its shared strings are held in memory.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book_path = _read_relationships(archive, "")["officeDocument"]
        book = ElementTree.fromstring(archive.read(book_path))
        parts = _read_relationships(archive, book_path)
        ns = book.tag.removesuffix("workbook")
        tabs = book.findall(f"{ns}sheets/{ns}sheet")
        tab = (
            tabs[sheet]
            if isinstance(sheet, int)
            else {tab.get("name"): tab for tab in tabs}[sheet]
        )
        (sheet_path,) = (
            parts[value] for key, value in tab.items() if key.endswith("}id")
        )
        string_items = _iter_elements(
            archive, parts.get("sharedStrings"), f"{ns}sst", f"{ns}si"
        )
        shared_strings = _SharedStrings(
            _extract_text(item, ns) for item in string_items
        )
        is_1904_epoch = any(
            setting.get("date1904") in ("1", "true")
            for setting in book.iter(f"{ns}workbookPr")
        )
        date_offsets = _read_date_styles(
            archive, parts.get("styles"), ns, _EPOCH_1904_OFFSET_DAYS * is_1904_epoch
        )

        row_no, value_tag = 0, f"{ns}v"
        for row in _iter_elements(archive, sheet_path, f"*/{ns}sheetData", f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside a sheet")
            cells, column = {}, -1
            for cell in row.findall(f"{ns}c"):
                cell_ref = cell.get("r")
                column = (
                    column + 1
                    if cell_ref is None
                    else _column_index(cell_ref.rstrip("0123456789"))
                )
                type_code, raw = cell.get("t", "n"), cell.findtext(value_tag)
                if type_code == "inlineStr":
                    value = "".join(
                        _extract_text(item, ns) for item in cell.findall(f"{ns}is")
                    )
                else:
                    value = (
                        _parse_cell_value(
                            raw,
                            type_code,
                            shared_strings,
                            date_offsets.get(cell.get("s", "0")),
                        )
                        if raw
                        else ""
                    )
                if value != "":
                    cells[column] = value
            if cells:
                yield row_no, list(map(cells.get, range(max(cells) + 1)))


def write_sheet(
    stream: BinaryIO,
    name: str,
    header: Cells,
    rows: Iterable[Cells | pa.ListArray],
    numeric_cols: Sequence[str] = (),
) -> None:
    """Stream a single-sheet workbook. Cell types are preserved, and ``numeric_cols`` are written as numbers.

    Consecutive plain-text rows may be passed as one Arrow array, which avoids per-cell Python overhead.
    """
    letters = [_column_letters(column) for column in range(len(header))]
    numeric_mask = [column_name in numeric_cols for column_name in header]

    def serialize_row(row_no: int, cells: Cells) -> bytes:
        if _UNSAFE.search("".join(filter(None, cells))):
            cells = [value and type(value)(_escape(value)) for value in cells]
        row_ref = str(row_no)
        cells_xml = [
            (
                _typed_cell_xml(letter + row_ref, value)
                if is_numeric and row_no > 1 or type(value) is not str
                else f'<c r="{letter}{row_ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
            )
            for letter, is_numeric, value in zip(letters, numeric_mask, cells)
            if value
        ]
        return f'<row r="{row_ref}">{"".join(cells_xml)}</row>'.encode()

    def iter_xml_chunks() -> Iterator[bytes]:
        row_no = 2
        for item in rows:
            if not isinstance(item, pa.ListArray):
                yield serialize_row(row_no, item)
                row_no += 1
            elif len(item):
                yield _text_rows_xml(row_no, item, letters, numeric_mask)
                row_no += len(item)

    chunks = iter_xml_chunks()
    # ZIP64 must be chosen before writing and older programs cannot read it, so buffer first to check the size.
    buffer = bytearray(
        f'{_PROLOG}<worksheet xmlns="{_SCHEMAS}/spreadsheetml/2006/main"><sheetData>'.encode()
    )
    buffer += serialize_row(1, header)
    while len(buffer) < _ZIP64_THRESHOLD_BYTES and (chunk := next(chunks, None)):
        buffer += chunk

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("[Content_Types].xml", _PROLOG + _CONTENT_TYPES)
        archive.writestr(
            "_rels/.rels", _relationships_xml(officeDocument="xl/workbook.xml")
        )
        archive.writestr("xl/workbook.xml", _PROLOG + _WORKBOOK.format(quoteattr(name)))
        rels_xml = _relationships_xml(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        )
        archive.writestr("xl/_rels/workbook.xml.rels", rels_xml)
        archive.writestr("xl/styles.xml", _PROLOG + _STYLES)
        with archive.open(
            "xl/worksheets/sheet1.xml",
            "w",
            force_zip64=len(buffer) >= _ZIP64_THRESHOLD_BYTES,
        ) as part:
            part.write(buffer)
            part.writelines(chunks)
            part.write(b"</sheetData></worksheet>")


class _SharedStrings:
    """A workbook's shared string table. Entries past a threshold are packed into one buffer to save memory."""

    def __init__(self, texts: Iterator[str]):
        self._first = list(islice(texts, _STRINGS_AS_OBJECTS))
        self._packed = bytearray()
        self._offsets = array("q", [0])
        for text in texts:
            self._packed += text.encode()
            self._offsets.append(len(self._packed))

    def __getitem__(self, number: int) -> str:
        if (packed_index := number - len(self._first)) < 0:
            return self._first[number]
        return self._packed[
            self._offsets[packed_index] : self._offsets[packed_index + 1]
        ].decode()


def _relationships_xml(**targets: str) -> str:
    type_prefix = f"{_SCHEMAS}/officeDocument/2006/relationships"
    rels = (
        f'<Relationship Id="rId{rel_id}" Type="{type_prefix}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in enumerate(targets.items(), 1)
    )
    return f'{_PROLOG}<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{"".join(rels)}</Relationships>'


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, parent_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the child elements matching ``tag``, removing each from the tree once it is fully parsed."""
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    is_open = True
    with archive.open(part) as stream:
        while is_open:
            if is_open := bool(chunk := stream.read(_PARSE_CHUNK_SIZE)):
                parser.feed(chunk)
            else:
                parser.close()
            for parent in document.iterfind(parent_path):
                complete = parent[: len(parent) - is_open]
                del parent[: len(complete)]
                yield from (element for element in complete if element.tag == tag)


def _parse_cell_value(
    raw: str, type_code: str, shared_strings: _SharedStrings, date_offset: int | None
) -> str:
    """Convert a cell's raw value to text. A number is treated as a date if its style has a ``date_offset``."""
    if type_code == "s":
        return shared_strings[int(raw)]
    if type_code == "n" and date_offset is None:
        return _normalize_number(raw)
    if type_code == "n":
        return Date(
            _normalize_number(repr(float(raw) + date_offset) if date_offset else raw)
        )
    if type_code == "b":
        return Boolean(raw in ("1", "true"))
    if type_code == "d":
        days = (datetime.fromisoformat(raw).replace(tzinfo=None) - _EPOCH) / timedelta(
            days=1
        )
        return Date(_normalize_number(repr(days)))
    return Error(raw) if type_code == "e" else _unescape(raw)


def _text_rows_xml(
    first_row: int,
    rows: pa.ListArray,
    letters: Sequence[str],
    numeric_mask: Sequence[bool],
) -> bytes:
    """Serialize a batch of rows to XML using vectorized operations."""
    values = rows.flatten()
    widths = rows.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), widths)
    col_indices = np.arange(len(values)) - (np.cumsum(widths) - widths)[row_indices]
    write_mask = (pc.binary_length(values).fill_null(0).to_numpy() > 0) & (
        col_indices < len(letters)
    )
    values = values.filter(write_mask)
    row_indices = row_indices[write_mask]
    col_indices = col_indices[write_mask]
    if (escape_mask := pc.match_substring_regex(values, _MAYBE_UNSAFE)).true_count:
        escaped = pa.array(
            map(_escape, values.filter(escape_mask).to_pylist()), values.type
        )
        values = pc.replace_with_mask(values, escape_mask, escaped)

    open_tags = '" t="inlineStr"><is><t xml:space="preserve">'
    close_tags = "</t></is></c>"
    if any(numeric_mask):
        is_numeric = np.array(numeric_mask)[col_indices]
        open_tags = pc.if_else(is_numeric, '" t="n"><v>', open_tags)
        close_tags = pc.if_else(is_numeric, "</v></c>", close_tags)
    row_refs = pa.array(np.arange(first_row, first_row + len(rows))).cast(pa.string())
    prefixes = pa.array([f'<c r="{letter}' for letter in letters], pa.string()).take(
        col_indices
    )
    cells_xml = pc.binary_join_element_wise(
        prefixes, row_refs.take(row_indices), open_tags, values, close_tags, ""
    )
    cells_by_row = pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(rows) + 1)), cells_xml
    )
    rows_xml = pc.binary_join_element_wise(
        '<row r="', row_refs, '">', pc.binary_join(cells_by_row, ""), "</row>", ""
    )
    return rows_xml.buffers()[2][
        : pc.sum(pc.binary_length(rows_xml)).as_py()
    ].to_pybytes()


def _typed_cell_xml(cell_ref: str, value: str) -> str:
    if isinstance(value, Boolean):
        return f'<c r="{cell_ref}" t="b"><v>{int(value == "True")}</v></c>'
    if isinstance(value, Date):
        style = 1 if "." not in value else 3 if value.startswith("0.") else 2
        return f'<c r="{cell_ref}" s="{style}"><v>{value}</v></c>'
    return f'<c r="{cell_ref}" t="{"e" if isinstance(value, Error) else "n"}"><v>{value}</v></c>'


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Return a string item's text, concatenating rich text runs and ignoring phonetic hints."""
    text = item.findtext(f"{ns}t", "")
    for run in item.findall(f"{ns}r"):
        text += run.findtext(f"{ns}t", "")
    return _unescape(text)


def _normalize_number(raw: str) -> Number:
    """Return the shortest decimal representation of a number, without an exponent or a trailing ``.0``."""
    if raw.isdigit():
        return Number(raw.lstrip("0") or "0")
    return Number(format(Decimal(repr(float(raw) + 0.0)).normalize(), "f"))


def _read_date_styles(
    archive: zipfile.ZipFile, part: str | None, ns: str, epoch_offset: int
) -> dict[str, int]:
    """Map each date or time style index to ``epoch_offset`` if it has a date component, otherwise to 0.

    Styles are only used to distinguish dates from numbers, so a sheet with missing or corrupt styles is still read.
    """
    try:
        styles = ElementTree.fromstring(archive.read(part))
    except (KeyError, ElementTree.ParseError):
        return {}
    offsets = {
        str(format_id): epoch_offset * (format_id in _DAY_FORMATS)
        for format_id in _DATE_FORMATS
    }
    for num_fmt in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        # Strip literals, padding, colours and conditions, which do not render the value; keep [h] (elapsed time).
        tokens = set(
            re.sub(
                r'"[^"]*"|\[(?![hms]+])[^]]*]|[\\_*].',
                "",
                num_fmt.get("formatCode", "").lower(),
            )
        )
        offsets[num_fmt.get("numFmtId")] = (
            epoch_offset if tokens & set("dy") else 0 if tokens & set("hms") else None
        )
    style_offsets = (
        offsets.get(style.get("numFmtId"))
        for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
    )
    return {
        str(style_index): days
        for style_index, days in enumerate(style_offsets)
        if days is not None
    }


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"column {letters} lies outside a sheet")
    return number - 1


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        65 + column % 26
    )


def _escape(text: str) -> str:
    """Escape text for XML. Control characters are invalid in XML, so XLSX encodes them as e.g. ``_x001C_``."""
    return _UNSAFE.sub(
        lambda match: _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_", text
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
