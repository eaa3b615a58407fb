"""Independent XLSX helpers, so that matching bugs in the library's reader and writer cannot cancel out."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

from geopadron.schema import SHEET_HEADERS

HEADERS = [header.removesuffix(".1") for header in SHEET_HEADERS]
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [
    first + second for first in ("", "A") for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]


def make_xlsx_package(rows_xml, strings_xml="", settings_xml=""):
    """Return the bytes of an XLSX workbook whose first sheet is stored as ``sheet2.xml``."""

    def build_relationships_xml(*targets):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in targets
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("w", "officeDocument", "xl/book.xml")),
        "xl/book.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{settings_xml}<sheets>
            <sheet name="Altas" sheetId="2" r:id="b"/><sheet name="Notas" sheetId="1" r:id="a"/></sheets></workbook>""",
        "xl/_rels/book.xml.rels": build_relationships_xml(
            ("a", "worksheet", "sheet1.xml"),
            ("b", "worksheet", "/xl/sheet2.xml"),
            ("c", "sharedStrings", "strings.xml"),
            ("d", "styles", "styles.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{strings_xml}</sst>",
        "xl/styles.xml": f'<styleSheet {MAIN_XMLNS}><cellXfs><xf/><xf numFmtId="14"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(*rows, headers=HEADERS):
    """Build a workbook of text cells from rows that map headers to values."""
    table = [headers, *([row.get(header) for header in headers] for row in rows)]

    def build_cell_xml(value):
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return make_xlsx_package(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in table)
    )


def read_exported_workbook(path):
    """Return (sheet names, rows) from an exported workbook. Numeric cells are parsed as floats."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    rows = []
    for row in parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row"):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            is_text = cell.getAttribute("t") == "inlineStr"
            value = cell.getElementsByTagName("t" if is_text else "v")[
                0
            ].firstChild.data
            cells[COLUMN_LETTERS.index(re.sub(r"\d", "", cell.getAttribute("r")))] = (
                value if is_text else float(value)
            )
        rows.append(cells)
    sheet_names = [
        sheet.getAttribute("name")
        for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet")
    ]
    return sheet_names, [
        [cells.get(column) for column in range(len(rows[0]))] for cells in rows
    ]


def fill_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
