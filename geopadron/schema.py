"""Column names of the register in its four naming conventions.

* *sheet* headers, as typed in an uploaded workbook: ``ApellidoPaterno``, ``Nombre.1``;
* *raw* names, the same columns in a raw table: ``apellidopaterno``, ``nombre_1``;
* *published* names of cleaned tables and exports: ``AP_PATERNO``, ``NOMBRE(S)_DE_PILA``;
* *working* names, SQL-friendly forms of the published names: ``ap_paterno``, ``nombres_de_pila``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Header row of an enrolment sheet. "Nombre.1" is the second "Nombre" column, which holds the programme name.
SHEET_HEADERS = (
    "IdUsuario",
    "IdPersona",
    "Identificador",
    "Nombre",
    "ApellidoPaterno",
    "ApellidoMaterno",
    "FechaNacimiento",
    "Calle",
    "NumExt",
    "NumInt",
    "Colonia",
    "CodigoPostal",
    "Telefono",
    "Celular",
    "Correo",
    "IdParentesco",
    "FechaRegistro",
    "Nombre.1",
    "IdTipoTramite",
    "IdEstatus",
    "Campo3",
)

# Optional headers, and required headers that are matched case-insensitively.
OPTIONAL_HEADERS = ("IdUsuario", "IdPersona", "Identificador")
CASE_INSENSITIVE_HEADERS = (
    "FechaNacimiento",
    "NumExt",
    "NumInt",
    "CodigoPostal",
    "Telefono",
    "Celular",
    "Correo",
    "IdParentesco",
    "FechaRegistro",
)
REQUIRED_HEADERS = tuple(
    header for header in SHEET_HEADERS if header not in OPTIONAL_HEADERS
)

# Headers renamed or dropped only on an exact, case-sensitive match.
EXACT_RENAMES = {"Identificador": "CURP", "Nombre.1": "NOMBRE_PROGRAMA"}
DROPPED_HEADERS = ("IdTipoTramite", "IdEstatus", "Campo3")

# Published names of the remaining headers, keyed by upper-case header.
UPPER_CASE_RENAMES = {
    "IDUSUARIO": "ID_USUARIO",
    "IDPERSONA": "ID_PERSONA",
    "NOMBRE": "NOMBRE(S)_DE_PILA",
    "APELLIDOPATERNO": "AP_PATERNO",
    "APELLIDOMATERNO": "AP_MATERNO",
    "FECHANACIMIENTO": "FECHA_NACIMIENTO",
    "NUMEXT": "NUM_EXT",
    "NUMINT": "NUM_INT",
    "CODIGOPOSTAL": "CODIGO_POSTAL",
    "FECHAREGISTRO": "FECHA_REGISTRO",
    "IDPARENTESCO": "ID_PARENTESCO",
}

# Columns appended by cleaning and by georeferencing, in order.
APPENDED_BY_CLEANING = (
    "NOMBRE_COMPLETO",
    "ESTADO",
    "MUNICIPIO",
    "ANO_PROGRAMA",
    "DIRECCION_HOMOLOGADA",
)
APPENDED_BY_GEOREFERENCING = ("LATITUD", "LONGITUD", "SECCION_ELECTORAL")

# Columns that trace a stored row to its source, and the sort key that restores upload order.
LINEAGE_COLUMNS = ("record_id", "source_file", "source_row", "uploaded_at")
SOURCE_ORDER = ("source_file", "uploaded_at", "source_row", "record_id")

ADDRESS = "direccion_homologada"


class SchemaError(ValueError):
    """Raised when a table is missing a required column or two of its columns map to the same name."""


def raw_name(header: str) -> str:
    """Return the raw table column name for a sheet header."""
    return header.lower().replace(".", "_")


def published_name(header: str) -> str | None:
    """Return the published name for a sheet header, or None if cleaning drops the column."""
    if header in DROPPED_HEADERS:
        return None
    name = EXACT_RENAMES.get(header, header).upper()
    return UPPER_CASE_RENAMES.get(name, name)


def working_name(published: str) -> str:
    """Convert a published name to a form that needs no quoting in SQL."""
    return published.lower().replace("(s)", "s")


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, brackets or spaces."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a SchemaError listing all missing required columns, if there are any."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


RAW_COLUMNS = tuple(map(raw_name, SHEET_HEADERS))
PUBLISHED_COLUMNS = (
    *filter(None, map(published_name, SHEET_HEADERS)),
    *APPENDED_BY_CLEANING,
)
CLEAN_COLUMNS = tuple(map(working_name, PUBLISHED_COLUMNS))
LOCATION_COLUMNS = tuple(map(working_name, APPENDED_BY_GEOREFERENCING))
