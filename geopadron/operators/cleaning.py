"""Row-wise registry cleaning, applied as a single projection with no shuffle.

The transformations are stateless and trigger no actions, so they also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column, DataFrame

from geopadron import schema
from geopadron.functions import addresses, fields
from geopadron.functions.text import ColumnOrName, full_name, normalize_text
from geopadron.operators import columns
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.lineage import evaluated_once
from geopadron.schema import quoted

_NAME_PARTS = ("AP_PATERNO", "AP_MATERNO", "NOMBRE(S)_DE_PILA")
_ADDRESS_COMPONENTS = (
    "CALLE",
    "NUM_EXT",
    "NUM_INT",
    "COLONIA",
    "CODIGO_POSTAL",
    "MUNICIPIO",
    "ESTADO",
)
_COLUMN_DEPENDENCIES = {
    "NOMBRE_COMPLETO": _NAME_PARTS,
    "ANO_PROGRAMA": ("NOMBRE_PROGRAMA",),
    "DIRECCION_HOMOLOGADA": _ADDRESS_COMPONENTS,
}


def clean_street(text: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Clean a street name: normalise, expand abbreviations, blank placeholders, then trim descriptions."""
    expanded = addresses.expand_street(normalize_text(text), rules.street_words)
    validated = addresses.blank_invalid_street(expanded, rules.street_placeholders)
    return addresses.shorten_street(validated, rules.max_street_length)


def clean_neighbourhood(text: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Clean a neighbourhood name: normalise, expand abbreviations, then blank placeholders."""
    expanded = addresses.expand_neighbourhood(
        normalize_text(text), rules.neighbourhood_words
    )
    return addresses.blank_invalid_neighbourhood(
        expanded, rules.neighbourhood_placeholders
    )


def clean_sheet(
    sheet: DataFrame, rules: Rules = DEFAULT_RULES, keep: Collection[str] = ()
) -> DataFrame:
    """Clean a DataFrame with enrolment sheet headers and return it with published column names.

    Column order is preserved and five columns are appended. Unknown columns pass through with upper-case
    names; those in ``keep`` are left unchanged. Raises SchemaError if a required column is missing.
    """
    columns.validate_headers(sheet.columns)
    renamed = columns.normalize_headers(columns.rename_and_drop(sheet), keep=keep)
    column_order = dict.fromkeys([*renamed.columns, *schema.APPENDED_BY_CLEANING])
    return _apply_rules(renamed, rules, schema.PUBLISHED_COLUMNS, keep).selectExpr(
        *map(quoted, column_order)
    )


def clean_registry(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean a stored registry, mapping raw column names to working names and preserving lineage columns."""
    sheet = columns.with_sheet_headers(registry)
    return columns.with_working_names(
        clean_sheet(sheet, rules, keep=schema.LINEAGE_COLUMNS)
    )


def select_cleaned_columns(
    registry: DataFrame, *names: str, rules: Rules = DEFAULT_RULES, **raw_exprs: Column
) -> DataFrame:
    """Clean and select a subset of registry columns for downstream filters and joins.

    ``names`` are working names, or other registry columns to pass through. ``raw_exprs`` adds
    expressions over the raw columns. Only the required columns are read, and each rule is evaluated
    once per row regardless of downstream operations.
    """
    published_names = dict(zip(schema.CLEAN_COLUMNS, schema.PUBLISHED_COLUMNS))
    requested_columns = [
        published_names[name] for name in names if name in published_names
    ]
    needed_columns = {
        *requested_columns,
        *(
            source
            for name in requested_columns
            for source in _COLUMN_DEPENDENCIES.get(name, ())
        ),
    }
    headers = [
        header
        for header in schema.SHEET_HEADERS
        if schema.published_name(header) in needed_columns
    ]
    input_columns = registry.columns
    required_raw_columns = (
        schema.raw_name(header)
        for header in headers
        if header in schema.REQUIRED_HEADERS
    )
    schema.require_columns(input_columns, required_raw_columns, "the register")

    def build_select_expr(header: str) -> str:
        raw_name = schema.raw_name(header)
        return f"{raw_name if raw_name in input_columns else 'string(NULL)'} AS {quoted(schema.published_name(header))}"

    passthrough_columns = [
        *(name for name in names if name not in published_names),
        *raw_exprs,
    ]
    projected = registry.withColumns(raw_exprs).selectExpr(
        *passthrough_columns, *map(build_select_expr, headers)
    )
    output_exprs = [
        f"{quoted(published_names.get(name, name))} AS {name}" for name in names
    ]
    return evaluated_once(
        _apply_rules(projected, rules, needed_columns, passthrough_columns).selectExpr(
            *output_exprs, *raw_exprs
        )
    )


def _apply_rules(
    df: DataFrame, rules: Rules, needed_columns: Collection[str], keep: Collection[str]
) -> DataFrame:
    """Apply the cleaning rules for ``needed_columns`` to a DataFrame of raw values with published column names."""
    df = columns.format_as_text(df, {*_cell_rules(rules)})
    if rules.squish_cells:
        df = columns.collapse_whitespace(
            df,
            [
                name
                for name, dtype in df.dtypes
                if dtype == "string" and name not in keep
            ],
        )
    df = columns.with_constants(
        df, {"ESTADO": rules.state, "MUNICIPIO": rules.municipality}
    )
    for step in (_cell_rules(rules), _derived_column_rules(rules)):
        df = df.withColumns(
            {name: rule for name, rule in step.items() if name in needed_columns}
        )
    return df


@lru_cache(maxsize=8)
def _cell_rules(rules: Rules) -> dict[str, Column]:
    """Build expressions for the columns that depend on a single raw column."""
    program_label = fields.strip_program_prefix(
        normalize_text("NOMBRE_PROGRAMA"), rules.program_prefixes
    )
    placeholder_aliases = tuple(
        (placeholder, "") for placeholder in rules.contact_placeholders
    )
    return {
        **{part: normalize_text(quoted(part)) for part in _NAME_PARTS},
        "TELEFONO": fields.apply_aliases(
            fields.clean_phone("TELEFONO", rules.phone_digits), placeholder_aliases
        ),
        "CELULAR": fields.apply_aliases(
            fields.clean_phone("CELULAR", rules.phone_digits), placeholder_aliases
        ),
        "CORREO": fields.apply_aliases(
            fields.clean_email("CORREO", rules.email_pattern), placeholder_aliases
        ),
        "NOMBRE_PROGRAMA": fields.apply_aliases(
            fields.extract_program_name(program_label), rules.program_aliases
        ),
        "ANO_PROGRAMA": fields.program_year(program_label),
        "CODIGO_POSTAL": fields.clean_postal_code("CODIGO_POSTAL", rules.postal_digits),
        "ID_PARENTESCO": fields.kinship_role("ID_PARENTESCO", rules.beneficiary_code),
        "FECHA_NACIMIENTO": fields.format_date(
            fields.serial_to_date("FECHA_NACIMIENTO"), rules.date_pattern
        ),
        "FECHA_REGISTRO": fields.format_date(
            fields.serial_to_date("FECHA_REGISTRO"), rules.date_pattern
        ),
        "NUM_EXT": addresses.clean_house_number("NUM_EXT"),
        "NUM_INT": addresses.clean_house_number("NUM_INT"),
        "CALLE": clean_street("CALLE", rules),
        "COLONIA": clean_neighbourhood("COLONIA", rules),
    }


@lru_cache(maxsize=8)
def _derived_column_rules(rules: Rules) -> dict[str, Column]:
    """Build expressions for the columns derived from already cleaned columns."""
    return {
        "NOMBRE_COMPLETO": full_name(*map(quoted, _NAME_PARTS)),
        "DIRECCION_HOMOLOGADA": addresses.compose_address(
            *_ADDRESS_COMPONENTS,
            empty_pieces=rules.empty_pieces,
            unit_prefix=rules.unit_prefix,
        ),
    }
