"""Column-level registry operators: renaming, constant columns and whitespace normalisation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from geopadron import schema
from geopadron.functions.fields import SERIAL_EPOCH
from geopadron.functions.text import squish
from geopadron.schema import SchemaError, quoted

_WORKING_NAMES = {
    name: schema.working_name(name)
    for name in (*schema.PUBLISHED_COLUMNS, *schema.APPENDED_BY_GEOREFERENCING)
}


def validate_headers(headers: Sequence[str]) -> None:
    """Raise SchemaError if a required sheet header is missing."""
    upper_headers = {header.upper() for header in headers}
    case_insensitive_matches = [
        header
        for header in schema.CASE_INSENSITIVE_HEADERS
        if header.upper() in upper_headers
    ]
    schema.require_columns(
        [*headers, *case_insensitive_matches], schema.REQUIRED_HEADERS, "the sheet"
    )


def rename_and_drop(
    df: DataFrame,
    renames: Mapping[str, str] = schema.EXACT_RENAMES,
    drop_columns: Collection[str] = schema.DROPPED_HEADERS,
) -> DataFrame:
    """Rename and drop columns by exact name. Columns to drop must exist; renames of missing columns are ignored."""
    schema.require_columns(df.columns, drop_columns, "the sheet")
    # Select by position to disambiguate names that differ only in case.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    output_names = {
        f"_{index}": renames.get(name, name)
        for index, name in enumerate(df.columns)
        if name not in drop_columns
    }
    return positional_df.selectExpr(
        *(f"{temp_name} AS {quoted(name)}" for temp_name, name in output_names.items())
    )


def normalize_headers(
    df: DataFrame,
    renames: Mapping[str, str] = schema.UPPER_CASE_RENAMES,
    keep: Collection[str] = (),
) -> DataFrame:
    """Upper-case and then rename all columns not in ``keep``. Raise SchemaError on duplicate names."""
    names = [
        name if name in keep else renames.get(name.upper(), name.upper())
        for name in df.columns
    ]
    duplicates = sorted(
        name for name, count in Counter(map(str.upper, names)).items() if count > 1
    )
    if duplicates:
        raise SchemaError(f"several columns would be named: {', '.join(duplicates)}")
    return df.toDF(*names)


def with_constants(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Set columns to literal values, replacing existing columns in place and appending new ones."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def collapse_whitespace(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Collapse whitespace in the given columns (all string columns by default)."""
    names = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    return df.withColumns({name: squish(quoted(name)) for name in names})


def format_as_text(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast columns to spreadsheet-style strings: dates as serial day numbers, whole numbers without ``.0``."""

    def cast_to_string(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            return F.datediff(value, F.lit(SERIAL_EPOCH)).cast("string")
        if isinstance(dtype, FractionalType):
            int_value = value.try_cast("bigint")
            return F.when(int_value == value, int_value.cast("string")).when(
                ~F.isnan(value), value.cast("string")
            )
        return value.cast("string")

    non_string_fields = [
        field
        for field in df.schema
        if field.name in columns and not isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            field.name: cast_to_string(F.col(quoted(field.name)), field.dataType)
            for field in non_string_fields
        }
    )


def with_sheet_headers(registry: DataFrame) -> DataFrame:
    """Rename the raw columns of a stored registry to their original sheet headers."""
    schema.require_columns(
        registry.columns, map(schema.raw_name, schema.REQUIRED_HEADERS), "the register"
    )
    return _rename_columns(
        registry, dict(zip(schema.RAW_COLUMNS, schema.SHEET_HEADERS))
    )


def with_working_names(df: DataFrame) -> DataFrame:
    """Rename the standard columns from their published to their working names."""
    return _rename_columns(df, _WORKING_NAMES)


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename the standard columns from their working to their published names."""
    return _rename_columns(
        df, {working: published for published, working in _WORKING_NAMES.items()}
    )


def _rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(renames.get(name, name) for name in df.columns))
