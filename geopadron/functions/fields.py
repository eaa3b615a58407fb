"""Clean contacts, codes, programmes, dates and personal IDs. Invalid values are blanked instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopadron.functions.text import (
    ColumnOrName,
    build_alternation_regex,
    as_column,
    empty_if_null,
    squish,
    strip,
    clean_if_needed,
)
from geopadron.rules import BENEFICIARY, DEFAULT_RULES, DEPENDANT, Replacements

# Epoch for spreadsheet date serials. Serials outside the range (years 1677 to 2262) are invalid.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = (-81182, 132320)
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# CURP format: name letters, birth date as yymmdd, sex, state and consonants, two check characters.
CURP_PATTERN = r"^[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9][0-9]\z"


def extract_exact_digits(text: ColumnOrName, count: int) -> Column:
    """Extract all Unicode decimal digits; return '' unless there are exactly ``count``."""
    digits = F.regexp_replace(empty_if_null(text), r"\P{Nd}+", "")
    return clean_if_needed(
        text, f"[0-9]{{{count}}}", F.regexp_extract(digits, rf"^.{{{count}}}\z", 0)
    )


def clean_phone(text: ColumnOrName, digits: int = DEFAULT_RULES.phone_digits) -> Column:
    """Strip formatting from a national phone number; return '' if it is invalid or has a country code."""
    return extract_exact_digits(text, digits)


def clean_postal_code(
    text: ColumnOrName, digits: int = DEFAULT_RULES.postal_digits
) -> Column:
    """Strip formatting from a postal code; return '' if it is invalid. Missing leading zeros are not restored."""
    return extract_exact_digits(text, digits)


def clean_email(
    text: ColumnOrName, pattern: str = DEFAULT_RULES.email_pattern
) -> Column:
    """Trim and lowercase an email address; return '' unless the whole value matches ``pattern``."""
    return F.regexp_extract(
        F.lower(strip(empty_if_null(text))), rf"^(?:{pattern})\z", 0
    )


def kinship_role(
    code: ColumnOrName, beneficiary_code: str = DEFAULT_RULES.beneficiary_code
) -> Column:
    """Map an exact match of ``beneficiary_code`` to beneficiary and anything else to dependant."""
    return F.when(as_column(code) == beneficiary_code, BENEFICIARY).otherwise(DEPENDANT)


def strip_program_prefix(
    label: ColumnOrName, letters: str = DEFAULT_RULES.program_prefixes
) -> Column:
    """Remove a one-letter sort prefix that precedes an uppercase letter. This also turns APOYO into POYO."""
    return F.regexp_replace(label, f"^{build_alternation_regex(letters)}(?=[A-Z])", "")


def program_year(label: ColumnOrName) -> Column:
    """Extract the first four consecutive digits from a programme label, or null if there is no match."""
    return F.regexp_substr(label, F.lit(r"\p{Nd}{4}"))


def extract_program_name(label: ColumnOrName) -> Column:
    """Remove years from a programme label and collapse whitespace."""
    return squish(F.regexp_replace(label, r"\p{Nd}{4}", ""))


def apply_aliases(
    text: ColumnOrName, aliases: Replacements = DEFAULT_RULES.program_aliases
) -> Column:
    """Replace values that match an alias exactly."""
    text = as_column(text)
    if not aliases:
        return text
    alias_map = F.create_map(
        *(F.lit(value) for pair in dict(aliases).items() for value in pair)
    )
    return F.coalesce(F.try_element_at(alias_map, text), text)


def serial_to_date(text: ColumnOrName) -> Column:
    """Convert a spreadsheet date serial to a date; return null for formatted dates and any other text."""
    text = as_column(text)
    serial = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    days = F.when(serial.between(*SERIAL_RANGE), F.floor(serial).try_cast("int"))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)


def format_date(
    date: ColumnOrName, pattern: str = DEFAULT_RULES.date_pattern
) -> Column:
    """Format a date as a string, day first by default. Nulls are preserved."""
    return F.date_format(date, pattern)


def well_formed_curp(text: ColumnOrName) -> Column:
    """Trim and uppercase a personal ID; return null unless it matches the CURP format."""
    return F.regexp_substr(F.upper(F.trim(text)), F.lit(CURP_PATTERN))
