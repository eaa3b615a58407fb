"""Clean address components and build the canonical address from them.

The street and neighbourhood rules expect the output of ``normalize_text``. Each references its
input only once, so nesting them does not duplicate subexpressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopadron.functions.text import (
    ColumnOrName,
    build_alternation_regex,
    as_column,
    null_if_empty,
    empty_if_null,
    strip,
    clean_if_needed,
)
from geopadron.rules import DEFAULT_RULES, Replacements


def clean_house_number(text: ColumnOrName) -> Column:
    """Remove dashes and dots from a house or unit number; return '' for decimals, '0' and text without digits."""
    without_dashes = F.replace(strip(empty_if_null(text)), F.lit("-"))
    without_dots = F.replace(
        _blank_if_matches(without_dashes, r".*\p{Nd}\.\p{Nd}.*"), F.lit(".")
    )
    return clean_if_needed(
        text, r"[1-9][0-9]*+", _blank_if_matches(without_dots, r"0|\P{Nd}*+")
    )


def replace_words(text: ColumnOrName, replacements: Replacements) -> Column:
    """Replace all whole-word matches, applying the replacements in order."""
    text = as_column(text)
    for replacement, pairs in groupby(replacements, key=lambda pair: pair[1]):
        escaped_replacement = re.sub(r"[\\$]", r"\\\g<0>", replacement)
        # Word boundary checks are slow, so a lookahead limits them to positions where one of the words starts.
        words_regex = build_alternation_regex(word for word, _ in pairs)
        text = F.regexp_replace(
            text, rf"(?U)(?={words_regex})\b{words_regex}\b", escaped_replacement
        )
    return text


def expand_street(
    text: ColumnOrName, replacements: Replacements = DEFAULT_RULES.street_words
) -> Column:
    """Uppercase the street and expand its abbreviations; return '' for null."""
    return F.trim(replace_words(F.upper(empty_if_null(text)), replacements))


def expand_neighbourhood(
    text: ColumnOrName, replacements: Replacements = DEFAULT_RULES.neighbourhood_words
) -> Column:
    """Uppercase the neighbourhood and expand its abbreviations; return '' for null."""
    return expand_street(text, replacements)


def blank_invalid_street(
    text: ColumnOrName, placeholders: Sequence[str] = DEFAULT_RULES.street_placeholders
) -> Column:
    """Replace a placeholder or all-digit street with ''."""
    return _blank_if_matches(text, build_alternation_regex(placeholders) + r"|\p{Nd}++")


def blank_invalid_neighbourhood(
    text: ColumnOrName,
    placeholders: Sequence[str] = DEFAULT_RULES.neighbourhood_placeholders,
) -> Column:
    """Replace a placeholder or all-digit neighbourhood with ''."""
    return blank_invalid_street(text, placeholders)


def shorten_street(
    text: ColumnOrName, max_length: int = DEFAULT_RULES.max_street_length
) -> Column:
    """Truncate an overlong street before its first digit, where directions to the house usually begin."""
    overlong_regex = rf"(?s)^(?=.{{{max_length + 1}}})([^0-9]++).+"
    return F.trim(F.regexp_replace(F.trim(empty_if_null(text)), overlong_regex, "$1"))


def compose_address(
    street: ColumnOrName,
    house: ColumnOrName,
    unit: ColumnOrName,
    neighbourhood: ColumnOrName,
    *locality: ColumnOrName,
    empty_pieces: Sequence[str] = DEFAULT_RULES.empty_pieces,
    unit_prefix: str = DEFAULT_RULES.unit_prefix,
) -> Column:
    """Concatenate cleaned components into the canonical address; ``locality`` is postal code, municipality, state.

    The house and unit numbers follow the street, or the neighbourhood if there is no street. If both
    are missing, the numbers are meaningless and are omitted.
    """

    def null_if_missing(component: ColumnOrName) -> Column:
        trimmed = F.trim(component)
        return F.when(~trimmed.isin(*empty_pieces), trimmed)

    # Only the house and unit numbers can still end in whitespace other than spaces.
    street, house, unit, neighbourhood = map(
        null_if_missing, (street, strip(house), strip(unit), neighbourhood)
    )
    place = F.coalesce(street, neighbourhood)
    address_line = F.when(
        place.isNotNull(),
        F.concat_ws(", ", place, house, F.concat(F.lit(unit_prefix), unit)),
    )
    return F.concat_ws(
        ", ",
        address_line,
        F.when(street.isNotNull(), neighbourhood),
        *map(null_if_missing, locality),
    )


def postal_code_word(key: ColumnOrName) -> Column:
    """Extract the last token of exactly five digits from a match key, or null if there is none."""
    return null_if_empty(F.regexp_extract(key, r"^.*(?<![^ ])([0-9]{5})(?![^ ])", 1))


def postal_code_run(text: ColumnOrName) -> Column:
    """Extract the last sequence of exactly five ASCII digits from free text, or null if there is none."""
    return null_if_empty(
        F.regexp_extract(text, r"(?s)^.*(?<![0-9])([0-9]{5})(?![0-9])", 1)
    )


def parse_house_number(text: ColumnOrName) -> Column:
    """Parse a house number of one to nine ASCII digits as an integer; return null for anything else."""
    return F.regexp_substr(text, F.lit(r"^[0-9]{1,9}\z")).cast("bigint")


def _blank_if_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_replace(text, rf"(?s)^(?:{pattern})\z", "")
