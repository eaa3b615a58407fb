"""Text normalisation for whitespace, accents and punctuation."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All Unicode whitespace. Spark's trim() and the regex class \s cover only a subset.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java matches a class of listed characters about five times faster than one made of several ranges.
_WHITE_SPACE_CLASS = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
_PLAIN_ASCII_CHARS = string.ascii_letters + string.digits + " "


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column and pass expressions through, as Spark's functions do."""
    return F.col(value) if isinstance(value, str) else value


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return empty_if_null(text).rlike(rf"^{_WHITE_SPACE_CLASS}*+\z")


def squish(text: ColumnOrName) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE_CLASS + "+", " "))


def build_alternation_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally. It never matches if ``words`` is empty."""
    return "(?:" + ("|".join(map(re.escape, words)) or "(?!)") + ")"


def clean_if_needed(text: ColumnOrName, pattern: str, cleaned: Column) -> Column:
    """Skip evaluating ``cleaned`` for null text and text that fully matches ``pattern``.

    The cleaning rule must map null to '' and leave matching text unchanged.
    """
    text = as_column(text)
    return empty_if_null(
        F.when(text.isNull() | text.rlike(rf"^(?:{pattern})\z"), text).otherwise(
            cleaned
        )
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and single spaces, after Unicode decomposition (NFKD).

    Case is preserved and punctuation is removed, not replaced by spaces: ``Peña-Añil`` gives ``PenaAnil``.
    Spark has no Unicode normalisation, but since the output is ASCII-only, each character can be mapped
    independently. Already clean values take a fast path, and Latin-1 values need only a small lookup table.
    """
    text = as_column(text)
    latin1_map, single_char_map, multi_char_map = _build_ascii_mappings()
    expanded = F.array_join(
        F.transform(F.split(text, ""), lambda char: _lookup_char(char, multi_char_map)),
        "",
    )
    needs_full_mapping = text.rlike(r"[^\x00-\xbb\xbf-\xff]")
    fully_mapped = F.regexp_replace(
        _translate(expanded, single_char_map), f"[^{_PLAIN_ASCII_CHARS}]", ""
    )
    deletions = {
        char: ""
        for char in map(chr, range(0x100))
        if char not in latin1_map and char not in _PLAIN_ASCII_CHARS
    }
    ascii_folded = F.when(needs_full_mapping, fully_mapped).otherwise(
        _translate(text, latin1_map | deletions)
    )
    normalized = F.regexp_replace(ascii_folded, "  +", " ")
    is_clean = text.rlike(rf"^[{_PLAIN_ASCII_CHARS}]*+\z") & ~text.contains("  ")
    return F.trim(F.when(is_clean, text).otherwise(normalized))


def match_key(text: ColumnOrName) -> Column:
    """Build a comparison key that ignores case, accents and punctuation."""
    return F.upper(normalize_text(text))


def full_name(
    first_surname: ColumnOrName, second_surname: ColumnOrName, given_names: ColumnOrName
) -> Column:
    """Concatenate the surnames and given names, separated by spaces; return null if any part is null."""
    space = F.lit(" ")
    return F.concat(first_surname, space, second_surname, space, given_names)


def composite_key_sql(prefix: object, expressions: Iterable[str]) -> str:
    """Build SQL for a composite key from a prefix and SQL expressions. The key is null if any expression is null."""
    return "concat(" + ", '|', ".join([f"'{prefix}'", *expressions]) + ")"


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct space-separated words in the text."""
    return F.array_distinct(F.array_remove(F.split(text, " "), ""))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct three-character substrings of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two deduplicated arrays; return 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.size(left) + F.size(right) - intersection_size, F.lit(1)
    )


def _translate(text: Column, mapping: dict[str, str]) -> Column:
    """Replace single characters. Entries that map to '' must come last in ``mapping``."""
    return F.translate(text, "".join(mapping), "".join(mapping.values()))


def _lookup_char(char: Column, mapping: dict[str, str]) -> Column:
    lookup_map = F.str_to_map(
        F.lit(",".join(f"{key}:{replacement}" for key, replacement in mapping.items()))
    )
    return F.coalesce(
        F.when(F.octet_length(char) > 1, F.try_element_at(lookup_map, char)), char
    )


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str], dict[str, str]]:
    """Build the ASCII folding maps: one-to-one for Latin-1, one-to-one for all of Unicode, and one-to-many."""
    ascii_map = {char: " " for char in WHITE_SPACE if char < " "}
    # No character above plane 1 decomposes into ASCII.
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        if folded := re.sub(
            f"[^{_PLAIN_ASCII_CHARS}]", "", unicodedata.normalize("NFKD", char)
        ):
            ascii_map[char] = folded
    single_char_map = {
        char: folded for char, folded in ascii_map.items() if len(folded) == 1
    }
    latin1_map = {
        char: folded for char, folded in single_char_map.items() if char <= "\xff"
    }
    return (
        latin1_map,
        single_char_map,
        {char: folded for char, folded in ascii_map.items() if len(folded) > 1},
    )
