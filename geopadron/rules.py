"""Word lists and constants that configure data cleaning."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields

Replacements = tuple[tuple[str, str], ...]

BENEFICIARY = "BENEFICIARIO"
DEPENDANT = "DEPENDIENTE"


@dataclass(frozen=True)
class Rules:
    """Configuration for the cleaning steps, with defaults for the Corregidora registry.

    List settings accept lists or tuples, and replacements also accept a dict; all are stored as tuples.
    """

    # Added to every record and appended to every address.
    municipality: str = "CORREGIDORA"
    state: str = "QUERETARO"

    # Collapse whitespace in every cell before the other steps.
    squish_cells: bool = False

    # Valid formats for contacts and codes, and placeholder contacts to blank even when well-formed.
    phone_digits: int = 10
    postal_digits: int = 5
    email_pattern: str = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
    contact_placeholders: tuple[str, ...] = ()
    beneficiary_code: str = "1"
    date_pattern: str = "dd/MM/yyyy"

    # Letters used as sort prefixes on programme names, and aliases mapped to canonical names.
    program_prefixes: str = "AZ"
    program_aliases: Replacements = (
        ("CALENTADOR SOLAR CORREGIDORA 2", "CALENTADOR SOLAR CORREGIDORA"),
    )

    # Abbreviation replacements and missing-value placeholders for streets.
    street_words: Replacements = (("A", "AVENIDA"), ("AV", "AVENIDA"), ("C", ""))
    street_placeholders: tuple[str, ...] = (
        "DOMICILIO CONOCIDO",
        "SIN NOMBRE",
        "SINNOMBRE",
        "SIN CALLE",
        "SN",
        "S/N",
        "NAN",
        "NONE",
    )
    max_street_length: int = 50

    # Abbreviation replacements and missing-value placeholders for neighbourhoods.
    neighbourhood_words: Replacements = (
        ("FRAC", "FRACCIONAMIENTO"),
        ("FRACC", "FRACCIONAMIENTO"),
    )
    neighbourhood_placeholders: tuple[str, ...] = ("OTRO", "NAN", "NONE")

    # Component values omitted from the canonical address, and the prefix for its unit number.
    empty_pieces: tuple[str, ...] = ("", "NAN", "nan")
    unit_prefix: str = "INT."

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(self, field.name, _freeze(getattr(self, field.name)))

    @property
    def bare_address(self) -> str:
        """The canonical address of a record with no usable address components."""
        return f"{self.municipality}, {self.state}"

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object, using the defaults for omitted settings."""
        return cls(**json.loads(text))


def _freeze(value):
    if isinstance(value, Mapping):
        return tuple(value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_freeze(item) for item in value)
    return value


DEFAULT_RULES = Rules()
BARE_ADDRESS = DEFAULT_RULES.bare_address
