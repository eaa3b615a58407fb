"""Unit tests for individual cleaning rules. All input values are synthetic."""

import re
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopadron.functions import addresses, fields, text
from geopadron.operators.cleaning import clean_neighbourhood, clean_street
from tests.support import frame


def program(label):
    return fields.apply_aliases(
        fields.extract_program_name(
            fields.strip_program_prefix(text.normalize_text(label))
        )
    )


def date_text(serial):
    return fields.format_date(fields.serial_to_date(serial))


EXAMPLES = {
    text.normalize_text: {
        "  José   María ": "Jose Maria",
        "Peña-Núñez": "PenaNunez",
        "D'Angelo": "DAngelo",
        "D´Angelo": "D Angelo",
        "1ª Privada Nº ½": "1a Privada No 12",
        "Straße": "Strae",
        "a\u00a0b\tc\u001cd": "a b c d",
        "a\u2028b\x85c": "abc",
        "ﬁn 🏠 Ｋｍ Ⅷ": "fin Km VIII",
        "***": "",
        None: None,
    },
    text.squish: {
        " a \t b. ": "a b.",
        "\u00a0\u2028\x85": "",
        "a\u200bb": "a\u200bb",
        None: None,
    },
    fields.clean_phone: {
        "(442) 000-0001": "4420000001",
        "４４２0000001": "４４２0000001",
        "𝟒𝟒𝟐0000001": "𝟒𝟒𝟐0000001",
        "+52 442 000 0001": "",
        "4420000001.0": "",
        "442000000²": "",
        "sin tel": "",
        None: "",
    },
    fields.clean_email: {
        " Ana.Paz@Example.COM\t": "ana.paz@example.com",
        "\u00a0ana@example.com\x1c": "ana@example.com",
        "ana@example": "",
        "peña@example.com": "",
        "a@example.com b@example.com": "",
        "a@example.com\nx": "",
        None: "",
    },
    fields.strip_program_prefix: {
        "ZBECAS": "BECAS",
        "APOYO": "POYO",
        "AAPOYO": "APOYO",
        "Apoyo": "Apoyo",
        "A BECAS": "A BECAS",
    },
    fields.program_year: {"BECAS 20232024": "2023", "BECAS 24": None, None: None},
    program: {
        "BECAS 2023-2024": "BECAS",
        "BECAS 20245": "BECAS 5",
        "ZCALENTADOR SOLAR CORREGIDORA 2024 2": "CALENTADOR SOLAR CORREGIDORA",
        "Calentador Solar Corregidora 2": "Calentador Solar Corregidora 2",
        "2024": "",
        None: None,
    },
    fields.clean_postal_code: {
        "C.P. 76900": "76900",
        "06600": "06600",
        "6600": "",
        "6600.0": "66000",
        "76900.0": "",
        None: "",
    },
    fields.kinship_role: {
        "1": "BENEFICIARIO",
        **dict.fromkeys(["2", " 1", "01", "1.0", None], "DEPENDIENTE"),
    },
    date_text: {
        "45292": "01/01/2024",
        "45000.75": "15/03/2023",
        " +4.5e4\n": "15/03/2023",
        "60": "28/02/1900",
        "0": "30/12/1899",
        "-.5": "29/12/1899",
        "-81182": "22/09/1677",
        "132320": "11/04/2262",
        **dict.fromkeys(
            [
                "132320.5",
                "1e999",
                "15/03/2023",
                "20240115",
                "NaN",
                "inf",
                "45000d",
                "４５",
                "",
                None,
            ]
        ),
    },
    fields.well_formed_curp: {
        " paxa900101mqtzxn09 ": "PAXA900101MQTZXN09",
        "PAXA900101XQTZXN09": None,
        None: None,
    },
    addresses.clean_house_number: {
        " 12-b ": "12b",
        "12-14": "1214",
        "12 -": "12 ",
        "MZ. 4 LT. 7": "MZ 4 LT 7",
        "00": "00",
        "１２": "１２",
        **dict.fromkeys(["12.5", "a\n1.-2", "S/N", "-0.", None], ""),
    },
    clean_street: {
        "Av. Juárez": "AVENIDA JUAREZ",
        "Av.Juárez": "AVJUAREZ",
        "Camino a Vanegas": "CAMINO AVENIDA VANEGAS",
        "C. Hidalgo": "HIDALGO",
        "Privada C Norte": "PRIVADA  NORTE",
        "Domicilio conocido 12 junto al pozo viejo del ejido grande": "DOMICILIO CONOCIDO",
        **dict.fromkeys(["C. 5", "s/n", "Domicilio conocido", None], ""),
    },
    addresses.shorten_street: {
        "LOS PINOS 123 ENTRE ROBLE Y ENCINO FRENTE AL PARQUE": "LOS PINOS",
        **{
            unchanged: unchanged
            for unchanged in (
                "LOS PINOS 123 ENTRE ROBLE Y ENCINO FRENTE AL POZOS",
                "5 DE MAYO ENTRE ROBLE Y ENCINO FRENTE AL PARQUE GRANDE",
                "LOS PINOS ENTRE ROBLE Y ENCINO FRENTE AL PARQUE GRANDE",
            )
        },
    },
    clean_neighbourhood: {
        "Fracc. Los Ángeles": "FRACCIONAMIENTO LOS ANGELES",
        "frac olivos": "FRACCIONAMIENTO OLIVOS",
        "Fracción 2": "FRACCION 2",
        **dict.fromkeys(["otro", "76900", None], ""),
    },
    addresses.postal_code_word: {
        "PINO 12345 76900 X": "76900",
        "76900": "76900",
        "CP76900 123456": None,
    },
    addresses.postal_code_run: {
        "cp76900, 123456": "76900",
        "11111\n22222.": "22222",
        "1234": None,
    },
}


def apply(spark, rule, values):
    df = frame(spark, list(enumerate(values)), "place int, value string").repartition(4)
    return (
        df.select("place", rule("value").alias("result"))
        .toArrow()
        .sort_by("place")["result"]
        .to_pylist()
    )


def reference_normalize(value):
    ascii_chars = (
        char for char in unicodedata.normalize("NFKD", value) if char.isascii()
    )
    return " ".join(
        "".join(
            char for char in ascii_chars if char.isalnum() or char.isspace()
        ).split()
    )


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    assert (
        dict(zip(EXAMPLES[rule], apply(spark, rule, EXAMPLES[rule]))) == EXAMPLES[rule]
    )


def test_normalization_and_trimming_match_python_for_all_assigned_code_points(spark):
    characters = map(chr, range(sys.maxunicode))
    values = [
        f"{char}a{char}b{char}"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert apply(spark, text.normalize_text, values) == [
        reference_normalize(value) for value in values
    ]
    assert apply(spark, text.squish, values) == [
        " ".join(value.split()) for value in values
    ]
    assert apply(spark, text.strip, values) == [value.strip() for value in values]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("aAñ´½ 0１9.@-\t\u00a0", max_size=14),
        min_size=40,
        max_size=80,
    )
)
def test_cleaning_is_idempotent(spark, values):
    def apply_once_and_twice(value):
        rules = (
            text.normalize_text,
            text.squish,
            fields.clean_phone,
            fields.clean_email,
            fields.clean_postal_code,
        )
        return F.array(*(F.array(rule(value), rule(rule(value))) for rule in rules))

    for value, results in zip(values, apply(spark, apply_once_and_twice, values)):
        assert results[0][0] == reference_normalize(value)
        assert all(once == twice for once, twice in results)


def test_long_values_are_cleaned_without_truncation(spark):
    long_text = "á b  " * 20_000 + "½"
    assert apply(spark, text.normalize_text, [long_text]) == [
        reference_normalize(long_text)
    ]
    for rule in (fields.clean_email, fields.clean_phone, addresses.clean_house_number):
        assert apply(
            spark, rule, [long_text, "1" * 50_000 + ".0", "a" * 50_000 + "@"]
        ) == ["", "", ""]
    assert apply(spark, date_text, ["1" * 50_000 + "x"]) == [None]


def test_full_name_requires_all_parts_to_be_non_null(spark):
    names_df = frame(
        spark,
        [
            ("Pena", maternal_surname, "Jose")
            for maternal_surname in ("Nunez", "", None)
        ],
        "p string, m string, n string",
    )
    assert [
        row[0] for row in names_df.select(text.full_name("p", "m", "n")).collect()
    ] == [
        "Pena Nunez Jose",
        "Pena  Jose",
        None,
    ]


@pytest.mark.parametrize(
    ("pieces", "expected"),
    [
        (
            ["PINO", "12 ", "3", "CENTRO", "76900"],
            "PINO, 12, INT.3, CENTRO, 76900, M, E",
        ),
        (["", "12", "3", "CENTRO", "76900"], "CENTRO, 12, INT.3, 76900, M, E"),
        (["PINO", "", "3", "", ""], "PINO, INT.3, M, E"),
        (["", "12", "3", "", "76900"], "76900, M, E"),
        (["nan", "", "", "NAN", " "], "M, E"),
    ],
)
def test_composes_canonical_address(spark, pieces, expected):
    assert (
        spark.range(1)
        .select(addresses.compose_address(*map(F.lit, [*pieces, "M", "E"])))
        .first()[0]
        == expected
    )


def test_rule_lists_are_treated_as_literals_and_may_be_empty(spark):
    assert apply(
        spark,
        lambda value: addresses.replace_words(value, (("A.B", "$1\\"),)),
        ["A.B AXB"],
    ) == ["$1\\ AXB"]
    assert apply(
        spark, lambda value: addresses.blank_invalid_street(value, ()), ["SN", "12"]
    ) == ["SN", ""]
    assert apply(
        spark, lambda value: fields.strip_program_prefix(value, ""), ["APOYO"]
    ) == ["APOYO"]
    assert re.fullmatch(text.build_alternation_regex(["S/N", "(?)"]), "(?)")
