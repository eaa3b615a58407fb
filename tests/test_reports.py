"""Test reports against hand-computed results on small inputs with ties and nulls. All personal data is synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from geopadron.functions.geometry import GEOMETRY_TYPE
from geopadron.plans.catalog import QUERIES
from tests import support
from tests.support import arrow_table, assert_same_rows, rectangle, make_registry_rows

TOWN = "CORREGIDORA, QUERETARO"
MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))
# Excel serial dates.
NEW_YEAR_1990 = "32874"
NEW_YEAR_2023 = "44927"
NEW_YEAR_2024 = "45292"
CURP = "PAXA900101MQTZXN09"
TABLE_SCHEMAS = {
    "registry": support.REGISTRY,
    "gazetteer": support.GAZETTEER,
    "geocoder_replies": support.REPLIES,
    "zones": support.ZONES,
    "former_zones": f"former_pos bigint, zone_id string, crs string, geometry {GEOMETRY_TYPE}",
}


@pytest.fixture
def run(spark, tmp_path, as_if_large):
    """Return a function that runs a query on the given rows using the large-table code paths."""

    def run_query(name, records=(), **tables):
        for table_name, rows in {
            "registry": make_registry_rows(records),
            **tables,
        }.items():
            pq.write_table(
                arrow_table(rows, TABLE_SCHEMAS[table_name]),
                tmp_path / f"{table_name}.parquet",
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def found(reply_id, address, lat, lon, provider="alfa", timestamp=JUNE):
    return reply_id, provider, address, timestamp, "found", lat, lon


@pytest.fixture
def in_village(run):
    """Run reports with PINO 11 m inside section 7, OLMO in a zone with no ID, ROBLE unresolved and the town-only address in 7."""
    pino_record = {"calle": "Pino", "codigopostal": "76900", "nombre_1": "BECAS 2024"}
    records = [
        {**pino_record, "idpersona": "1", "idparentesco": "1"},
        {**pino_record, "idpersona": "1"},
        {"calle": "Olmo", "codigopostal": "76900", "idpersona": "2"},
        {"calle": "Roble", "codigopostal": "76900"},
        {},
    ]
    replies = [
        found(1, f"pino, 76900, {TOWN.lower()}", 0.0001, 0.5),
        found(2, f"olmo, 76900, {TOWN.lower()}", 0.5, -0.001),
        found(3, TOWN.lower(), 0.5, 0.5),
    ]
    zones = [
        (1, "7", [[rectangle(0, 0, 1, 1)]]),
        (2, None, [[rectangle(-1, 0, 0, 1)]]),
        (3, "9", None),
    ]
    former_zones = [
        (1, "7", None, [[rectangle(0, 0.25, 1, 1)]]),
        (2, "8", "LOCAL:1", [[rectangle(-9, -9, 9, 9)]]),
    ]
    return lambda name: run(
        name, records, geocoder_replies=replies, zones=zones, former_zones=former_zones
    )


VILLAGE_RESULTS = {
    "coverage_by_postal_code": [
        ("76900", 4, 3, 3, 2, 1, 0.5),
        ("", 1, 1, 1, 1, 1, 1.0),
    ],
    "unresolved_backlog": [
        ("76900", 1, f"OLMO, 76900, {TOWN}", "no_section", 1),
        ("76900", 2, f"ROBLE, 76900, {TOWN}", "miss", 1),
    ],
    "section_program_counts": [
        ("7", "BECAS", "2024", 2, 1, 1, 1, 0),
        ("7", None, None, 1, 0, 1, 0, 1),
        (None, None, None, 2, 0, 2, 1, 0),
    ],
    "section_density": [
        (1, "7", 12_363.684, 2, 2 / 12_363.684),
        (2, None, 12_363.684, 1, 1 / 12_363.684),
    ],
    "section_reassignment": [
        (f"PINO, 76900, {TOWN}", 2, None, "7", True),
        (f"OLMO, 76900, {TOWN}", 1, None, None, False),
        (TOWN, 1, "7", "7", False),
    ],
    "density_grid": [
        *((size, size // 2, 0, 2, 1) for size in (64, 256, 1024)),
        *(
            (size, column, size // 2, 1, 1)
            for size, column in ((64, -1), (256, -1), (1024, -2))
        ),
    ],
    "border_risk": [(f"PINO, 76900, {TOWN}", 1, "7", 11.1195, 2)],
}


@pytest.mark.parametrize("name", VILLAGE_RESULTS)
def test_reports_on_sample_village(in_village, name):
    assert_same_rows(in_village(name), VILLAGE_RESULTS[name], tolerance=1e-4)


def test_provider_scorecard(run):
    replies = [
        *[(*found(1, "a", 1.0, 1.0), 10)] * 2,
        (*found(2, "b", 91.0, 1.0), 20),
        (3, "alfa", "c", JUNE, "timeout"),
        (4, "omega", None, JULY, "not_found"),
    ]
    expected = [
        ("alfa", JUNE.date(), 3, 1, 1, 1, 10, 20),
        ("omega", JULY.date(), 1, 0, 1, 0, None, None),
    ]
    assert_same_rows(run("provider_scorecard", geocoder_replies=replies), expected)


def test_provider_agreement(run):
    replies = [
        *(
            found(reply_id, "a", lat, 0.5)
            for reply_id, lat in ((1, 9.0), (2, 0.5), (3, 99.0))
        ),
        found(4, "a", 1.5, 0.5, "bravo"),
        found(5, "a", 0.5, 0.5, "Zulu"),
        *(
            found(reply_id, " ", 0.5, 0.5, provider)
            for reply_id, provider in ((6, "alfa"), (7, "bravo"))
        ),
    ]
    result_df = run(
        "provider_agreement",
        geocoder_replies=replies,
        zones=[(1, "7", [[rectangle(0, 0, 1, 1)]])],
    )
    disagreement = 111_194.927, "7", None, False
    expected = [
        ("a", "Zulu", "alfa", 0.0, "7", "7", True),
        *(("a", provider, "bravo", *disagreement) for provider in ("Zulu", "alfa")),
    ]
    assert_same_rows(result_df, expected, tolerance=1e-3)


def test_suspect_geocodes(run):
    replies = [found(reply_id, f"{reply_id} 76900", 0.0, 0.0) for reply_id in range(4)]
    replies += [
        *[found(4, "769001", 0.0, 0.0)] * 2,
        found(5, "11111 76900", 1.0, 0.0),
        found(6, "x", 0.0, 0.0, "bravo"),
    ]
    expected = [
        ("alfa", f"{reply_id} 76900", reply_id, 5, 0.0) for reply_id in range(4)
    ]
    expected += [
        ("alfa", "769001", 4, 5, None),
        ("alfa", "11111 76900", 5, 1, 111_194.927),
    ]
    assert_same_rows(
        run("suspect_geocodes", geocoder_replies=replies), expected, tolerance=1e-3
    )


def test_geocode_by_level(run):
    entries = [
        (1.0, "Pinó", "1", "Centro"),
        (2.0, "PINO", "2", "Centro"),
        (9.0, *[None] * 3),
        (99.0, "Pino", "1", ""),
    ]
    gazetteer = [
        (gaz_id, "", lat, -lat, *address_parts, "76900")
        for gaz_id, (lat, *address_parts) in enumerate(entries)
    ]
    raw_addresses = [
        {"calle": "Pino", "numext": "1"},
        {"calle": "Pino"},
        {"calle": "Olmo", "colonia": "centro"},
        {},
    ]
    records = [
        *({**row, "codigopostal": "76900"} for row in raw_addresses),
        raw_addresses[0],
    ]
    result_df = run("geocode_by_level", records, gazetteer=gazetteer)
    levels = [
        ("house", 1, 1.0, -1.0),
        ("street", 2, 1.5, -1.5),
        ("neighbourhood", 2, 1.5, -1.5),
    ]
    levels += [("postal_code", 3, 2.0, -2.0), ("none", 0, None, None)]
    assert_same_rows(
        result_df, [(record_id, *level) for record_id, level in enumerate(levels, 1)]
    )


def test_interpolate_house_numbers(run):
    houses = [(2, 5.0, "10"), (1, 1.0, "010"), (3, 2.0, "20"), (4, 7.0, "13B")]
    gazetteer = [
        (gaz_id, "", lat, 0.0, "Av. Pino", house_number, None, "76900")
        for gaz_id, lat, house_number in houses
    ]
    records = [
        {"calle": "Avenida Pino", "codigopostal": "76900", "numext": n}
        for n in ("12", "12", "20", "21", None)
    ]
    expected = [("76900", "AVENIDA PINO", 12, 10, 20, 1.2, 0.0)]
    assert_same_rows(
        run("interpolate_house_numbers", records, gazetteer=gazetteer), expected
    )


def test_duplicate_enrolments(run):
    enrolment = {"identificador": CURP, "nombre_1": "BECAS 2024"}
    records = [
        {**enrolment, "source_row": 9, "uploaded_at": MAY},
        {**enrolment, "identificador": f" {CURP.lower()}"},
        enrolment,
        {**enrolment, "source_row": 9, "uploaded_at": JULY},
        *[{**enrolment, "nombre_1": "BECAS"}] * 2,
    ]
    assert_same_rows(
        run("duplicate_enrolments", records),
        [(n, 2, CURP, "BECAS", "2024", 3) for n in (3, 4)],
    )


def test_person_master(run):
    records = [
        {"idpersona": "1", "telefono": "4420000001", "calle": "Pino"},
        {"idpersona": "1", "telefono": "4420000002"},
        {"idpersona": "1", "telefono": "123", "uploaded_at": JULY},
        {"telefono": "4420000003"},
    ]
    expected = [
        ("1", None, None, "4420000002", None, None, f"PINO, {TOWN}", 3, JUNE, JULY)
    ]
    assert_same_rows(run("person_master", records), expected)


def test_shared_contacts(run):
    phone = "4420000001"
    records = [
        {
            "idpersona": str(n),
            "telefono": phone,
            "celular": phone,
            "correo": "a@example.org",
        }
        for n in range(4)
    ]
    records += [
        {"idpersona": "4", "celular": phone, "calle": "Pino"},
        {"celular": phone, "correo": "a@example.org"},
    ]
    assert_same_rows(run("shared_contacts", records), [("phone", phone, 5, 6, 1)])


def test_household_summary(run):
    members = [
        {
            "idpersona": "1",
            "idparentesco": "1",
            "nombre_1": "BECAS 2023",
            "fecharegistro": NEW_YEAR_2024,
        },
        {"idpersona": "1", "nombre_1": "BECAS 2024", "fecharegistro": NEW_YEAR_2023},
        {"idpersona": "2", "nombre_1": ""},
        {"idparentesco": "1"},
    ]
    records = [
        *({**member, "calle": "Pino", "numext": "1"} for member in members),
        {"calle": "Pino"},
    ]
    expected = [(f"PINO, 1, {TOWN}", 4, 2, 1, 1, 1, date(2023, 1, 1), date(2024, 1, 1))]
    assert_same_rows(run("household_summary", records), expected)


def test_address_history(run):
    registrations = [
        ("Olmo", NEW_YEAR_2024),
        ("Pino", NEW_YEAR_2024),
        *[("Pino", NEW_YEAR_2023)] * 2,
    ]
    registrations += [(None, NEW_YEAR_2023), ("Roble", None)]
    records = [
        {"idpersona": "1", "calle": street, "fecharegistro": serial_date}
        for street, serial_date in registrations
    ]
    start_date = date(2023, 1, 1)
    change_date = date(2024, 1, 1)
    periods = [
        (1, "PINO", start_date, change_date, 2),
        (2, "OLMO", change_date, change_date, 1),
        (3, "PINO", change_date, None, 1),
    ]
    expected = [
        ("1", period_number, f"{street}, {TOWN}", *rest)
        for period_number, street, *rest in periods
    ]
    assert_same_rows(run("address_history", records), expected)


def make_enrolment_rows(*pairs):
    return [
        {"idpersona": person_id, "nombre_1": program_label}
        for person_id, program_label in pairs
    ]


def test_program_rollup(run):
    records = [
        *make_enrolment_rows(("1", "BECAS 2023"), ("1", "BECAS 2024")),
        {"correo": "a@example.org", "idparentesco": "1"},
    ]
    expected = [
        (0, None, None, None, 3, 1, 1),
        (1, "BECAS", None, None, 2, 1, 0),
        *((2, "BECAS", year, None, 1, 1, 0) for year in ("2023", "2024")),
        *((3, "BECAS", year, "DEPENDIENTE", 1, 1, 0) for year in ("2023", "2024")),
        *(
            (depth, None, None, role, 1, 0, 1)
            for depth, role in ((1, None), (2, None), (3, "BENEFICIARIO"))
        ),
    ]
    assert_same_rows(run("program_rollup", records), expected)


def test_program_overlap(run):
    becas_enrolments = [
        (person_id, "BECAS 2024") for person_id in ("1", "1", "2", None)
    ]
    records = make_enrolment_rows(
        *becas_enrolments,
        ("1", "LECHE 2024"),
        (None, "LECHE 2024"),
        ("2", "LECHE 2023"),
    )
    assert_same_rows(
        run("program_overlap", records), [("2024", "BECAS", "LECHE", 1, 2, 1, 0.5)]
    )


def test_program_retention(run):
    records = make_enrolment_rows(
        *(("1", f"BECAS {year}") for year in (2021, 2022, 2022, 2024)),
        ("2", "BECAS 2024"),
    )
    records += make_enrolment_rows((None, "BECAS 2023"))
    expected = [
        ("BECAS", 2021, 1, 1, 0, 0, 0),
        ("BECAS", 2022, 1, 0, 1, 0, 1),
        ("BECAS", 2024, 2, 1, 0, 1, 2),
    ]
    assert_same_rows(run("program_retention", records), expected)


def test_profile_columns(run):
    profile_df = run(
        "profile_columns",
        [{"calle": value} for value in ("b", "b", "B", "B", " ", "🏠🏠", "", None)],
    )
    expected = [("calle", 1, 2, 5, 2, 2, "B", 2), ("correo", 8, 0, 0, 0, None, None, 0)]
    assert_same_rows(profile_df.filter("field IN ('calle', 'correo')"), expected)


PHONES = [
    {"telefono": value}
    for value in (None, " ", "4420000001", "442-000-0001", "x", "X", "123", "123")
]


def test_cleaning_audit(run):
    audit_df = run("cleaning_audit", PHONES).filter(
        "field IN ('telefono', 'idparentesco')"
    )
    assert_same_rows(audit_df, [("telefono", 2, 4, 1, 1), ("idparentesco", 8, 0, 0, 0)])


def test_top_rejected_values(run):
    expected = [
        ("telefono", 1, "123", 2),
        ("telefono", 2, "X", 1),
        ("telefono", 3, "x", 1),
    ]
    assert_same_rows(run("top_rejected_values", PHONES), expected)


def test_rule_change_impact(run):
    records = [
        {"nombre_1": "APOYO 2024", "calle": "Av. Pino"},
        {"nombre_1": "ZBECAS", "calle": "Camino a Olmos"},
        {},
    ]
    expected = [
        (1, "nombre_programa", "POYO", "APOYO"),
        (2, "calle", "CAMINO AVENIDA OLMOS", "CAMINO A OLMOS"),
        (
            2,
            "direccion_homologada",
            f"CAMINO AVENIDA OLMOS, {TOWN}",
            f"CAMINO A OLMOS, {TOWN}",
        ),
    ]
    assert_same_rows(run("rule_change_impact", records), expected)


def test_record_checks(run):
    records = [
        {
            "identificador": f" {CURP.lower()}",
            "fechanacimiento": NEW_YEAR_1990,
            "fecharegistro": "45444",
        },
        {
            "identificador": CURP,
            "fechanacimiento": NEW_YEAR_2024,
            "fecharegistro": NEW_YEAR_2023,
        },
        {"identificador": " ", "fechanacimiento": "5444", "fecharegistro": "45445"},
        {"identificador": CURP[:-1]},
    ]
    expected = [
        (2, "id_birth_mismatch"),
        (2, "born_after_enrolment"),
        (4, "id_malformed"),
    ]
    expected += [
        (3, "id_missing"),
        (3, "implausible_age"),
        (3, "enrolled_after_upload"),
    ]
    assert_same_rows(run("record_checks", records), expected)


def test_upload_scorecard(run):
    person_fields = {
        "nombre": "Ana",
        "apellidopaterno": "Paz",
        "apellidomaterno": "Ríos",
        "fechanacimiento": NEW_YEAR_1990,
    }
    complete_record = {
        **person_fields,
        "fecharegistro": NEW_YEAR_2024,
        "calle": "Pino",
        "correo": "a@example.org",
        "numext": ".0",
    }
    records = [
        complete_record,
        {**person_fields, "telefono": "4420000001.0"},
        {"uploaded_at": JULY},
    ]
    expected = [("a.xlsx", JUNE, 2, 1, 1, 0, 1, 1), ("a.xlsx", JULY, 1, 1, 1, 1, 1, 0)]
    assert_same_rows(run("upload_scorecard", records), expected)


def test_fill_postal_codes(run):
    addresses = [
        ("Pino", "76902"),
        ("Pino", "76901"),
        (None, "76902"),
        ("Pino", None),
        (None, "123"),
    ]
    records = [
        {"calle": street, "colonia": "Centro", "codigopostal": postal_code}
        for street, postal_code in addresses
    ]
    expected = [
        (4, "street", "76901", 1, 2),
        (5, "neighbourhood", "76902", 2, 3),
        (6, "none", None, 0, 0),
    ]
    assert_same_rows(
        run("fill_postal_codes", [*records, {"colonia": "Sauces"}, {"calle": "Pino"}]),
        expected,
    )


def test_reupload_changes(run):
    versions = [
        {"uploaded_at": JULY, "calle": "pino"},
        {"calle": "Pino"},
        {"calle": "Pino", "correo": ""},
    ]
    records = [
        *({**version, "source_row": 2} for version in versions),
        {"calle": "Olmo"},
    ]
    expected = [
        (3, 2, "correo", None, ""),
        (1, 3, "calle", "Pino", "pino"),
        (1, 3, "correo", "", None),
    ]
    assert_same_rows(run("reupload_changes", records), expected)


def test_street_variant_clusters(run):
    variant_chain = ["JACARANDAS", "JACARANDXX", "JACARAYYXX"]
    addresses = [
        ("76900", street)
        for street in (*variant_chain, *variant_chain[1:], "PINO", "PINOS")
    ]
    addresses += [("76901", variant_chain[0]), (None, variant_chain[0])]
    expected = [
        ("76900", street, variant_chain[1], record_count, 3)
        for street, record_count in zip(variant_chain, (1, 2, 2))
    ]
    expected += [
        (postal_code, street, street, 1, 1) for postal_code, street in addresses[5:8]
    ]
    records = [
        {"codigopostal": postal_code, "calle": street}
        for postal_code, street in addresses
    ]
    assert_same_rows(run("street_variant_clusters", records), expected)


def test_preview_registry(run):
    records = [
        {"uploaded_at": JULY},
        *[{"source_row": 2, "calle": "Av. Pino"}] * 9,
        {"source_file": "Z.xlsx"},
    ]
    preview_df = run("preview_registry", records).select(
        "line_no", "record_id", "raw_calle", "calle"
    )
    assert_same_rows(
        preview_df,
        [
            (1, 11, None, ""),
            *((n, n, "Av. Pino", "AVENIDA PINO") for n in range(2, 11)),
        ],
    )
