"""Test table-driven cleaning rules. The streets and rules are synthetic."""

import random
import re

import pytest

from geopadron import cli
from geopadron.jobs.registry import registry_job
from geopadron.operators.cleaning import clean_registry
from geopadron.plans.models import apply_cleaning_rules
from geopadron.scaling.lineage import materialize
from geopadron.schema import PUBLISHED_COLUMNS
from geopadron.sources.commits import OutputFolder
from tests.support import frame, make_registry_df

RULES = (
    "rule string, field string, value string, replacement string, codigo_postal string"
)


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(1)
    streets = [
        "Priv Pino",
        "Priv Pinno",
        "Sin Dato",
        "Prol C Priv",
        "Privada Prol",
        "Priv",
        "Ninguna",
        "",
        None,
    ]
    values_by_column = {
        "calle": streets,
        "colonia": streets,
        "numext": ["7", None],
        "codigopostal": ["76900", "76901", None],
        "nombre_1": ["Becas 2024", "BECAS", "Priv", "2024", None],
        "telefono": ["0000000000"],
    }
    rows = [
        {column: rng.choice(values) for column, values in values_by_column.items()}
        for _ in range(300)
    ]
    return materialize(clean_registry(make_registry_df(spark, rows)))


def test_reclean_command_applies_custom_csv_rules(spark, tmp_path):
    registry_job(make_registry_df(spark, [{"calle": "Priv. Pino"}]), f"{tmp_path}/a")
    (tmp_path / "rules.csv").write_text(
        "rule,field,value,replacement\nabbreviation,calle,PRIV,PRIVADA\n"
    )
    cli.main(["reclean", f"{tmp_path}/a", f"{tmp_path}/b", f"{tmp_path}/rules.csv"])
    output_row = OutputFolder(spark, f"{tmp_path}/b").read("registry").first()
    assert output_row.DIRECCION_HOMOLOGADA == "PRIVADA PINO, CORREGIDORA, QUERETARO"
