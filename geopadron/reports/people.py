"""Reports on people and households. All take the raw registry as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.functions.fields import serial_to_date, well_formed_curp
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.rules import BENEFICIARY, DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.scaling.windows import latest_rows, with_window_columns
from geopadron.schema import ADDRESS, LINEAGE_COLUMNS

MASTER_FIELDS = (
    "nombre_completo",
    "fecha_nacimiento",
    "telefono",
    "celular",
    "correo",
    ADDRESS,
)


def find_duplicate_enrolments(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate enrolments by CURP, programme and year. Re-uploads of the same source row do not count."""
    enrolment_key = ["curp", "nombre_programa", "ano_programa"]
    records = select_cleaned_columns(
        registry,
        *LINEAGE_COLUMNS,
        *enrolment_key[1:],
        curp=well_formed_curp("identificador"),
        rules=rules,
    )
    latest = latest_rows(
        records, ["source_file", "source_row"], ["uploaded_at", "record_id"]
    )
    enrolments = latest.filter(
        "curp IS NOT NULL AND nombre_programa != '' AND ano_programa != ''"
    )
    enrolments = materialize(enrolments.drop("source_file", "source_row"))
    groups = enrolments.groupBy(*enrolment_key).agg(
        F.expr("min(struct(uploaded_at, record_id)).record_id AS original_record_id"),
        F.expr("count(*) AS group_size"),
    )
    duplicates = skew_join(
        enrolments, groups.filter("group_size > 1"), enrolment_key
    ).filter("record_id != original_record_id")
    return duplicates.select(
        "record_id", "original_record_id", *enrolment_key, "group_size"
    )


def build_master_records(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per person ID with each field's latest usable value; later blanks never overwrite it."""

    def latest_non_blank(col_name: str) -> Column:
        has_value = (F.trim(col_name) != "") & (F.col(col_name) != rules.bare_address)
        return F.max_by(
            col_name, F.when(has_value, F.struct("uploaded_at", "record_id"))
        ).alias(col_name)

    with_person_id = registry.filter("idpersona IS NOT NULL")
    records = select_cleaned_columns(
        with_person_id,
        "id_persona",
        "record_id",
        "uploaded_at",
        *MASTER_FIELDS,
        rules=rules,
    )
    return records.groupBy("id_persona").agg(
        *map(latest_non_blank, MASTER_FIELDS),
        F.count("*").alias("records"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("last_upload"),
    )


def find_shared_contacts(
    registry: DataFrame, min_persons: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find phone numbers and email addresses shared by at least ``min_persons`` distinct person IDs."""
    contacts_sql = """inline(array(
        struct('phone' AS kind, telefono AS contact),
        struct('phone' AS kind, nullif(celular, telefono) AS contact),
        struct('email' AS kind, correo AS contact)))"""
    records = select_cleaned_columns(
        registry, "id_persona", "telefono", "celular", "correo", ADDRESS, rules=rules
    )
    contacts = records.select(
        "id_persona",
        F.nullif(ADDRESS, F.lit(rules.bare_address)).alias("address"),
        F.expr(contacts_sql),
    )
    return (
        contacts.filter("contact != ''")
        .groupBy("kind", "contact")
        .agg(
            F.count_distinct("id_persona").alias("persons"),
            F.count("*").alias("records"),
            F.count_distinct("address").alias("addresses"),
        )
        .filter(F.col("persons") >= min_persons)
    )


def summarise_households(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise people by role, programmes and enrolment dates for each address with a street and house number."""
    required_cols = (
        ADDRESS,
        "calle",
        "num_ext",
        "id_persona",
        "id_parentesco",
        "nombre_programa",
    )
    records = select_cleaned_columns(
        registry, *required_cols, enrolled=serial_to_date("fecharegistro"), rules=rules
    )
    person_count = F.count_distinct("id_persona")
    beneficiary_count = F.count_distinct(
        F.when(F.col("id_parentesco") == BENEFICIARY, F.col("id_persona"))
    )
    return (
        records.filter("calle != '' AND num_ext != ''")
        .groupBy(F.col(ADDRESS).alias("address"))
        .agg(
            F.count("*").alias("records"),
            person_count.alias("persons"),
            beneficiary_count.alias("beneficiaries"),
            (person_count - beneficiary_count).alias("dependants"),
            F.expr("count(DISTINCT nullif(nombre_programa, '')) AS programs"),
            F.min("enrolled").alias("first_enrolled"),
            F.max("enrolled").alias("last_enrolled"),
        )
    )


def build_address_history(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each person's SCD Type 2 address history, with one row per run of consecutive enrolments at an address."""
    enrolment_date = serial_to_date("fecharegistro")
    records = select_cleaned_columns(
        registry,
        "id_persona",
        "record_id",
        ADDRESS,
        valid_from=enrolment_date,
        rules=rules,
    )
    records = (
        records.withColumnRenamed(ADDRESS, "address")
        .dropna()
        .filter(F.col("address") != rules.bare_address)
    )
    one = F.lit(1)
    numbered = with_window_columns(
        materialize_with_metrics(records),
        ["id_persona"],
        ["valid_from", "record_id"],
        running={"place": one},
        total={"enrolments": one},
        lag={"previous": "address"},
    )
    address_changes = materialize_with_metrics(
        numbered.filter("NOT address <=> previous").drop("previous", "record_id")
    )
    history = with_window_columns(
        address_changes,
        ["id_persona"],
        ["place"],
        running={"stay_no": one},
        lead={"next": F.struct("valid_from", "place")},
    )
    return history.selectExpr(
        "id_persona",
        "int(stay_no) AS stay_no",
        "address",
        "valid_from",
        "next.valid_from AS valid_to",
        "coalesce(next.place, enrolments + 1) - place AS records",
    )
