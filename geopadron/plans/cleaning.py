"""Registry cleaning queries: the full job and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.functions import text
from geopadron.jobs import merging
from geopadron.jobs.registry import registry_job
from geopadron.operators import columns
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.geocoding import filter_non_blank
from geopadron.operators.ordering import preview
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.schema import ADDRESS, CLEAN_COLUMNS, RAW_COLUMNS
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.tables import read_registry, read_table


def clean_registry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run all cleaning steps on the raw registry and write the standardised table."""
    return registry_job(
        read_registry(spark, data_dir), output, rules=rules
    ).records.select("record_id", *CLEAN_COLUMNS)


def preview_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records in source order, with raw and cleaned values."""
    preview_df = preview(read_table(spark, data_dir, "registry"))
    raw_cols = {f"raw_{name}": F.col(name) for name in RAW_COLUMNS}
    comparison_df = select_cleaned_columns(
        preview_df, "line_no", "record_id", *CLEAN_COLUMNS, **raw_cols
    )
    return comparison_df.select("line_no", "record_id", *raw_cols, *CLEAN_COLUMNS)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the name, street, neighbourhood and programme text, and build the full name."""
    source_cols = {
        "calle_text": "calle",
        "colonia_text": "colonia",
        "programa_text": "nombre_1",
    }
    name_cols = ("nombres_de_pila", "ap_paterno", "ap_materno", "nombre_completo")
    normalized_cols = {
        name: text.normalize_text(source) for name, source in source_cols.items()
    }
    return select_cleaned_columns(
        read_registry(spark, data_dir), "record_id", *name_cols, **normalized_cols
    )


def squish_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in every raw column. This step is not part of standard cleaning."""
    return columns.collapse_whitespace(
        read_registry(spark, data_dir).select("record_id", *RAW_COLUMNS)
    )


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ten-digit phone numbers and well-formed email addresses."""
    return _run_cleaning_step(spark, data_dir, "telefono", "celular", "correo")


def clean_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each programme label into programme name and year."""
    return _run_cleaning_step(spark, data_dir, "nombre_programa", "ano_programa")


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only five-digit postal codes, and classify each record as beneficiary or dependant."""
    return _run_cleaning_step(spark, data_dir, "codigo_postal", "id_parentesco")


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert birth and enrolment dates from serial numbers to dd/mm/yyyy."""
    return _run_cleaning_step(spark, data_dir, "fecha_nacimiento", "fecha_registro")


def clean_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise house and unit numbers and blank out placeholders."""
    return _run_cleaning_step(spark, data_dir, "num_ext", "num_int")


def clean_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in street names, blank out placeholders and strip trailing directions."""
    return _run_cleaning_step(spark, data_dir, "calle")


def clean_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in neighbourhood names and blank out placeholders."""
    return _run_cleaning_step(spark, data_dir, "colonia")


def compose_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's canonical address, used as the geocoding input."""
    return select_cleaned_columns(
        read_registry(spark, data_dir), "record_id", "municipio", "estado", ADDRESS
    )


def distinct_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geocoding queue: each canonical address with its counts of records and distinct raw spellings."""
    spelling = F.struct("calle", "numext", "numint", "colonia", "codigopostal")
    records = filter_non_blank(
        select_cleaned_columns(
            read_registry(spark, data_dir), ADDRESS, spelling=spelling
        ),
        ADDRESS,
    )
    queue = records.groupBy(F.col(ADDRESS).alias("address")).agg(
        F.count("*").alias("records"), F.count_distinct("spelling").alias("spellings")
    )
    return publish(queue, output, "work_queue")


def merge_enrolments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert uploads into the enrolments table in yearly batches, keeping the latest version of each enrolment."""
    store = OutputFolder.at(spark, output, merging.ENROLMENTS_TABLE)
    for label, batch in merging.iter_pending_year_batches(
        store, read_registry(spark, data_dir), "uploaded_at", "record_id"
    ):
        merging.merge_enrolments(store, batch, label)
    return columns.with_working_names(merging.get_enrolments_table(store).read())


def _run_cleaning_step(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Clean the given columns in a plain scan; a single step is too cheap to justify repartitioning."""
    return select_cleaned_columns(
        read_table(spark, data_dir, "registry"), "record_id", *names
    )
