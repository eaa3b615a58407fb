"""Data quality reports on the raw registry and the impact of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopadron.operators.linkage import cluster_streets
from geopadron.reports import quality
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.schema import ADDRESS
from geopadron.sources.commits import publish
from geopadron.sources.tables import read_registry, read_table

# The default rules minus the two that corrupt valid data by stripping the A from APOYO and the "a" from "Camino a".
RELAXED_RULES = Rules(program_prefixes="Z", street_words=(("AV", "AVENIDA"), ("C", "")))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before it is cleaned."""
    return quality.profile_columns(read_registry(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning keeps, modifies or silently blanks out, per field."""
    return quality.audit_cleaning(read_registry(spark, data_dir))


def top_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most frequently rejected values per field, to identify rules that discard valid data."""
    return quality.rejected_values(read_registry(spark, data_dir))


def upload_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per upload, to identify the offices and exports that need fixing."""
    return quality.score_uploads(read_registry(spark, data_dir))


def rule_change_impact(
    spark: SparkSession, data_dir: str, rules: Rules = RELAXED_RULES
) -> DataFrame:
    """Preview which programmes, streets and addresses would change if ``rules`` replaced the defaults."""
    fields = ("nombre_programa", "calle", ADDRESS)
    return quality.compare_rules(
        read_registry(spark, data_dir), DEFAULT_RULES, rules, fields
    )


def record_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records with malformed or inconsistent personal IDs and dates for review."""
    return publish(
        quality.validate_records(read_registry(spark, data_dir)),
        output,
        "failed_checks",
    )


def fill_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing postal codes from other records on the same street or in the same neighbourhood."""
    return quality.suggest_postal_codes(read_registry(spark, data_dir))


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that changed when a file was re-uploaded."""
    return quality.find_changed_cells(read_table(spark, data_dir, "registry"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspiciously frequent values in the cleaned data, such as placeholder phone numbers and birth dates."""
    fields = (
        "curp",
        "fecha_nacimiento",
        "calle",
        "telefono",
        "celular",
        "correo",
        ADDRESS,
    )
    return quality.find_frequent_values(read_registry(spark, data_dir), fields)


def street_variant_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an alias table that maps misspelled street names to their canonical spelling."""
    return publish(
        cluster_streets(read_registry(spark, data_dir)), output, "street_aliases"
    )
