"""Person, household and programme queries over the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopadron.operators import linkage
from geopadron.reports import people, programs
from geopadron.sources.commits import publish
from geopadron.sources.tables import read_registry


def duplicate_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate enrolments with the same personal ID, programme and year."""
    return people.find_duplicate_enrolments(read_registry(spark, data_dir))


def person_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one master record per person number."""
    return publish(
        people.build_master_records(read_registry(spark, data_dir)), output, "persons"
    )


def similar_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names with the same birth date to find likely misspellings of one person's name."""
    return linkage.find_similar_names(read_registry(spark, data_dir))


def person_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link records across person numbers, personal IDs and name variants, and write one cluster ID per person."""
    return publish(
        linkage.cluster_persons(read_registry(spark, data_dir)),
        output,
        "person_clusters",
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers and emails shared by many people, which suggests placeholders or intermediaries."""
    return people.find_shared_contacts(read_registry(spark, data_dir))


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beneficiaries, dependants and programmes per household."""
    return people.summarise_households(read_registry(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated address history for each person from their enrolments."""
    return people.build_address_history(read_registry(spark, data_dir))


def program_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrolments, people and reachability by programme, year and role, with subtotals."""
    return programs.rollup(read_registry(spark, data_dir))


def program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of programmes, count the people enrolled in both in the same year."""
    return programs.program_overlaps(read_registry(spark, data_dir))


def program_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and churned participants per programme and year."""
    return programs.retention(read_registry(spark, data_dir))


def approx_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct people and addresses from stored sketches that can be merged with those of later uploads."""
    sketches = programs.build_reach_sketches(read_registry(spark, data_dir))
    return programs.estimate_reach(publish(sketches, output, "reach_summaries"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of age at enrolment per programme and role."""
    return programs.age_quantiles(read_registry(spark, data_dir))
