"""The main table job: clean a registry, optionally georeference it, and write the result."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.projections import COORDINATE_SYSTEMS, Projection
from geopadron.operators.calls import DEFAULT_PROVIDER
from geopadron.operators.cleaning import clean_registry, select_cleaned_columns
from geopadron.operators.columns import with_published_names, with_working_names
from geopadron.operators.geocoding import Locator, distinct_addresses
from geopadron.operators.resolvers import (
    GazetteerResolver,
    Provider,
    Resolver,
    get_provider,
)
from geopadron.reports.coverage import coverage_report
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.schema import ADDRESS, REQUIRED_HEADERS, raw_name, require_columns
from geopadron.sources.commits import Commit, OutputFolder
from geopadron.sources.geojson import read_zones

log = logging.getLogger(__name__)

REGISTRY_TABLE = "registry"
COVERAGE_TABLE = "coverage"


@dataclass(frozen=True)
class Coverage:
    """Record counts: total, with coordinates, and with an electoral section."""

    total: int
    geocoded: int
    with_zone: int


@dataclass(frozen=True)
class RegistryRun:
    """The stored table with its working column names, and its coverage if it was georeferenced."""

    records: DataFrame
    coverage: Coverage | None


def process_registry(
    registry: DataFrame,
    rules: Rules = DEFAULT_RULES,
    locator: Locator | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Clean the registry and, given a locator, add coordinates, sections and ``extra_columns``. No output is written.

    Distinct addresses come from a scan of only the five address columns, so the wide table is read
    once and is never shuffled as long as the geocoding results are small enough to broadcast.
    """
    records = clean_registry(registry, rules)
    if locator is None:
        return records
    locations = locator.locate(
        distinct_addresses(select_cleaned_columns(registry, ADDRESS, rules=rules))
    )
    return locator.attach(records, locations, extra=extra_columns)


def registry_job(
    registry: DataFrame,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    georeference: bool = False,
    resolver: Resolver | None = None,
    provider: str = DEFAULT_PROVIDER,
    providers: DataFrame | None = None,
    zones: DataFrame | None = None,
) -> RegistryRun:
    """Write the processed registry atomically with its published column names; a rerun replaces the output.

    ``georeference`` requires a resolver and a zone layer. The job fails fast if a column is missing or if
    ``providers`` is given and does not list the provider. After an interruption, a rerun only queries
    the provider for addresses without a cached response.
    """
    store = OutputFolder.at(registry.sparkSession, output, REGISTRY_TABLE)
    locator = None
    if georeference:
        provider_config = validate_provider(
            provider, providers, resolver=resolver, zones=zones
        )
        locator = Locator(
            resolver, zones, provider_config, get_response_cache_folder(store)
        )
    records = process_registry(registry, rules, locator)
    with store.commit() as commit:
        stored = write_records(records, commit)
        return RegistryRun(
            stored, report_coverage(stored, commit) if georeference else None
        )


def offline_job(
    registry: DataFrame,
    gazetteer: DataFrame,
    zone_path: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
    zone_log: DataFrame | None = None,
) -> RegistryRun:
    """Run the registry job offline, with coordinates from a gazetteer and sections from a GeoJSON file or folder.

    The files may use any of the coordinate ``systems``. Unusable files are listed in ``rejected_zones``.
    """
    spark = registry.sparkSession
    require_columns(registry.columns, map(raw_name, REQUIRED_HEADERS), "the register")
    require_columns(
        gazetteer.columns, ("gaz_id", "address", "lat", "lon"), "the gazetteer"
    )
    zone_batch = read_zones(spark, zone_path, delivery_log=zone_log, systems=systems)
    records = process_registry(
        registry, rules, Locator(GazetteerResolver(gazetteer), zone_batch.zones)
    )
    with OutputFolder.at(spark, output, REGISTRY_TABLE).commit() as commit:
        commit.write("rejected_zones", zone_batch.rejected)
        stored = write_records(records, commit)
        return RegistryRun(stored, report_coverage(stored, commit))


def validate_provider(
    name: str, providers: DataFrame | None, **required_args: object
) -> Provider:
    """Check that the required georeferencing arguments are set and return the provider's configuration.

    Without a providers table, any name is accepted and limited to one concurrent request.
    """
    missing = [argument for argument, value in required_args.items() if value is None]
    if missing:
        raise ValueError(f"georeferencing needs: {', '.join(missing)}")
    return Provider(name) if providers is None else get_provider(providers, name)


def get_response_cache_folder(store: OutputFolder) -> OutputFolder:
    """Return the folder that caches responses until the run commits; ``CachingResolver`` caches them across runs."""
    return OutputFolder(store.spark, f"{store.path}/answers/{store.next_number():08d}")


def write_records(records: DataFrame, commit: Commit) -> DataFrame:
    """Write cleaned records with published column names and return the stored table with working column names."""
    return with_working_names(
        commit.write(REGISTRY_TABLE, with_published_names(records))
    )


def report_coverage(
    records: DataFrame, commit: Commit, table: str = COVERAGE_TABLE
) -> Coverage:
    """Compute, log and write the coverage counts of georeferenced records."""
    counts = (
        coverage_report(records.select("latitud", "seccion_electoral")).first().asDict()
    )
    log.info(
        "%(geocoded)d of %(total)d records geocoded, %(with_zone)d with an electoral section",
        counts,
    )
    single_row = records.sparkSession.range(1, numPartitions=1)
    commit.write(
        table,
        single_row.select(
            *(F.lit(n).cast("bigint").alias(name) for name, n in counts.items())
        ),
    )
    return Coverage(**counts)
