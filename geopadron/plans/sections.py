"""Registry georeferencing jobs and their downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopadron.jobs.merging import iter_pending_year_batches
from geopadron.jobs.recovery import ALREADY_PLACED, recovery_job
from geopadron.jobs.refresh import refresh_job
from geopadron.jobs.registry import (
    REGISTRY_TABLE,
    offline_job,
    process_registry,
    registry_job,
)
from geopadron.jobs.reviews import review_job
from geopadron.operators.answers import AnswerStore
from geopadron.operators.calls import DEFAULT_PROVIDER, TIMEOUT_SECONDS
from geopadron.operators.columns import with_published_names, with_working_names
from geopadron.operators.geocoding import Locator
from geopadron.operators.ordering import restore_order
from geopadron.operators.resolvers import LogResolver, get_provider
from geopadron.plans.inputs import (
    build_address_queue,
    load_previous_layer,
    build_log_locator,
    build_log_resolver,
    georeferenced_counts,
    load_cleaned_records,
    exclude_bare_address,
)
from geopadron.reports import coverage
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.schema import ADDRESS, CLEAN_COLUMNS, LOCATION_COLUMNS
from geopadron.sources.archives import restore_zone_files
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.geojson import write_feature_collections
from geopadron.sources.tables import read_gazetteer, read_registry, read_table
from geopadron.spatial.borders import filter_near_own_border
from geopadron.spatial.settlements import find_settlements
from geopadron.spatial.sites import place_sites
from geopadron.spatial.zones import ZoneIndex, point_in_zone


def georeference_registry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    provider: str = DEFAULT_PROVIDER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and geocode the registry, assign each record its electoral section and write the table."""
    result = registry_job(
        read_registry(spark, data_dir),
        output,
        rules=rules,
        georeference=True,
        resolver=build_log_resolver(spark, data_dir),
        provider=provider,
        providers=read_table(spark, data_dir, "providers"),
        zones=read_table(spark, data_dir, "zones"),
    )
    return result.records.select("record_id", *CLEAN_COLUMNS, *LOCATION_COLUMNS)


def georeference_offline_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Georeference the registry offline using the gazetteer and the supplied GeoJSON, and write the result."""
    layer = restore_zone_files(read_table(spark, data_dir, "zone_files"))
    registry = read_registry(spark, data_dir)
    gazetteer = read_gazetteer(spark, data_dir)
    result = offline_job(registry, gazetteer, layer.path, output, zone_log=layer.log)
    return result.records.select("record_id", *CLEAN_COLUMNS, *LOCATION_COLUMNS)


def refresh_georeference_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    provider: str = DEFAULT_PROVIDER,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Georeference each year-end snapshot of the registry, geocoding only new and previously failed addresses."""
    providers = read_table(spark, data_dir, "providers")
    zones = read_table(spark, data_dir, "zones")
    get_provider(providers, provider)
    store = OutputFolder.at(spark, output, REGISTRY_TABLE)
    registry = read_registry(spark, data_dir)
    resolver = LogResolver(
        read_table(spark, data_dir, "geocoder_replies"), reused=True, timed=True
    )
    geocode_cache = AnswerStore(OutputFolder(spark, f"{store.path}/answers"))
    options = {"provider": provider, "timeout_seconds": timeout_seconds}
    for label, snapshot in iter_pending_year_batches(
        store, registry, "uploaded_at", "record_id", cumulative=True
    ):
        zones = zones if isinstance(zones, ZoneIndex) else ZoneIndex.of(zones)
        refresh_job(
            snapshot,
            resolver,
            providers,
            zones,
            geocode_cache,
            store.path,
            run=label,
            **options,
        )
    request_year_expr = "int(substring_index(asked_in, '_', 1)) AS asked_year"
    stored = with_working_names(store.read(REGISTRY_TABLE))
    return stored.selectExpr(
        "record_id", ADDRESS, "status", "calls", request_year_expr, *LOCATION_COLUMNS
    )


def recover_unplaced_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry records without a section using fallback providers and the gazetteer, and report how each was resolved."""
    locator = build_log_locator(spark, data_dir)
    providers = read_table(spark, data_dir, "providers")
    georeferenced = materialize(
        process_registry(read_registry(spark, data_dir), locator=locator)
    )
    result = recovery_job(
        georeferenced,
        locator.resolver,
        providers,
        read_gazetteer(spark, data_dir),
        locator.index,
        output,
    )
    location_exprs = (
        f"nvl2(seccion_electoral, {name}, NULL) AS {name}" for name in LOCATION_COLUMNS
    )
    return result.records.filter(f"placed_by != '{ALREADY_PLACED}'").selectExpr(
        "record_id", "placed_by", *location_exprs
    )


def apply_address_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply building locations confirmed by clerical review, reassign the affected sections and write all records."""
    locator = build_log_locator(spark, data_dir)
    reviews = read_table(spark, data_dir, "address_reviews")
    georeferenced = process_registry(read_registry(spark, data_dir), locator=locator)
    result = review_job(
        georeferenced,
        reviews,
        read_table(spark, data_dir, "gazetteer"),
        locator.index,
        output,
    )
    return result.records.select(
        "record_id", "placed_by", "gaz_id", *LOCATION_COLUMNS, "previous_section"
    )


def restore_source_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the georeferenced registry, numbered and sorted in source order."""
    records = materialize_with_metrics(
        process_registry(
            read_registry(spark, data_dir), locator=build_log_locator(spark, data_dir)
        )
    )
    stored = publish(
        with_published_names(restore_order(records)), output, REGISTRY_TABLE
    )
    return with_working_names(stored).select(
        "record_id", "line_no", "source_file", "source_row", "seccion_electoral"
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records, geocoded records and records with an assigned section."""
    return coverage.coverage_report(
        _locate_addresses(spark, data_dir).withColumnRenamed("lat", "latitud")
    )


def coverage_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the coverage counts down by postal code, to see where georeferencing fails."""
    return coverage.coverage_by_code(
        georeferenced_counts(spark, data_dir, "codigo_postal")
    )


def unresolved_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a backlog of the addresses without a section that affect the most records."""
    return publish(
        coverage.geocoding_backlog(
            georeferenced_counts(spark, data_dir, "codigo_postal")
        ),
        output,
        "work_list",
    )


def section_program_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments and people per section, programme and year."""
    records = load_cleaned_records(
        spark,
        data_dir,
        "nombre_programa",
        "ano_programa",
        "id_parentesco",
        "id_persona",
    )
    return coverage.counts_by_section(
        build_log_locator(spark, data_dir).georeference(records)
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of twenty records per programme and geocoding outcome for manual review."""
    records = load_cleaned_records(spark, data_dir, "record_id", "nombre_programa")
    return coverage.stratified_sample(
        build_log_locator(spark, data_dir).georeference(records), seed=seed
    )


def section_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's ground area and its records per square kilometre."""
    addresses = exclude_bare_address(_locate_addresses(spark, data_dir))
    return coverage.density_by_zone(addresses, read_table(spark, data_dir, "zones"))


def export_section_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the section layer with record counts as GeoJSON files for mapping."""
    address_counts = exclude_bare_address(
        georeferenced_counts(spark, data_dir, "id_parentesco"), ADDRESS
    )
    features = materialize(
        coverage.build_section_map(address_counts, read_table(spark, data_dir, "zones"))
    )
    with OutputFolder.at(spark, output, "map").commit() as commit:
        write_feature_collections(features, f"{commit.path}/map")
    return features


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and people per grid cell at three resolutions, for heat maps independent of section boundaries."""
    records = exclude_bare_address(
        load_cleaned_records(spark, data_dir, "id_persona"), ADDRESS
    )
    return coverage.counts_by_grid_cell(
        Locator(build_log_resolver(spark, data_dir)).georeference(records)
    )


def border_risk(spark: SparkSession, data_dir: str, reach_m: float = 25.0) -> DataFrame:
    """Find addresses close enough to their section boundary that a small geocoding error could change their section."""
    assigned = materialize(
        _locate_addresses(spark, data_dir).filter("zone_pos IS NOT NULL")
    )
    near_border = filter_near_own_border(
        assigned, read_table(spark, data_dir, "zones"), reach_m
    )
    return near_border.select(
        "address", "zone_pos", "seccion_electoral", "distance_m", "records"
    )


def section_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and current section of every geocoded address."""
    geocoded = materialize(
        _locate_addresses(spark, data_dir).filter("status = 'found'")
    )
    return point_in_zone(
        geocoded, load_previous_layer(spark, data_dir), out="former_section"
    ).selectExpr(
        "address",
        "records",
        "former_section",
        "seccion_electoral AS current_section",
        "NOT former_section <=> seccion_electoral AS changed",
    )


def dense_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of enrolled addresses, regardless of section, for planning field visits."""
    resolved = Locator(build_log_resolver(spark, data_dir)).resolve(
        exclude_bare_address(build_address_queue(spark, data_dir))
    )
    return find_settlements(
        resolved.filter("status = 'found'").select("address", "lat", "lon")
    )


def service_sites(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Propose service desk locations close to where enrolled people live."""
    addresses = exclude_bare_address(_locate_addresses(spark, data_dir)).filter(
        "seccion_electoral IS NOT NULL"
    )
    return place_sites(addresses, count)


def _locate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_log_locator(spark, data_dir).locate(
        build_address_queue(spark, data_dir)
    )
