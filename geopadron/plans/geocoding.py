"""Geocoding queries and quality checks on the providers and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopadron.jobs import merging
from geopadron.operators import gazetteer
from geopadron.operators.calls import DEFAULT_PROVIDER
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.geocoding import (
    RESOLVED_TABLE,
    Locator,
    resolve_in_cascade,
    resolve_resumably,
)
from geopadron.operators.resolvers import (
    GazetteerResolver,
    Resolver,
    get_provider,
    list_providers,
    reply_status,
)
from geopadron.operators.suggestions import suggest_entries
from geopadron.plans.inputs import (
    build_address_queue,
    build_log_resolver,
    load_cleaned_records,
)
from geopadron.reports import geocoders
from geopadron.scaling.lineage import materialize
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.tables import read_gazetteer, read_registry, read_table


def resolve_addresses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    provider: str = DEFAULT_PROVIDER,
    resolver: Resolver | None = None,
    commit_every: int | None = None,
) -> DataFrame:
    """Geocode each distinct address that has no stored result, replaying the call log by default.

    With any other resolver, results are committed roughly every ``commit_every`` addresses to limit loss if interrupted.
    """
    provider_config = get_provider(read_table(spark, data_dir, "providers"), provider)
    store = OutputFolder.at(spark, output, RESOLVED_TABLE)
    resolver = resolver or build_log_resolver(spark, data_dir)
    return resolve_resumably(
        build_address_queue(spark, data_dir),
        resolver,
        provider_config,
        store,
        commit_every,
    )


def provider_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode each address with provider fallback, and record which provider resolved it."""
    providers = list_providers(read_table(spark, data_dir, "providers"))
    resolved = resolve_in_cascade(
        build_address_queue(spark, data_dir),
        build_log_resolver(spark, data_dir),
        providers,
    )
    return publish(resolved, output, RESOLVED_TABLE)


def upsert_geocode_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the call log into the geocode cache in yearly batches, to avoid repeat requests for an address."""
    store = OutputFolder.at(spark, output, merging.CACHE_TABLE)
    providers = list_providers(read_table(spark, data_dir, "providers"))
    for label, batch in merging.iter_pending_year_batches(
        store, _read_replies(spark, data_dir), "requested_at", "reply_id"
    ):
        merging.merge_replies(store, batch, providers, label)
    return merging.geocode_cache(store).read()


def match_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct address to the gazetteer, exactly or by token overlap within its postal code."""
    return gazetteer.match_gazetteer(
        build_address_queue(spark, data_dir).select("address"),
        read_gazetteer(spark, data_dir),
    )


def approx_gazetteer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy gazetteer match for addresses that strict matching misses, regardless of postal code."""
    return suggest_entries(
        build_address_queue(spark, data_dir).select("address"),
        read_gazetteer(spark, data_dir),
    )


def geocode_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every record offline by looking up its address in the gazetteer."""
    locator = Locator(GazetteerResolver(read_gazetteer(spark, data_dir)))
    return locator.georeference(load_cleaned_records(spark, data_dir, "record_id"))


def geocode_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every record at house level, falling back to street, neighbourhood or postal code."""
    component_cols = gazetteer.ADDRESS_COMPONENT_COLUMNS.values()
    records = materialize(
        select_cleaned_columns(
            read_registry(spark, data_dir), "record_id", *component_cols
        )
    )
    return gazetteer.geocode_by_level(records, read_gazetteer(spark, data_dir)).drop(
        *component_cols
    )


def interpolate_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for unlisted house numbers from the gazetteer entries on either side."""
    records = select_cleaned_columns(
        read_registry(spark, data_dir), "codigo_postal", "calle", "num_ext"
    )
    return gazetteer.interpolate_houses(records, read_gazetteer(spark, data_dir))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gazetteer entry within 200 m of each point returned by a provider."""
    hits = (
        _read_replies(spark, data_dir)
        .filter(reply_status() == "found")
        .select("reply_id", "lat", "lon")
    )
    nearest = gazetteer.find_nearest_entries(
        materialize(hits.distinct()), read_table(spark, data_dir, "gazetteer")
    )
    return nearest.select("reply_id", "gaz_id", "nearest_address", "distance_m")


def gazetteer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose gazetteer entries are more than 100 m apart."""
    return geocoders.find_conflicting_entries(read_gazetteer(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily hits, failures and latency per provider."""
    return geocoders.daily_scorecard(_read_replies(spark, data_dir))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance between providers' results for the same address, and whether their sections differ."""
    return geocoders.compare_providers(
        _read_replies(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def suspect_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag geocodes likely to yield the wrong section: many sharing one point, or far from their postal code."""
    return geocoders.find_suspect_answers(_read_replies(spark, data_dir))


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_replies")
