"""Fallback geocoding for records that georeferencing left without an electoral section."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.addresses import parse_house_number
from geopadron.jobs.registry import (
    REGISTRY_TABLE,
    Coverage,
    report_coverage,
    write_records,
)
from geopadron.operators.gazetteer import (
    ADDRESS_COMPONENT_COLUMNS,
    geocode_by_level,
    interpolate_houses,
    match_gazetteer,
)
from geopadron.operators.geocoding import resolve_in_cascade
from geopadron.operators.resolvers import Provider, Resolver, list_providers
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize
from geopadron.scaling.windows import first_rows
from geopadron.schema import ADDRESS, LOCATION_COLUMNS, require_columns
from geopadron.session import run_concurrently
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.zones import ZoneIndex

ALREADY_PLACED = "main_job"

_ADDRESS_COLUMNS = (ADDRESS, *ADDRESS_COMPONENT_COLUMNS.values())


@dataclass(frozen=True)
class RecoveryRun:
    """The full registry as written, with its coverage before and after recovery."""

    records: DataFrame
    before: Coverage
    after: Coverage


def recovery_job(
    registry: DataFrame,
    resolver: Resolver,
    providers: DataFrame,
    gazetteer: DataFrame,
    zones: DataFrame | ZoneIndex,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RecoveryRun:
    """Recover missing sections in a georeferenced registry and write it atomically; a rerun replaces the output.

    The registry is scanned more than once, so pass a stored table or a checkpoint.
    """
    require_columns(
        registry.columns,
        (*_ADDRESS_COLUMNS, *LOCATION_COLUMNS),
        "the georeferenced register",
    )
    require_columns(
        gazetteer.columns,
        ("gaz_id", "address", "lat", "lon", *ADDRESS_COMPONENT_COLUMNS),
        "the gazetteer",
    )
    zone_index = zones if isinstance(zones, ZoneIndex) else ZoneIndex.of(zones)
    records = recover_unplaced(
        registry, resolver, list_providers(providers), gazetteer, zone_index, rules
    )
    with OutputFolder.at(
        registry.sparkSession, output, REGISTRY_TABLE
    ).commit() as commit:
        stored = write_records(records, commit)
        return RecoveryRun(
            stored,
            report_coverage(registry, commit, "coverage_before"),
            report_coverage(stored, commit),
        )


def recover_unplaced(
    registry: DataFrame,
    resolver: Resolver,
    providers: Sequence[Provider],
    gazetteer: DataFrame,
    zones: ZoneIndex,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each record without a section its highest-priority candidate point in a section, and add ``placed_by``.

    The priority order is provider, gazetteer, interpolated, then house, street, neighbourhood or postal_code for the
    centre of the gazetteer entries at that level. Other records are unchanged, tagged main_job if they have a
    section and none otherwise. Town-only addresses are skipped because any section would be misleading.
    """
    needs_recovery = F.col("seccion_electoral").isNull() & F.coalesce(
        F.col(ADDRESS) != rules.bare_address, F.lit(False)
    )
    pending = registry.filter(needs_recovery).withColumn(
        "_pieces", F.struct(*_ADDRESS_COLUMNS)
    )
    address_counts = pending.groupBy("_pieces").agg(F.count("*").alias("records"))
    addresses = materialize(
        address_counts.withColumn("_home", F.monotonically_increasing_id())
    )
    candidates = materialize(
        _find_candidate_points(
            addresses.select("_home", "_pieces.*"),
            resolver,
            providers,
            gazetteer,
            rules,
        )
    )
    # Deduplicate before the zone lookup: many addresses share a candidate point, such as the centre of their street.
    point_zones = zones.place(
        materialize(candidates.select("lat", "lon").distinct()), ["lat", "lon"]
    )
    valid_candidates = skew_join(
        candidates,
        point_zones.filter("seccion_electoral IS NOT NULL").drop("zone_pos"),
        ["lat", "lon"],
    )
    location_sql = (
        "struct(lat AS latitud, lon AS longitud, seccion_electoral, placed_by) AS _best"
    )
    best_candidates = (
        first_rows(valid_candidates, ["_home"], ["step"])
        .join(addresses, "_home")
        .selectExpr("_pieces", location_sql)
    )
    joined = skew_join(pending, best_candidates, "_pieces", "left", sizes=addresses)

    location_updates = {
        name: F.nvl2("_best", F.col("_best")[name], name) for name in LOCATION_COLUMNS
    }
    updated = joined.withColumns(
        {**location_updates, "placed_by": F.expr("coalesce(_best.placed_by, 'none')")}
    )
    # All other records pass through without a shuffle.
    placed_by = F.nvl2("seccion_electoral", F.lit(ALREADY_PLACED), F.lit("none"))
    return (
        registry.filter(~needs_recovery)
        .withColumn("placed_by", placed_by)
        .unionByName(updated.drop("_pieces", "_best"))
    )


def _find_candidate_points(
    addresses: DataFrame,
    resolver: Resolver,
    providers: Sequence[Provider],
    gazetteer: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return up to four candidates (_home, placed_by, lat, lon, step) per distinct address, looked up concurrently."""
    address_texts = addresses.selectExpr("_home", f"{ADDRESS} AS address")
    distinct_texts = materialize(address_texts.select("address").distinct())
    houses = addresses.withColumn("house_number", parse_house_number("num_ext"))
    provider_results, gazetteer_matches, interpolated, level_matches = run_concurrently(
        addresses.sparkSession,
        lambda: resolve_in_cascade(distinct_texts, resolver, providers),
        lambda: match_gazetteer(distinct_texts, gazetteer),
        lambda: interpolate_houses(addresses, gazetteer, rules),
        lambda: geocode_by_level(addresses.drop(ADDRESS), gazetteer),
    )
    candidates_by_source = {
        "'provider'": address_texts.join(provider_results, "address"),
        "'gazetteer'": address_texts.join(gazetteer_matches, "address"),
        "'interpolated'": houses.join(
            interpolated, ["codigo_postal", "calle", "house_number"]
        ),
        "match_level": level_matches,
    }
    candidates = (
        df.selectExpr(
            "_home", f"{source_sql} AS placed_by", "lat", "lon", f"{priority} AS step"
        )
        for priority, (source_sql, df) in enumerate(candidates_by_source.items())
    )
    return reduce(DataFrame.union, candidates).filter("lat IS NOT NULL")
