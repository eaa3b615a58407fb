"""Geocoding against a gazetteer (gaz_id, address, lat, lon and optional address components)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.addresses import parse_house_number, postal_code_word
from geopadron.functions.geometry import great_circle_m, to_cartesian, is_valid_point
from geopadron.functions.text import (
    composite_key_sql,
    match_key,
    null_if_empty,
    distinct_words,
)
from geopadron.operators.cleaning import clean_street
from geopadron.operators.word_overlap import best_overlap
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import first_rows, exact_medians, with_window_columns
from geopadron.spatial.neighbours import find_nearest_within

MIN_SCORE = 0.8

Lookup = Callable[[DataFrame], DataFrame]

# Match levels from most to least precise, with the address components that form each level's join key.
MATCH_LEVELS = {
    "house": ("postal_code", "street", "house_number"),
    "street": ("postal_code", "street"),
    "neighbourhood": ("postal_code", "neighbourhood"),
    "postal_code": ("postal_code",),
}
# Maps each gazetteer address component to its cleaned registry column.
ADDRESS_COMPONENT_COLUMNS = {
    "postal_code": "codigo_postal",
    "street": "calle",
    "house_number": "num_ext",
    "neighbourhood": "colonia",
}


def prepare_entries(gazetteer: DataFrame) -> DataFrame:
    """Return (match_key, gaz_id, lat, lon) for entries with an address and valid coordinates."""
    valid_entries = gazetteer.filter(F.col("address").isNotNull() & is_valid_point())
    return evaluated_once(
        valid_entries.select(
            match_key("address").alias("match_key"), "gaz_id", "lat", "lon"
        )
    )


def deduplicate_entries(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate entries by match key, keeping the lowest gaz_id, and checkpoint the result."""
    return materialize(
        first_rows(prepare_entries(gazetteer), ["match_key"], ["gaz_id"])
    )


def match_gazetteer(
    addresses: DataFrame, gazetteer: DataFrame, min_score: float | None = MIN_SCORE
) -> DataFrame:
    """Add status, gaz_id, score, lat and lon of the best-matching entry to distinct addresses.

    Equal match keys give an ``exact`` match. Otherwise the entry in the same postal code with the highest
    word overlap, at least ``min_score``, is an ``approximate`` match, which may be a neighbouring house.
    ``min_score=None`` disables fuzzy matching. Ties go to the lowest gaz_id. Unmatched addresses get ``miss``.
    """
    return match_entries(addresses, deduplicate_entries(gazetteer), min_score).drop(
        "match_key"
    )


def match_entries(
    addresses: DataFrame, entries: DataFrame, min_score: float | None = MIN_SCORE
) -> DataFrame:
    """Match like ``match_gazetteer`` against the output of ``deduplicate_entries``, also adding match_key."""
    entry_lookup = entries.selectExpr("match_key", "struct(gaz_id, lat, lon) AS entry")
    fuzzy_lookup = (
        None
        if min_score is None
        else partial(
            best_overlap,
            entries=with_words_and_block(entry_lookup),
            min_score=min_score,
        )
    )
    return match_exact_then_fuzzy(addresses, lambda _: entry_lookup, fuzzy_lookup)


def with_words_and_block(df: DataFrame) -> DataFrame:
    """Add the distinct ``words`` of each match_key, and its postal code as the blocking key ``block``."""
    return df.withColumns(
        {"block": postal_code_word("match_key"), "words": distinct_words("match_key")}
    )


def match_exact_then_fuzzy(
    addresses: DataFrame, exact_lookup: Lookup, fuzzy_lookup: Lookup | None
) -> DataFrame:
    """Join addresses to the (match_key, entry) rows of ``exact_lookup``, falling back to ``fuzzy_lookup`` if given."""
    keyed = addresses.withColumn("match_key", match_key("address"))
    joined = materialize(keyed.join(exact_lookup(keyed), "match_key", "left"))
    results = joined.selectExpr(
        "*", "nvl2(entry, 1D, NULL) AS score", "nvl2(entry, 'exact', 'miss') AS status"
    )
    if fuzzy_lookup is not None:
        unmatched = joined.filter("entry IS NULL").drop("entry")
        queries = with_words_and_block(
            unmatched.selectExpr("address AS query", "match_key")
        )
        best_matches = fuzzy_lookup(queries).withColumnRenamed("query", "address")
        fuzzy_results = unmatched.join(best_matches, "address", "left").selectExpr(
            "*", "nvl2(entry, 'approximate', 'miss') AS status"
        )
        results = results.filter("entry IS NOT NULL").unionByName(fuzzy_results)
    return results.select(
        *addresses.columns,
        "match_key",
        "status",
        "entry.gaz_id",
        "score",
        "entry.lat",
        "entry.lon",
    )


def geocode_by_level(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add match_level, entries, lat and lon to cleaned records, using the median of the most precise matching level."""
    level_keys_sql = ", ".join(
        composite_key_sql(level, components)
        for level, components in MATCH_LEVELS.items()
    )
    explode_levels_sql = f"posexplode(array({level_keys_sql})) AS (level, place)"
    address_columns = list(ADDRESS_COMPONENT_COLUMNS.values())

    keys = [
        null_if_empty(match_key(component)).alias(component)
        for component in ADDRESS_COMPONENT_COLUMNS
    ]
    entry_keys = evaluated_once(
        gazetteer.filter(is_valid_point()).select("lat", "lon", *keys)
    ).selectExpr("*", explode_levels_sql)
    medians = exact_medians(
        entry_keys.filter("place IS NOT NULL"),
        ["place"],
        ["lat", "lon"],
        count="entries",
    )

    address_counts = materialize(
        records.groupBy(*address_columns).agg(F.count("*").alias("records"))
    )
    keys = [
        null_if_empty(match_key(column)).alias(component)
        for component, column in ADDRESS_COMPONENT_COLUMNS.items()
    ]
    query_keys = (
        address_counts.select(*address_columns, *keys)
        .selectExpr(*address_columns, explode_levels_sql)
        .filter("place IS NOT NULL")
    )
    best_matches = first_rows(
        skew_join(query_keys, medians, "place").drop("place"),
        address_columns,
        ["level"],
    )
    return skew_join(
        records, best_matches, address_columns, "left", sizes=address_counts
    ).selectExpr(
        *records.columns,
        f"array{(*MATCH_LEVELS, 'none')}[coalesce(level, {len(MATCH_LEVELS)})] AS match_level",
        "coalesce(entries, 0) AS entries",
        "lat",
        "lon",
    )


def interpolate_houses(
    records: DataFrame, gazetteer: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Interpolate coordinates for cleaned house numbers that lie between two gazetteer entries on the same street.

    Gazetteer and query house numbers are sorted together. The running count of gazetteer entries identifies
    the gap each query falls in, which turns the range lookup into an equi-join.
    """
    street_key = ["codigo_postal", "calle"]
    reference_houses = gazetteer.filter(is_valid_point()).select(
        F.col("postal_code").alias("codigo_postal"),
        clean_street("street", rules).alias("calle"),
        parse_house_number("house_number").alias("house_number"),
        F.struct("gaz_id", "lat", "lon").alias("entry"),
    )
    query_houses = records.select(
        *street_key, parse_house_number("num_ext").alias("house_number")
    )
    houses = (
        evaluated_once(
            reference_houses.unionByName(query_houses, allowMissingColumns=True)
        )
        .filter("codigo_postal != '' AND calle != '' AND house_number IS NOT NULL")
        .groupBy(*street_key, "house_number")
        .agg(F.min("entry").alias("entry"))
    )
    with_gap_ids = with_window_columns(
        materialize_with_metrics(houses),
        street_key,
        ["house_number"],
        running={"gap": F.expr("nvl2(entry, 1, 0)")},
    )
    with_gap_ids = materialize(with_gap_ids)
    endpoints = with_gap_ids.filter("entry IS NOT NULL").selectExpr(
        *street_key,
        "explode(array(gap - 1, gap)) AS gap",
        "struct(house_number AS number, entry.lat, entry.lon) AS house",
    )
    gap_bounds = endpoints.groupBy(*street_key, "gap").agg(
        F.min("house").alias("lower"), F.max("house").alias("upper")
    )
    bounded_houses = skew_join(
        with_gap_ids.filter("entry IS NULL"),
        gap_bounds.filter("lower.number < upper.number"),
        [*street_key, "gap"],
    )
    fraction_sql = "(house_number - lower.number) / (upper.number - lower.number)"
    return bounded_houses.selectExpr(
        *street_key,
        "house_number",
        "lower.number AS lower_number",
        "upper.number AS upper_number",
        *(
            f"lower.{axis} + (upper.{axis} - lower.{axis}) * {fraction_sql} AS {axis}"
            for axis in ("lat", "lon")
        ),
    )


def find_nearest_entries(
    points: DataFrame, gazetteer: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Add gaz_id, nearest_address and distance_m of the nearest entry within ``radius_m`` of (lat, lon), or nulls.

    Input coordinates must be valid. Entries within a micrometre of the minimum distance tie; the lowest gaz_id is kept.
    """
    queries = (
        points.select("lat", "lon")
        .distinct()
        .withColumn("query", F.struct("lat", "lon"))
    )
    targets = (
        gazetteer.filter(is_valid_point())
        .groupBy("lat", "lon")
        .agg(F.min("gaz_id").alias("target"))
    )
    cartesian_columns = to_cartesian()
    nearest = find_nearest_within(
        queries.withColumns(cartesian_columns),
        materialize(targets.withColumns(cartesian_columns)),
        radius_m,
    )
    nearest_ids = materialize(
        nearest.groupBy("query").agg(F.min("target").alias("gaz_id"))
    )
    matches = skew_join(
        nearest_ids, gazetteer.select("gaz_id", "address", "lat", "lon"), "gaz_id"
    ).select(
        "query.*",
        "gaz_id",
        F.col("address").alias("nearest_address"),
        great_circle_m("query.lat", "query.lon", "lat", "lon").alias("distance_m"),
    )
    return skew_join(points, matches, ["lat", "lon"], "left")
