"""Quality reports on the geocoding sources: the provider call log and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions.addresses import postal_code_run
from geopadron.functions.geometry import chord_m, great_circle_m, to_cartesian
from geopadron.operators.gazetteer import prepare_entries
from geopadron.operators.resolvers import reply_status
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.scaling.windows import latest_rows, exact_medians
from geopadron.spatial.neighbours import TIE_TOLERANCE_M, find_best_targets
from geopadron.spatial.zones import point_in_zone


def daily_scorecard(responses: DataFrame) -> DataFrame:
    """Compute call counts by status and exact latency percentiles per provider and day.

    Percentiles come from a histogram, so each window has one row per distinct latency rather than per call.
    """
    calls = responses.withColumns(
        {"call_day": F.to_date("requested_at"), "status": reply_status()}
    )
    calls = calls.select(
        "reply_id", "provider", "call_day", "latency_ms", "status"
    ).distinct()
    status_by_metric = {"hits": "found", "misses": "miss", "failures": "error"}
    histogram = calls.groupBy("provider", "call_day", "latency_ms").agg(
        F.expr("count(*) AS calls"),
        F.expr("count(latency_ms) AS timed"),
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in status_by_metric.items()
        ),
    )
    window = Window.partitionBy("provider", "call_day")
    window_cols = {
        "up_to": F.sum("timed").over(window.orderBy("latency_ms")),
        "all_timed": F.sum("timed").over(window),
    }
    return (
        histogram.withColumns(window_cols)
        .groupBy("provider", "call_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", *status_by_metric)),
            *(
                F.expr(
                    f"min(latency_ms) FILTER (WHERE 100 * up_to >= {p} * all_timed) AS p{p}_ms"
                )
                for p in (50, 95)
            ),
        )
    )


def get_latest_answers(responses: DataFrame) -> DataFrame:
    """Return each provider's latest successful geocode for each non-blank query."""
    hits = responses.filter((reply_status() == "found") & (F.trim("query_text") != ""))
    hits = hits.select(
        "provider", "query_text", "requested_at", "reply_id", "lat", "lon"
    )
    return latest_rows(
        hits, ["query_text", "provider"], ["requested_at", "reply_id"]
    ).drop("requested_at")


def compare_providers(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare providers pairwise per query, returning both sections and the distance between their points."""
    geocodes = point_in_zone(
        materialize(get_latest_answers(responses)), zones, out="section"
    )
    # A query has at most one geocode per provider, and each pair becomes an output row.
    by_query = geocodes.groupBy("query_text").agg(
        F.expr(
            "sort_array(collect_list(struct(provider, lat, lon, section))) AS answers"
        )
    )
    pairs = by_query.selectExpr("*", "posexplode(answers) AS (place, a)").selectExpr(
        "query_text", "a", "explode(slice(answers, place + 2, size(answers))) AS b"
    )
    return pairs.withColumn(
        "distance_m", great_circle_m("a.lat", "a.lon", "b.lat", "b.lon")
    ).selectExpr(
        "query_text",
        "a.provider AS provider_a",
        "b.provider AS provider_b",
        "distance_m",
        "a.section AS section_a",
        "b.section AS section_b",
        "(a.section = b.section) IS TRUE AS same_section",
    )


def find_suspect_answers(
    responses: DataFrame, min_colocated: int = 5, max_distance_m: float = 2_000.0
) -> DataFrame:
    """Find geocodes that share coordinates with many others or lie far from their postal code's median point."""
    geocodes = materialize(
        get_latest_answers(responses).withColumn("code", postal_code_run("query_text"))
    )
    point_key = ["provider", "lat", "lon"]
    shared_points = geocodes.groupBy(*point_key).count().filter("count > 1")
    medians = exact_medians(
        geocodes.filter("code IS NOT NULL"), ["code"], ["lat", "lon"]
    )
    with_counts = skew_join(geocodes, shared_points, point_key, "left").withColumn(
        "stacked", F.coalesce("count", F.lit(1))
    )
    with_medians = skew_join(
        with_counts,
        medians.selectExpr("code", "struct(lat, lon) AS centre"),
        "code",
        "left",
    )
    return (
        with_medians.withColumn(
            "distance_m", great_circle_m("lat", "lon", "centre.lat", "centre.lon")
        )
        .filter(
            (F.col("stacked") >= min_colocated) | (F.col("distance_m") > max_distance_m)
        )
        .select("provider", "query_text", "reply_id", "stacked", "distance_m")
    )


def find_conflicting_entries(
    gazetteer: DataFrame, max_spread_m: float = 100.0
) -> DataFrame:
    """Find match keys with entries more than ``max_spread_m`` apart, and their exact maximum pairwise distance."""
    entries = materialize(
        prepare_entries(gazetteer).filter("match_key != ''").withColumns(to_cartesian())
    )
    extents = [f"max({axis}) - min({axis})" for axis in "xyz"]
    key_stats = entries.groupBy("match_key").agg(
        F.expr("count(*) AS entries"),
        F.expr("min(gaz_id) AS used_gaz_id"),
        F.expr(f"greatest({', '.join(extents)}) - {TIE_TOLERANCE_M} AS reach"),
        F.expr(
            f"sqrt({' + '.join(f'pow({extent}, 2)' for extent in extents)}) AS diagonal"
        ),
    )
    # The maximum pairwise distance is at least the bounding box's longest side and at most its diagonal.
    candidate_keys = materialize_with_metrics(
        key_stats.filter(F.col("diagonal") > chord_m(max_spread_m) - TIE_TOLERANCE_M)
    )
    points = materialize(
        skew_join(entries, candidate_keys, "match_key").drop("gaz_id").distinct()
    )
    points = points.selectExpr("*", "match_key AS block", "struct(lat, lon) AS target")
    queries = points.withColumn(
        "query", F.struct("match_key", "entries", "used_gaz_id", "lat", "lon")
    )
    return (
        find_best_targets(queries, points, farthest=True)
        .groupBy("query.match_key", "query.entries", "query.used_gaz_id")
        .agg(
            F.max(
                great_circle_m("query.lat", "query.lon", "target.lat", "target.lon")
            ).alias("spread_m")
        )
        .filter(F.col("spread_m") > max_spread_m)
    )
