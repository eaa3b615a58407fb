"""Apply manual review decisions to a georeferenced registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.geometry import is_valid_point
from geopadron.jobs.registry import (
    REGISTRY_TABLE,
    Coverage,
    report_coverage,
    write_records,
)
from geopadron.scaling.joins import skew_join, bloom_filter_join
from geopadron.scaling.lineage import materialize
from geopadron.scaling.windows import first_rows
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.zones import ZoneIndex


@dataclass(frozen=True)
class ReviewRun:
    """The corrected registry as written, with its coverage before and after applying the reviews."""

    records: DataFrame
    before: Coverage
    after: Coverage


def get_confirmed_entries(reviews: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return (record_id, gaz_id, lat, lon) for the gazetteer entry with the largest vote margin per record.

    The margin is positive minus negative reviews. Only entries with valid coordinates and a positive margin
    qualify, and records with no such entry are omitted. Ties are broken by the lowest gaz_id.
    """
    vote_margin = F.expr("count_if(same_place) - count_if(NOT same_place) AS lead")
    confirmed = materialize(
        reviews.groupBy("record_id", "gaz_id").agg(vote_margin).filter("lead > 0")
    )
    candidates = skew_join(
        confirmed,
        gazetteer.filter(is_valid_point()).select("gaz_id", "lat", "lon"),
        "gaz_id",
    )
    return first_rows(candidates, ["record_id"], [F.desc("lead"), "gaz_id"]).drop(
        "lead"
    )


def relocate_confirmed_records(
    registry: DataFrame, reviews: DataFrame, gazetteer: DataFrame, zones: ZoneIndex
) -> DataFrame:
    """Update each confirmed record with its gazetteer entry's coordinates and the section that contains them.

    Other records at the same address are unchanged. Adds placed_by (review, provider or none), gaz_id and
    previous_section.
    """
    corrections = zones.place(
        materialize(get_confirmed_entries(reviews, gazetteer)), ["record_id"]
    )
    corrections = corrections.selectExpr(
        "record_id", "struct(gaz_id, lat, lon, seccion_electoral) AS _move"
    )
    column_updates = {
        "placed_by": "CASE WHEN _move IS NOT NULL THEN 'review' WHEN latitud IS NULL THEN 'none' ELSE 'provider' END",
        "gaz_id": "_move.gaz_id",
        "latitud": "coalesce(_move.lat, latitud)",
        "longitud": "coalesce(_move.lon, longitud)",
        "seccion_electoral": "nvl2(_move, _move.seccion_electoral, seccion_electoral)",
        "previous_section": "seccion_electoral",
    }
    joined = bloom_filter_join(registry, corrections, "record_id")
    return joined.withColumns(
        {name: F.expr(sql) for name, sql in column_updates.items()}
    ).drop("_move")


def review_job(
    registry: DataFrame,
    reviews: DataFrame,
    gazetteer: DataFrame,
    zones: ZoneIndex,
    output: str | None = None,
) -> ReviewRun:
    """Relocate confirmed records and write the registry atomically; a rerun replaces the output."""
    with OutputFolder.at(
        registry.sparkSession, output, REGISTRY_TABLE
    ).commit() as commit:
        stored = write_records(
            relocate_confirmed_records(registry, reviews, gazetteer, zones), commit
        )
        return ReviewRun(
            stored,
            report_coverage(registry, commit, "coverage_before"),
            report_coverage(stored, commit),
        )
