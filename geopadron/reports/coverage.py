"""Reports on the geocoding coverage and spatial distribution of georeferenced records.

If the input has a ``records`` column, it is used as the row weight. This lets callers
pre-aggregate and then georeference the much smaller result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.functions import geometry
from geopadron.rules import BARE_ADDRESS, BENEFICIARY, DEPENDANT
from geopadron.scaling.lineage import materialize
from geopadron.scaling.windows import top_rows
from geopadron.schema import ADDRESS
from geopadron.sources.geojson import ID_PROPERTY, feature_json
from geopadron.spatial.validation import filter_sound_zones

GRID_SIZES = (64, 256, 1024)


def coverage_report(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count total, geocoded and section-assigned records, overall or grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(*_coverage_aggregates(df))


def coverage_by_code(df: DataFrame) -> DataFrame:
    """Return coverage counts and distinct address and section counts per postal code."""
    total, geocoded, with_zone = _coverage_aggregates(df)
    address_count = F.count_distinct(ADDRESS)
    section_count = F.count_distinct("seccion_electoral")
    return (
        df.groupBy("codigo_postal")
        .agg(
            total,
            address_count.alias("addresses"),
            geocoded,
            with_zone,
            section_count.alias("sections"),
        )
        .withColumn("zone_share", F.expr("with_zone / total"))
    )


def geocoding_backlog(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each postal code's most frequent addresses without a section. Requires the resolver's ``status``."""
    reason = F.expr("if(status = 'found', 'no_section', status) AS reason")
    grouped = df.filter("seccion_electoral IS NULL").groupBy(
        "codigo_postal", F.col(ADDRESS).alias("address"), reason
    )
    counts = grouped.agg(_count_records(df).alias("records"))
    ranked = top_rows(
        counts, ["codigo_postal"], [F.desc("records"), "address"], top_n, "work_rank"
    )
    return ranked.select("codigo_postal", "work_rank", "address", "reason", "records")


def counts_by_section(df: DataFrame) -> DataFrame:
    """Count people and records by role per section, programme and year. Unassigned records have a null section."""
    return df.groupBy("seccion_electoral", "nombre_programa", "ano_programa").agg(
        _count_records(df).alias("records"),
        _count_records(df, F.col("id_parentesco") == BENEFICIARY).alias(
            "beneficiaries"
        ),
        _count_records(df, F.col("id_parentesco") == DEPENDANT).alias("dependants"),
        F.count_distinct("id_persona").alias("persons"),
        _count_records(df, F.col(ADDRESS) == BARE_ADDRESS).alias("bare_records"),
    )


def density_by_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each valid zone's ground area and records per square kilometre. Requires ``zone_pos`` in ``df``."""
    counts = df.groupBy("zone_pos").agg(_count_records(df).alias("records"))
    areas = filter_sound_zones(zones).select(
        "zone_pos", "zone_id", geometry.ground_area_km2().alias("area_km2")
    )
    zone_stats = areas.join(counts, "zone_pos", "left").fillna(0, "records")
    return zone_stats.withColumn(
        "per_km2", F.expr("if(area_km2 > 0, records / area_km2, NULL)")
    )


def build_section_map(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a GeoJSON feature per zone with counts and no personal data. Requires ``zone_pos`` in ``df``."""
    counts = df.groupBy("zone_pos").agg(
        _count_records(df).alias("records"),
        _count_records(df, F.col("id_parentesco") == BENEFICIARY).alias(
            "beneficiaries"
        ),
    )
    zone_stats = (
        zones.filter(geometry.vertex_count() > 0)
        .join(counts, "zone_pos", "left")
        .fillna(0, counts.columns[1:])
    )
    feature = feature_json(
        {ID_PROPERTY: "zone_id", "records": "records", "beneficiaries": "beneficiaries"}
    )
    return zone_stats.select(
        "zone_pos", "zone_id", "records", "beneficiaries", feature.alias("feature")
    )


def counts_by_grid_cell(
    df: DataFrame, cells_per_degree: Sequence[int] = GRID_SIZES
) -> DataFrame:
    """Count records and people per non-empty square grid cell at each resolution."""
    geocoded = df.filter("latitud IS NOT NULL")
    cells = geocoded.withColumn(
        "cells_per_degree", F.explode(F.lit(list(cells_per_degree)))
    ).groupBy(
        "cells_per_degree",
        F.expr("floor(longitud * cells_per_degree) AS cell_x"),
        F.expr("floor(latitud * cells_per_degree) AS cell_y"),
    )
    return cells.agg(
        _count_records(df).alias("records"),
        F.count_distinct("id_persona").alias("persons"),
    )


def stratified_sample(
    df: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample records per programme and geocoding outcome by a seeded hash of their ID, independent of partitioning."""
    placement_sql = """CASE WHEN seccion_electoral IS NOT NULL THEN 'with_zone'
                        WHEN latitud IS NOT NULL THEN 'geocoded' ELSE 'unlocated' END AS placement"""
    records = materialize(
        df.selectExpr(
            f"struct(nombre_programa, {placement_sql}) AS stratum", "record_id"
        )
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "record_id")
    sampled = top_rows(
        records, ["stratum"], [sample_hash, "record_id"], rows_per_stratum, "draw_no"
    )
    stratum_sizes = records.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "draw_no", "record_id", "stratum_size"
    )


def _coverage_aggregates(df: DataFrame) -> tuple[Column, Column, Column]:
    return (
        _count_records(df).alias("total"),
        _count_records(df, F.expr("latitud IS NOT NULL AND NOT isnan(latitud)")).alias(
            "geocoded"
        ),
        _count_records(df, F.expr("seccion_electoral IS NOT NULL")).alias("with_zone"),
    )


def _count_records(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate for a group's weighted record count, optionally filtered by ``condition``."""
    weight = F.col("records") if "records" in df.columns else F.lit(1)
    return F.coalesce(
        F.sum(weight if condition is None else F.when(condition, weight)), F.lit(0)
    )
