"""Exact nearest and farthest neighbour search on the sphere, avoiding all-pairs comparison in dense areas.

Both inputs have columns x, y and z from ``to_cartesian``. Queries are identified by a ``query``
column and targets by a ``target`` column; either may be a struct. Input points must be deduplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.geometry import chord_m
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics

LEAF_SIZE = 96
TIE_TOLERANCE_M = 1e-6

_AXES = "xyz"
_CHORD = (
    f"sqrt({' + '.join(f'({axis} - q{axis}) * ({axis} - q{axis})' for axis in _AXES)})"
)
_QUERY_COLUMNS = ["query", "qx", "qy", "qz", "block"]


def find_nearest_within(
    queries: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return (query, target) for each query's nearest targets within the radius, including ties."""
    chord_radius = chord_m(radius_m)
    return find_best_targets(
        _explode_to_nearby_blocks(queries, chord_radius).withColumn(
            "reach", F.lit(chord_radius)
        ),
        _assign_blocks(targets, chord_radius),
    )


def find_pairs_within(
    queries: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return (query, target, chord) for all pairs within the radius. Target density must be bounded."""
    chord_radius = chord_m(radius_m)
    candidate_pairs = skew_join(
        _as_queries(_explode_to_nearby_blocks(queries, chord_radius)),
        _assign_blocks(targets, chord_radius),
        "block",
    )
    return candidate_pairs.selectExpr("query", "target", f"{_CHORD} AS chord").filter(
        F.col("chord") <= chord_radius
    )


def find_best_targets(
    queries: DataFrame, targets: DataFrame, farthest: bool = False
) -> DataFrame:
    """Return (query, target) for the nearest or farthest targets in each query's blocks.

    Distances within a micrometre of the best count as ties and are included. Both inputs have the
    join key ``block``; a query may appear in several blocks. The query column ``reach`` is the
    maximum chord distance to consider, or the minimum when ``farthest`` is true.

    Uses branch and bound: targets are grouped into cells, and cells with more than ``LEAF_SIZE``
    points are subdivided. Each query prunes cells whose bounding box cannot contain a target that
    ties or improves on its best distance so far.
    """
    sign = "-" if farthest else ""
    axis_distance_template = (
        "greatest(q{0} - low_{0}, high_{0} - q{0})"
        if farthest
        else "greatest(low_{0} - q{0}, q{0} - high_{0}, 0)"
    )
    lower_bound_sql = f"{sign}sqrt({' + '.join(f'pow({axis_distance_template.format(axis)}, 2)' for axis in _AXES)})"
    extent_sql = f"greatest({', '.join(f'high_{axis} - low_{axis}' for axis in _AXES)})"
    child_cell_sql = f"xxhash64(cell, {', '.join(f'floor(({axis} - low_{axis}) / step)' for axis in _AXES)})"
    cell_aggregates = [
        F.expr(template.format(axis))
        for template in (
            "min({0}) AS low_{0}",
            "max({0}) AS high_{0}",
            "min_by({0}, xxhash64(x, y, z)) AS any_{0}",
        )
        for axis in _AXES
    ]

    active_queries = _as_queries(queries).selectExpr(
        *_QUERY_COLUMNS, "0L AS parent", f"{sign}reach AS bound"
    )
    active_targets = targets.selectExpr(
        "block", "0L AS parent", "0L AS cell", "target", *_AXES
    )
    leaf_query_dfs, leaf_target_dfs = [], []
    while True:
        cell_stats = active_targets.groupBy("block", "parent", "cell").agg(
            F.count("*").alias("size"), *cell_aggregates
        )
        step = F.expr(
            f"if(size > {LEAF_SIZE}, {extent_sql} / least(ceil(sqrt(size / 4)) + 1, 24), 0)"
        )
        cells = materialize_with_metrics(
            cell_stats.withColumn("step", step), split=F.expr("count_if(step > 0)")
        )
        candidate_cells = (
            skew_join(active_queries, cells, ["block", "parent"])
            .selectExpr(
                *_QUERY_COLUMNS,
                "cell",
                "step",
                "bound",
                f"{lower_bound_sql} AS best_case",
                *(f"any_{a} {a}" for a in _AXES),
            )
            .filter("best_case <= bound")
            .withColumn(
                "bound",
                F.expr(
                    f"least(bound, min({sign}{_CHORD}) OVER (PARTITION BY query) + {TIE_TOLERANCE_M})"
                ),
            )
            .filter("best_case <= bound")
            .select(*_QUERY_COLUMNS, "cell", "bound", "step")
        )
        if not cells.metrics["split"]:
            leaf_query_dfs.append(candidate_cells)
            leaf_target_dfs.append(active_targets.drop("parent"))
            break
        candidate_cells = materialize(candidate_cells)
        assigned_targets = materialize(
            skew_join(active_targets, cells, ["block", "parent", "cell"]).selectExpr(
                "block",
                "cell",
                "target",
                *_AXES,
                f"if(step > 0, {child_cell_sql}, NULL) AS child",
            )
        )
        leaf_query_dfs.append(candidate_cells.filter("step = 0"))
        leaf_target_dfs.append(assigned_targets.filter("child IS NULL").drop("child"))
        active_queries = candidate_cells.filter("step > 0").selectExpr(
            *_QUERY_COLUMNS, "cell AS parent", "bound"
        )
        active_targets = assigned_targets.filter("child IS NOT NULL").selectExpr(
            "block", "cell parent", "child cell", "target", *_AXES
        )

    candidate_pairs = skew_join(
        reduce(DataFrame.unionByName, leaf_query_dfs),
        reduce(DataFrame.unionByName, leaf_target_dfs),
        ["block", "cell"],
    )
    return (
        candidate_pairs.selectExpr(
            "query", "target", "bound", f"{sign}{_CHORD} AS cost"
        )
        .filter("cost <= bound")
        .selectExpr(
            "query", "target", "cost - min(cost) OVER (PARTITION BY query) AS behind"
        )
        .filter(F.col("behind") <= TIE_TOLERANCE_M)
        .drop("behind")
    )


def _as_queries(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({axis: f"q{axis}" for axis in _AXES})


def _assign_blocks(points: DataFrame, reach: float) -> DataFrame:
    """Assign each target to a cubic grid block with side length ``2 * reach``."""
    grid_index_sql = ", ".join(f"floor({axis} / {2 * reach}D)" for axis in _AXES)
    return points.selectExpr(f"xxhash64({grid_index_sql}) AS block", "target", *_AXES)


def _explode_to_nearby_blocks(points: DataFrame, reach: float) -> DataFrame:
    """Explode each query into the eight grid blocks that may contain targets within ``reach``."""
    grid_index_sql = ", ".join(
        f"floor({axis} / {2 * reach}D - 0.5) + getbit(corner, {bit})"
        for bit, axis in enumerate(_AXES)
    )
    corners = points.selectExpr("query", *_AXES, "explode(sequence(0, 7)) AS corner")
    return corners.selectExpr(f"xxhash64({grid_index_sql}) AS block", "query", *_AXES)
