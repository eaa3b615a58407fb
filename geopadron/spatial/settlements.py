"""Density-based clustering of addresses: exact DBSCAN on a grid (Gunawan, 2013)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.geometry import chord_m, to_cartesian
from geopadron.scaling.components import connected_components
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize, materialize_with_metrics
from geopadron.spatial.neighbours import find_best_targets, find_pairs_within


def find_settlements(
    addresses: DataFrame, radius_m: float = 50.0, min_neighbours: int = 8
) -> DataFrame:
    """Classify (address, lat, lon) rows as core, edge or noise and label them with their settlement.

    A core point has at least ``min_neighbours`` addresses within the radius, itself included. Connected
    core points form a settlement, labelled with its minimum core address. An edge point (a DBSCAN border
    point) takes the minimum label among its core neighbours.

    Cells are sized so that all points in a cell are neighbours. Every point in a dense cell is therefore
    a core point without any distance check, and only the few points in each sparse cell need a radius
    join, however dense their surroundings are.
    """
    cell_size = chord_m(radius_m) / math.sqrt(3)
    cell = F.expr(
        f"struct({', '.join(f'floor({axis} / {cell_size}D) AS {axis}' for axis in 'xyz')})"
    )
    points = materialize(
        addresses.groupBy("lat", "lon")
        .agg(F.count("*").alias("weight"), F.min("address").alias("name"))
        .withColumns({"point": F.struct("lat", "lon"), **to_cartesian()})
        .withColumn("cell", cell)
    )
    dense_cells = materialize_with_metrics(
        points.groupBy("cell")
        .agg(
            F.sum("weight").alias("cell_weight"),
            F.min(F.struct("x", "y", "z")).alias("witness"),
        )
        .filter(F.col("cell_weight") >= min_neighbours)
    )
    dense_points = skew_join(points, dense_cells, "cell", "left_semi")
    sparse_points = skew_join(points, dense_cells, "cell", "left_anti")

    neighbours = materialize(
        find_pairs_within(
            points.withColumn("query", F.struct("point", "cell", "weight")),
            sparse_points.withColumn("target", F.col("point")),
            radius_m,
        ).selectExpr("target", "query.*")
    )
    core_targets = (
        neighbours.groupBy("target")
        .agg(F.sum("weight").alias("count"))
        .filter(F.col("count") >= min_neighbours)
    )
    sparse_cores = skew_join(
        points, core_targets.selectExpr("target AS point"), "point", "left_semi"
    )
    cores = materialize_with_metrics(
        dense_points.unionByName(sparse_cores).select("point", "cell", "name")
    )
    nearby_core_cells = materialize(
        skew_join(neighbours, cores, "point", "left_semi")
        .selectExpr("target AS point", "cell AS near_cell")
        .distinct()
    )

    links = skew_join(nearby_core_cells, cores, "point").select("cell", "near_cell")
    cell_labels = _label_core_cells(
        cores.frame,
        links.union(_link_core_cells(dense_points, dense_cells.frame, radius_m)),
    )
    memberships = cores.frame.selectExpr("point", "cell", "'core' AS kind").union(
        nearby_core_cells.selectExpr("point", "near_cell", "'edge'")
    )
    point_labels = skew_join(memberships, cell_labels, "cell").groupBy(
        "point.lat", "point.lon"
    )
    point_labels = point_labels.agg(
        F.min("kind").alias("kind"), F.min("settlement").alias("settlement")
    )
    return skew_join(addresses, point_labels, ["lat", "lon"], "left").selectExpr(
        "address", "coalesce(kind, 'noise') AS kind", "settlement"
    )


def _link_core_cells(points: DataFrame, cells: DataFrame, radius_m: float) -> DataFrame:
    """Return pairs of dense cells with neighbouring points. One representative point per cell resolves most pairs."""
    representatives = cells.selectExpr("cell AS query", "cell AS target", "witness.*")
    adjacent = " AND ".join(f"abs(query.{axis} - target.{axis}) <= 2" for axis in "xyz")
    pairs = materialize(
        find_pairs_within(representatives, representatives, 3.01 * radius_m).filter(
            f"query < target AND {adjacent}"
        )
    )
    within_radius = F.col("chord") <= chord_m(radius_m)

    unresolved_pairs = pairs.filter(~within_radius).selectExpr(
        "query AS cell", "target AS block"
    )
    queries = skew_join(points, unresolved_pairs, "cell").withColumns(
        {"query": F.struct("point", "cell", "block"), "reach": F.lit(chord_m(radius_m))}
    )
    matches = find_best_targets(
        queries, points.selectExpr("cell AS block", "cell AS target", "x", "y", "z")
    )
    return (
        pairs.filter(within_radius)
        .select("query", "target")
        .union(matches.select("query.cell", "target"))
    )


def _label_core_cells(cores: DataFrame, links: DataFrame) -> DataFrame:
    """Return (cell, settlement) for every cell that contains a core point."""
    cells = materialize(cores.groupBy("cell").agg(F.min("name").alias("name")))
    cell_components = skew_join(
        cells, connected_components(links).toDF("cell", "component"), "cell", "left"
    )
    cell_components = cell_components.withColumn(
        "component", F.coalesce("component", "cell")
    )
    labels = cell_components.groupBy("component").agg(F.min("name").alias("settlement"))
    return skew_join(cell_components, labels, "component").select("cell", "settlement")
