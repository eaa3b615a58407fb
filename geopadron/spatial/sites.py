"""Service desk site selection: weighted k-means over residential locations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics

# Length of a degree of longitude relative to a degree of latitude, at the latitude of Corregidora.
LONGITUDE_SCALE = 0.9367

MAX_SUMMARY_CELLS = 2_500
NUM_RESTARTS = 12
# Stop when moving every site to its cluster centroid would reduce the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 5e-4


def place_sites(
    people: DataFrame,
    num_sites: int = 12,
    lon_scale: float = LONGITUDE_SCALE,
    seed: int = 0,
) -> DataFrame:
    """Cluster (lat, lon, records) rows into sites (site_no, lat, lon, records) using weighted k-means.

    Initial centroids come from the best of several k-means++ runs on a grid summary of bounded size.
    Spark then refines them with Lloyd iterations over all points, which takes only a few passes.
    """
    distinct_points = people.groupBy("lon", "lat").agg(
        F.sum("records").alias("records")
    )
    extent = F.expr("greatest(max(lon) - min(lon), max(lat) - min(lat))")
    points = materialize_with_metrics(
        distinct_points, west=F.min("lon"), south=F.min("lat"), extent=extent
    )
    if points.rows <= num_sites:
        sites = points.frame.toPandas()
    else:
        scale = np.array([lon_scale, 1.0])
        cells = _grid_summary(points)
        rng = np.random.default_rng(seed)
        runs = (
            _k_means(cells[:, :2] * scale, cells[:, 2], num_sites, rng)
            for _ in range(NUM_RESTARTS)
        )
        sites = _run_lloyd_iterations(
            points.frame, min(runs, key=lambda run: run[0])[1] / scale, scale
        )

    ordered = sites.sort_values(["lon", "lat"]).assign(site_no=range(1, len(sites) + 1))
    table = pa.Table.from_pandas(
        ordered[["site_no", "lat", "lon", "records"]], preserve_index=False
    )
    return people.sparkSession.createDataFrame(
        table, "site_no int, lat double, lon double, records bigint"
    )


def _grid_summary(points: MeasuredDataFrame) -> np.ndarray:
    """Return (lon, lat, records) per grid cell, refining the grid while it cannot exceed ``MAX_SUMMARY_CELLS``."""
    west, south, cell_size = (
        points.metrics[name] for name in ("west", "south", "extent")
    )
    cell_size, cells = cell_size * 1.001, [None]
    means = (
        F.expr(f"sum({axis} * records) / sum(records) AS {axis}")
        for axis in ("lon", "lat")
    )
    aggregates = [*means, F.sum("records").alias("records")]
    while (
        (subdivisions := math.isqrt(MAX_SUMMARY_CELLS // len(cells))) > 1
        and len(cells) < points.rows
        and cell_size > 1e-16
    ):
        cell_size /= subdivisions
        grid = points.frame.groupBy(
            F.floor((F.col("lon") - west) / cell_size),
            F.floor((F.col("lat") - south) / cell_size),
        )
        cells = sorted(grid.agg(*aggregates).select("lon", "lat", "records").collect())
    return np.array(cells, dtype=float)


def _k_means(
    xy: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) once on the grid summary and return (cost, centroids)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (xy[:, :1] - centroids[:, 0]) ** 2 + (xy[:, 1:] - centroids[:, 1]) ** 2

    centroids = xy[rng.choice(len(xy), 1, p=weights / weights.sum())]
    while len(centroids) < k:
        sampling_weights = (
            weights * squared_distances(centroids).min(axis=1) + np.finfo(float).tiny
        )
        centroids = np.vstack(
            [
                centroids,
                xy[rng.choice(len(xy), p=sampling_weights / sampling_weights.sum())],
            ]
        )
    cost = math.inf
    while True:
        distances = squared_distances(centroids)
        previous_cost = cost
        cost = weights @ distances.min(axis=1)
        labels = distances.argmin(axis=1)
        if cost >= previous_cost * (1 - CONVERGENCE_TOLERANCE / 10):
            return cost, centroids
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                xy[labels == cluster], axis=0, weights=weights[labels == cluster]
            )


def _run_lloyd_iterations(
    points: DataFrame, sites: np.ndarray, scale: np.ndarray
) -> pd.DataFrame:
    """Run Lloyd's algorithm over all points. Each iteration collects one row per site to the driver."""
    cost = math.inf
    while True:
        sites = np.array(sorted(sites.tolist()))
        squared_distances = (
            f"pow((lon - {lon!r}D) * {scale[0]}D, 2) + pow(lat - {lat!r}D, 2)"
            for lon, lat in sites.tolist()
        )
        cluster_stats = (
            points.selectExpr("*", f"array({', '.join(squared_distances)}) AS squared")
            .selectExpr(
                "*",
                "array_min(squared) AS least",
                "array_position(squared, array_min(squared)) - 1 AS site",
            )
            .groupBy("site")
            .agg(
                F.expr("sum(records) AS records"),
                F.expr("sum(least * records) AS cost"),
                F.expr("sum(lon * records) / sum(records) AS lon"),
                F.expr("sum(lat * records) / sum(records) AS lat"),
                F.expr("max(array(least, lon, lat)) AS worst"),
            )
            .toPandas()
            .sort_values("site")
        )
        if len(cluster_stats) < len(sites):
            empty_cluster = min(set(range(len(sites))) - set(cluster_stats["site"]))
            sites[empty_cluster] = max(map(list, cluster_stats["worst"]))[1:]
            continue
        centroids = cluster_stats[["lon", "lat"]].to_numpy()
        cost_reduction = cluster_stats["records"].to_numpy() @ (
            ((centroids - sites) * scale) ** 2
        ).sum(axis=1)
        previous_cost = cost
        cost = cluster_stats["cost"].sum()
        if cost_reduction <= CONVERGENCE_TOLERANCE * cost or cost >= previous_cost:
            return cluster_stats.assign(lon=sites[:, 0], lat=sites[:, 1])
        sites = centroids
