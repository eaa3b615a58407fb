"""Reprojection of a polygon table to WGS 84."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.functions.projections import COORDINATE_SYSTEMS, Projection


def reproject_zones(
    zones: DataFrame,
    crs: str = "crs",
    systems: Mapping[str, Projection] = COORDINATE_SYSTEMS,
) -> DataFrame:
    """Reproject ``geometry`` from the CRS named in column ``crs`` to degrees, preserving its nesting.

    A null CRS means the shape is already in degrees. The vertices of a shape in an unknown CRS become
    [null, null], and the added column ``supported`` is false for it.
    """
    crs_col = F.col(crs)
    return zones.withColumns(
        {
            "geometry": _geometry_to_degrees(crs, tuple(systems.items())),
            "supported": crs_col.isNull() | crs_col.isin(*systems),
        }
    )


@lru_cache(maxsize=8)
def _geometry_to_degrees(
    crs: str, systems: tuple[tuple[str, Projection], ...]
) -> Column:
    def reproject_ring(ring: Column) -> Column:
        reprojected = F.when(F.col(crs).isNull(), ring)
        for name, projection in systems:
            reprojected = reprojected.when(
                F.col(crs) == name, projection.to_degrees(ring)
            )
        return reprojected.otherwise(
            F.array_repeat(F.expr("array(double(NULL), double(NULL))"), F.size(ring))
        )

    return F.transform("geometry", lambda polygon: F.transform(polygon, reproject_ring))
