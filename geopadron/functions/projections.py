"""Inverse map projections: rings of [x, y] in metres to rings of [lon, lat] in degrees.

The formulas are those of Snyder, *Map Projections: A Working Manual* (1987), and for transverse
Mercator the Krüger series in Karney (2011). No datum shift is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial radius shared by WGS 84 and GRS 80, and their flattenings.
RADIUS_M = 6_378_137.0
WGS84_FLATTENING = 1 / 298.257223563
GRS80_FLATTENING = 1 / 298.257222101


class Projection(Protocol):
    """A source coordinate system for geometries. Implementations must be hashable."""

    def to_degrees(self, ring: Column) -> Column:
        """Convert an array of [x, y] to an array of [lon, lat]."""


@dataclass(frozen=True)
class Geographic:
    """Identity transform for coordinates that are already longitude and latitude."""

    def to_degrees(self, ring: Column) -> Column:
        return ring


@dataclass(frozen=True)
class WebMercator:
    """The spherical Mercator projection used by web maps."""

    def to_degrees(self, ring: Column) -> Column:
        return F.transform(
            ring,
            lambda xy: F.array(
                F.degrees(xy[0] / RADIUS_M), F.degrees(F.atan(F.sinh(xy[1] / RADIUS_M)))
            ),
        )


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator with its origin on the equator; the defaults give a northern UTM zone."""

    central_meridian: float
    scale: float = 0.9996
    false_easting: float = 500_000.0
    false_northing: float = 0.0
    flattening: float = WGS84_FLATTENING

    def to_degrees(self, ring: Column) -> Column:
        n = self.flattening / (2 - self.flattening)
        scaled_radius = self.scale * RADIUS_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        series = {
            2: n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
            4: n**2 / 48 + n**3 / 15,
            6: 17 * n**3 / 480,
        }

        def to_spherical(xy: Column) -> Column:
            eta = (xy[0] - self.false_easting) / scaled_radius
            xi = (xy[1] - self.false_northing) / scaled_radius
            return F.array(
                eta
                - sum(
                    coeff * F.cos(k * xi) * F.sinh(k * eta)
                    for k, coeff in series.items()
                ),
                xi
                - sum(
                    coeff * F.sin(k * xi) * F.cosh(k * eta)
                    for k, coeff in series.items()
                ),
            )

        def to_conformal(point: Column) -> Column:
            eta, xi = point[0], point[1]
            lon = self.central_meridian + F.degrees(F.atan2(F.sinh(eta), F.cos(xi)))
            return F.array(lon, F.asin(F.sin(xi) / F.cosh(eta)))

        return _with_geodetic_latitude(
            F.transform(F.transform(ring, to_spherical), to_conformal), self.flattening
        )


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels in the northern hemisphere."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    flattening: float = GRS80_FLATTENING

    def to_degrees(self, ring: Column) -> Column:
        (m1, t1), (m2, t2), (_, t0) = map(
            self._parallel_terms, (*self.parallels, self.origin_lat)
        )
        cone_constant = math.log(m1 / m2) / math.log(t1 / t2)
        equator_radius = RADIUS_M * m1 / (cone_constant * t1**cone_constant)
        apex_northing = self.false_northing + equator_radius * t0**cone_constant

        def to_conformal(xy: Column) -> Column:
            dx = xy[0] - self.false_easting
            dy = apex_northing - xy[1]
            t = F.pow(F.hypot(dx, dy) / equator_radius, 1 / cone_constant)
            return F.array(
                self.origin_lon + F.degrees(F.atan2(dx, dy)) / cone_constant,
                math.pi / 2 - 2 * F.atan(t),
            )

        return _with_geodetic_latitude(F.transform(ring, to_conformal), self.flattening)

    def _parallel_terms(self, lat_degrees: float) -> tuple[float, float]:
        """Compute Snyder's m and t for a latitude."""
        lat = math.radians(lat_degrees)
        eccentricity = math.sqrt(self.flattening * (2 - self.flattening))
        e_sin_lat = eccentricity * math.sin(lat)
        t = math.tan(math.pi / 4 - lat / 2) * ((1 + e_sin_lat) / (1 - e_sin_lat)) ** (
            eccentricity / 2
        )
        return math.cos(lat) / math.sqrt(1 - e_sin_lat**2), t


def _with_geodetic_latitude(ring: Column, flattening: float) -> Column:
    """Convert [lon, conformal latitude in radians] to [lon, geodetic latitude in degrees]."""
    n = flattening / (2 - flattening)
    series = {
        2: 2 * n - 2 * n**2 / 3 - 2 * n**3,
        4: 7 * n**2 / 3 - 8 * n**3 / 5,
        6: 56 * n**3 / 15,
    }

    def to_geodetic(point: Column) -> Column:
        chi = point[1]
        return F.array(
            point[0],
            F.degrees(chi + sum(coeff * F.sin(k * chi) for k, coeff in series.items())),
        )

    return F.transform(ring, to_geodetic)


WGS84 = "EPSG:4326"

# Source coordinate systems of section layers: WGS 84, Web Mercator, UTM 14N and Mexico's national Lambert conic.
COORDINATE_SYSTEMS: dict[str, Projection] = {
    WGS84: Geographic(),
    "EPSG:3857": WebMercator(),
    "EPSG:32614": TransverseMercator(central_meridian=-99.0),
    "EPSG:6372": LambertConic(
        parallels=(17.5, 29.5),
        origin_lat=12.0,
        origin_lon=-102.0,
        false_easting=2_500_000.0,
    ),
}
