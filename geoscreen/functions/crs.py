"""WGS84 UTM projections as native column expressions.

Transverse Mercator by the Krüger series in the third flattening n, carried to
the fourth order (Karney, "Transverse Mercator with an accuracy of a few
nanometers", J. Geodesy 2011).  At fourth order a round trip stays well
under a millimetre even 15° from the central meridian, so the formulas are
applied to every point without a range check.

The helpers build plain ``Column`` arithmetic, so they work both on top-level
columns (compiled by whole-stage codegen) and inside ``transform`` lambdas
over polygon rings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoscreen.functions.geodesy import WGS84_A, WGS84_F

# UTM constants: scale on the central meridian, false easting, false northing
# of the southern hemisphere.
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2.0 - WGS84_F)
_N2, _N3, _N4 = _N ** 2, _N ** 3, _N ** 4
# Rectifying radius.
_RECT = WGS84_A / (1.0 + _N) * (1.0 + _N2 / 4.0 + _N4 / 64.0)
# Series from conformal to rectifying coordinates (forward) and back.
_ALPHA = (
    _N / 2.0 - 2.0 * _N2 / 3.0 + 5.0 * _N3 / 16.0 + 41.0 * _N4 / 180.0,
    13.0 * _N2 / 48.0 - 3.0 * _N3 / 5.0 + 557.0 * _N4 / 1440.0,
    61.0 * _N3 / 240.0 - 103.0 * _N4 / 140.0,
    49561.0 * _N4 / 161280.0,
)
_BETA = (
    _N / 2.0 - 2.0 * _N2 / 3.0 + 37.0 * _N3 / 96.0 - _N4 / 360.0,
    _N2 / 48.0 + _N3 / 15.0 - 437.0 * _N4 / 1440.0,
    17.0 * _N3 / 480.0 - 37.0 * _N4 / 840.0,
    4397.0 * _N4 / 161280.0,
)
# Series from conformal latitude to geodetic latitude.
_DELTA = (
    2.0 * _N - 2.0 * _N2 / 3.0 - 2.0 * _N3 + 116.0 * _N4 / 45.0,
    7.0 * _N2 / 3.0 - 8.0 * _N3 / 5.0 - 227.0 * _N4 / 45.0,
    56.0 * _N3 / 15.0 - 136.0 * _N4 / 35.0,
    4279.0 * _N4 / 630.0,
)
_E = 2.0 * math.sqrt(_N) / (1.0 + _N)


@dataclass(frozen=True)
class UtmZone:
    srid: int
    zone: int
    south: bool

    @property
    def central_meridian(self) -> float:
        return -183.0 + 6.0 * self.zone

    @property
    def false_northing(self) -> float:
        return UTM_FALSE_NORTHING_SOUTH if self.south else 0.0


def utm_zone(srid: int) -> UtmZone:
    """The WGS84 UTM zone of EPSG 32601-32660 (north) or 32701-32760 (south)."""
    if 32601 <= srid <= 32660:
        return UtmZone(srid, srid - 32600, False)
    if 32701 <= srid <= 32760:
        return UtmZone(srid, srid - 32700, True)
    raise ValueError(f"EPSG:{srid} is not a WGS84 UTM zone")


def lonlat_to_utm(lon: Column, lat: Column, srid: int) -> tuple[Column, Column]:
    """Easting and northing in metres of a lon/lat point in the given UTM zone."""
    z = utm_zone(srid)
    phi = F.radians(lat)
    dl = F.radians(lon - F.lit(z.central_meridian))
    sp = F.sin(phi)
    t = F.sinh(F.atanh(sp) - F.lit(_E) * F.atanh(F.lit(_E) * sp))
    xi = F.atan2(t, F.cos(dl))
    eta = F.atanh(F.sin(dl) / F.sqrt(F.lit(1.0) + t * t))
    e_sum = eta
    n_sum = xi
    for j, a in enumerate(_ALPHA, start=1):
        e_sum = e_sum + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        n_sum = n_sum + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_SCALE * _RECT
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(k) * e_sum
    northing = F.lit(z.false_northing) + F.lit(k) * n_sum
    return easting, northing


def utm_to_lonlat(easting: Column, northing: Column, srid: int) -> tuple[Column, Column]:
    """Lon/lat in degrees of a point given in metres in the given UTM zone."""
    z = utm_zone(srid)
    k = UTM_SCALE * _RECT
    xi = (northing - F.lit(z.false_northing)) / F.lit(k)
    eta = (easting - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(z.central_meridian) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(phi)


def ring_to_lonlat(ring: Column, srid: int) -> Column:
    """Every vertex of a ring (array of struct<x, y>) from UTM to lon/lat."""
    def move(v):
        lon, lat = utm_to_lonlat(v["x"], v["y"], srid)
        return F.struct(lon.alias("x"), lat.alias("y"))
    return F.transform(ring, move)


def rings_to_lonlat(rings: Column, srid: int) -> Column:
    return F.transform(rings, lambda r: ring_to_lonlat(r, srid))
