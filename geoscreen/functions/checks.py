"""Column predicates for the point layer rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_LONLAT = 4326

INF = float("inf")


def non_finite(c: Column) -> Column:
    """True for NaN or an infinity, false for finite values and nulls."""
    return F.coalesce(F.isnan(c) | (c == F.lit(INF)) | (c == F.lit(-INF)), F.lit(False))


def is_finite(c: Column) -> Column:
    """True for a non-null finite value."""
    return c.isNotNull() & ~non_finite(c)


def wrong_srid(srid: Column, expected: int = WGS84_LONLAT) -> Column:
    return F.coalesce(srid != F.lit(expected), F.lit(True))


def latitude_out_of_range(lat: Column) -> Column:
    return F.coalesce(is_finite(lat) & (F.abs(lat) > F.lit(90.0)), F.lit(False))


def point_problem(lon: Column, lat: Column, srid: Column) -> Column:
    """First failing rule of a lon/lat point row, or null when it passes.

    Rules, in order: the declared system must be EPSG:4326, no coordinate may
    be NaN or infinite, and a finite latitude must lie within ±90.  Missing
    coordinates are not a fault: the row simply has no location.
    """
    return (
        F.when(wrong_srid(srid), F.lit("wrong_srid"))
        .when(non_finite(lon) | non_finite(lat), F.lit("non_finite"))
        .when(latitude_out_of_range(lat), F.lit("latitude_out_of_range"))
    )


def point_problems(lon: Column, lat: Column, srid: Column) -> Column:
    """Every failing rule of a point row, as an array (empty when it passes)."""
    return F.filter(
        F.array(
            F.when(wrong_srid(srid), F.lit("wrong_srid")),
            F.when(non_finite(lon) | non_finite(lat), F.lit("non_finite")),
            F.when(latitude_out_of_range(lat), F.lit("latitude_out_of_range")),
        ),
        lambda p: p.isNotNull(),
    )
