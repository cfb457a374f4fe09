"""Short distances on the WGS84 ellipsoid from chords, cheap enough for every pair of a row.

Points are held as earth-centred metres, so poles, the antimeridian and whole
turns of longitude need no care.  The geodesic is longer than the chord by the
bend of the surface in that direction; up to 100 km the result is within a
tenth of a millimetre of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoscreen.functions.geodesy import WGS84_A, WGS84_B

#: Up to here the formula holds.
LONGEST_SHORT_M = 100_000.0


def surface_point(lon: Column, lat: Column) -> Column:
    """struct<x, y, z, bend>: the point in metres from the earth's centre; null without both coordinates."""
    phi, lam = F.radians(lat), F.radians(lon)
    across = F.hypot(F.lit(WGS84_A) * F.cos(phi), F.lit(WGS84_B) * F.sin(phi))
    x, y = (F.lit(WGS84_A ** 2) * F.cos(phi) * turn / across for turn in (F.cos(lam), F.sin(lam)))
    # the length of the surface's gradient there is 1 / across
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(
        x.alias("x"), y.alias("y"), (F.lit(WGS84_B ** 2) * F.sin(phi) / across).alias("z"), across.alias("bend")))


def short_distance(a: Column, b: Column) -> Column:
    """Geodesic metres between two surface points up to 100 km apart; ``a`` may be costly to read, ``b`` is read often."""
    dx, dy, dz = b["x"] - a["x"], b["y"] - a["y"], b["z"] - a["z"]
    flat = dx * dx + dy * dy
    chord = F.sqrt(flat + dz * dz)
    # chord * curvature = bent / chord; the chord of an arc s with curvature k is s - k²s³/24 + ...
    bent = (flat / WGS84_A ** 2 + dz * dz / WGS84_B ** 2) * a["bend"]
    return chord + F.coalesce(F.try_divide(bent * bent, 24.0 * chord), F.lit(0.0))


def no_longer(chord):
    """Chords up to this long may belong to a geodesic no longer than that of ``chord``.

    The surface bends by 1% more in some directions than in others, which tells
    on a geodesic's length by the square of the part of the globe it spans.
    """
    return chord * (1 + 0.01 * (chord / (2 * WGS84_B)) * (chord / (2 * WGS84_B)))
