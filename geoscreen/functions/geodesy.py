"""Distances between lon/lat points: planar degrees, sphere bound, WGS84 geodesic.

The geodesic is Vincenty's inverse solution (Survey Review, 1975) written as
staged native projections, so it runs inside whole-stage codegen with no
Python workers.  The stages end in a generator (``inline`` of a one-element
array): without that barrier a filter on the result is pushed down through
every stage and Catalyst substitutes each alias into the next, which makes the
expression grow exponentially.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
WGS84_F = 1.0 / WGS84_INV_F
WGS84_B = WGS84_A * (1.0 - WGS84_F)

# Bounds on geodesic metres per radian of central angle between the unit
# vectors of geodetic lon/lat: the least meridional and the greatest radius of
# curvature of the ellipsoid, widened slightly.
METRES_PER_RADIAN_LOW = 6335000.0
METRES_PER_RADIAN_HIGH = 6400000.0

# Unrolled iterations; more would push the generated method past the size the
# JVM compiles.  Rows still moving after them continue in a lambda loop, and
# nearly antipodal pairs, which that doesn't settle, are solved by bisection.
DEFAULT_ITERATIONS = 3
EXTRA_ITERATIONS = 12
CONVERGED = 1e-10

_P = "__vincenty_"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(x1, y1, x2, y2) -> Column:
    """Straight-line distance in the units of the coordinates, no wrapping."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def wrap_longitude(lon) -> Column:
    """Longitude moved into [-180, 180) by whole turns; in-range values stay bit-identical."""
    lon = _c(lon)
    return lon - F.lit(360.0) * F.floor((lon + F.lit(180.0)) / F.lit(360.0))


def central_angle(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle angle in radians between two lon/lat points (haversine)."""
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    h = F.pow(F.sin(dp / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2.0), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0) * F.asin(F.sqrt(h))


def with_geodesic_distance(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str,
                           out: str = "distance_m", iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Add ``out``: WGS84 geodesic metres between two lon/lat points per row.

    Longitudes count modulo 360; a null coordinate gives a null distance and
    coincident points give exactly 0.  Callers null out points that cannot be
    measured (see ``as_geography``).
    """
    keep = [F.col(c) for c in df.columns]
    f = WGS84_F
    one_f = 1.0 - f

    def cols(*names):
        return [F.col(_P + n) for n in names]

    d = df.select(
        *keep,
        F.radians(F.pmod(_c(lon2) - _c(lon1) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)).alias(_P + "L"),
        (F.lit(one_f) * F.tan(F.radians(_c(lat1)))).alias(_P + "t1"),
        (F.lit(one_f) * F.tan(F.radians(_c(lat2)))).alias(_P + "t2"),
    )
    t1, t2 = F.col(_P + "t1"), F.col(_P + "t2")
    d = d.select(
        *keep, F.col(_P + "L"),
        (F.lit(1.0) / F.sqrt(F.lit(1.0) + t1 * t1)).alias(_P + "cu1"),
        (F.lit(1.0) / F.sqrt(F.lit(1.0) + t2 * t2)).alias(_P + "cu2"),
        t1.alias(_P + "t1"), t2.alias(_P + "t2"),
    )
    d = d.select(
        *keep, *cols("L", "cu1", "cu2"),
        (F.col(_P + "t1") * F.col(_P + "cu1")).alias(_P + "su1"),
        (F.col(_P + "t2") * F.col(_P + "cu2")).alias(_P + "su2"),
        F.col(_P + "L").alias(_P + "lam"),
    )
    base = ["L", "cu1", "cu2", "su1", "su2"]
    L, cu1, cu2, su1, su2 = cols(*base)
    for _ in range(iterations):
        lam = F.col(_P + "lam")
        d = d.select(
            *keep, *cols(*base), lam.alias(_P + "lam_prev"),
            F.sin(lam).alias(_P + "sl"), F.cos(lam).alias(_P + "cl"),
        )
        sl, cl = cols("sl", "cl")
        a = cu2 * sl
        b = cu1 * su2 - su1 * cu2 * cl
        d = d.select(
            *keep, *cols(*base, "lam_prev", "sl"),
            F.sqrt(a * a + b * b).alias(_P + "ss"),
            (su1 * su2 + cu1 * cu2 * cl).alias(_P + "cs"),
        )
        ss, cs = cols("ss", "cs")
        d = d.select(
            *keep, *cols(*base, "lam_prev", "ss", "cs"),
            F.atan2(ss, cs).alias(_P + "sig"),
            F.coalesce(F.try_divide(cu1 * cu2 * F.col(_P + "sl"), ss), F.lit(0.0)).alias(_P + "sa"),
        )
        sa = F.col(_P + "sa")
        d = d.select(
            *keep, *cols(*base, "lam_prev", "ss", "cs", "sig", "sa"),
            (F.lit(1.0) - sa * sa).alias(_P + "c2a"),
        )
        c2a = F.col(_P + "c2a")
        d = d.select(
            *keep, *cols(*base, "lam_prev", "ss", "cs", "sig", "sa", "c2a"),
            F.when(c2a == 0.0, F.lit(0.0))
            .otherwise(cs - F.coalesce(F.try_divide(F.lit(2.0) * su1 * su2, c2a), F.lit(0.0)))
            .alias(_P + "c2m"),
            (F.lit(f / 16.0) * c2a * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * c2a))).alias(_P + "C"),
        )
        ss, cs, sig, sa, c2a, c2m, C = cols("ss", "cs", "sig", "sa", "c2a", "c2m", "C")
        lam_new = L + (F.lit(1.0) - C) * F.lit(f) * sa * (
            sig + C * ss * (c2m + C * cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m)))
        d = d.select(
            *keep, *cols(*base, "lam_prev", "ss", "cs", "sig", "c2a", "c2m"),
            lam_new.alias(_P + "lam"),
        )
    converged = F.abs(F.col(_P + "lam") - F.col(_P + "lam_prev")) <= F.lit(CONVERGED)
    d = d.select(*keep, *cols("L", "cu1", "cu2", "su1", "su2", "lam", "ss", "cs", "sig", "c2a", "c2m"),
                 converged.alias(_P + "ok"))
    ok = F.col(_P + "ok")
    staged = F.struct(_length(*cols("ss", "cs", "sig", "c2a", "c2m")).alias("s"))
    # The loop occurs once, inside the branch, so it is evaluated only for
    # rows that have not settled.
    result = F.when(ok, staged).otherwise(_continue(*cols("L", "cu1", "cu2", "su1", "su2", "lam")))
    d = d.select(*keep, result.alias(_P + "r"))
    return d.select(*keep, F.inline(F.array(F.struct(F.col(_P + "r.s").alias(out)))))


_STATE = ("lam", "sl", "cl", "ss", "cs", "sig", "sa", "c2a", "c2m", "C", "done")


def _continue(L, cu1, cu2, su1, su2, lam):
    """Iterate on from ``lam`` until settled; evaluated only for rows that need it.

    Each iteration is split into six phases over the loop's elements and every
    phase reads only fields of the accumulator, so the lambda stays small.
    """
    f = WGS84_F
    zero, one = F.lit(0.0), F.lit(1.0)
    init = F.struct(lam.alias("lam"), zero.alias("sl"), one.alias("cl"), zero.alias("ss"), one.alias("cs"),
                    zero.alias("sig"), zero.alias("sa"), one.alias("c2a"), zero.alias("c2m"), zero.alias("C"),
                    F.lit(False).alias("done"))

    def update(acc, **changes):
        return F.struct(*[(changes[k] if k in changes else acc[k]).alias(k) for k in _STATE])

    def step(acc, i):
        phase = i % 6
        a = acc
        p0 = update(a, sl=F.sin(a["lam"]), cl=F.cos(a["lam"]))
        x = cu2 * a["sl"]
        y = cu1 * su2 - su1 * cu2 * a["cl"]
        p1 = update(a, ss=F.sqrt(x * x + y * y), cs=su1 * su2 + cu1 * cu2 * a["cl"])
        p2 = update(a, sig=F.atan2(a["ss"], a["cs"]),
                    sa=F.coalesce(F.try_divide(cu1 * cu2 * a["sl"], a["ss"]), zero))
        p3 = update(a, c2a=one - a["sa"] * a["sa"])
        p4 = update(a, c2m=F.when(a["c2a"] == 0.0, zero).otherwise(
                        a["cs"] - F.coalesce(F.try_divide(F.lit(2.0) * su1 * su2, a["c2a"]), zero)),
                    C=F.lit(f / 16.0) * a["c2a"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * a["c2a"])))
        lam_new = L + (one - a["C"]) * F.lit(f) * a["sa"] * (
            a["sig"] + a["C"] * a["ss"] * (a["c2m"] + a["C"] * a["cs"] * (F.lit(-1.0) + F.lit(2.0) * a["c2m"] * a["c2m"])))
        p5 = update(a, lam=lam_new, done=F.abs(lam_new - a["lam"]) <= F.lit(CONVERGED))
        moved = (F.when(phase == 0, p0).when(phase == 1, p1).when(phase == 2, p2)
                 .when(phase == 3, p3).when(phase == 4, p4).otherwise(p5))
        return F.when(acc["done"], acc).otherwise(moved)

    def finish(acc):
        settled = _length(acc["ss"], acc["cs"], acc["sig"], acc["c2a"], acc["c2m"])
        return F.struct(F.when(acc["done"], settled).when((L + su1 + su2).isNotNull(), _by_azimuth(L, cu1, cu2, su1, su2)).alias("s"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(6 * EXTRA_ITERATIONS - 1)), init, step, finish)


#: Nodes and weights on [0, 1]; the integrands differ from constants by less than 1%.
_NODES, _WEIGHTS = ((np.polynomial.legendre.leggauss(12)[0] + 1) / 2).tolist(), (np.polynomial.legendre.leggauss(12)[1] / 2).tolist()
BISECTIONS = 55


def _by_azimuth(L, cu1, cu2, su1, su2):
    """Geodesic length by bisecting the azimuth at the point farther from the equator.

    The longitude that a geodesic covers until it reaches the other latitude
    grows with its azimuth (Karney, Journal of Geodesy, 2013), so the azimuth
    that covers the wanted longitude is found without fail.  Longitude and
    length are integrals over the auxiliary sphere.
    """
    f, second = WGS84_F, (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    swap = F.abs(su1) < F.abs(su2)
    far, near = F.when(swap, su2).otherwise(su1), F.when(swap, su1).otherwise(su2)
    start = F.struct(F.least(-F.abs(far), F.lit(-1e-30)).alias("s1"), F.when(far > 0, -near).otherwise(near).alias("s2"),
                     F.when(swap, cu2).otherwise(cu1).alias("c1"), F.when(swap, cu1).otherwise(cu2).alias("c2"),
                     F.abs(L).alias("L"), F.lit(0.0).alias("low"), F.lit(math.pi).alias("high"))

    def arc(p, azimuth):
        sine, cosine = F.sin(azimuth), F.cos(azimuth)
        c1, c2 = cosine * p["c1"], F.sqrt(F.greatest(F.pow(cosine * p["c1"], 2) + F.pow(p["c2"], 2) - F.pow(p["c1"], 2), F.lit(0.0)))
        across, along = sine * p["c1"], F.hypot(cosine, sine * p["s1"])
        from_, to = F.atan2(p["s1"], c1), F.atan2(p["s2"], c2)
        return F.struct(from_.alias("from"), (to - from_).alias("span"), (F.lit(second) * along * along).alias("k2"), across.alias("across"),
                        (F.atan2(across * p["s2"], c2) - F.atan2(across * p["s1"], c1)).alias("omega"))

    def integral(a, of):
        total = F.lit(0.0)
        for node, weight in zip(_NODES, _WEIGHTS, strict=True):
            total = total + F.lit(weight) * of(F.sqrt(F.lit(1.0) + a["k2"] * F.pow(F.sin(a["from"] + a["span"] * F.lit(node)), 2)))
        return total * a["span"]

    def let(value, then):
        return F.element_at(F.transform(F.array(value), then), 1)

    def step(p, _):
        middle = (p["low"] + p["high"]) / 2.0
        covered = let(arc(p, middle), lambda a: a["omega"] - F.lit(f) * a["across"] * integral(a, lambda r: F.lit(2.0 - f) / (F.lit(1.0) + F.lit(1.0 - f) * r)))
        return let(covered, lambda c: F.struct(*[p[k].alias(k) for k in ("s1", "s2", "c1", "c2", "L")],
                                               F.when(c < p["L"], middle).otherwise(p["low"]).alias("low"),
                                               F.when(c < p["L"], p["high"]).otherwise(middle).alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, step,
                       lambda p: F.lit(WGS84_B) * let(arc(p, p["high"]), lambda a: integral(a, lambda r: r)))


def _length(ss, cs, sig, c2a, c2m):
    """Geodesic length from the settled auxiliary-sphere values."""
    ab = (WGS84_A * WGS84_A - WGS84_B * WGS84_B) / (WGS84_B * WGS84_B)
    u2 = c2a * F.lit(ab)
    A = F.lit(1.0) + u2 / 16384.0 * (F.lit(4096.0) + u2 * (F.lit(-768.0) + u2 * (F.lit(320.0) - F.lit(175.0) * u2)))
    B = u2 / 1024.0 * (F.lit(256.0) + u2 * (F.lit(-128.0) + u2 * (F.lit(74.0) - F.lit(47.0) * u2)))
    dsig = B * ss * (c2m + B / 4.0 * (cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m)
                                      - B / 6.0 * c2m * (F.lit(-3.0) + F.lit(4.0) * ss * ss)
                                      * (F.lit(-3.0) + F.lit(4.0) * c2m * c2m)))
    return F.lit(WGS84_B) * A * (sig - dsig)
