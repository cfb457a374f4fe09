"""Within-distance join of lon/lat points on the WGS84 ellipsoid.

Longitudes are wrapped into [-180, 180) and keyed to cells whose width
divides 360, so cell keys wrap at the antimeridian.  Each point of the small
side is exploded over the cells of a box that provably holds every point
within the radius: a geodesic of length r spans a central angle of at most
r / 6,335,000 m (the least meridional radius of curvature), and a central
angle θ from latitude φ changes longitude by at most asin(sin θ / cos φ).  A
box reaching a pole takes every longitude.  Pairs are then measured from
chords, or beyond 100 km checked by central angle before the exact geodesic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscreen.functions.chords import LONGEST_SHORT_M, short_distance, surface_point
from geoscreen.functions.fence import fence
from geoscreen.functions.geodesy import (METRES_PER_RADIAN_HIGH, METRES_PER_RADIAN_LOW, central_angle, with_geodesic_distance,
                                         wrap_longitude)
from geoscreen.operators.cells import join_small, keep_small, small_enough

_MARGIN = 1.0 + 1e-6


def _grid(radius_m: float, split: int = 1) -> tuple[float, int, int, float]:
    """Cell width, columns and rows of the grid for a radius, and the radius as a central angle; ``split`` makes cells finer."""
    theta = radius_m * _MARGIN / METRES_PER_RADIAN_LOW
    dlat = math.degrees(theta) + 1e-9
    nx = max(1, min(3600, int(360.0 // max(2.0 * dlat, 1e-9)))) * split
    g = 360.0 / nx
    ny = int(math.ceil(180.0 / g))
    return g, nx, ny, theta


def _cx(lonw, g, nx):
    return F.least(F.floor((lonw + F.lit(180.0)) / F.lit(g)).cast("long"), F.lit(nx - 1).cast("long"))


def _cy(lat, g, ny):
    raw = F.floor((lat + F.lit(90.0)) / F.lit(g)).cast("long")
    return F.least(F.greatest(raw, F.lit(0).cast("long")), F.lit(ny - 1).cast("long"))


def reach_cells(points: DataFrame, radius_m: float, pid: str, x: str, y: str, split: int = 1) -> DataFrame:
    """(cx, cy, rid, rx, ry): every cell within reach of each located point."""
    g, nx, ny, theta = _grid(radius_m, split)
    dlat_deg = math.degrees(theta) + 1e-9
    p = (points.select(F.col(pid).alias("rid"), wrap_longitude(F.col(x)).alias("rx"), F.col(y).alias("ry"))
         .filter(F.col("rx").isNotNull() & F.col("ry").isNotNull()))
    phi = F.radians(F.abs(F.col("ry")))
    polar = (F.abs(F.col("ry")) + F.lit(dlat_deg)) >= F.lit(90.0)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(theta)) / F.cos(phi)))) * F.lit(_MARGIN) + F.lit(1e-9)
    all_x = F.sequence(F.lit(0).cast("long"), F.lit(nx - 1).cast("long"))
    lo = F.floor((F.col("rx") - dlon + F.lit(180.0)) / F.lit(g)).cast("long")
    hi = F.floor((F.col("rx") + dlon + F.lit(180.0)) / F.lit(g)).cast("long")
    some_x = F.array_distinct(F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, F.lit(nx).cast("long"))))
    xs = F.when(polar | ((hi - lo + 1) >= nx), all_x).otherwise(some_x)
    ys = F.sequence(_cy(F.col("ry") - F.lit(dlat_deg), g, ny), _cy(F.col("ry") + F.lit(dlat_deg), g, ny))
    return (p.select("rid", "rx", "ry", F.explode(xs).alias("cx"), ys.alias("cys"))
            .select("cx", F.explode("cys").alias("cy"), "rid", "rx", "ry"))


def distance_candidates(left: DataFrame, right: DataFrame, radius_m: float,
                        left_id: str = "id", right_id: str = "id", lx: str = "x", ly: str = "y",
                        rx: str = "x", ry: str = "y", broadcast: bool | None = None) -> DataFrame:
    """(lid, rid, lx, ly, rx, ry) pairs whose central angle may be within the radius."""
    g, nx, ny, theta = _grid(radius_m)
    reach = keep_small(reach_cells(right, radius_m, right_id, rx, ry))
    if broadcast is None:
        broadcast = small_enough(reach)
    pts = (left.select(F.col(left_id).alias("lid"), wrap_longitude(F.col(lx)).alias("lx"), F.col(ly).alias("ly"))
           .filter(F.col("lx").isNotNull() & F.col("ly").isNotNull())
           .withColumn("cx", _cx(F.col("lx"), g, nx)).withColumn("cy", _cy(F.col("ly"), g, ny)))
    pairs = join_small(pts, reach, ["cx", "cy"], "lid", broadcast=broadcast)
    angle = central_angle(F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry"))
    return pairs.filter(angle <= F.lit(theta)).select("lid", "rid", "lx", "ly", "rx", "ry")


def _dealt(points: DataFrame, cell: Column, near: DataFrame) -> DataFrame:
    """``points``, dealt over as many tasks as their pairs with ``near`` (cell) need, if each makes many."""
    held = near.groupBy("cell").agg(F.count("*").alias("held"))
    if (held.agg(F.avg("held")).first()[0] or 0) < CROWDED:
        return points
    pairs = points.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).join(held, "cell").agg(F.sum(F.col("n") * F.col("held"))).first()[0] or 0
    return points.repartition(max(4 * points.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK)))


def distance_join(left: DataFrame, right: DataFrame, radius_m: float,
                  left_id: str = "id", right_id: str = "id", lx: str = "x", ly: str = "y",
                  rx: str = "x", ry: str = "y", broadcast: bool | None = None) -> DataFrame:
    """(lid, rid, distance_m) for every pair at most ``radius_m`` apart, inclusive.

    ``left`` is the large side and is never exploded or shuffled on the
    broadcast path; ``right`` is the small side.  Points with a null
    coordinate take no part; points that cannot be measured (wrong system,
    latitude beyond ±90, non-finite) must be removed by the caller.  Up to
    100 km distances come from chords, which costs a small part of the geodesic.
    """
    if radius_m > LONGEST_SHORT_M:
        cand = distance_candidates(left, right, radius_m, left_id, right_id, lx, ly, rx, ry, broadcast)
        measured = with_geodesic_distance(cand, "lx", "ly", "rx", "ry", out="distance_m")
        return measured.filter(F.col("distance_m") <= F.lit(float(radius_m))).select("lid", "rid", "distance_m")
    points = right.select(F.col(right_id).alias("id"), F.col(rx).alias("x"), F.col(ry).alias("y"))
    split = REACH_SPLIT if points.count() <= FINELY_KEYED else 1
    g, nx, ny, _ = _grid(radius_m, split)
    near = _rated(points, radius_m, "id", "x", "y", split).filter(F.col("lo") <= radius_m)
    near = keep_small(near.select((F.col("cx") * ny + F.col("cy")).alias("cell"), "rid", F.col("p").alias("q")))
    located = (left.select(F.col(left_id).alias("lid"), wrap_longitude(F.col(lx)).alias("lx"), F.col(ly).alias("ly"))
               .filter(F.col("lx").isNotNull() & F.col("ly").isNotNull()))
    cell = _cx(F.col("lx"), g, nx) * ny + _cy(F.col("ly"), g, ny)
    located = _dealt(located, cell, near)
    # fences keep each step small enough for the JVM to compile
    keyed = fence(located.select("lid", surface_point(F.col("lx"), F.col("ly")).alias("p"), cell.alias("cell")))
    pairs = join_small(keyed, near, ["cell"], "lid", broadcast=broadcast)
    apart = [F.col("p")[a] - F.col("q")[a] for a in "xyz"]
    pairs = fence(pairs.filter(sum(d * d for d in apart) <= radius_m * radius_m))  # a chord is never longer than its geodesic
    measured = fence(pairs.select("lid", "rid", short_distance(F.col("p"), F.col("q")).alias("distance_m")))
    return measured.filter(F.col("distance_m") <= F.lit(float(radius_m)))


#: Cells of a reach index across the diameter of its largest radius.
REACH_SPLIT = 8
#: Points that a distance join keys on cells that fine; the cells of more points would make a large index.
FINELY_KEYED = 10_000
#: Pairs that a task of a distance join measures, if a cell has so many points of the small side on average that shuffling the others costs little beside it.
PAIRS_PER_TASK, CROWDED = 20_000_000, 50


@dataclass
class ReachIndex:
    """For every cell near a small layer's points: which radii all of it is within, and the points to measure for the others."""

    cells: DataFrame
    radii: tuple[float, ...]
    broadcast: bool


def _rated(points: DataFrame, radius_m: float, pid: str, x: str, y: str, split: int = REACH_SPLIT) -> DataFrame:
    """(cx, cy, rid, p, lo, hi): each fine cell near a point, with bounds on the distance from the point to places in the cell."""
    g = _grid(radius_m, split)[0]
    half = METRES_PER_RADIAN_HIGH * math.radians(g) / math.sqrt(2.0) * _MARGIN  # from the cell's centre to its corners
    angle = central_angle(F.col("rx"), F.col("ry"), (F.col("cx") + 0.5) * g - 180.0, F.least((F.col("cy") + 0.5) * g - 90.0, F.lit(90.0)))
    return reach_cells(points, radius_m, pid, x, y, split).select(
        "cx", "cy", "rid", surface_point(F.col("rx"), F.col("ry")).alias("p"), (angle * METRES_PER_RADIAN_LOW - half).alias("lo"),
        (angle * METRES_PER_RADIAN_HIGH + half).alias("hi"))


def _keyed(points: DataFrame, radius_m: float, x: str, y: str) -> DataFrame:
    g, nx, ny, _ = _grid(radius_m, REACH_SPLIT)
    return points.withColumns({"__gx": _cx(wrap_longitude(F.col(x)), g, nx), "__gy": _cy(F.col(y), g, ny), "__at": surface_point(F.col(x), F.col(y))})


def build_reach_index(points: DataFrame, radii: tuple[float, ...], pid: str = "id", x: str = "x", y: str = "y") -> ReachIndex:
    """Index a small layer for ``with_reach``; radii go up to 100 km."""
    if max(radii) > LONGEST_SHORT_M:
        raise ValueError(f"distances within a row are exact up to {LONGEST_SHORT_M:g} m, not {max(radii):g} m")
    near = _rated(points, max(radii), pid, x, y)
    found = []
    for k, r in enumerate(radii):
        found += [F.bool_or(F.col("hi") <= r).alias(f"__all{k}"), F.collect_list(F.when((F.col("lo") <= r) & (F.col("hi") > r), F.col("p"))).alias(f"__some{k}")]
    cells = near.groupBy(F.col("cx").alias("__gx"), F.col("cy").alias("__gy")).agg(*found)
    some = [F.when(~F.col(f"__all{k}"), F.col(f"__some{k}")).alias(f"__some{k}") for k in range(len(radii))]
    cells = keep_small(cells.select("__gx", "__gy", *[f"__all{k}" for k in range(len(radii))], *some))
    return ReachIndex(cells, radii, small_enough(cells))


def with_reach(points: DataFrame, index: ReachIndex, out: list[str], point_id: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Add a flag for each radius of the index: whether an indexed point lies within it; false without a location.

    Each point stays one row.  In most cells the answer holds for the whole
    cell; elsewhere the point measures the few indexed points that matter.
    """
    joined = join_small(_keyed(points, max(index.radii), x, y), index.cells, ["__gx", "__gy"], point_id, how="left", broadcast=index.broadcast)

    def within(k: int, r: float) -> Column:
        measured = F.exists(f"__some{k}", lambda p: short_distance(F.col("__at"), p) <= r)
        return F.coalesce(F.col(f"__all{k}") | measured, F.lit(False))

    return joined.select(*points.columns, *[within(k, r).alias(name) for k, (name, r) in enumerate(zip(out, index.radii, strict=True))])


def with_all_within(points: DataFrame, others: DataFrame, radius_m: float, out: str, point_id: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Add ``out``: sorted array of the ids of ``others`` (id, x, y), a small layer, within ``radius_m``, up to 100 km.

    Each point stays one row; one without a location has an empty array.
    """
    if radius_m > LONGEST_SHORT_M:
        raise ValueError(f"distances within a row are exact up to {LONGEST_SHORT_M:g} m, not {radius_m:g} m")
    sure = F.when(F.col("hi") <= radius_m, F.col("rid"))
    maybe = F.when((F.col("lo") <= radius_m) & (F.col("hi") > radius_m), F.struct("rid", "p"))
    cells = keep_small(_rated(others, radius_m, "id", "x", "y").groupBy(F.col("cx").alias("__gx"), F.col("cy").alias("__gy"))
                       .agg(F.collect_list(sure).alias("__sure"), F.collect_list(maybe).alias("__maybe")))
    joined = join_small(_keyed(points, radius_m, x, y), cells, ["__gx", "__gy"], point_id, how="left")
    measured = F.transform(F.filter("__maybe", lambda c: short_distance(F.col("__at"), c["p"]) <= radius_m), lambda c: c["rid"])
    none = F.array().cast(cells.schema["__sure"].dataType)
    return joined.select(*points.columns, F.coalesce(F.array_sort(F.concat("__sure", measured)), none).alias(out))
