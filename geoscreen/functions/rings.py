"""Ring measures over ``array<struct<x, y>>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_closed(ring: Column) -> Column:
    """Last vertex equals the first (false for an empty ring)."""
    first = F.try_element_at(ring, F.lit(1))
    last = F.try_element_at(ring, F.lit(-1))
    return F.coalesce((F.size(ring) > 0) & (first["x"] == last["x"]) & (first["y"] == last["y"]), F.lit(False))


def ring_short(ring: Column) -> Column:
    """Fewer than four vertices, counting the closing one."""
    return F.size(ring) < 4


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area: positive for counter-clockwise rings, negative for clockwise.

    Vertices are taken relative to the first one, which keeps the products
    small when coordinates are large (UTM metres).
    """
    n = F.size(ring)
    first = F.try_element_at(ring, F.lit(1))
    a = F.slice(ring, 1, n - 1)
    b = F.slice(ring, 2, n - 1)
    terms = F.zip_with(
        a, b,
        lambda p, q: (p["x"] - first["x"]) * (q["y"] - first["y"]) - (q["x"] - first["x"]) * (p["y"] - first["y"]),
    )
    return F.when(n >= 3, F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2.0).otherwise(F.lit(0.0))


def rings_vertex_count(rings: Column) -> Column:
    return F.aggregate(rings, F.lit(0).cast("long"), lambda acc, r: acc + F.size(r).cast("long"))


def rings_extent(rings: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> over every vertex of every ring."""
    flat = F.flatten(rings)
    xs = F.transform(flat, lambda v: v["x"])
    ys = F.transform(flat, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def rings_edges(rings: Column) -> Column:
    """array<struct<x1, y1, x2, y2>>: every edge of every ring, with the closing edge of open ones."""
    def edges(ring: Column) -> Column:
        ends = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(ring, ends, lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))

    return F.filter(F.flatten(F.transform(rings, edges)), lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))
