"""Strict point-in-polygon tests by crossing counts over strips of edges.

A polygon index has one row for each strip of a grid cell.  It holds the
polygons whose extent touches the strip, each with those of its edges that a ray
to the east from a point of the strip can meet.  A point looks up one row by its
cell and strip and tests the polygons there itself: it stays one row, nothing is
grouped by point, and a 4,000-vertex outline is never copied whole into a row.

A point is inside when the ray crosses an odd number of edges (even-odd rule over
all rings, so holes and several shells count correctly) and it lies on none.  The
crossing test uses the sign of a cross product, so there is no division and a
point on an edge is detected exactly.  Edges are straight lines in the layer's
coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscreen.functions.rings import ring_closed, rings_extent
from geoscreen.operators.cells import cell_of, cell_range, join_small, keep_small, small_enough

DEFAULT_CELL = 0.25
STRIPS_PER_CELL = 16
_KEYS = ["__cx", "__cy"]


@dataclass
class PolygonIndex:
    strips: DataFrame
    cell: float
    broadcast: bool


def build_polygon_index(polys: DataFrame, pid: str = "pid", rings: str = "rings",
                        cell: float = DEFAULT_CELL) -> PolygonIndex:
    """Index a polygon layer (``pid``, ``rings``) for containment joins; ``pid`` may be a struct.

    Rows with null or empty rings contain nothing and are left out.  Open rings
    are closed.
    """
    height = cell / STRIPS_PER_CELL
    p = (polys.select(F.col(pid).alias("pid"), F.col(rings).alias("rings"))
         .filter(F.col("rings").isNotNull() & (F.size(F.flatten("rings")) > 0))
         .withColumn("ext", rings_extent(F.col("rings"))))
    closed = F.when(ring_closed(F.col("ring")), F.col("ring")).otherwise(F.concat("ring", F.slice("ring", 1, 1)))
    edges = (p.select("pid", "ext", F.explode("rings").alias("ring")).filter(F.size("ring") > 0)
             .select("pid", "ext", closed.alias("ring"))
             .select("pid", "ext", F.explode(F.zip_with(
                 F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring") - 1),
                 lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))).alias("e")))

    def spread(df: DataFrame, x0: Column, x1: Column, y0: Column, y1: Column, e: Column) -> DataFrame:
        return (df.select("pid", "ext", e.alias("e"), F.explode(cell_range(x0, x1, cell)).alias("__cx"), cell_range(y0, y1, height).alias("rows"))
                .select("pid", "ext", "e", "__cx", F.explode("rows").alias("__cy")))

    none = F.lit(None).cast(edges.schema["e"].dataType)
    cover = spread(p, F.col("ext.xmin"), F.col("ext.xmax"), F.col("ext.ymin"), F.col("ext.ymax"), none)
    met = spread(edges, F.col("ext.xmin"), F.greatest("e.x1", "e.x2"), F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2"), F.col("e"))
    strips = (cover.unionByName(met).groupBy("pid", "ext", *_KEYS).agg(F.collect_list("e").alias("edges"))
              .groupBy(*_KEYS).agg(F.collect_list(F.struct("pid", "ext", "edges")).alias("__polygons")))
    strips = keep_small(strips)
    return PolygonIndex(strips, cell, small_enough(strips))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def _in_extent(p: Column, px: Column, py: Column) -> Column:
    return (p["ext"]["xmin"] <= px) & (px <= p["ext"]["xmax"]) & (p["ext"]["ymin"] <= py) & (py <= p["ext"]["ymax"])


def _inside(p: Column, px: Column, py: Column) -> Column:
    def crosses(e: Column) -> Column:
        c = _cross(e, px, py)
        return ((e["y1"] > py) != (e["y2"] > py)) & F.when(e["y2"] > e["y1"], c > 0).otherwise(c < 0)

    def touches(e: Column) -> Column:
        return ((F.least(e["y1"], e["y2"]) <= py) & (py <= F.greatest(e["y1"], e["y2"]))
                & (F.least(e["x1"], e["x2"]) <= px) & (px <= F.greatest(e["x1"], e["x2"])) & (_cross(e, px, py) == 0))

    return ((F.size(F.filter(p["edges"], crosses)) % 2) == 1) & ~F.exists(p["edges"], touches)


def _with_polygons(points: DataFrame, index: PolygonIndex, point_id: str, x: str, y: str, how: str) -> DataFrame:
    keyed = points.withColumns({"__cx": cell_of(F.col(x), index.cell), "__cy": cell_of(F.col(y), index.cell / STRIPS_PER_CELL)})
    return join_small(keyed, index.strips, _KEYS, point_id, how=how, broadcast=index.broadcast).drop(*_KEYS)


def with_containing(points: DataFrame, index: PolygonIndex, out: str, point_id: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Add ``out``: array of the ``pid`` of every polygon strictly containing the point.

    Each point stays one row; one without coordinates has an empty array.
    """
    found = F.transform(F.filter("__polygons", lambda p: _in_extent(p, F.col(x), F.col(y)) & _inside(p, F.col(x), F.col(y))), lambda p: p["pid"])
    joined = _with_polygons(points, index, point_id, x, y, "left")
    return joined.withColumn(out, F.coalesce(found, F.array().cast(f"array<{index.strips.schema['__polygons'].dataType.elementType['pid'].dataType.simpleString()}>"))).drop("__polygons")


def box_candidates(points: DataFrame, index: PolygonIndex, point_id: str = "id",
                   x: str = "x", y: str = "y") -> DataFrame:
    """(point_id, pid, inside) for every point in a polygon's closed extent."""
    pts = points.select(F.col(point_id).alias("point_id"), F.col(x).alias("px"), F.col(y).alias("py"))
    near = F.filter("__polygons", lambda p: _in_extent(p, F.col("px"), F.col("py")))
    tested = F.transform(near, lambda p: F.struct(p["pid"].alias("pid"), _inside(p, F.col("px"), F.col("py")).alias("inside")))
    return _with_polygons(pts, index, "point_id", "px", "py", "inner").select("point_id", F.inline(tested))


def contains_pairs(points: DataFrame, index: PolygonIndex, point_id: str = "id",
                   x: str = "x", y: str = "y") -> DataFrame:
    """(point_id, pid) for every polygon strictly containing the point."""
    pts = points.select(F.col(point_id).alias("point_id"), F.col(x).alias("px"), F.col(y).alias("py"))
    return with_containing(pts, index, "pids", "point_id", "px", "py").select("point_id", F.explode("pids").alias("pid"))
