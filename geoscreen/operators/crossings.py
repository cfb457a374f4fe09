"""Stretches of straight lines that lie inside polygons, with their length on the WGS84 ellipsoid.

Lines and polygons meet in grid cells: a line visits the cells it runs through, a
polygon those that its extent touches.  Along a line, the edges that it or its
continuation crosses pair up into stretches inside, whatever the holes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geoscreen.functions.geodesy import WGS84_A, WGS84_F
from geoscreen.functions.rings import rings_edges, rings_extent
from geoscreen.operators.cells import cell_range, join_small, keep_small

CELL = 0.25
#: Crossings shorter than this many metres are rounding where a line touches a border.
LEAST_CROSSING_M = 0.0005
#: An edge whose ends are this near to the line, in degrees, runs along it.
ALONG = 1e-11
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def stretches_inside(line: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """(from, to) rows, as fractions of the line (x1, y1, x2, y2), of what lies strictly inside the polygon with these edges."""
    start, way = line[:2], line[2:] - line[:2]
    length = np.hypot(*way)
    if length == 0:
        return np.empty((0, 2))
    a, b = edges[:, :2] - start, edges[:, 2:] - start
    side_a, side_b = (way[0] * p[:, 1] - way[1] * p[:, 0] for p in (a, b))
    at_a, at_b = (p @ way / length ** 2 for p in (a, b))
    met = (side_a > 0) != (side_b > 0)
    crossed = np.sort(at_a[met] + (at_b[met] - at_a[met]) * side_a[met] / (side_a[met] - side_b[met]))
    along = np.maximum(np.abs(side_a), np.abs(side_b)) <= ALONG * length
    low, high = np.minimum(at_a[along], at_b[along]), np.maximum(at_a[along], at_b[along])
    cuts = np.unique(np.clip(np.concatenate([[0.0, 1.0], crossed, low, high]), 0.0, 1.0))
    middle = (cuts[:-1] + cuts[1:]) / 2
    inside = np.searchsorted(crossed, middle) % 2 == 1
    inside &= ~((low < middle[:, None]) & (middle[:, None] < high)).any(axis=1)
    return np.column_stack([cuts[:-1], cuts[1:]])[inside]


def length_on_ellipsoid(line: np.ndarray, stretches: np.ndarray) -> float:
    """Metres that the stretches of a line straight in lon/lat measure together."""
    half = np.diff(stretches, axis=1) / 2
    lat = np.radians(line[1] + (stretches[:, :1] + half * (1 + _NODES)) * (line[3] - line[1]))
    e2 = WGS84_F * (2 - WGS84_F)
    w = np.sqrt(1 - e2 * np.sin(lat) ** 2)
    north, east = WGS84_A * (1 - e2) / w ** 3 * np.radians(line[3] - line[1]), WGS84_A / w * np.cos(lat) * np.radians(line[2] - line[0])
    return float((np.hypot(north, east) * half * _WEIGHTS).sum())


@F.pandas_udf(DoubleType())
def _length_inside(x1: pd.Series, y1: pd.Series, x2: pd.Series, y2: pd.Series, edges: pd.Series) -> pd.Series:
    lines = np.column_stack([x1, y1, x2, y2])
    return pd.Series([length_on_ellipsoid(line, stretches_inside(line, e.reshape(-1, 4))) for line, e in zip(lines, edges, strict=True)], dtype="float64")


def line_crossings(lines: DataFrame, polygons: DataFrame, pid: str = "id", rings: str = "rings") -> DataFrame:
    """(lid, pid, crossing_m) for every line (lid, x1, y1, x2, y2) with some stretch strictly inside a polygon.

    Lines are straight in lon/lat.  ``lid`` and ``pid`` are unique.  What runs
    along a border or only touches it doesn't count.
    """
    shapes = polygons.select(F.col(pid).alias("pid"), rings_extent(F.col(rings)).alias("ext"),
                             F.flatten(F.transform(rings_edges(F.col(rings)), lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"]))).alias("edges"))
    shapes = keep_small(shapes.filter(F.size("edges") > 0))
    cover = keep_small(shapes.select("pid", "ext", F.explode(cell_range(F.col("ext.xmin"), F.col("ext.xmax"), CELL)).alias("cx"),
                                     cell_range(F.col("ext.ymin"), F.col("ext.ymax"), CELL).alias("rows"))
                       .select("pid", "ext", "cx", F.explode("rows").alias("cy")))
    west, east, south, north = F.least("x1", "x2"), F.greatest("x1", "x2"), F.least("y1", "y2"), F.greatest("y1", "y2")
    steep = east - west < 1e-6  # such a line may take all rows of its column

    def height(x):
        return F.col("y1") + (x - F.col("x1")) * F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))

    ends = [height(F.greatest(west, F.col("cx") * CELL)), height(F.least(east, (F.col("cx") + 1) * CELL))]
    low, high = F.when(steep, south).otherwise(F.least(*ends) - 1e-7), F.when(steep, north).otherwise(F.greatest(*ends) + 1e-7)
    visited = (lines.select("lid", "x1", "y1", "x2", "y2", F.explode(cell_range(west, east, CELL)).alias("cx"))
               .select("*", F.explode(cell_range(low, high, CELL)).alias("cy")))
    met = join_small(visited, cover, ["cx", "cy"], "lid").filter(
        (west <= F.col("ext.xmax")) & (east >= F.col("ext.xmin")) & (south <= F.col("ext.ymax")) & (north >= F.col("ext.ymin")))
    pairs = met.select("lid", "pid", "x1", "y1", "x2", "y2").distinct()
    measured = join_small(pairs, shapes.select("pid", "edges"), ["pid"], "lid").select("lid", "pid", _length_inside("x1", "y1", "x2", "y2", "edges").alias("crossing_m"))
    return measured.filter(F.col("crossing_m") >= LEAST_CROSSING_M)
