"""Spatial screening of candidate energy sites on Spark.

Layers are ordinary DataFrames: points carry ``x``/``y`` columns in lon/lat
degrees, polygons carry ``rings`` (array of rings, each an array of
``struct<x, y>``) plus their extent.  The spatial joins are grid-cell
equi-joins followed by exact tests, so Catalyst plans them as hash joins
instead of nested loops.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
