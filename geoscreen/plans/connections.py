"""Connecting screenable sites to the grid: which substation takes which site, and what protected land lies in between."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.functions.geodesy import wrap_longitude
from geoscreen.operators.allocation import allocate
from geoscreen.operators.crossings import line_crossings
from geoscreen.operators.nearest import nearest_join
from geoscreen.operators.proximity import distance_join
from geoscreen.plans.common import GRID_RADIUS_M, PASS, Layers, screen_sites, with_verdict
from geoscreen.session import cut_lineage


def screenable_sites(ly: Layers) -> DataFrame:
    """(id, x, y) of every site that passes the screen, stored."""
    return cut_lineage(with_verdict(screen_sites(ly)).filter(F.col("verdict") == PASS).select(F.col("site_id").alias("id"), "x", "y"), "screenable")


def grid_capacity_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A substation within 30 km for each screenable site, nearest pairs first, none taking more than an even share of all sites.

    A site whose substations are all full has nulls.
    """
    ly = Layers(spark, folder)
    sites = screenable_sites(ly)
    share = math.ceil(sites.count() / max(1, ly.substations.count()))
    taken = allocate(distance_join(sites, ly.substations, GRID_RADIUS_M), max(1, share))
    return sites.select(F.col("id").alias("site_id")).join(
        taken.select(F.col("lid").alias("site_id"), F.col("rid").alias("substation_id"), "distance_m"), "site_id", "left")


def connection_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Protected zones that a straight line from each screenable site to its planar-nearest substation crosses, and for how many metres."""
    ly = Layers(spark, folder)
    turned = F.when(F.abs("x") <= 180, F.col("x")).otherwise(wrap_longitude("x"))
    nearest = nearest_join(screenable_sites(ly).withColumn("x", turned), ly.substations)
    lines = cut_lineage(nearest.select("lid", "rid", F.col("lx").alias("x1"), F.col("ly").alias("y1"), F.col("rx").alias("x2"), F.col("ry").alias("y2")), "lines")
    return line_crossings(lines, ly.zones).join(lines.select("lid", "rid"), "lid").select(
        F.col("lid").alias("site_id"), F.col("pid").alias("zone_id"), F.col("rid").alias("substation_id"), "crossing_m")
