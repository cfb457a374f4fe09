"""Shared building blocks of the screening jobs.

``Layers`` reads the raw tables of one data folder, applies the layer
checks and builds the polygon indexes once.  ``screen_sites`` adds every finding
(grid within a radius, zones containing the site, municipalities containing it)
to the site's own row, so sites are neither shuffled nor grouped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.operators.cells import keep_small
from geoscreen.operators.containment import PolygonIndex, build_polygon_index, contains_pairs, with_containing
from geoscreen.operators.proximity import ReachIndex, build_reach_index, distance_join, with_reach
from geoscreen.sources import layers as L
from geoscreen.sources import tables as T

GRID_RADIUS_M = 30000.0
REJECT = "REJECT - protected land"
PASS = "PASS - screenable"


def radius_label(radius_m: float) -> str:
    km = radius_m / 1000.0
    return f"{km:g} km"


def review_label(radius_m: float) -> str:
    return f"REVIEW - no grid within {radius_label(radius_m)}"


def grid_flag_name(radius_m: float) -> str:
    return f"grid_within_{radius_label(radius_m).replace(' ', '')}"


def verdict(in_zone: Column, grid: Column, radius_m: float) -> Column:
    """First matching rule: protected land, then no grid, else screenable."""
    return (F.when(in_zone, F.lit(REJECT))
            .when(~grid, F.lit(review_label(radius_m)))
            .otherwise(F.lit(PASS)))


@dataclass
class Layers:
    """The checked layers of one data folder, built lazily."""

    spark: SparkSession
    folder: str
    reach_indexes: dict[tuple[float, ...], ReachIndex] = field(default_factory=dict, repr=False)

    @cached_property
    def raw_sites(self) -> DataFrame:
        return T.read_sites(self.spark, self.folder)

    @cached_property
    def raw_substations(self) -> DataFrame:
        return T.read_substations(self.spark, self.folder)

    @cached_property
    def raw_zones(self) -> DataFrame:
        return T.read_zones(self.spark, self.folder)

    @cached_property
    def raw_boundaries(self) -> DataFrame:
        return T.read_boundaries(self.spark, self.folder)

    @cached_property
    def raw_requests(self) -> DataFrame:
        return T.read_requests(self.spark, self.folder)

    @cached_property
    def sites(self) -> DataFrame:
        """Sites passing the check: id, name, tech, x, y (x/y null without location)."""
        return L.site_layer(self.raw_sites)

    @cached_property
    def substations(self) -> DataFrame:
        """Located substations passing the check: id, name, x, y."""
        return L.substation_layer(self.raw_substations).filter(F.col("x").isNotNull())

    @cached_property
    def zones(self) -> DataFrame:
        """Valid zones, parsed once and stored."""
        return keep_small(L.zone_layer(self.raw_zones))

    @cached_property
    def municipalities(self) -> DataFrame:
        """Live municipalities in lon/lat, converted once and stored."""
        return keep_small(L.load_boundaries(self.raw_boundaries))

    @cached_property
    def municipality_names(self) -> DataFrame:
        """fid, objectid, municipality and province; only fid is sure to be there and unique."""
        return self.municipalities.select("fid", "objectid", "municipality", "province")

    @cached_property
    def zone_index(self) -> PolygonIndex:
        return build_polygon_index(self.zones.select(F.col("id").alias("pid"), "rings"))

    @cached_property
    def municipality_index(self) -> PolygonIndex:
        """Municipalities by a struct of their names, so that a site finds these with its municipality."""
        return build_polygon_index(self.municipalities.select(F.struct("fid", "objectid", "municipality", "province").alias("pid"), "rings"))

    def reach_index(self, radii: tuple[float, ...]) -> ReachIndex:
        """The substations for lookups within ``radii``, indexed once."""
        if radii not in self.reach_indexes:
            self.reach_indexes[radii] = build_reach_index(self.substations, radii)
        return self.reach_indexes[radii]


def zone_pairs(layers: Layers) -> DataFrame:
    """(site_id, zone_id) for every valid zone strictly containing a valid site."""
    return contains_pairs(layers.sites, layers.zone_index).select(
        F.col("point_id").alias("site_id"), F.col("pid").alias("zone_id"))


def municipality_pairs(layers: Layers) -> DataFrame:
    """(site_id, fid, objectid, municipality, province) for every live municipality strictly containing a site."""
    return contains_pairs(layers.sites, layers.municipality_index).select(F.col("point_id").alias("site_id"), "pid.*")


def grid_pairs_m(layers: Layers, radius_m: float = GRID_RADIUS_M) -> DataFrame:
    """(site_id, substation_id, distance_m) for pairs within the radius."""
    return distance_join(layers.sites, layers.substations, radius_m).select(
        F.col("lid").alias("site_id"), F.col("rid").alias("substation_id"), "distance_m")


def screen_sites(layers: Layers, radii: tuple[float, ...] = (GRID_RADIUS_M,),
                 municipalities: bool = False, zones: bool = True) -> DataFrame:
    """One row per valid site with every finding the reports need.

    Columns: site_id, site, tech, x, y, has_location, in_exclusion_zone,
    zone_count, grid_within_<r> for each radius, and municipalities (array of
    struct<fid, objectid, municipality, province>) when asked for.  One look
    at the substations within the largest radius serves every radius.
    """
    found = layers.sites.select("id", "name", "tech", "x", "y")
    keep = [F.col("id").alias("site_id"), F.col("name").alias("site"), "tech", "x", "y",
            (F.col("x").isNotNull() & F.col("y").isNotNull()).alias("has_location")]
    n_zones = F.lit(0)
    if zones:
        found, n_zones = with_containing(found, layers.zone_index, "zones"), F.size("zones")
    keep += [(n_zones > 0).alias("in_exclusion_zone"), n_zones.cast("long").alias("zone_count")]
    if municipalities:
        found = with_containing(found, layers.municipality_index, "municipalities")
        keep.append("municipalities")
    if radii:
        flags = [grid_flag_name(r) for r in radii]
        found = with_reach(found, layers.reach_index(radii), flags)
        keep += flags
    return found.select(*keep)


def with_verdict(screened: DataFrame, radius_m: float = GRID_RADIUS_M) -> DataFrame:
    flag = grid_flag_name(radius_m)
    return screened.withColumn("verdict", verdict(F.col("in_exclusion_zone"), F.col(flag), radius_m))


def report_rows(screened: DataFrame) -> DataFrame:
    """One row per (site, containing municipality); a site in none keeps one null row."""
    return screened.select("*", F.explode_outer("municipalities").alias("m")).select(
        "*", F.col("m.objectid").alias("objectid"), F.col("m.municipality").alias("municipality"),
        F.col("m.province").alias("province")).drop("m", "municipalities")
