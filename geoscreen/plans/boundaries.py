"""Boundary jobs: which municipality holds each site, and counts per municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.functions.checks import WGS84_LONLAT, is_finite
from geoscreen.functions.crs import utm_to_lonlat
from geoscreen.functions.fence import fence
from geoscreen.functions.geodesy import with_geodesic_distance, wrap_longitude
from geoscreen.operators.containment import contains_pairs, with_containing
from geoscreen.operators.overlay import covered_areas
from geoscreen.plans.common import Layers, municipality_pairs, report_rows, screen_sites
from geoscreen.plans.layer_jobs import write_layer
from geoscreen.session import cut_lineage, store_path
from geoscreen.sources.layers import UTM_35S


def _by_name_order():
    return [F.col("site_count").desc(), F.col("municipality").asc_nulls_last()]


def site_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid site with the municipality holding it; a site in none keeps a null row."""
    s = screen_sites(Layers(spark, folder), radii=(), municipalities=True, zones=False)
    out = report_rows(s).select("site_id", "site", "tech", "municipality")
    return out.orderBy(F.col("site").asc_nulls_last(), "site_id", "municipality")


def polygon_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each municipality's contained sites; an empty municipality keeps a null row."""
    ly = Layers(spark, folder)
    members = cut_lineage(municipality_pairs(ly).select("fid", "objectid", "municipality", "site_id"), "members")
    empty = ly.municipality_names.join(members.select("fid").distinct(), "fid", "left_anti")
    columns = ["objectid", "municipality", "site_id"]
    return members.select(*columns).unionByName(empty.withColumn("site_id", F.lit(None).cast("long")).select(*columns))


def municipality_counts(ly: Layers) -> DataFrame:
    """(objectid, municipality, province, site_count) for every live record."""
    counts = municipality_pairs(ly).groupBy("fid").agg(F.count("*").alias("n"))
    return (ly.municipality_names.join(counts, "fid", "left")
            .select("objectid", "municipality", "province", F.coalesce("n", F.lit(0)).cast("long").alias("site_count")))


def sites_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sites per municipality name (records sharing a name merge), zeros included."""
    per = municipality_counts(Layers(spark, folder))
    out = per.groupBy("municipality").agg(F.sum("site_count").cast("long").alias("site_count"))
    return out.orderBy(*_by_name_order())


def empty_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality names that hold no valid site."""
    per = municipality_counts(Layers(spark, folder))
    return (per.groupBy("municipality").agg(F.sum("site_count").alias("n"))
            .filter(F.col("n") == 0).select("municipality"))


def substations_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Located substations strictly inside each live municipality, zeros included."""
    ly = Layers(spark, folder)
    pairs = contains_pairs(ly.substations, ly.municipality_index)
    counts = pairs.groupBy("pid.fid").agg(F.count("*").alias("n"))
    return (ly.municipality_names.join(counts, "fid", "left")
            .select("objectid", "municipality", F.coalesce("n", F.lit(0)).cast("long").alias("substation_count")))


def unassigned_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sites held by no municipality: outside, on a border, or without location."""
    s = screen_sites(Layers(spark, folder), radii=(), municipalities=True, zones=False)
    return s.filter(F.size("municipalities") == 0).select("site_id", "has_location")


def boundary_queries_run(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary job: store the municipality layer, each site's municipality and the counts.

    Results are stored as ``site_municipality`` and ``sites_per_municipality``
    under ``boundary_run``.  Returns one row per site and municipality with that
    municipality's site count and the number of features loaded; municipalities
    without a site follow with a null site.
    """
    ly = Layers(spark, folder)
    ly.municipalities = write_layer(ly.municipalities, store_path(spark, "layers/municipalities"))
    loaded = ly.municipalities.count()
    sites = report_rows(screen_sites(ly, radii=(), municipalities=True, zones=False)).select("site_id", "site", "tech", "municipality")
    sites = write_layer(sites, store_path(spark, "boundary_run/site_municipality"))
    per = municipality_counts(ly).groupBy("municipality").agg(F.sum("site_count").cast("long").alias("site_count"))
    per = write_layer(per, store_path(spark, "boundary_run/sites_per_municipality"))
    return (sites.join(per.withColumnRenamed("municipality", "name"), F.col("municipality").eqNullSafe(F.col("name")), "full")
            .select(F.lit(loaded).cast("long").alias("municipalities_loaded"), "site_id", "site", "tech",
                    F.coalesce("municipality", "name").alias("municipality"), "site_count"))


def municipality_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of municipalities with a common border and its length in metres.

    Neighbours repeat each other's vertices exactly, so a common edge is found
    by its two ends as stored, whichever way the rings run.  A municipality that
    fills another's hole is its neighbour; two that meet in a point aren't.
    """
    ly = Layers(spark, folder)
    rings = ly.raw_boundaries.filter("not deleted and shape_type <> 0").select("fid", F.explode("rings").alias("ring")).filter(F.size("ring") > 1)
    ends = rings.select("fid", F.explode(F.zip_with(F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring") - 1),
                                                    lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))).alias("edge"))
    edges = ends.filter("edge.a <> edge.b").distinct()
    shared = (edges.withColumnRenamed("fid", "fid_a").join(edges.withColumnRenamed("fid", "fid_b"), "edge").filter("fid_a < fid_b"))
    places = [c.alias(n) for end in "ab" for c, n in zip(utm_to_lonlat(F.col(f"edge.{end}.x"), F.col(f"edge.{end}.y"), UTM_35S), (f"x_{end}", f"y_{end}"))]
    measured = with_geodesic_distance(fence(shared.select("fid_a", "fid_b", *places)), "x_a", "y_a", "x_b", "y_b", out="metres")
    borders = measured.groupBy("fid_a", "fid_b").agg(F.sum("metres").alias("border_m"))
    for end in "ab":
        borders = borders.join(ly.raw_boundaries.select(F.col("fid").alias(f"fid_{end}"), F.col("municname").alias(f"municipality_{end}")), f"fid_{end}")
    return borders.select("fid_a", "fid_b", "municipality_a", "municipality_b", "border_m")


def protected_area_share(spark: SparkSession, folder: str) -> DataFrame:
    """Area of each live municipality, how much of it is protected land, and that as a share; overlapping zones count once.

    A municipality without a shape has no area and no share.
    """
    ly = Layers(spark, folder)
    zones = ly.zones.select("id", "rings").dropDuplicates(["id"])
    areas = covered_areas(ly.municipalities.select(F.col("fid").alias("id"), "rings"), zones)
    square_km = [F.coalesce(F.col(c) / 1e6, F.lit(0.0)) for c in ("area_m2", "covered_m2")]
    return (ly.municipality_names.join(areas, F.col("fid") == F.col("pid"), "left")
            .select("fid", "municipality", "province", square_km[0].alias("area_km2"), square_km[1].alias("protected_km2"),
                    F.try_divide("covered_m2", "area_m2").alias("protected_share")))


def coordinate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Sites outside every municipality that a whole turn of longitude or swapped coordinates would bring into one.

    Latitudes beyond 90 degrees are no obstacle, since they may be longitudes.
    """
    ly = Layers(spark, folder)
    given = (ly.raw_sites.filter((F.col("srid") == WGS84_LONLAT) & is_finite(F.col("lon")) & is_finite(F.col("lat")))
             .select(F.col("id").alias("site_id"), F.col("lon").alias("x"), F.col("lat").alias("y")))
    lost = with_containing(given, ly.municipality_index, "held", "site_id").filter(F.size("held") == 0).drop("held")
    turned = wrap_longitude("x")
    tries = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(problem).alias("problem"), x.alias("lon"), y.alias("lat"))
                      for rank, problem, x, y in ((1, "shifted", turned, F.col("y")), (2, "swapped", F.col("y"), F.col("x")))])
    moved = lost.select("site_id", F.inline(tries))
    right = with_containing(moved, ly.municipality_index, "held", "site_id", "lon", "lat").filter(F.size("held") > 0)
    return (right.groupBy("site_id").agg(F.min(F.struct("rank", "problem", "lon", "lat")).alias("best"))
            .select("site_id", "best.problem", "best.lon", "best.lat"))
