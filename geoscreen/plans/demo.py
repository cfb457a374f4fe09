"""The demo screen: pairs in range, nearest substation, zone conflicts, verdicts.

Every function takes ``(spark, folder)``, reads the raw tables of that
folder and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.functions.geodesy import with_geodesic_distance
from geoscreen.functions.rounding import metres_to_km
from geoscreen.operators.containment import box_candidates
from geoscreen.operators.nearest import nearest_join as nearest_op
from geoscreen.plans.common import (GRID_RADIUS_M, Layers, grid_flag_name, grid_pairs_m, screen_sites,
                                    with_verdict, zone_pairs)


def distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (site, substation) pair at most 30 km apart on the ellipsoid, in metres."""
    return grid_pairs_m(Layers(spark, folder), GRID_RADIUS_M)


def grid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 30 km with both names and the distance in km to one decimal."""
    ly = Layers(spark, folder)
    # names travel with the ids, so that pairs aren't shuffled to meet them
    ly.sites = ly.sites.withColumn("id", F.struct("id", "name"))
    pairs = grid_pairs_m(ly, GRID_RADIUS_M).select("site_id.id", F.col("site_id.name").alias("site"), "substation_id", "distance_m")
    out = (pairs.withColumnRenamed("id", "site_id")
           .join(F.broadcast(ly.substations.select(F.col("id").alias("substation_id"),
                                                   F.col("name").alias("substation"))), "substation_id")
           .select("site_id", "substation_id", "site", "substation",
                   metres_to_km(F.col("distance_m")).alias("distance_km")))
    return out.orderBy(F.col("site").asc_nulls_last(), F.col("distance_km").asc_nulls_last())


def nearest_pairs(ly: Layers) -> DataFrame:
    """(site_id, substation_id, planar_degrees, distance_m) for each located site."""
    near = nearest_op(ly.sites, ly.substations)
    measured = with_geodesic_distance(near, "lx", "ly", "rx", "ry", out="distance_m")
    return measured.select(F.col("lid").alias("site_id"), F.col("rid").alias("substation_id"),
                           F.col("planar").alias("planar_degrees"), "distance_m")


def nearest_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid site's planar-nearest substation at any range, with geodesic metres.

    A site without location keeps a row of nulls; with no located substation
    the result is empty.
    """
    ly = Layers(spark, folder)
    if ly.substations.isEmpty():
        return spark.createDataFrame([], "site_id bigint, substation_id bigint, planar_degrees double, "
                                         "distance_m double")
    near = nearest_pairs(ly)
    return (ly.sites.select(F.col("id").alias("site_id"))
            .join(near, "site_id", "left")
            .select("site_id", "substation_id", "planar_degrees", "distance_m"))


def nearest_substation(spark: SparkSession, folder: str) -> DataFrame:
    """Each site with its planar-nearest substation's name and geodesic km, by distance."""
    ly = Layers(spark, folder)
    if ly.substations.isEmpty():
        return spark.createDataFrame([], "site_id bigint, site string, tech string, nearest_substation string, "
                                         "distance_km double")
    near = nearest_pairs(ly).join(
        F.broadcast(ly.substations.select(F.col("id").alias("substation_id"),
                                          F.col("name").alias("nearest_substation"))), "substation_id")
    out = (ly.sites.select(F.col("id").alias("site_id"), F.col("name").alias("site"), "tech")
           .join(near, "site_id", "left")
           .select("site_id", "site", "tech", "nearest_substation",
                   metres_to_km(F.col("distance_m")).alias("distance_km")))
    return out.orderBy(F.col("distance_km").asc_nulls_last(), "site_id")


def contains_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (site, zone) pair where the zone strictly contains the site."""
    return zone_pairs(Layers(spark, folder))


def zone_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sites inside a protected zone with the zone's name, ordered by site name."""
    ly = Layers(spark, folder)
    out = (zone_pairs(ly)
           .join(ly.sites.select(F.col("id").alias("site_id"), F.col("name").alias("site")), "site_id")
           .join(F.broadcast(ly.zones.select(F.col("id").alias("zone_id"), F.col("name").alias("exclusion_zone"))),
                 "zone_id")
           .select("site_id", "zone_id", "site", "exclusion_zone"))
    return out.orderBy(F.col("site").asc_nulls_last(), "site_id", "zone_id")


def contains_point(spark: SparkSession, folder: str) -> DataFrame:
    """Strict point-in-polygon flag for every site in a valid zone's closed extent."""
    ly = Layers(spark, folder)
    return box_candidates(ly.sites, ly.zone_index).select(
        F.col("point_id").alias("site_id"), F.col("pid").alias("zone_id"), "inside")


def proximity_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid site has a located substation within 30 km; one row per site."""
    s = screen_sites(Layers(spark, folder), zones=False)
    return s.select("site_id", F.col(grid_flag_name(GRID_RADIUS_M)).alias("grid_within_30km"))


def proximity_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sites with no located substation within 30 km."""
    ly = Layers(spark, folder)
    hits = grid_pairs_m(ly, GRID_RADIUS_M).select("site_id").distinct()  # a site's pairs meet in one task, so that one row of them is shuffled
    return (ly.sites.select(F.col("id").alias("site_id"), F.col("name").alias("site"), "tech")
            .join(hits, "site_id", "left_anti"))


def containment_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid site lies strictly inside some valid zone; one row per site."""
    return screen_sites(Layers(spark, folder), radii=()).select("site_id", "in_exclusion_zone")


def site_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid site with its grid flag, exclusion flag and verdict."""
    s = with_verdict(screen_sites(Layers(spark, folder)), GRID_RADIUS_M)
    out = s.select("site_id", "site", "tech", F.col(grid_flag_name(GRID_RADIUS_M)).alias("grid_within_30km"),
                   "in_exclusion_zone", "verdict")
    return out.orderBy("verdict", F.col("site").asc_nulls_last(), "site_id")


def verdict_rules_10km(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict rules with a 10 km grid radius; label and flag name carry it."""
    r = 10000.0
    s = with_verdict(screen_sites(Layers(spark, folder), radii=(r,)), r)
    return s.select("site_id", F.col(grid_flag_name(r)).alias("grid_within_10km"), "in_exclusion_zone", "verdict")


def approx_grid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Fast pairs within about 30 km using the sphere instead of the ellipsoid.

    The spherical distance is within 0.6% of the geodesic, so every pair
    nearer than 29.8 km is kept and none farther than 30.2 km; only pairs
    near the radius may differ from the exact join.
    """
    from geoscreen.functions.geodesy import central_angle
    from geoscreen.operators.proximity import distance_candidates
    from geoscreen.plans.requests import MEAN_RADIUS_M
    ly = Layers(spark, folder)
    cand = distance_candidates(ly.sites, ly.substations, GRID_RADIUS_M)
    d = central_angle(F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry")) * F.lit(MEAN_RADIUS_M)
    return (cand.select(F.col("lid").alias("site_id"), F.col("rid").alias("substation_id"), d.alias("distance_m"))
            .filter(F.col("distance_m") <= F.lit(GRID_RADIUS_M)))


def demo_screening_run(spark: SparkSession, folder: str) -> DataFrame:
    """Demo job: store the site, substation and zone layers, then run the five demo queries.

    Each result is stored under ``demo_run``; the job returns its path and row
    count.  Without a located substation there is no nearest one to store.
    """
    import copy

    from geoscreen.plans import layer_jobs
    from geoscreen.plans.requests import distance_three_ways as three_ways
    from geoscreen.session import store_path

    site_layer = layer_jobs.site_layer_load(spark, folder)
    sub_layer = layer_jobs.substation_layer_load(spark, folder)
    layer_jobs.zone_layer_load(spark, folder)
    ly = Layers(spark, folder)
    ly.sites = site_layer
    ly.substations = sub_layer.filter(F.col("x").isNotNull())
    ly.zones = spark.read.parquet(store_path(spark, "layers/exclusion_zones"))
    results = {
        "grid_pairs": grid_pairs_m(copy.copy(ly), GRID_RADIUS_M),
        "nearest_substation": nearest_pairs(ly) if not ly.substations.isEmpty() else None,
        "zone_conflicts": zone_pairs(ly),
        "distance_three_ways": three_ways(spark, folder),
        "site_verdicts": with_verdict(screen_sites(ly), GRID_RADIUS_M),
    }
    rows = []
    for name, df in results.items():
        if df is not None:
            path = store_path(spark, f"demo_run/{name}")
            rows.append((name, path, layer_jobs.write_layer(df, path).count()))
    return spark.createDataFrame(rows, "result string, path string, rows bigint")
