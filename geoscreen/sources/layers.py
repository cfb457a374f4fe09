"""Layers built from raw rows, with the rows that fail their checks set aside.

* point layers: ``id``, attributes, ``x``/``y`` in EPSG:4326 degrees;
* the zone layer: ``id``, ``name``, ``rings`` (shell first), counts, extent;
* the municipality layer: attributes in lower case, ``municipality``,
  ``rings`` converted to lon/lat, shell and hole counts, extent.

Each loader returns ``(layer, quarantine)``; the quarantine keeps the raw
row plus the first failing ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscreen.functions.checks import WGS84_LONLAT, point_problem, point_problems, wrong_srid
from geoscreen.functions.crs import rings_to_lonlat
from geoscreen.functions.fence import fence
from geoscreen.functions.rings import ring_closed, ring_short, ring_signed_area, rings_extent, rings_vertex_count
from geoscreen.functions.wkt import with_parsed_wkt

UTM_35S = 32735


def point_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Point coordinates: both null when either input is null."""
    has = lon.isNotNull() & lat.isNotNull()
    return F.when(has, lon).alias("x"), F.when(has, lat).alias("y")


def points_from_xy(df: DataFrame, x: str = "lon", y: str = "lat", keep: list[str] | None = None,
                   srid: int = WGS84_LONLAT) -> DataFrame:
    """Label each row's coordinates as a point in ``srid`` without moving them."""
    cols = keep if keep is not None else [c for c in df.columns if c not in (x, y, "srid")]
    px, py = point_xy(F.col(x), F.col(y))
    return df.select(*cols, px, py, F.lit(srid).cast("int").alias("srid"))


def check_points(raw: DataFrame, key: str = "id") -> DataFrame:
    """(id, problem) for every rule a raw lon/lat row breaks, keys included."""
    dup = (raw.groupBy(key).count().filter("count > 1")
           .select(F.col(key), F.lit("duplicate_id").alias("problem")))
    rules = (raw.select(key, F.explode(point_problems(F.col("lon"), F.col("lat"), F.col("srid"))).alias("problem")))
    return dup.unionByName(rules).distinct()


def load_points(raw: DataFrame, attrs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split raw lon/lat rows into a point layer and a quarantine."""
    reason = point_problem(F.col("lon"), F.col("lat"), F.col("srid"))
    tagged = raw.withColumn("reason", reason)
    px, py = point_xy(F.col("lon"), F.col("lat"))
    layer = tagged.filter(F.col("reason").isNull()).select("id", *attrs, px, py)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return layer, quarantine


def load_sites(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return load_points(raw, ["name", "tech"])


def load_substations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return load_points(raw, ["name"])


def site_layer(raw: DataFrame) -> DataFrame:
    return load_sites(raw)[0]


def substation_layer(raw: DataFrame) -> DataFrame:
    return load_substations(raw)[0]


# ---------------------------------------------------------------- zones

def parse_zones(raw: DataFrame) -> DataFrame:
    """Raw zone rows with ``kind`` and ``parts`` parsed from their text."""
    return with_parsed_wkt(raw, "wkt")


def _all_rings(parts: Column) -> Column:
    return F.flatten(parts)


def zone_problems_col(srid: Column, kind: Column, parts: Column) -> Column:
    """Array of the rules a parsed zone row breaks, in reporting order."""
    rings = _all_rings(parts)
    return F.filter(F.array(
        F.when(wrong_srid(srid), F.lit("wrong_srid")),
        F.when(kind.isNull(), F.lit("bad_text")),
        F.when(kind.isNotNull() & (kind != "POLYGON"), F.lit("wrong_kind")),
        F.when(kind.isNotNull() & F.exists(rings, lambda r: ~ring_closed(r)), F.lit("open_ring")),
        F.when(kind.isNotNull() & F.exists(rings, ring_short), F.lit("short_ring")),
    ), lambda p: p.isNotNull())


def check_zones(raw: DataFrame) -> DataFrame:
    """(id, problem) for every rule a raw zone row breaks, each once per id."""
    parsed = parse_zones(raw)
    dup = (raw.groupBy("id").count().filter("count > 1")
           .select("id", F.lit("duplicate_id").alias("problem")))
    rules = parsed.select("id", F.explode(zone_problems_col(F.col("srid"), F.col("kind"), F.col("parts")))
                          .alias("problem"))
    return dup.unionByName(rules).distinct()


def load_zones(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone layer of valid POLYGON rows, one per id, and the quarantine.

    A repeated id is a copy of the same row, so the layer keeps one of them.
    """
    parsed = parse_zones(raw).withColumn(
        "reason", F.try_element_at(zone_problems_col(F.col("srid"), F.col("kind"), F.col("parts")), F.lit(1)))
    good = parsed.filter(F.col("reason").isNull())
    rings = F.try_element_at(F.col("parts"), F.lit(1))
    layer = (good.select("id", "name", rings.alias("rings"))
             .dropDuplicates(["id"])
             .withColumn("ext", rings_extent(F.col("rings")))
             .select("id", "name", "rings",
                     (F.size("rings") - 1).cast("long").alias("n_holes"),
                     rings_vertex_count(F.col("rings")).alias("n_vertices"),
                     "ext.xmin", "ext.ymin", "ext.xmax", "ext.ymax"))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return layer, quarantine


def zone_layer(raw: DataFrame) -> DataFrame:
    return load_zones(raw)[0]


# ---------------------------------------------------------- municipalities

def check_boundaries(raw: DataFrame) -> DataFrame:
    """(fid, problem) for records that are skipped or unusable."""
    rings = F.coalesce(F.col("rings"), F.array())
    live = raw.filter(~F.col("deleted"))
    dup_obj = (live.groupBy("objectid").count().filter("count > 1").select("objectid")
               .join(live.select("fid", "objectid"), "objectid")
               .select("fid", F.lit("duplicate_objectid").alias("problem")))
    rules = raw.select("fid", F.explode(F.filter(F.array(
        F.when(F.col("deleted"), F.lit("deleted")),
        F.when((F.col("shape_type") == 0) | F.col("rings").isNull(), F.lit("null_shape")),
        F.when(F.exists(rings, lambda r: ~ring_closed(r)), F.lit("open_ring")),
        F.when(F.exists(rings, ring_short), F.lit("short_ring")),
    ), lambda p: p.isNotNull())).alias("problem"))
    return rules.unionByName(dup_obj).distinct()


def load_boundaries(raw: DataFrame, source_srid: int = UTM_35S) -> DataFrame:
    """Municipality layer in lon/lat from decoded shapefile records.

    Deleted records are skipped; a null shape still loads, with no rings and
    a null extent.  Clockwise rings are shells and counter-clockwise rings
    holes; containment uses the even-odd rule over all rings, which agrees
    with that reading for properly nested rings.
    """
    live = raw.filter(~F.col("deleted"))
    live = live.toDF(*[c.lower() for c in live.columns]).withColumnRenamed("municname", "municipality")
    shape = F.when((F.col("shape_type") != 0) & F.col("rings").isNotNull(), F.col("rings"))
    areas = F.transform(shape, ring_signed_area)
    lonlat = rings_to_lonlat(shape, source_srid)
    out = (live.withColumn("areas", areas)
           .withColumn("rings", lonlat)
           .withColumn("ext", F.when(F.col("rings").isNotNull(), rings_extent(F.col("rings")))))
    attrs = [c for c in live.columns if c not in ("rings", "deleted", "shape_type")]
    return fence(out.select(
        *attrs, "rings",
        F.when(F.col("areas").isNotNull(), F.size(F.filter("areas", lambda a: a < 0)))
        .otherwise(F.lit(0)).cast("long").alias("n_shells"),
        F.when(F.col("areas").isNotNull(), F.size(F.filter("areas", lambda a: a > 0)))
        .otherwise(F.lit(0)).cast("long").alias("n_holes"),
        F.col("ext.xmin").alias("xmin"), F.col("ext.ymin").alias("ymin"),
        F.col("ext.xmax").alias("xmax"), F.col("ext.ymax").alias("ymax")))
