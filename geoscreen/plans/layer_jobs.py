"""Layer jobs: building, checking, numbering, reprojecting and storing layers.

The ``*_load`` jobs overwrite a stored layer under the store root (see
``geoscreen.session.store_root``), write the rows that fail the check to a
quarantine beside it, and return the stored layer read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscreen.functions.checks import WGS84_LONLAT, non_finite, wrong_srid
from geoscreen.functions.crs import lonlat_to_utm, utm_to_lonlat
from geoscreen.functions.fence import fence
from geoscreen.functions.geodesy import wrap_longitude
from geoscreen.functions.rings import rings_extent, rings_vertex_count
from geoscreen.operators.cells import cell_of, cell_range
from geoscreen.plans.common import Layers
from geoscreen.session import cut_lineage, store_path
from geoscreen.sources import layers as L

HOT_NAME = "Tsomelo Solar Cluster"
LAYOUT_CELL = 0.25
UTM_34S = 32734
UTM_35S = 32735


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Replace the layer stored at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def point_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every site row as a point labelled EPSG:4326; coordinates are not moved."""
    raw = Layers(spark, folder).raw_sites
    return L.points_from_xy(raw, keep=["id"]).select("id", "x", "y", "srid")


def set_srid(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel every substation as EPSG:4326 without changing a coordinate."""
    raw = Layers(spark, folder).raw_substations
    return raw.select("id", "lon", "lat", F.lit(WGS84_LONLAT).cast("int").alias("srid"))


def as_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Site points ready for metres: longitude wrapped, unmeasurable points nulled."""
    raw = Layers(spark, folder).raw_sites
    ok = (~wrong_srid(F.col("srid")) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
          & ~non_finite(F.col("lon")) & ~non_finite(F.col("lat")) & (F.abs(F.col("lat")) <= 90.0))
    lon = F.when(ok, wrap_longitude(F.col("lon")))
    return raw.select("id", lon.alias("lon"), F.when(ok, F.col("lat")).alias("lat"),
                      lon.isNotNull().alias("measurable"))


def site_layer_check(spark: SparkSession, folder: str) -> DataFrame:
    """(id, problem) for every site row breaking the point layer rules."""
    return L.check_points(Layers(spark, folder).raw_sites)


def zone_layer_check(spark: SparkSession, folder: str) -> DataFrame:
    """(id, problem) for every zone row breaking the polygon layer rules."""
    return L.check_zones(Layers(spark, folder).raw_zones)


def boundary_layer_check(spark: SparkSession, folder: str) -> DataFrame:
    """(fid, problem) for boundary records that are skipped or unusable."""
    return L.check_boundaries(Layers(spark, folder).raw_boundaries)


def wkt_polygon_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone row's text parsed: kind, part/ring/vertex counts and extent."""
    parsed = L.parse_zones(Layers(spark, folder).raw_zones)
    rings = F.flatten("parts")
    ext = rings_extent(rings)
    return fence(parsed.select(
        "id", "kind",
        F.size("parts").cast("long").alias("n_parts"),
        F.size(rings).cast("long").alias("n_rings"),
        rings_vertex_count(rings).alias("n_vertices"),
        ext["xmin"].alias("xmin"), ext["ymin"].alias("ymin"), ext["xmax"].alias("xmax"), ext["ymax"].alias("ymax"),
        "srid",
    )).select("id", "kind",
              *[F.when(F.col("kind").isNotNull(), F.col(c)).alias(c)
                for c in ("n_parts", "n_rings", "n_vertices", "xmin", "ymin", "xmax", "ymax")], "srid")


def with_ids(df: DataFrame, order_by: list[str], out: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order_by`` order without a single-partition window.

    Rows are range-partitioned and sorted, each row takes its position inside
    its partition from ``monotonically_increasing_id``, and per-partition
    offsets (one row per partition) are broadcast back.  The tagged rows are
    materialised first so the counts and the numbering see the same layout.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = cut_lineage(ordered.select("*", F.spark_partition_id().alias("__p"),
                                        F.monotonically_increasing_id().alias("__m")), "ids")
    counts = tagged.groupBy("__p").agg(F.count("*").alias("__n"), F.min("__m").alias("__m0"))
    offsets = counts.select("__p", "__m0", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off"))
    return (tagged.join(F.broadcast(offsets), "__p")
            .select(*df.columns, (F.col("__off") + F.col("__m") - F.col("__m0") + 1).alias(out)))


def layer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh serial key: sites numbered 1..n by submission time, then id."""
    raw = Layers(spark, folder).raw_sites.select("id", "submitted_at")
    return with_ids(raw, ["submitted_at", "id"]).select("id", "seq")


def spatial_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Located sites with their 0.25° cell, stored clustered by cell.

    Range partitioning plus a sort inside each file keeps every cell in a
    narrow slice of files, so Parquet min/max statistics let a scan for a
    cell skip the rest.
    """
    sites = Layers(spark, folder).sites.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = sites.select("id", cell_of(F.col("x"), LAYOUT_CELL).alias("cell_x"),
                         cell_of(F.col("y"), LAYOUT_CELL).alias("cell_y"), "x", "y")
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    clustered = cells.repartitionByRange(n, "cell_x", "cell_y").sortWithinPartitions("cell_x", "cell_y")
    stored = write_layer(clustered, store_path(spark, "site_layout"))
    return stored.select("id", "cell_x", "cell_y")


def zone_cell_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Every 0.25° cell touched by each valid zone's extent."""
    zones = Layers(spark, folder).zones
    return (zones.select("id", F.explode(cell_range(F.col("xmin"), F.col("xmax"), LAYOUT_CELL)).alias("cell_x"),
                         cell_range(F.col("ymin"), F.col("ymax"), LAYOUT_CELL).alias("ys"))
            .select("id", "cell_x", F.explode("ys").alias("cell_y")))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Live municipal records with municname exposed as municipality."""
    raw = Layers(spark, folder).raw_boundaries.filter(~F.col("deleted"))
    renamed = raw.withColumnRenamed("municname", "municipality")
    return renamed.select("objectid", "municipality", "district", "district_n")


def filter_by_name(spark: SparkSession, folder: str, name: str = HOT_NAME) -> DataFrame:
    """Site rows whose name equals ``name`` exactly (case, blanks, code points)."""
    raw = Layers(spark, folder).raw_sites
    return raw.filter(F.col("name") == F.lit(name)).select("id", "name", "tech", "lon", "lat")


def layer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of municipal features loaded (live records, null shapes included)."""
    raw = Layers(spark, folder).raw_boundaries
    return raw.filter(~F.col("deleted")).agg(F.count("*").alias("municipalities_loaded"))


def site_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the checked site layer, quarantining failing rows with their reason."""
    layer, quarantine = L.load_sites(Layers(spark, folder).raw_sites)
    quarantine.write.mode("overwrite").parquet(store_path(spark, "quarantine/candidate_sites"))
    return write_layer(layer, store_path(spark, "layers/candidate_sites")).select("id", "name", "tech", "x", "y")


def substation_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the checked substation layer, quarantining failing rows."""
    layer, quarantine = L.load_substations(Layers(spark, folder).raw_substations)
    quarantine.write.mode("overwrite").parquet(store_path(spark, "quarantine/substations"))
    return write_layer(layer, store_path(spark, "layers/substations")).select("id", "name", "x", "y")


def zone_layer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed zone layer (one row per id), quarantining unusable rows."""
    layer, quarantine = L.load_zones(Layers(spark, folder).raw_zones)
    quarantine.write.mode("overwrite").parquet(store_path(spark, "quarantine/exclusion_zones"))
    stored = write_layer(layer, store_path(spark, "layers/exclusion_zones"))
    return stored.select("id", "name", "n_holes", "n_vertices", "xmin", "ymin", "xmax", "ymax")


def boundary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the municipality layer converted from UTM 35S to lon/lat."""
    layer = L.load_boundaries(Layers(spark, folder).raw_boundaries)
    stored = write_layer(layer, store_path(spark, "layers/municipalities"))
    return stored.select("objectid", "municipality", "cat_b", "province", "category", "date",
                         "n_shells", "n_holes", "xmin", "ymin", "xmax", "ymax")


def layer_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a stored site layer with freshly loaded rows and read it back."""
    layer = L.site_layer(Layers(spark, folder).raw_sites)
    return write_layer(layer, store_path(spark, "layers/site_roundtrip")).select("id", "name", "tech", "x", "y")


def boundary_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Lon/lat extent, feature count and vertex count of the loaded municipal layer."""
    layer = Layers(spark, folder).municipalities.filter(F.col("rings").isNotNull())
    return layer.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                     F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
                     F.count("*").alias("n_features"),
                     F.sum(rings_vertex_count(F.col("rings"))).cast("long").alias("n_vertices"))


def from_utm(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the live boundary records converted from UTM 35S to lon/lat."""
    raw = Layers(spark, folder).raw_boundaries
    live = raw.filter(~F.col("deleted") & (F.col("shape_type") != 0) & F.col("rings").isNotNull())
    rings = live.select("fid", F.posexplode("rings").alias("ring", "r"))
    verts = rings.select("fid", F.col("ring").cast("int").alias("ring"),
                         F.posexplode("r").alias("vertex", "v"))
    lon, lat = utm_to_lonlat(F.col("v.x"), F.col("v.y"), UTM_35S)
    return verts.select("fid", "ring", F.col("vertex").cast("int").alias("vertex"), lon.alias("lon"), lat.alias("lat"))


def to_utm(spark: SparkSession, folder: str) -> DataFrame:
    """Located valid sites projected to UTM zone 34S metres (longitude as given)."""
    sites = Layers(spark, folder).sites.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    e, n = lonlat_to_utm(F.col("x"), F.col("y"), UTM_34S)
    return sites.select("id", e.alias("easting"), n.alias("northing"))


# Reference SQL (DuckDB, raw tables as views) for the layer jobs whose result
# plain SQL states.
POINT_LAYER_SQL = """
SELECT id,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS x,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS y,
       CAST(4326 AS INTEGER) AS srid
FROM candidate_sites
"""

SET_SRID_SQL = "SELECT id, lon, lat, CAST(4326 AS INTEGER) AS srid FROM substations"

FILTER_BY_NAME_SQL = """
SELECT id, name, tech, lon, lat FROM candidate_sites WHERE name = 'Tsomelo Solar Cluster'
"""

LAYER_COUNT_SQL = "SELECT count(*) AS municipalities_loaded FROM municipal_boundaries WHERE NOT deleted"

PROJECT_RENAME_SQL = """
SELECT objectid, municname AS municipality, district, district_n FROM municipal_boundaries WHERE NOT deleted
"""

LAYER_IDS_SQL = "SELECT id, row_number() OVER (ORDER BY submitted_at, id) AS seq FROM candidate_sites"

SITE_LAYER_CHECK_SQL = """
SELECT id, 'duplicate_id' AS problem FROM candidate_sites GROUP BY id HAVING count(*) > 1
UNION
SELECT id, 'wrong_srid' FROM candidate_sites WHERE srid IS NULL OR srid <> 4326
UNION
SELECT id, 'non_finite' FROM candidate_sites WHERE isnan(lon) OR isinf(lon) OR isnan(lat) OR isinf(lat)
UNION
SELECT id, 'latitude_out_of_range' FROM candidate_sites WHERE isfinite(lat) AND abs(lat) > 90
"""

SPATIAL_LAYOUT_SQL = """
SELECT id, CAST(floor(lon / 0.25) AS BIGINT) AS cell_x, CAST(floor(lat / 0.25) AS BIGINT) AS cell_y
FROM candidate_sites
WHERE srid = 4326 AND lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND abs(lat) <= 90
"""
