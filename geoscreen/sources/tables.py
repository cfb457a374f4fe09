"""Declared schemas of the raw input tables and their readers.

Reading with a declared schema (never inference) keeps column types stable
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(VERTEX))

CANDIDATE_SITES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("tech", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType(), False),
])

SUBSTATIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("srid", T.IntegerType()),
])

EXCLUSION_ZONES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("wkt", T.StringType()),
    T.StructField("srid", T.IntegerType()),
])

MUNICIPAL_BOUNDARIES = T.StructType([
    T.StructField("fid", T.LongType(), False),
    T.StructField("deleted", T.BooleanType(), False),
    T.StructField("shape_type", T.IntegerType(), False),
    T.StructField("rings", RINGS),
    T.StructField("objectid", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cat2", T.StringType()),
    T.StructField("cat_b", T.StringType()),
    T.StructField("municname", T.StringType()),
    T.StructField("namecode", T.StringType()),
    T.StructField("map_title", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("district_n", T.StringType()),
    T.StructField("date", T.DateType()),
])

DISTANCE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("site_id", T.LongType()),
    T.StructField("substation_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType(), False),
])

SCHEMAS = {
    "candidate_sites": CANDIDATE_SITES,
    "substations": SUBSTATIONS,
    "exclusion_zones": EXCLUSION_ZONES,
    "municipal_boundaries": MUNICIPAL_BOUNDARIES,
    "distance_requests": DISTANCE_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candidate_sites")


def read_substations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "substations")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exclusion_zones")


def read_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "municipal_boundaries")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "distance_requests")
