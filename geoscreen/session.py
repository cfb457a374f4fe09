"""Session settings, the store root and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.geoscreen.store"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "geoscreen", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so shuffle partitions coalesce and skewed sort-merge joins
    split at run time; the UI is off because batch jobs need no web server.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def store_root(spark: SparkSession) -> str:
    """Folder under which the jobs keep their stored layers and reports.

    ``spark.geoscreen.store`` wins when set; otherwise the session's warehouse
    folder, which on a cluster is the shared table location.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/geoscreen"


def store_path(spark: SparkSession, name: str) -> str:
    return f"{store_root(spark)}/{name}"


def cut_lineage(df: DataFrame, name: str = "stage", by: str | None = None) -> DataFrame:
    """Write ``df`` to a table in the shared checkpoint folder, with a folder for each value of the column ``by``, and read it back.

    Without a checkpoint folder the table goes under the store root.  It
    survives the loss of an executor, unlike a cached or local checkpoint.  It
    is a written table and not ``checkpoint()`` because that collects the
    constraints of the whole plan, which takes minutes for reprojected rings.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or store_path(spark, "_stages")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*[by] if by else []).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if by else spark.read.parquet(path)
