"""Monthly merges into the stored screening report.

The report is stored by the UTC month of submission.  A merge screens the
sites of its batch and replaces the rows held for their ids, wherever those
stand; other rows of the same months stay.  Only the months that a batch
touches are written again, so a batch merged twice changes nothing and batches
may come in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.plans.common import Layers
from geoscreen.plans.reports import REPORT_COLUMNS, screening_rows
from geoscreen.session import cut_lineage
from geoscreen.streaming.common import stream_path, utc_day, with_batch_sites
from geoscreen.sources.layers import site_layer


def _month(ts):
    return F.trunc(utc_day(ts), "month")


def _sites_by_month(raw_sites: DataFrame) -> DataFrame:
    """``raw_sites`` with their month, stored by it, so that a merge reads no other month."""
    return cut_lineage(raw_sites.withColumn("month", _month(F.col("submitted_at"))), "months", "month")


def _stored(spark: SparkSession, report_path: str) -> DataFrame | None:
    """The stored rows with their month, or None before the first merge."""
    try:
        return spark.read.parquet(report_path).withColumn("month", F.col("month").cast("date"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_sites(static: Layers, raw_sites: DataFrame, report_path: str) -> None:
    """Screen ``raw_sites`` and upsert their rows into the stored report by site id.

    Each month written holds one row without a site, so that a month whose last
    site moved elsewhere is replaced too.  A large month is written by several tasks.
    """
    spark, columns = raw_sites.sparkSession, [*REPORT_COLUMNS, "month"]
    batch = raw_sites.select(F.col("id").alias("site_id"), _month(F.col("submitted_at")).alias("month"))
    # the month travels with the name, so that rows aren't shuffled to meet it
    sites = site_layer(raw_sites.withColumn("name", F.struct("name", _month(F.col("submitted_at")).alias("month"))))
    rows = screening_rows(with_batch_sites(static, sites)).withColumns({"month": F.col("site.month"), "site": F.col("site.name")}).select(*columns)
    touched, stored = batch.select("month"), _stored(spark, report_path)
    if stored is not None:
        touched = touched.union(stored.join(batch.select("site_id"), "site_id", "left_semi").select("month"))
        others = stored.filter("site_id is not null").join(touched.distinct(), "month", "left_semi")
        rows = rows.unionByName(others.join(batch.select("site_id"), "site_id", "left_anti").select(*columns))
    marks = touched.distinct().select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in REPORT_COLUMNS], "month")
    merged = cut_lineage(rows.unionByName(marks), "merge")
    (merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(report_path))


def merge_month(spark: SparkSession, folder: str, month: dt.date, report_path: str) -> None:
    """Merge the sites submitted in one UTC calendar month into the report."""
    static = Layers(spark, folder)
    raw = static.raw_sites.filter(_month(F.col("submitted_at")) == F.lit(month))
    merge_sites(static, raw, report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.parquet(report_path).filter("site_id is not null").select(*REPORT_COLUMNS)


def incremental_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the sites of ``folder`` into the stored report month by month and return the report."""
    path = stream_path(spark, folder, "incremental_report")
    static = Layers(spark, folder)
    static.substations = cut_lineage(static.substations, "substations")
    static.municipality_names = cut_lineage(static.municipality_names, "names")
    _ = static.zone_index, static.municipality_index  # built once for all months
    by_month, columns = _sites_by_month(static.raw_sites), static.raw_sites.columns
    months = by_month.select("month").distinct().orderBy("month").collect()
    for row in months:
        merge_sites(static, by_month.filter(F.col("month") == F.lit(row.month)).select(*columns), path)
    return read_report(spark, path) if months else screening_rows(static).select(*REPORT_COLUMNS)
