"""The site register: repeated submissions of one site as one current entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.plans.common import Layers
from geoscreen.plans.layer_jobs import write_layer
from geoscreen.session import store_path
from geoscreen.sources.layers import load_points


def comparable(text: Column) -> Column:
    """Text in lower case with each run of white space, no-break spaces too, as one blank and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def site_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site with the name and technology of its latest submission, stored as the register.

    Submissions are of one site if name, technology and location agree.  Without
    a name or a location a submission can't be matched and stays by itself.
    """
    rows = load_points(Layers(spark, folder).raw_sites, ["name", "tech", "submitted_at"])[0]
    alone = F.when(F.col("name").isNull() | F.col("x").isNull(), F.col("id"))
    sites = rows.groupBy(comparable(F.col("name")), comparable(F.col("tech")), "x", "y", alone).agg(
        F.max(F.struct("submitted_at", "id", "name", "tech")).alias("latest"),
        F.min("submitted_at").alias("first_submitted_at"), F.count("*").alias("submissions"))
    register = sites.select(F.col("latest.id").alias("site_id"), "latest.name", "latest.tech", "first_submitted_at",
                            F.col("latest.submitted_at").alias("last_submitted_at"), "submissions")
    return write_layer(register, store_path(spark, "site_register"))
