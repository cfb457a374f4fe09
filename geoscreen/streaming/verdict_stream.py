"""Continuous screening: one current verdict per site as submissions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.plans.common import GRID_RADIUS_M, Layers, grid_flag_name, screen_sites, with_verdict
from geoscreen.session import cut_lineage
from geoscreen.sources.layers import load_sites
from geoscreen.streaming.common import run_available, site_stream, stream_path, with_batch_sites, write_batch


def screen_batch(static: Layers, raw_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts and quarantine rows for one batch of raw site rows."""
    layer, quarantine = load_sites(raw_batch)
    screened = with_verdict(screen_sites(with_batch_sites(static, layer)), GRID_RADIUS_M)
    verdicts = screened.select("site_id", F.col(grid_flag_name(GRID_RADIUS_M)).alias("grid_within_30km"),
                               "in_exclusion_zone", "verdict")
    return verdicts, quarantine


def start_site_verdicts(spark: SparkSession, folder: str, out: str, quarantine: str, checkpoint: str) -> None:
    """Screen every site submitted so far, appending verdicts batch by batch.

    Progress lives in ``checkpoint``; each batch is written under its own id,
    so a restart neither loses nor repeats a site.
    """
    static = Layers(spark, folder)
    static.substations = cut_lineage(static.substations, "substations")
    _ = static.zone_index

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts, bad = screen_batch(static, batch)
        write_batch(bad, quarantine, batch_id)
        write_batch(verdicts, out, batch_id)

    run_available(site_stream(spark, folder), handle, checkpoint)


def streaming_site_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the verdict stream over everything submitted and return the stored verdicts."""
    base = stream_path(spark, folder, "site_verdicts")
    out = base + "/data"
    start_site_verdicts(spark, folder, out, base + "/quarantine", base + "/checkpoint")
    return spark.read.parquet(out).select("site_id", "grid_within_30km", "in_exclusion_zone", "verdict")
