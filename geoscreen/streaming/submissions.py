"""Daily submission counts kept current as sites stream in.

Each micro-batch adds its own per-day counts under its batch id; the daily
totals are the sum over batches.  A late row counts on the day of its own
``submitted_at`` (the event time), however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.plans.common import PASS, Layers
from geoscreen.session import cut_lineage
from geoscreen.streaming.common import run_available, site_stream, stream_path, utc_day, write_batch
from geoscreen.streaming.verdict_stream import screen_batch


def batch_counts(static: Layers, raw_batch: DataFrame) -> DataFrame:
    """(day, submitted, valid, passed) of one batch."""
    raw = raw_batch.withColumn("day", utc_day(F.col("submitted_at")))
    verdicts, bad = screen_batch(static, raw_batch)
    rows = (raw.select("id", "day")
            .join(verdicts.select(F.col("site_id").alias("id"), "verdict"), "id", "left"))
    return rows.groupBy("day").agg(
        F.count("*").alias("submitted"),
        F.count("verdict").alias("valid"),
        F.count(F.when(F.col("verdict") == F.lit(PASS), True)).alias("passed"))


def daily_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day").agg(*[F.sum(c).cast("long").alias(c) for c in ("submitted", "valid", "passed")])


def streaming_submission_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the count stream over everything submitted and return the daily totals."""
    base = stream_path(spark, folder, "daily_counts")
    out = base + "/data"
    static = Layers(spark, folder)
    static.substations = cut_lineage(static.substations, "substations")
    _ = static.zone_index

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_counts(static, batch), out, batch_id)

    run_available(site_stream(spark, folder), handle, base + "/checkpoint")
    return daily_totals(spark.read.parquet(out))
