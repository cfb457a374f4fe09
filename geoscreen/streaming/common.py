"""Reading candidate sites as a stream and writing idempotent micro-batches."""

from __future__ import annotations

import copy
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.plans.common import Layers
from geoscreen.session import store_path
from geoscreen.sources.tables import CANDIDATE_SITES

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def site_stream(spark: SparkSession, folder: str) -> DataFrame:
    """candidate_sites of ``folder`` as a stream, in file order, late rows included.

    The table may be one file or a folder of files.  A plain path to one file is
    refused by the stream source, and a pattern that only it matches is not.
    Files never count as too old to read, however late they arrive.  All that
    have arrived share one micro-batch, whatever their size, because every batch
    broadcasts the fixed layers again.
    """
    return (spark.readStream.schema(CANDIDATE_SITES)
            .option("maxFileAge", "36500d")
            .parquet(f"{folder}/candidate_sites.parque[t]"))


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a stream over ``folder`` keeps its output and progress; each folder has its own."""
    return store_path(spark, f"streams/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}")


def with_batch_sites(static: Layers, sites: DataFrame) -> Layers:
    """The static layers with the site layer replaced by one batch's sites."""
    layers = copy.copy(static)
    layers.sites = sites
    return layers


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt.

    A batch replayed after a restart carries the same id and the same rows,
    so the replay overwrites its folder instead of adding duplicates.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
