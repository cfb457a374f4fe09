"""Connected components of a graph given as pairs of nodes, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geoscreen.llm.common import cut


def _mark(links: DataFrame) -> Row:
    """Size and sum of hashes of the links; equal before and after a round that changed nothing."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``).

    The root is the smallest node that can be reached.  Each round points every
    node's larger neighbours at its smallest one, then its smaller neighbours;
    what is left at the end is a star around each root.  Every round ends in
    the checkpoint folder, and no round gathers a neighbourhood in one row.
    """
    links = cut(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = cut(small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                 F.col("m").alias("b")).filter("a <> b").distinct())
        now = _mark(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
