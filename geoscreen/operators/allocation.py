"""Places shared out under capacity, the best pairs first.

Points ask for the best target they have left, and a target that more ask than it
can take keeps the best of them.  The last one it keeps is its limit: everything
that ranks behind it is turned down for good, also what hasn't asked yet, so a
limit settles many pairs at once.  When no target is asked too often, the result
is the same as going through all pairs from the best to the worst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoscreen.operators.cells import join_small
from geoscreen.session import cut_lineage


#: Width in centimetres of the rings around a target in which points are counted before any are sorted.
RING = 50_000


def _running(counts: DataFrame, group: str, by: str) -> DataFrame:
    """``counts`` (group, by, size) with ``before``, the rows of the group that come earlier."""
    return counts.withColumn("before", F.sum("size").over(Window.partitionBy(group).orderBy(by)) - F.col("size"))


def nth_of_each(rows: DataFrame, group: str, order: list[str], n: int) -> DataFrame:
    """The ``n``-th row of each group in the given order, for groups with at least ``n`` rows; ``order`` begins with centimetres and leaves no ties.

    Counts tell which ring holds the row, and only this ring is sorted, over all
    tasks, so that a large one is spread over many.  Counts again tell which
    portion holds the row, and only that one is ranked.
    """
    holds = (F.col("before") < n) & (F.col("before") + F.col("size") >= n)
    ringed = rows.withColumn("ring", F.floor(F.col(order[0]) / RING))
    ring = _running(ringed.groupBy(group, "ring").agg(F.count("*").alias("size")), group, "ring").filter(holds)
    within = join_small(ringed, cut_lineage(ring.select(group, "ring", F.col("before").alias("inner")), "rings"), [group, "ring"], order[-1])
    placed = cut_lineage(within.repartitionByRange(group, *order).withColumn("portion", F.spark_partition_id()), "sorted")
    portions = _running(placed.groupBy(group, "inner", "portion").agg(F.count("*").alias("size")), group, "portion").withColumn("before", F.col("before") + F.col("inner"))
    wanted = portions.filter(holds).select(group, "portion", "before")
    rank = F.row_number().over(Window.partitionBy(group, "portion").orderBy(*order))
    return placed.join(wanted, [group, "portion"]).withColumn("rank", rank).filter(F.col("before") + F.col("rank") == n).select(*rows.columns)


def allocate(pairs: DataFrame, capacity: int) -> DataFrame:
    """(lid, rid, distance_m): the target that each point gets, at most ``capacity`` points to a target.

    ``pairs`` (lid, rid, distance_m) rank by distance rounded to a centimetre,
    then by lower ``lid``, then by lower ``rid``.  In that order a pair is taken if
    its point is still free and its target not yet full.  Points that find every
    target full are left out.  Pairs are stored once, and the limits say which are left.
    """
    if capacity < 1:
        raise ValueError(f"a target takes at least one point, not {capacity}")
    stored, limits = cut_lineage(pairs.select("lid", "rid", "distance_m"), "pairs"), None
    while True:
        left = stored.withColumn("cm", F.round(F.col("distance_m") * 100).cast("long"))
        if limits is not None:
            left = join_small(left, limits, ["rid"], "lid", how="left").filter(F.col("limit").isNull() | (F.struct("cm", "lid") <= F.col("limit")))
        best = left.groupBy("lid").agg(F.min(F.struct("cm", "rid", "distance_m")).alias("best"))
        asked = cut_lineage(best.select("lid", "best.*"), "asked")
        crowded = cut_lineage(asked.groupBy("rid").count().filter(F.col("count") > capacity).select("rid"), "crowded")
        if crowded.isEmpty():
            return asked.select("lid", "rid", "distance_m")
        crowd = join_small(asked.select("rid", "cm", "lid"), crowded, ["rid"], "lid")
        found = nth_of_each(crowd, "rid", ["cm", "lid"], capacity).select("rid", F.struct("cm", "lid").alias("limit"))
        limits = cut_lineage((found if limits is None else limits.unionByName(found)).groupBy("rid").agg(F.min("limit").alias("limit")), "limits")
