"""Mixing sources to target weights by temperature, in DataFrame operations only.

The share of each source in all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is the smallest at which no
source repeats more than a limit allows and the entropy of the weights is no
higher than asked for.  Sources then fill their part of the token budget: whole
passes over their documents first, and for the rest a pseudo-random permutation
of blocks of documents, taken until the budget is spent.

Documents belong to blocks by a hash, so a source that holds most rows is many
blocks, and no step gathers a source: sums run over its blocks, and documents
are ordered only inside the one block of each source where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoscreen.llm.common import cut, read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 2.0
BLOCK_DOCS, MOST_BLOCKS = 2000, 65536
#: Exponents tried in one job; each job narrows the interval 16 times.
TRIED, JOBS = 15, 8


def temperature(sources: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None) -> tuple[float, float]:
    """The exponent for ``sources`` (source, n_tokens > 0), and the tokens of the whole mixture.

    Without ``budget``, the mixture is the smallest that holds every document.
    ``entropy`` is in nats.  If no exponent up to 1 meets the limits, it is 1.
    """
    total = sources.agg(F.sum("n_tokens")).first()[0]
    if not total:
        return 1.0, 0.0
    share = F.col("n_tokens") / F.lit(total)

    def measured(exponents: list[float]) -> list[tuple[float, float, float, float]]:
        columns = []
        for x in exponents:
            part = F.pow(share, F.lit(x))
            columns += [F.sum(part), F.sum(part * F.log(share)), F.max(part / share), F.min(part / share)]
        row = sources.agg(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first()
        return [tuple(row[4 * i:4 * i + 4]) for i in range(len(exponents))]

    def tokens(norm: float, least: float) -> float:
        return budget if budget is not None else total * norm / least

    def fits(x: float, norm: float, logs: float, most: float, least: float) -> bool:
        repeats = tokens(norm, least) * most / norm / total
        return ((max_repeats is None or repeats <= max_repeats * (1 + 1e-9))
                and (entropy is None or math.log(norm) - x * logs / norm <= entropy))

    low, high = 0.0, 1.0
    if fits(0.0, *measured([0.0])[0]):
        high = 0.0
    for _ in range(JOBS if high else 0):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(1, TRIED + 1)]
        good = [x for x, m in zip(tried, measured(tried), strict=True) if fits(x, *m)]
        step = (high - low) / (TRIED + 1)
        high = min(good, default=high)
        low = high - step
    norm, _, _, least = measured([high])[0]
    return high, float(tokens(norm, least))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 17) -> DataFrame:
    """One row for each time a document is used: ``doc_id, source, n_tokens, weight, epoch, block, block_order``.

    Blocks in the order of ``block_order`` make a training order in which every
    source keeps its weight.  Tokens are words between white space.  Null
    sources are a source of their own.  A source without any token is used
    once.  Rows that repeat an id are used alike.
    """
    rows = cut(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens"),
                           F.xxhash64("doc_id", F.lit(seed)).alias("h")))
    blocks_wanted = min(MOST_BLOCKS, 1 + rows.count() // BLOCK_DOCS)
    rows = rows.withColumn("block", F.pmod("h", F.lit(blocks_wanted)))
    blocks = cut(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")))
    sources = cut(blocks.groupBy("source").agg(F.sum("block_tokens").alias("n_tokens")))
    full = sources.filter("n_tokens > 0")
    exponent, wanted = temperature(full, max_repeats, entropy, budget)
    part = F.pow(F.col("n_tokens").cast("double"), F.lit(exponent))
    norm = full.agg(F.sum(part)).first()[0] or 1.0
    weight = F.when(F.col("n_tokens") > 0, part / norm).otherwise(0.0)
    # the largest source is used just once where the budget is open; rounding must not cost it a document
    passes = F.when(F.col("n_tokens") > 0, weight * wanted / F.col("n_tokens") + 1e-9).otherwise(1.0)
    sources = sources.select(F.col("source").alias("of"), weight.alias("weight"), F.floor(passes).alias("passes"),
                             ((passes - F.floor(passes)) * F.col("n_tokens")).alias("rest"))
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    blocks = blocks.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "left", F.col("rest") - F.sum("block_tokens").over(order) + F.col("block_tokens"))
    blocks = blocks.select(F.col("source").alias("of"), F.col("block").alias("in"), "block_tokens", "weight", "passes", "left")
    used = rows.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of", "in")
    whole = used.filter("left <= 0 or left >= block_tokens").withColumn("more", (F.col("left") > 0).cast("long"))
    within = Window.partitionBy("source", "block").orderBy("h", "doc_id")
    cut_off = (used.filter("left > 0 and left < block_tokens")
               .withColumn("more", (F.sum("n_tokens").over(within) <= F.col("left")).cast("long")))
    times = whole.unionByName(cut_off).withColumn("times", F.col("passes") + F.col("more")).filter("times > 0")
    return (times.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)))
            .select("doc_id", "source", "n_tokens", "weight", "epoch", "block",
                    F.xxhash64("source", "block", "epoch", F.lit(seed)).alias("block_order")))


def mixed(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with each row as often as the mixture uses it, all columns as they were."""
    uses = mix_sources(docs, **limits).select("doc_id", "epoch").distinct().select(F.col("doc_id").alias("__used"))
    return docs.join(uses, docs["doc_id"].eqNullSafe(F.col("__used"))).drop("__used")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents of ``folder`` in which no source repeats more than twice."""
    return mix_sources(read_table(spark, folder, "documents"))
