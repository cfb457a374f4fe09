"""Reading tables, cutting lineage and filtering by key for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the key filter: 262,144 rows of 64 bits, a few MB whatever the data.
FILTER_BITS = 1 << 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session; below the warehouse if none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so that it outlives any executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def with_possible(df: DataFrame, keys: list[str], wanted: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false only where the row's ``keys`` are surely not in ``wanted``.

    ``wanted`` is folded into a bitmap of FILTER_BITS bits, one row per 64 bits,
    so what is broadcast has a fixed size.  With more keys the bitmap fills up
    and lets more rows pass; it never loses one.  It saves moving or hashing
    texts of documents that a later exact join would drop anyway.
    """
    def place(columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))

    words = (wanted.select(place(keys).alias("__bit"))
             .groupBy(F.expr("__bit div 64").alias("__word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(__bit % 64 as int)))").alias("__bits")))
    placed = df.withColumn("__bit", place(keys)).withColumn("__word", F.expr("__bit div 64"))
    hit = F.expr("coalesce(shiftrightunsigned(__bits, cast(__bit % 64 as int)) & 1L, 0L) = 1L")
    return (placed.join(F.broadcast(words), "__word", "left")
            .withColumn(flag, hit).drop("__word", "__bit", "__bits"))


def only_possible(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` that may have their ``keys`` in ``wanted``; see with_possible."""
    return with_possible(df, keys, wanted, "__possible").filter("__possible").drop("__possible")


def without(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` less the ids in ``dropped``; texts of surely kept rows aren't shuffled."""
    flagged = with_possible(docs, [doc_id], dropped.select(doc_id), "__possible")
    kept = flagged.filter(~F.col("__possible")).drop("__possible")
    unsure = flagged.filter("__possible").drop("__possible")
    return kept.unionByName(unsure.join(dropped.select(doc_id), doc_id, "left_anti"))
