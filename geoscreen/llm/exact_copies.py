"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts that are equal have equal lengths and equal beginnings.  A first read
groups documents by length and a hash of their first characters; both come from
the same pass over the column.  Only documents whose group has another member
get a hash of their whole text in a second read, and only those hashes are
grouped again.  No text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import cut, only_possible, read_table, with_possible, without

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 digests: bool = False, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the document with the largest id stays.  A null text counts
    as empty, and empty texts equal each other.  A row without an id belongs to
    no group and stays.  Rows that repeat id and text count as members and are
    all marked kept, since an id can't tell them apart; ``drop_copies`` leaves
    one of them.  ``digests`` asks for ``text_sha256`` of every document; it is
    otherwise null where no other document can be equal.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    rows = rows.select("doc_id", "content", F.octet_length("content").alias("n_bytes"),
                       F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix_hash"))
    alike = (rows.filter("doc_id is not null").groupBy("n_bytes", "prefix_hash").count()
             .filter("count > 1"))
    surviving = with_possible(rows, ["n_bytes", "prefix_hash"], alike, "surviving")
    digest = F.sha2("content", 256)
    hashed = cut(surviving.select(
        "doc_id", F.expr("surviving and doc_id is not null").alias("surviving"),
        (digest if digests else F.when(F.col("surviving"), digest)).alias("text_sha256")))
    groups = (hashed.filter("surviving").groupBy("text_sha256")
              .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
              .filter("group_size > 1"))
    key = F.when(F.col("doc_id").isNotNull(), F.col("text_sha256"))
    joined = (hashed.withColumn("key", key)
              .join(groups.withColumnRenamed("text_sha256", "key"), "key", "left"))
    keep = F.coalesce("keep_id", "doc_id")
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text, all columns as they were."""
    copies = cut(exact_copies(docs, doc_id, text).filter("group_size > 1"))
    gone = copies.filter("not kept").select(F.col("doc_id").alias(doc_id), F.col("text_sha256").alias("__digest"))
    ids = docs.select(doc_id).filter(F.col(doc_id).isNotNull())
    repeated = cut(only_possible(ids, [doc_id], copies.select(F.col("doc_id").alias(doc_id)))
                   .groupBy(doc_id).count().filter("count > 1").select(doc_id))
    if repeated.isEmpty():
        return without(docs, gone, doc_id)
    # an id on several rows doesn't tell which of its texts is a copy
    several = (only_possible(docs, [doc_id], repeated).join(repeated, doc_id, "left_semi")
               .withColumn("__digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    once = several.join(gone, [doc_id, "__digest"], "left_anti").dropDuplicates([doc_id, "__digest"]).drop("__digest")
    return without(docs, gone.select(doc_id).unionByName(repeated), doc_id).unionByName(once)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of ``folder``, with the digest of each text."""
    return exact_copies(read_table(spark, folder, "documents"), digests=True)


#: The same result in plain SQL, for comparison.
DOCUMENT_COPIES_SQL = """
    with d as (select doc_id, sha256(coalesce(text, '')) as text_sha256 from documents)
    select doc_id, max(doc_id) over g as keep_id, count(*) over g as group_size,
           doc_id = max(doc_id) over g as kept, text_sha256
    from d window g as (partition by text_sha256)
"""
