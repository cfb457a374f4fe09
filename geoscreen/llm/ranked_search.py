"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

Documents are dealt over tasks, and each task searches its own in blocks.  A
block has a list of (impact, document) for each term, highest impact first.
The lists of a query are read from the top; what was read of a document is the
lower end of its score interval, and the impact at which each list stands bounds
what it can still gain.  Reading goes on until every document that may be among
the best has a closed interval.  Nothing is looked up out of order.  The best of
all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscreen.llm.common import cut, read_table

#: Queries that one pass over the documents answers; more take several passes.
QUERIES_PER_PASS = 1000
#: Documents that a task indexes at a time.
BLOCK = 16_384
#: Entries that are read of each list at first; the depth doubles from there.
FIRST_DEPTH = 256
#: A-Z become a-z, and every other ASCII character but digits and a-z a blank; all else is part of terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _postings(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tfs``: length of each document with a term, and the query terms in it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, lengths, found, times = [], [], [], []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words = terms(text)
                if words:
                    counts = Counter(words)
                    held = counts.keys() & number.keys()
                    ids.append(doc_id)
                    lengths.append(len(words))
                    found.append([number[w] for w in held])
                    times.append([counts[w] for w in held])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                                              pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                                             ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, terms array<int>, tfs array<long>")


class _Block:
    """Impact-sorted lists of the terms in a block of documents."""

    def __init__(self, rows: pa.Table, weight: np.ndarray, n_docs: int, n_terms: int):
        rows = rows.combine_chunks()
        self.ids = rows["doc_id"].to_numpy()
        term = pa.compute.list_flatten(rows["terms"]).to_numpy()
        tf = pa.compute.list_flatten(rows["tfs"]).to_numpy()
        doc = pa.compute.list_parent_indices(rows["terms"]).to_numpy()
        m = 10 + (90 * rows["n"].to_numpy() * n_docs) // n_terms
        impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[doc]))
        order = np.lexsort((-impact, term))
        self.impact, self.doc = impact[order], doc[order]
        self.start = np.searchsorted(term[order], np.arange(len(weight) + 1))

    def best(self, query: np.ndarray, k: int, bar: int) -> list[tuple[int, int]]:
        """(-score, doc_id) of the ``k`` best documents that reach the score ``bar``; ties go to lower ids."""
        starts, ends = self.start[query], self.start[query + 1]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(query), len(self.ids)), bool)
        at, depth = starts.copy(), FIRST_DEPTH
        while True:
            upto = np.minimum(starts + depth, ends)
            for t, (a, b) in enumerate(zip(at.tolist(), upto.tolist(), strict=True)):
                if a < b:
                    lower[self.doc[a:b]] += self.impact[a:b]  # a list has a document once
                    seen[t, self.doc[a:b]] = True
            at, depth = upto, 2 * depth
            open_ = np.flatnonzero(at < ends)
            gain = self.impact[at[open_]]  # the most that each list can still add
            floor = max(bar, 1, int(np.partition(lower, -k)[-k]) if len(lower) >= k else 0)
            able = np.flatnonzero(lower + gain.sum() >= floor)
            upper = lower[able] + gain @ ~seen[np.ix_(open_, able)]
            able, upper = able[upper >= floor], upper[upper >= floor]
            if (upper == lower[able]).all():
                return sorted(zip((-lower[able]).tolist(), self.ids[able].tolist(), strict=True))[:k]


def _pass(docs: DataFrame, queries: list[tuple[object, str | None]], k: int) -> DataFrame:
    """The best documents of a bounded number of queries, by their place in the list: ``query, doc_id, score``."""
    asked = [sorted(set(terms(text))) for _, text in queries]
    number = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    held = cut(_postings(docs, number))
    n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(number), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    lists = [np.array([number[w] for w in words], np.int64) for words in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in lists]

        def take(waiting: list[pa.RecordBatch]) -> None:
            block = _Block(pa.Table.from_batches(waiting), weight, n_docs, n_terms)
            for q, query in enumerate(lists):
                if len(query):
                    bar = -best[q][-1][0] if len(best[q]) == k else 0
                    best[q] = sorted(best[q] + block.best(query, k, bar))[:k]

        waiting, rows = [], 0
        for b in batches:
            waiting.append(b)
            rows += b.num_rows
            if rows >= BLOCK:
                take(waiting)
                waiting, rows = [], 0
        if rows:
            take(waiting)
        found = [(q, i, -s) for q, hits in enumerate(best) for s, i in hits]
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query", "doc_id", "score"])

    return held.filter("doc_id is not null and size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of all ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Scores weigh a query's distinct terms by rarity, and by frequency against
    document length.  Equal scores rank by lower id; documents with score 0
    aren't returned, so a query without a known term has no rows, nor has a null
    one.  Documents without an id count in the statistics only.  A repeated
    document or query is ranked as often as it occurs.  Queries are read to the
    driver a bounded number at a time; documents never are.
    """
    asked = queries.select("item_id", "text").toLocalIterator()
    found, names, waiting = None, queries.select("item_id").schema, []

    def answer(part: list) -> DataFrame:
        ids = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(part)], f"query long, item_id {names[0].dataType.simpleString()}")
        ranked = _pass(docs, part, k).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")))
        return ranked.filter(F.col("rank") <= k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")

    for query in asked:
        waiting.append(query)
        if len(waiting) == QUERIES_PER_PASS:
            found, waiting = answer(waiting) if found is None else found.unionByName(answer(waiting)), []
    if waiting or found is None:
        found = answer(waiting) if found is None else found.unionByName(answer(waiting))
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come closest to each benchmark passage."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
