"""Near duplicates by b-bit MinHash.

A text's words are cut into shingles, and the minima of many hash functions
stand for its set of shingles.  Groups of minima (bands) bring likely partners
together; the low bits of the minima, packed into words, then estimate the
similarity of a pair by counting equal bits and correcting for those that are
equal by chance.  Pairs that may be similar enough are confirmed on their full
sets.

A group of thousands of near copies would give millions of pairs, so links are
looked for only until a group hangs together: first each document is compared
with the smallest id it shares a band with, then with random members of its
bands, and at last every two members of a band that no link connects yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import cut, only_possible, read_table, without
from geoscreen.llm.components import components

#: A pair of similarity 0.8 shares no band with probability (1 - 0.8**6)**48, or 5e-7.
BANDS, BAND_ROWS = 48, 6
#: Minima of which two mixed bits are kept, and how many 64-bit words each bit fills.
KEPT_MINIMA, KEPT_BITS = 256, 2
BIT_WORDS = KEPT_MINIMA // 64
#: Rounds with random members of a band before all unconnected members are compared, and documents of a block there.
RANDOM_ROUNDS = 1
BLOCK = 1000
#: Words a task remembers before it starts over.
CACHE = 200_000


class _Hashes(dict):
    """64-bit hashes of words, kept while a task meets the same words again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words of a text.

    A-Z count as a-z, and words end at ASCII white space.  Fewer words than
    ``size`` make one shingle, none an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    mixed = h[:len(h) - size + 1].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[k:len(h) - size + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


class Sketcher:
    """Minima of a shingle set, as band keys and as packed low bits."""

    def __init__(self, seed: int = 11):
        rng, n = np.random.default_rng(seed), BANDS * BAND_ROWS
        self.times = rng.integers(0, 1 << 32, (n, 1), np.uint64).astype(np.uint32) | np.uint32(1)
        self.plus = rng.integers(0, 1 << 32, (n, 1), np.uint64).astype(np.uint32)
        self.mix = rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        least = None
        for k in range(0, len(x), 1024):  # a block fits the cache, however long the text
            m = (self.times * x[k:k + 1024] + self.plus).min(axis=1)
            least = m if least is None else np.minimum(least, m)
        return least

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m = self.minima(shingles)
        keys = (m.reshape(BANDS, BAND_ROWS).astype(np.uint64) * self.mix).sum(axis=1, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
        # low bits of x * odd + y agree for every function or for none, so all bits are mixed into them first
        low = m[:KEPT_MINIMA]
        low = (low ^ (low >> np.uint32(16))) * np.uint32(0x85EBCA6B)
        low = (low ^ (low >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        low ^= low >> np.uint32(16)
        planes = [np.packbits((low >> np.uint32(k)).astype(np.uint8) & 1).view(np.int64) for k in range(KEPT_BITS)]
        return keys.view(np.int64), np.concatenate(planes)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, whole, bands, bits`` of every document; ``whole`` tells equal sets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sketcher = _Hashes(), Sketcher()
        for b in batches:
            counts, whole, bands, bits = [], [], [], []
            for text in b.column(1).to_pylist():
                s = shingle_set(text, size, hashes)
                counts.append(len(s))
                whole.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                k, v = sketcher(s) if len(s) else (None, None)
                bands.append(k)
                bits.append(v)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(counts, pa.int64()), pa.array(whole, pa.binary()), pa.array(bands, longs), pa.array(bits, longs)],
                ["doc_id", "n_shingles", "whole", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, whole binary, bands array<long>, bits array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two sets from their packed bits, less what agrees by chance."""
    differ = []
    for w in range(BIT_WORDS):
        planes = [f"({a}[{w + k * BIT_WORDS}] ^ {b}[{w + k * BIT_WORDS}])" for k in range(KEPT_BITS)]
        differ.append(f"bit_count({' | '.join(planes)})")
    chance = 0.5 ** KEPT_BITS
    return (1 - F.expr(" + ".join(differ)) / KEPT_MINIMA - chance) / (1 - chance)


def lowest_estimate(similarity: float) -> float:
    """An estimate six standard errors below ``similarity``, so that links lost to it are fewer than those without a common band."""
    chance = 0.5 ** KEPT_BITS
    agree = chance + (1 - chance) * similarity
    return similarity - 6 * math.sqrt(agree * (1 - agree) / KEPT_MINIMA) / (1 - chance)


def _likely(similarity: float) -> Column:
    """Whether sizes and bits of the sets ``a`` and ``b`` (doc_id, n_shingles, bits) allow the similarity."""
    sizes = F.expr(f"least(a.n_shingles, b.n_shingles) >= {similarity} * greatest(a.n_shingles, b.n_shingles) - 1e-6")
    return sizes & (estimated_similarity("a.bits", "b.bits") >= lowest_estimate(similarity))


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` with the full sets of at least the ``wanted`` documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for b in batches:
            found = [shingle_set(t, size, hashes).tobytes() for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    possible = only_possible(docs.select("doc_id", "text"), ["doc_id"], wanted.select("doc_id"))
    return possible.mapInArrow(read, "doc_id long, shingles binary")


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` or more."""
    pairs = cut(pairs)
    if pairs.isEmpty():
        return pairs

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = [_linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(b.column(2), b.column(3), strict=True)]
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = cut(_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), size))
    joined = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
              .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return cut(joined.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def _remaining(apart: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a band that no link connects yet.

    ``apart`` has each band's smallest root, and members with other roots are
    few once the rounds before have joined what belongs together.  They are
    compared with all members of all bands of that root, block by block: sets
    travel once for each block, pairs never leave the task, and a large group
    is many blocks.
    """
    members = cut(apart.select("first_root", "a.*", "root").dropDuplicates(["first_root", "doc_id"]))
    if members.isEmpty():
        return members.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    minor = F.col("root") != F.col("first_root")
    sizes = members.groupBy("first_root").agg((1 + F.expr(f"count(*) div {BLOCK}")).alias("blocks"),
                                              (1 + F.expr(f"count_if(root <> first_root) div {BLOCK}")).alias("minor_blocks"))
    placed = (members.join(sizes, "first_root").join(_sets(docs, members, size).dropDuplicates(["doc_id"]), "doc_id")
              .withColumn("h", F.xxhash64("doc_id")))
    placed = cut(placed)

    def tiles(rows: DataFrame, own: str, other: str, i: str, j: str) -> DataFrame:
        return (rows.withColumn(i, F.expr(f"pmod(h, {own})")).withColumn(j, F.explode(F.expr(f"sequence(0L, {other} - 1)")))
                .drop("blocks", "minor_blocks", "h"))

    def compare(few: pa.Table, many: pa.Table) -> pa.Table:
        ids, roots, counts = (many[c].to_numpy() for c in ("doc_id", "root", "n_shingles"))
        bits = np.array(many["bits"].to_pylist(), np.int64).reshape(len(ids), KEPT_BITS, BIT_WORDS)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in many["shingles"]]
        least, found = lowest_estimate(percent / 100), []
        chance = 0.5 ** KEPT_BITS
        for row in few.to_pylist():
            own = np.array(row["bits"], np.int64).reshape(1, KEPT_BITS, BIT_WORDS)
            differ = np.bitwise_count(np.bitwise_or.reduce(bits ^ own, axis=1).view(np.uint64)).sum(axis=1, dtype=np.int64)
            likely = ((1 - differ / KEPT_MINIMA - chance) / (1 - chance) >= least) & (roots != row["root"])
            likely &= 100 * np.minimum(counts, row["n_shingles"]) >= percent * np.maximum(counts, row["n_shingles"])
            x, met = np.frombuffer(row["shingles"], np.uint64), set()
            for k in np.flatnonzero(likely):
                if roots[k] not in met and _linked(x, sets[k], percent):
                    met.add(roots[k])
                    found.append((row["doc_id"], ids[k]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    few, many = tiles(placed.filter(minor), "minor_blocks", "blocks", "i", "j"), tiles(placed, "blocks", "minor_blocks", "j", "i")
    keys = ["first_root", "i", "j"]
    return cut(few.groupBy(*keys).cogroup(many.groupBy(*keys)).applyInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest id
    that links reach, and that document is kept.  Null and empty texts are
    linked with nothing.  Rows without an id stay by themselves, with a null
    component.  Rows that share an id count as one document.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = cut(sketches(docs, size))
    named = known.filter("doc_id is not null and n_shingles > 0")
    # documents with the same set are represented by the smallest id from here on
    groups = named.groupBy("whole").agg(F.min("doc_id").alias("twin"), F.count("*").alias("n"))
    twins = cut(named.join(groups.filter("n > 1"), "whole").select("doc_id", "twin").distinct())
    single = without(named, twins.filter("doc_id <> twin").select("doc_id"))
    entries = single.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    met = only_possible(entries, ["band"], shared).join(shared, "band")
    sketched = single.select("doc_id", F.struct("doc_id", "n_shingles", "bits").alias("a"))
    met = cut(met.join(sketched, "doc_id"))
    likely = _likely(similarity)

    hubs = met.groupBy("band").agg(F.min("a").alias("b"))
    nearest = met.join(hubs, (met.band == hubs.band) & (F.col("a.doc_id") > F.col("b.doc_id")) & likely)
    links = _confirmed(nearest.groupBy(F.col("a.doc_id").alias("a")).agg(F.min("b.doc_id").alias("b")), docs, size, percent)
    for turn in range(RANDOM_ROUNDS + 1):
        roots = components(links).withColumnRenamed("node", "doc_id")
        labelled = met.join(roots, "doc_id", "left").select("band", "a", F.coalesce("root", "doc_id").alias("root"))
        mixed = (labelled.groupBy("band").agg(F.min("root").alias("first_root"), F.max("root").alias("last_root"))
                 .filter("first_root <> last_root").select("band", "first_root"))
        apart = labelled.join(mixed, "band")
        if turn == RANDOM_ROUNDS:
            links = links.unionByName(_remaining(apart, docs, size, percent))
            break
        apart = cut(apart)
        hubs = (apart.groupBy(F.col("band").alias("of")).agg(F.min(F.struct(F.xxhash64("a.doc_id", F.lit(turn)).alias("h"), F.col("a").alias("b"), F.col("root").alias("root_b"))).alias("hub"))
                .select("of", "hub.b", "hub.root_b"))
        pairs = apart.join(hubs, F.expr("band = of and root <> root_b") & likely)
        pairs = pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()
        links = links.unionByName(_confirmed(pairs, docs, size, percent))
    every = links.unionByName(twins.select(F.col("doc_id").alias("a"), F.col("twin").alias("b")))
    roots = components(every)
    return (known.select("doc_id", "n_shingles").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were."""
    return without(docs, cut(near_copies(docs, size, percent).filter("not kept").select("doc_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents of ``folder``, by pairs of neighbouring words."""
    return near_copies(read_table(spark, folder, "documents"), size=2)
