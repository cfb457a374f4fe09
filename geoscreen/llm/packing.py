"""Packing documents into training sequences by first-fit decreasing.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are dealt at random into groups of bounded size, and each group is packed by
itself: the largest piece first, each into the first sequence with room for it.
A tournament tree over the room left in each sequence finds it in logarithmic
time.  Only positions and lengths are shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import read_table
from geoscreen.llm.tokens import Tokens

SEQUENCE = 1024
GROUP_DOCS = 20_000


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; ``lengths`` fall and are at most ``room``."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree, used = [room] * (2 * leaves), 0  # node i has the most room of the bins below it; its children are 2i and 2i + 1
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, n in enumerate(lengths.tolist()):
        i = 1
        while i < leaves:
            i *= 2
            if tree[i] < n:
                i += 1
        bins[k], offsets[k] = i - leaves, room - tree[i]
        tree[i] -= n
        while i > 1:
            i //= 2
            most = max(tree[2 * i], tree[2 * i + 1])
            if tree[i] == most:
                break
            tree[i] = most
    return bins, offsets


def pieces(docs: DataFrame, tokens: Tokens, room: int = SEQUENCE) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: documents cut into pieces of at most ``room`` ids."""
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of, rows = [], []
            for k, text in enumerate(b.column(1).to_pylist()):
                ids = tokens.ids(text)
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room]
                    of.append(k)
                    rows.append((start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(of, pa.int64())), *map(pa.array, columns)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut_up, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, tokens: Tokens, room: int = SEQUENCE, group_docs: int = GROUP_DOCS, seed: int = 5) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Every id of a document, and the id that ends it, lies in exactly one piece.
    Null and empty texts are documents of the ending id alone.  Repeated rows
    are packed each time, into different sequences, so that no sequence repeats
    itself.
    """
    groups = 1 + docs.count() // group_docs
    cut_up = pieces(docs, tokens, room)
    dealt = cut_up.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed)), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = table["length"].to_numpy()
        documents = pc.fill_null(table["doc_id"].combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        # equal pieces lie side by side; the second ones have sequences of their own, and so on
        row = np.arange(len(lengths))
        new = np.append(True, (np.diff(lengths) != 0) | (np.diff(documents) != 0) | (np.diff(table["start"].to_numpy()) != 0))
        copy = row - np.maximum.accumulate(np.where(new, row, 0))
        bins, offsets, used = np.empty(len(row), np.int64), np.empty(len(row), np.int64), 0
        for k in range(copy.max() + 1):
            of = copy == k
            found, offsets[of] = first_fit(lengths[of], room)
            bins[of], used = found + used, used + found.max() + 1
        first = table["pack"][0].as_py() << 32
        return table.drop_columns("pack").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut_up.schema)
    return dealt.groupBy("pack").applyInArrow(place, columns + ", sequence_id long, offset long")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 1024 ids of the byte-level tokenizer in $TOKENIZER_DIR."""
    return pack(read_table(spark, folder, "documents"), Tokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"))
