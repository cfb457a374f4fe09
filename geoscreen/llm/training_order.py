"""Token sequences in a shuffled global order, written as files of fixed-size records.

Documents of an input partition are joined end to end and cut into sequences, so
only the last one of a partition is padded.  A text has at most as many ids as
bytes, and a first, cheap read of the byte counts reserves numbers for the
sequences of each partition.  A keyed permutation shuffles all numbers: a
Feistel network permutes the next power of four, and results beyond the count
walk on until they fall below it.  Ranges of the result make the files.  Within
a file, sequences stand in order without gaps, record r at r times the record
size, so a reader at any step of training opens one file and seeks.

Texts are tokenized once, and sequences are shuffled once, compressed.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoscreen.llm.common import checkpoint_root, cut, read_table
from geoscreen.llm.tokens import Tokens

SEQUENCE = 1024
#: Numbers that a file covers; a third to a half of them become records of 2 KB.
FILE_NUMBERS = 32_768
ROUNDS = 4


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The places of ``numbers`` in a permutation of 0 to ``count`` - 1 that ``key`` picks."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, x = np.uint64((1 << half) - 1), np.array(numbers, np.uint64)
    walking = np.arange(len(x))
    while len(walking):
        left, right = x[walking] >> np.uint64(half), x[walking] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + r) & mask)
        x[walking] = (left << np.uint64(half)) | right
        walking = walking[x[walking] >= count]
    return x.astype(np.int64)


def write_sequences(docs: DataFrame, tokens: Tokens, folder: str, length: int = SEQUENCE, key: int = 1,
                    file_numbers: int = FILE_NUMBERS) -> DataFrame:
    """Write all documents as sequences and return ``place, file, position, n_ids, ids_crc32`` of each.

    ``place`` counts from 0 without gaps through the files in order of name.
    Files ``part-00000.bin`` and on in ``folder`` hold little-endian 2-byte ids;
    a sequence that isn't full ends in zeros, which ``n_ids`` doesn't count.
    Null and empty texts are an ending id alone.  A file appears only when it
    is complete, and writing it again gives the same bytes.  ``docs`` has to be
    read from files that don't change meanwhile; if a partition has more
    sequences than were reserved for it, the job fails.
    """
    texts = docs.select("text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    reserved = texts.select(F.spark_partition_id().alias("part"), size.alias("n")).groupBy("part").agg(F.sum("n").alias("n")).collect()
    first, total = {}, 0
    for part, n in sorted((r.part, r.n) for r in reserved):
        first[part] = total
        total += -(-n // length)
    ends = dict(zip(first, [*first.values(), total][1:], strict=True))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        number, rest, squeeze = first.get(part, 0), np.empty(0, "<u2"), zstandard.ZstdCompressor(level=1)

        def batch(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            rows = [squeeze.compress(ids[k:k + length].tobytes()) for k in range(0, len(ids), length)]
            number += len(rows)
            if number > ends.get(part, 0):
                raise RuntimeError(f"partition {part} has more text than when it was measured")
            return pa.RecordBatch.from_pydict({"shuffled": permuted(np.arange(number - len(rows), number), total, key), "ids": rows})

        for b in batches:
            for some in (b.column(0)[k:k + 500].to_pylist() for k in range(0, b.num_rows, 500)):
                rest = np.concatenate([rest, *[tokens.ids(t).astype("<u2") for t in some]])
                full = len(rest) // length * length
                if full:
                    yield batch(rest[:full])
                    rest = rest[full:]
        if len(rest):
            yield batch(rest)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        expand, out, number, name, half_done, record = zstandard.ZstdDecompressor(), None, 0, "", "", 0
        for b in batches:
            sizes, sums = [], []
            for shuffled, squeezed in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if out is None:
                    number = shuffled // file_numbers
                    name = f"part-{number:05d}.bin"
                    half_done = f"{base}/.{name}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(half_done)
                ids = expand.decompress(squeezed)
                out.write(ids.ljust(2 * length, b"\0"))
                sizes.append(len(ids) // 2)
                sums.append(zlib.crc32(ids))
            records = np.arange(record, record + len(sizes))
            record += len(sizes)
            yield pa.RecordBatch.from_pydict({"number": np.full(len(sizes), number), "record": records, "file": pa.array([name] * len(sizes), pa.string()),
                                              "n_ids": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})
        if out is not None:
            out.close()
            store.move(half_done, f"{base}/{name}")

    dealt = texts.mapInArrow(sequences, "shuffled long, ids binary").withColumn("number", F.expr(f"cast(shuffled div {file_numbers} as int)"))
    ordered = dealt.repartitionById(max(1, -(-total // file_numbers)), "number").sortWithinPartitions("shuffled").select("shuffled", "ids")
    written = cut(ordered.mapInArrow(write, "number long, record long, file string, n_ids long, ids_crc32 long"))
    files = written.groupBy("number").agg(F.count("*").alias("n"))
    before = files.select("number", (F.sum("n").over(Window.orderBy("number")) - F.col("n")).alias("before"))
    return written.join(before, "number").select((F.col("before") + F.col("record")).alias("place"), "file",
                                                 (F.col("record") * 2 * length).alias("position"), "n_ids", "ids_crc32")


def document_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` below the checkpoint folder; one row for each sequence."""
    tokens = Tokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    return write_sequences(read_table(spark, folder, "documents"), tokens, f"{checkpoint_root(spark)}/sequences-{uuid.uuid4().hex}")
