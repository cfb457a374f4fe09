"""Counts that describe the form of a text: words, symbols and repetition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")
_CONTINUED = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS.

    Words end at ASCII white space.  A line repeats if it holds a word and
    equals an earlier line.  A word repeats if it lies in a run of three words
    that occurs twice or more, the first time included.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    joined = b"".join(words)
    repeated = 0
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) < len(runs):
        often, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if often[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(joined) - _count(joined, _CONTINUED), _count(joined, SYMBOLS), len(lines) - len(set(lines)),
            repeated, len(lines), _count(joined, _UPPER))


def _count(raw: bytes, of: bytes) -> int:
    return len(raw) - len(raw.translate(None, of))


def text_statistics(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns to ``carry`` and the counts of every text; those of a null text are 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [text_counts(t) for t in b.column(0).to_pylist()]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([*b.columns[1:], *columns], [*carry, *COUNTS])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select("text", *carry).mapInArrow(measure, kept + "".join(f", {c} long" for c in COUNTS))
