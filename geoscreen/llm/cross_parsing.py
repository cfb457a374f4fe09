"""Language identification by cross-parsing entropy.

For every language, a suffix automaton holds all substrings of the words in a
sample of its texts.  A text is parsed against each: every phrase is the longest
match from where the last one ended.  In its own language a text needs few, long
phrases.  A phrase costs as many bits as it takes to point into the sample, which
makes samples of different sizes comparable, and the cheapest language wins.

Phrases end with their word, so a word costs the same wherever it stands and is
parsed once a task.  New words are parsed together, one letter at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoscreen.llm.common import held_out, only_possible, read_table

#: Bound of the sample: whole texts of so many documents for each language.
SAMPLE_DOCS = 150
UNKNOWN = "und"
_RUNS = re.compile(r"[^\W\d_]+")
#: Fractions, superscripts and Roman numeral signs are word characters without being letters.
_NUMERALS = re.compile("[" + "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal()) + "]+")
#: Longer words are parsed in parts; words a task remembers before it starts over.
LONGEST, CACHE = 64, 1_000_000


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return [part for run in _RUNS.findall(text.lower()) for part in ((run,) if run.isalpha() else _NUMERALS.split(run)) if part]


def suffix_automaton(words: list[str]) -> dict[tuple[int, int], int]:
    """Transitions of the automaton of all substrings of ``words``: (state, character) to state; 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    length, link = [0], [-1]

    def clone(p: int, q: int, c: int) -> int:
        if length[q] == length[p] + 1:
            return q
        follow.append(dict(follow[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        new = len(follow) - 1
        link[q] = new
        while p >= 0 and follow[p].get(c) == q:
            follow[p][c] = new
            p = link[p]
        return new

    for word in words:
        last = 0
        for c in map(ord, word):
            if c in follow[last]:
                last = clone(last, follow[last][c], c)
                continue
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            new, p = len(follow) - 1, last
            while p >= 0 and c not in follow[p]:
                follow[p][c] = new
                p = link[p]
            if p >= 0:
                link[new] = clone(p, follow[p][c], c)
            last = new
    return {(s, c): t for s, moves in enumerate(follow) for c, t in moves.items()}


class Language:
    """A language's automaton as sorted arrays, and the bits that a phrase costs."""

    def __init__(self, name: str, words: list[str]):
        moves = sorted(((s << 21) | c, t) for (s, c), t in suffix_automaton(words).items())
        self.name = name
        self.keys = np.array([k for k, _ in moves], np.int64)
        self.to = np.array([t for _, t in moves], np.int32)
        self.bits = float(np.log2(2 + sum(map(len, words))))

    def step(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The next state of each word, -1 where the match ends."""
        wanted = (state.astype(np.int64) << 21) | letter
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.to[at], -1)

    def phrases(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of phrases of each word; the rows of ``letters`` are sorted by falling length."""
        count, state = np.zeros(len(lengths)), np.zeros(len(lengths), np.int32)
        for j in range(letters.shape[1]):
            n = np.searchsorted(-lengths, -j, side="left")  # words longer than j
            if not n:
                break
            there = self.step(state[:n], letters[:n, j])
            ended = np.flatnonzero(there < 0)
            count[ended] += state[ended] > 0
            again = self.step(np.zeros(len(ended), np.int32), letters[ended, j])
            count[ended] += again < 0  # a letter that the language doesn't have
            there[ended] = np.maximum(again, 0)
            state[:n] = there
        return count + (state > 0)


class Parser:
    """Bits that texts cost in each language."""

    def __init__(self, languages: list[Language]):
        self.languages = languages
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.cost = np.empty((0, len(self.languages)))

    def learn(self, words: list[str]) -> None:
        parts = [(i, w[k:k + LONGEST]) for i, w in enumerate(words) for k in range(0, len(w), LONGEST)]
        parts.sort(key=lambda p: -len(p[1]))
        lengths = np.array([len(w) for _, w in parts])
        letters = np.zeros((len(parts), int(lengths[0])), np.int64)
        letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(w for _, w in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.array([i for i, _ in parts])
        new = [np.bincount(owner, x.phrases(letters, lengths), len(words)) * x.bits for x in self.languages]
        self.cost = np.concatenate([self.cost, np.stack(new, 1)])

    def costs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in each language, and its number of words."""
        if len(self.place) > CACHE:
            self.forget()
        place, known = self.place, len(self.place)
        found = [[place.setdefault(w, len(place)) for w in words_of(t)] if t else [] for t in texts]
        if len(place) > known:
            self.learn(list(place)[known:])
        total = [self.cost[np.array(f, np.int64)].sum(0) for f in found]
        return np.array(total).reshape(len(texts), -1), np.array([len(f) for f in found])


def learn_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[Language]:
    """An automaton for each ``lang`` of ``docs``, from whole texts of a pseudo-random sample of bounded size."""
    usable = docs.filter("lang is not null and text is not null and doc_id is not null").filter(~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (usable.select("doc_id", "lang").withColumn("nth", F.row_number().over(order))
              .filter(F.col("nth") <= sample_docs).select("doc_id").distinct())
    sample = only_possible(usable.select("doc_id", "lang", "text"), ["doc_id"], picked).join(picked, "doc_id", "left_semi")

    def build(table: pa.Table) -> pa.Table:
        words = sorted({w for t in table["text"].to_pylist() for w in words_of(t)})
        x = Language(table["lang"][0].as_py(), words)
        return pa.table({"lang": [x.name], "keys": [x.keys.tobytes()], "moves": [x.to.tobytes()], "bits": [x.bits]})

    found = []
    for row in sample.groupBy("lang").applyInArrow(build, "lang string, keys binary, moves binary, bits double").collect():
        x = Language.__new__(Language)
        x.name, x.bits = row.lang, row.bits
        x.keys, x.to = np.frombuffer(bytes(row["keys"]), np.int64), np.frombuffer(bytes(row.moves), np.int32)
        if len(x.keys):
            found.append(x)
    return sorted(found, key=lambda x: x.name)


def identify(docs: DataFrame, languages: list[Language]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    The score is the share of bits that the runner-up needs of what it and the
    winner need together: 0.5 for a tie, more the clearer the case.  Texts
    without a letter, null texts, and all texts if no language is known get
    ``und`` and score 0.  Ties go to the first language by name.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, names = Parser(languages), np.array([x.name for x in languages] + [UNKNOWN], object)
        for b in batches:
            texts = b.column(1).to_pylist()
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            if languages:
                cost, n_words = parser.costs(texts)
                some = n_words > 0
                best[some] = cost[some].argmin(1)
                two = np.sort(cost, 1)[:, :2] if len(languages) > 1 else np.stack([0 * cost[:, 0], 1 + cost[:, 0]], 1)
                score[some] = (two[:, 1] / np.maximum(two.sum(1), 1e-9))[some]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learnt from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, learn_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
