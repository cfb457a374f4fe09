"""Spelling variants: words one edit away from a far more frequent one.

Words are arranged in a trie by how many letters of each group they have.  One
inserted, deleted or replaced letter adds at most one letter to a group and takes
at most one from another, so a search through the trie may spend a surplus of
one and a deficit of one on its way down; the words at the leaves it reaches are
then compared letter by letter.

The upper levels of the trie deal the words over tasks.  A word also visits the
branches that it can reach with its budget.  Within a branch all words go down
together, depth first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscreen.llm.common import cut

#: Letter groups: code points that are equal modulo this number, which spreads the frequent letters of Latin script well.
GROUPS = 16
#: Upper levels that may be used to deal the words over branches, and how many words a branch should have at most.
UPPER_LEVELS = 8
BRANCH = 20_000
#: A node with at most this many words is a leaf.
LEAF = 24
#: A word's form is this many times as frequent, or more.
TIMES = 10


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the length of each word."""
    return (np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32),
            np.fromiter(map(len, words), np.int64, len(words)))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    letters, size = _letters(words)
    place = np.repeat(np.arange(len(words)) * GROUPS, size) + letters % GROUPS
    return np.bincount(place, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)
    while low < high:  # length of the common beginning
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return a[low + (len(a) == len(b)):] == b[low + 1:]


def _halves(words: list[str]) -> np.ndarray:
    """Hashes of each word's beginning and end, half as long as the word, and as the word less a letter.

    An edit leaves one half of a word alone.  Equal parts have equal hashes; others nearly never.
    """
    letters, size = _letters(words)
    base, back = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    longest = int(size.max(initial=0)) + 1
    power, inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(longest, f)])) for f in (base, back))
    start = np.cumsum(size) - size
    at = np.arange(len(letters)) - np.repeat(start, size)
    mixed = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ (mixed >> np.uint64(31))) * power[at])])
    half, less = size // 2, np.maximum(size - 1, 0) // 2

    def part(first: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (total[start + first + n] - total[start + first]) * inverse[first]

    return np.stack([part(0 * half, half), part(size - half, half), part(0 * less, less), part(size - less, less)], axis=1)


class _Branch:
    """Residents and visitors of one branch; visitors come from earlier branches, so each pair meets once."""

    def __init__(self, rows: pa.Table, levels: int):
        self.words = rows["word"].to_pylist()
        self.n = rows["n"].to_numpy()
        self.home = rows["home"].to_numpy(zero_copy_only=False)
        self.levels = levels
        self.counts = letter_counts(self.words)
        self.size = self.counts.sum(1)
        self.halves = _halves(self.words)
        self.pairs: list[tuple[int, int]] = []

    def search(self) -> list[tuple[int, int]]:
        """Pairs (visitor or resident, resident) of words one edit apart."""
        residents = np.flatnonzero(self.home)
        if not len(residents):
            return self.pairs
        # the budget that is left after the upper levels
        branch = self.counts[residents[0], :self.levels]
        ahead = self.counts[:, :self.levels] - branch
        everyone = np.arange(len(self.words))
        self._down(residents, everyone, np.maximum(ahead, 0).sum(1), np.maximum(-ahead, 0).sum(1), self.levels)
        return self.pairs

    def _down(self, residents: np.ndarray, seekers: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, level: int) -> None:
        if len(residents) <= LEAF or level == GROUPS:
            self._verify(residents, seekers)
            return
        own, theirs = self.counts[residents, level], self.counts[seekers, level]
        for count in np.unique(own).tolist():
            ahead = theirs - count
            more, less = surplus + np.maximum(ahead, 0), deficit + np.maximum(-ahead, 0)
            able = (more <= 1) & (less <= 1)
            self._down(residents[own == count], seekers[able], more[able], less[able], level + 1)

    def _verify(self, residents: np.ndarray, seekers: np.ndarray) -> None:
        for r in residents.tolist():
            far = self.size[seekers] - self.size[r]
            found = seekers[(np.abs(far) <= 1) & (~self.home[seekers] | (seekers < r))]
            far = self.size[found] - self.size[r]
            own, theirs = self.halves[r], self.halves[found]
            alike = np.where(far > 0, (theirs[:, 2] == own[0]) | (theirs[:, 3] == own[1]),
                             np.where(far < 0, (theirs[:, 0] == own[2]) | (theirs[:, 1] == own[3]),
                                      (theirs[:, 0] == own[0]) | (theirs[:, 1] == own[1])))
            word = self.words[r]
            self.pairs.extend((s, r) for s in found[alike].tolist() if one_edit(self.words[s], word))


def _visits(prefix: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Later branches within a surplus and a deficit of one."""
    steps = [(i, j) for i in range(-1, len(prefix)) for j in range(-1, len(prefix)) if i != j]
    found = []
    for up, down in steps:
        moved = list(prefix)
        if up >= 0:
            moved[up] += 1
        if down >= 0:
            moved[down] -= 1
        if min(moved) >= 0 and tuple(moved) > prefix:
            found.append(tuple(moved))
    return found


def _split(words: DataFrame, limit: int) -> tuple[int, int]:
    """The fewest upper levels that keep every branch within ``limit`` words, and the parts that each branch needs.

    One part is enough unless all upper levels together leave a branch too large.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = letter_counts(b.column(0).to_pylist())[:, :UPPER_LEVELS]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in counts.T], names)

    names = [f"c{i}" for i in range(UPPER_LEVELS)]
    prefixes = words.select("word").mapInArrow(count, ", ".join(f"{c} long" for c in names))
    branches = cut(prefixes.groupBy(*names).agg(F.count("*").alias("n")))
    for levels in range(1, UPPER_LEVELS + 1):
        largest = branches.groupBy(*names[:levels]).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
        if largest <= limit:
            break
    return levels, -(-largest // limit) or 1


def _dealt(words: DataFrame, levels: int, parts: int) -> DataFrame:
    """Each word at home in its branch and as a visitor of later branches and parts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach: dict[tuple[int, ...], list[str]] = {}
        for b in batches:
            branch, part, home, row = [], [], [], []
            words = b.column(0).to_pylist()
            for i, (word, counts) in enumerate(zip(words, letter_counts(words)[:, :levels].tolist(), strict=True)):
                prefix = tuple(counts)
                if prefix not in reach:
                    reach[prefix] = [repr(p) for p in [prefix, *_visits(prefix)]]
                own = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) % parts if parts > 1 else 0
                for k, name in enumerate(reach[prefix]):
                    for p in range(0 if k else own, parts):
                        branch.append(name)
                        part.append(p)
                        home.append(k == 0 and p == own)
                        row.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(branch, pa.string()), pa.array(part, pa.int32()), pa.array(home, pa.bool_()),
                                              *b.take(pa.array(row, pa.int64())).columns], ["branch", "part", "home", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "branch string, part int, home boolean, word string, n long")


def near_words(words: DataFrame, branch: int = BRANCH) -> DataFrame:
    """``word, n, n_near, near, near_n`` for each of ``words`` (word, n; each word once).

    ``n_near`` counts the words that are one edit away, ``near`` is the most
    frequent of them (of equals the first in code-point order) and ``near_n`` its
    count; both are null without one.
    """
    levels, parts = _split(words, branch)

    def search(rows: pa.Table) -> pa.Table:
        found = _Branch(rows.combine_chunks(), levels)
        pairs = np.array(found.search(), np.int64).reshape(-1, 2)
        pairs = np.concatenate([pairs, pairs[:, ::-1]])
        ranked = sorted(range(len(found.words)), key=lambda i: (-found.n[i], found.words[i]))
        rank = np.empty(len(ranked), np.int64)
        rank[ranked] = np.arange(len(ranked))
        best = np.full(len(ranked), len(ranked))
        np.minimum.at(best, pairs[:, 0], rank[pairs[:, 1]])
        near = np.bincount(pairs[:, 0], minlength=len(ranked))
        told = np.flatnonzero(found.home | (near > 0)).tolist()
        partners = [ranked[best[i]] if near[i] else None for i in told]
        return pa.table({"word": pa.array([found.words[i] for i in told], pa.string()), "n": pa.array(found.n[told], pa.int64()),
                         "n_near": pa.array(near[told], pa.int64()),
                         "near": pa.array([None if i is None else found.words[i] for i in partners], pa.string()),
                         "near_n": pa.array([None if i is None else found.n[i] for i in partners], pa.int64())})

    met = _dealt(words, levels, parts).groupBy("branch", "part").applyInArrow(search, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return (met.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def spelling_forms(words: DataFrame, times: int = TIMES, branch: int = BRANCH) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (word, n).

    A word's form is its most frequent near word, if that is ``times`` as
    frequent or more; ``root`` is where following the forms ends, the word
    itself if it has none.  Null words are left out, counts of a repeated word
    are added up, and other columns are ignored.  Words may be of any length.
    """
    counted = cut(words.filter("word is not null").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")))
    has_form = F.col("near_n") >= times * F.col("n")
    found = cut(near_words(counted, branch).select("word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near",
                                                   F.when(has_form, F.col("near_n")).alias("form_n")))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not (roots := cut(roots)).filter("moved").isEmpty():  # every round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
    return (found.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
