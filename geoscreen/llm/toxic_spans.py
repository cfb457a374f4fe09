"""Toxic spans and scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Tokens are labelled
from them first: a word, or the beginning of a word, that stands in many
different contexts in toxic documents and hardly in others marks its token as
toxic.  Contexts count instead of occurrences because copies of one document
repeat a word beside the same neighbour.  A two-state chain is then fitted to
windows of labelled tokens, and forward-backward marginals of every token of a
text give its spans and its score.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscreen.llm.common import held_out, read_table

#: Bounds of the labelled sample that the model is fitted on: toxic and other documents.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 6000
THRESHOLD = 0.7
#: Tokens on each side of a labelled token that training sees.
REACH = 8
#: Windows of labelled tokens that a training step handles at a time.
WINDOWS = 8192
#: Words a task remembers before it starts over.
CACHE = 100_000
#: Bytes of text scored together; a longer text is scored by itself.
TOGETHER = 1 << 22
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
_NO_LETTER = re.compile(r"[\W\d_]+")


def word_features(word: str) -> list[str]:
    """The letters of a word in lower case and its beginnings of 3 to 6 letters."""
    letters = _NO_LETTER.sub("", word.lower())
    if not letters:
        return []
    return ["=" + letters, *(letters[:k] for k in range(3, 7) if len(letters) >= k)]


class Chain:
    """A fitted chain: weights of features for the toxic state, its bias and log transitions."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray):
        self.weights, self.bias, self.moves = weights, bias, moves
        self.known: dict[str, float] = {}

    def __getstate__(self):
        return self.weights, self.bias, self.moves

    def __setstate__(self, state):
        self.weights, self.bias, self.moves = state
        self.known = {}

    def evidence(self, words: list[str]) -> np.ndarray:
        """Log odds of the toxic state that each word brings by itself."""
        if len(self.known) > CACHE:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = min(max(self.bias + sum(self.weights.get(f, 0.0) for f in word_features(w)), -30.0), 30.0)
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))

    def messages(self, evidence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages at each token of texts that lie one after another.

        With two states a message is one ratio, so all texts advance together,
        a token at a time; sorted by length, those not yet over come first.
        """
        order = np.argsort(-lengths, kind="stable")
        first, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
        running = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
        odds = np.exp(evidence)
        (cc, ct), (tc, tt) = np.exp(self.moves)
        ahead, back = np.empty(len(odds)), np.empty(len(odds))
        carried = np.ones(len(length))
        for t, n in enumerate(running):
            at, r = first[:n] + t, carried[:n]
            ahead[at] = r = r * odds[at]
            carried[:n] = (ct + r * tt) / (cc + r * tc)
        carried = np.ones(len(length))
        last = first + length - 1
        for t, n in enumerate(running):
            at = last[:n] - t
            back[at] = r = carried[:n]
            r = r * odds[at]
            carried[:n] = (tc + r * tt) / (cc + r * ct)
        return ahead, back

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the toxic state at each token."""
        ahead, back = self.messages(evidence, lengths)
        return ahead * back / (1 + ahead * back)


def _labelled_tokens(texts: Iterable[list[str]], toxic: np.ndarray):
    """Codes of all words, each word's features, and the features that mark a token as toxic."""
    code: dict[str, int] = {}
    codes = [np.fromiter((code.setdefault(w, len(code)) for w in ws), np.int32) for ws in texts]
    feature: dict[str, int] = {}
    owned, sizes, n_words = array("i"), array("i"), len(code)
    for w in code:
        mine = [feature.setdefault(f, len(feature)) for f in word_features(w)]
        owned.extend(mine)
        sizes.append(len(mine))
    del code
    owner, flat = np.repeat(np.arange(n_words, dtype=np.int32), sizes), np.array(owned, np.int32)
    seen = []
    for kind in (True, False):
        pairs = np.concatenate([np.zeros(0, np.int64), *(np.append(np.int64(-1), c[:-1]) * (n_words + 1) + c
                                                         for c, y in zip(codes, toxic, strict=True) if y == kind and len(c))])
        pairs.sort()
        new = np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]
        contexts = np.bincount(pairs[new] % (n_words + 1), minlength=n_words + 1)
        del pairs, new
        seen.append(np.bincount(flat, contexts[owner], minlength=len(feature)))
    bad, good = seen
    base = (bad.sum() + 1) / (bad.sum() + good.sum() + 2)
    # how unlikely that many toxic contexts are by chance, over all features tested
    with np.errstate(divide="ignore", invalid="ignore"):
        share = bad / (bad + good)
        surprise = (bad + good) * (np.nan_to_num(share * np.log(share / base)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base))))
    marks = (share > 0.9) & (surprise > np.log(20 * max(len(feature), 1)))
    return codes, owner, flat, list(feature), marks


def fit_chain(texts: list[str], toxic: list[int], steps: int = 150, seed: int = 7) -> Chain | None:
    """Fit a chain to labelled texts; None if only one label occurs."""
    y = np.array(toxic, bool)
    if y.all() or not y.any():
        return None
    codes, owner, flat, names, marks = _labelled_tokens((t.split() for t in texts), y)
    n_words = int(owner.max()) + 1 if len(owner) else 0
    marked = np.zeros(max(n_words, max((c.max() + 1 for c in codes if len(c)), default=0)), bool)
    marked[owner[marks[flat]]] = True
    rng, width, rows, tags = np.random.default_rng(seed), 2 * REACH + 1, [], []
    for c, bad in zip(codes, y, strict=True):
        if not len(c):
            continue
        hits = np.flatnonzero(marked[c])
        spots = np.concatenate([hits if len(hits) < 10 else rng.choice(hits, 10, replace=False), rng.integers(0, len(c), 4)])
        at = spots[:, None] + np.arange(-REACH, REACH + 1)
        inside = (at >= 0) & (at < len(c))
        words = np.where(inside, c[np.clip(at, 0, len(c) - 1)], -1)
        rows.append(words)
        tags.append(inside & marked[words] & bad)
    if not rows:
        return None
    words, tags = np.concatenate(rows), np.concatenate(tags)
    del codes, rows, marked
    used, place = np.unique(words, return_inverse=True)
    place, real = place.reshape(words.shape).astype(np.int32), words >= 0
    del words
    start = np.searchsorted(owner, used)
    count = np.where(used < 0, 0, np.searchsorted(owner, used, side="right") - start)
    word_of = np.repeat(np.arange(len(used)), count)
    feature_of = flat[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
    weight, bias, moves = np.zeros(len(names)), -2.0, np.zeros((2, 2))
    speed = [np.full_like(weight, 1e-8), 1e-8, np.full_like(moves, 1e-8)]
    moved = np.zeros((2, 2))
    for k in range(0, len(real), WINDOWS):
        some, tag = real[k:k + WINDOWS], tags[k:k + WINDOWS]
        pairs = some[:, 1:] & some[:, :-1]
        np.add.at(moved, (tag[:, :-1][pairs].astype(int), tag[:, 1:][pairs].astype(int)), 1)
    for _ in range(steps):
        unit = np.clip(bias + np.bincount(word_of, weight[feature_of], minlength=len(used)), -30, 30)
        by_word, missed, expected, chain = np.zeros(len(used)), 0.0, np.zeros((2, 2)), Chain({}, 0.0, moves)
        for k in range(0, len(real), WINDOWS):
            some, at = real[k:k + WINDOWS], place[k:k + WINDOWS]
            evidence = np.where(some, unit[at], 0.0)
            ahead, back = (x.reshape(at.shape) for x in chain.messages(evidence.ravel(), np.full(len(at), width)))
            miss = np.where(some, tags[k:k + WINDOWS] - ahead * back / (1 + ahead * back), 0.0)
            pairs = some[:, 1:] & some[:, :-1]
            left, right = ahead[:, :-1][pairs], (np.exp(evidence) * back)[:, 1:][pairs]
            both = np.exp(moves)[:, :, None] * np.array([[np.ones_like(left), right], [left, left * right]])
            expected += (both / both.sum((0, 1))).sum(2)
            by_word += np.bincount(at.ravel(), miss.ravel(), minlength=len(used))
            missed += miss.sum()
        pulls = (np.bincount(feature_of, by_word[word_of], minlength=len(names)) - 0.05 * weight,
                 missed, moved - expected - 0.5 * moves)
        speed = [s + p * p for s, p in zip(speed, pulls, strict=True)]
        weight, bias, moves = (v + 0.5 * p / np.sqrt(s) for v, p, s in zip((weight, bias, moves), pulls, speed, strict=True))
    return Chain({names[i]: float(weight[i]) for i in np.flatnonzero(np.abs(weight) > 0.01)}, float(bias), moves)


def learn_chain(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                clean_sample: int = CLEAN_SAMPLE) -> Chain | None:
    """Fit a chain to whole texts of a bounded, pseudo-random sample of labelled documents.

    ``labels`` has ``doc_id, toxic``; null labels and held-out documents teach nothing.
    """
    usable = labels.filter("doc_id is not null and toxic is not null").filter(~held_out())
    picked = None
    for wanted, most in ((1, toxic_sample), (0, clean_sample)):
        some = (usable.filter(F.col("toxic") == wanted).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        picked = some if picked is None else picked.unionByName(some)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for b in batches:
            texts += [t or "" for t in b.column(0).to_pylist()]
            toxic += b.column(1).to_pylist()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit_chain(texts, toxic))]})

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").collect()
    return pickle.loads(bytes(fitted[0].model)) if fitted else None


def _portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about TOGETHER bytes of text, so that memory doesn't follow the length of texts."""
    for b in batches:
        end = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(end // TOGETHER)) + 1
        for first, stop in pairwise([0, *cuts.tolist(), b.num_rows]):
            yield b.slice(first, stop - first)


def _scored(texts: list[str | None], chain: Chain | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, marginals of all words one after another, and each text's score."""
    scores = np.zeros(len(texts))
    if chain is None or not texts:
        lengths = np.array([len((t or "").split()) for t in texts], np.int64)
        return lengths, np.zeros(int(lengths.sum())), scores
    evidence = [chain.evidence((t or "").split()) for t in texts]
    lengths = np.array([len(e) for e in evidence], np.int64)
    p, full = chain.marginals(np.concatenate(evidence), lengths), lengths > 0
    if full.any():
        scores[full] = np.maximum.reduceat(p, (np.cumsum(lengths) - lengths)[full])
    return lengths, p, np.clip(scores, 0, 1)


def score_documents(docs: DataFrame, chain: Chain | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, spans`` for every document.

    The score is the highest marginal of a token; ``spans`` holds start, end and
    probability of each token at or above ``threshold``, in characters.  Null and
    empty texts score 0, and so does every text without a chain.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _portions(batches, 1):
            texts = b.column(1).to_pylist()
            lengths, p, scores = _scored(texts, chain)
            first, spans = np.cumsum(lengths) - lengths, []
            for text, f, n, s in zip(texts, first, lengths, scores, strict=True):
                found = zip(re.finditer(r"\S+", text), p[f:f + n]) if s >= threshold else ()
                spans.append([{"start": m.start(), "end": m.end(), "probability": float(q)} for m, q in found if q >= threshold])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores), pa.array(spans, SPANS)], ["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, spans array<struct<start: int, end: int, probability: double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns as they were."""
    chain, at = learn_chain(docs, labels), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _portions(batches, at):
            yield b.filter(pa.array(_scored(b.column(at).to_pylist(), chain)[2] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learnt from its ``labels``."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, learn_chain(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
