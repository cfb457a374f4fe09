"""Corpus operators against brute force, exact round trips and labels made up here.

All texts are invented for these tests.
"""

import glob
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geoscreen.llm import (cross_parsing, exact_copies, near_copies, packing, page_text, quality_rules, site_quality,
                           source_mixing, text_statistics, toxic_spans, training_order)
from geoscreen.llm.common import held_out
from geoscreen.llm.components import components
from geoscreen.llm.tokens import Tokens

SCHEMA = "doc_id long, text string, lang string, source string, kept string, epoch int, n long"
LABELS = "doc_id long, quality int, toxic int"


def vocabulary(seed, syllables, n=300):
    r = random.Random(seed)
    return ["".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(n)]


EN = vocabulary(1, ["th", "ing", "er", "and", "wh", "ou"])
DE = vocabulary(2, ["sch", "ung", "ei", "ü", "pf", "ge"])


def prose(seed, n, words=EN):
    r = random.Random(seed)
    return " ".join(r.choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(0)
    found = [(i, prose(i, r.randint(60, 160), DE if i % 4 == 0 else EN), "de" if i % 4 == 0 else "en", "big" if i % 3 else f"s{i % 5}") for i in range(240)]
    for i in range(240, 280):  # near copies of one text, some of them too far from it
        words = found[7][1].split()
        for k in r.sample(range(len(words)), r.randint(0, 9)):
            words[k] = f"new{i}x{k}"
        found.append((i, " ".join(words), "en", "big"))
    found += [(300 + i, found[5][1], "en", "big") for i in range(6)]
    found += [(310, None, None, None), (311, "", "en", None), (312, "", None, "s1"), (313, "word", "en", "s1"), (314, "WORD", "en", "s1"),
              (315, " \n\t ", "en", "s1"), (316, "x" * 50_000, "en", "s1"), (317, prose(5, 30_000), "en", "s2"), (None, "no id", "en", "s1"),
              (318, "twice the same row", "en", "s1"), (318, "twice the same row", "en", "s1")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "mine", 3, 5) for r in rows], SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_digests(docs, rows):
    digest = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in rows if i is not None}
    members = Counter(hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in rows if i is not None)
    last = {}
    for i, d in digest.items():
        last[d] = max(i, last.get(d, i))
    got = exact_copies.exact_copies(docs, digests=True).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.kept and r.group_size == 1 and r.keep_id is None
        else:
            d = digest[r.doc_id]
            assert (r.text_sha256, r.keep_id, r.group_size, r.kept) == (d, last[d], members[d], last[d] == r.doc_id)


def test_dropping_copies_leaves_one_row_of_each_text(docs, rows):
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({t or "": 1 for _, t, *_ in rows})


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    found = [(5, "A"), (9, "A"), (5, "B"), (7, "C"), (7, "C"), (7, "D"), (8, "D"), (6, "E"), (None, "A")]
    left = exact_copies.drop_copies(spark.createDataFrame(found, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(9, "A"), (5, "B"), (7, "C"), (8, "D"), (6, "E"), (None, "A")])


def brute_components(rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_brute_force(docs, rows, size):
    expected = brute_components(rows, size, 80)
    got = near_copies.near_copies(docs, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)


def test_estimate_follows_similarity():
    sketcher, rng = near_copies.Sketcher(), np.random.default_rng(3)
    x = rng.integers(0, 1 << 63, 1000, np.uint64)
    for same in (500, 800, 950):
        y = np.concatenate([x[:same], rng.integers(0, 1 << 63, 1000 - same, np.uint64)])
        (_, a), (_, b) = sketcher(x), sketcher(y)
        planes = (a ^ b).reshape(near_copies.KEPT_BITS, -1)
        differ = np.bitwise_count(np.bitwise_or.reduce(planes).view(np.uint64)).sum() / near_copies.KEPT_MINIMA
        assert abs((0.75 - differ) / 0.75 - same / (2000 - same)) < 0.15


def test_short_near_copies_are_all_found(spark):
    found = []
    for i in range(6000):  # 4 and 5 pairs of neighbouring words, 4 of them shared
        text = " ".join(f"w{i}x{k}" for k in range(5))
        found += [(2 * i, text), (2 * i + 1, f"{text} more")]
    got = near_copies.near_copies(spark.createDataFrame(found, "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in found}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    random.Random(2).shuffle(edges)
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def tokenizer_path():
    return os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"


def test_packing_holds_every_id_once(docs, rows):
    reference = Tokenizer.from_file(tokenizer_path())
    reference.encode_special_tokens = True
    got = packing.pack(docs, Tokens(tokenizer_path()), room=64, group_docs=100).collect()
    ids = {i: np.array(reference.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in rows}
    pieces, sequences = Counter(), {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    times = Counter(i for i, *_ in rows)
    assert pieces == {i: len(x) * times[i] for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) * 64 <= 1.02 * sum(pieces.values()) + 64 * 4


def test_first_fit_takes_the_first_bin_with_room():
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 500))[::-1]
    room, expected = [], []
    for n in lengths:
        k = next((k for k, x in enumerate(room) if x >= n), len(room))
        room += [100] * (k == len(room))
        room[k] -= n
        expected.append(k)
    assert packing.first_fit(lengths, 100)[0].tolist() == expected


def test_training_order_round_trip(spark, docs, rows, folder):
    docs.write.parquet(folder + "/docs")
    tokens = Tokens(tokenizer_path())
    got = training_order.write_sequences(spark.read.parquet(folder + "/docs"), tokens, folder + "/out", length=128, file_numbers=256).collect()
    assert sorted(r.place for r in got) == list(range(len(got)))
    files = {os.path.basename(f): open(f, "rb").read() for f in glob.glob(folder + "/out/*")}
    assert len(files) > 1 and sum(map(len, files.values())) == 256 * len(got)
    ids = Counter()
    for r in sorted(got, key=lambda r: r.place):
        part = files[r.file][r.position:r.position + 2 * r.n_ids]
        assert zlib.crc32(part) == r.ids_crc32
        ids.update(np.frombuffer(part, "<u2").tolist())
    expected = Counter()
    for _, text, *_ in rows:
        expected.update(tokens.ids(text).tolist())
    assert ids == expected
    by_place = [r.file for r in sorted(got, key=lambda r: r.place)]
    assert by_place == sorted(by_place)


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 70_001])
def test_permutation_is_complete(count):
    assert sorted(training_order.permuted(np.arange(count), count, 9).tolist()) == list(range(count))


def test_mixture_repeats_small_sources(docs, rows):
    got = source_mixing.mix_sources(docs, max_repeats=2.0).collect()
    times = Counter(r.doc_id for r in got)
    assert set(times) == {i for i, *_ in rows}  # every document is used
    assert max(r.epoch for r in got) == 1
    weights = {r.source: r.weight for r in got}
    assert abs(sum(weights.values()) - 1) < 1e-9
    left = source_mixing.mixed(docs)
    assert left.columns == docs.columns and left.count() == sum(times.values())


def test_temperature_meets_its_limits(spark):
    sources = spark.createDataFrame([("a", 8000), ("b", 1000), ("c", 500)], "source string, n_tokens long")
    share = np.array([8000, 1000, 500]) / 9500
    exponent, tokens = source_mixing.temperature(sources, max_repeats=3.0)
    weight = share ** exponent / (share ** exponent).sum()
    assert abs((weight * tokens / (share * 9500)).max() - 3) < 1e-4 and abs((weight * tokens / (share * 9500)).min() - 1) < 1e-6
    exponent, _ = source_mixing.temperature(sources, max_repeats=None, entropy=0.8)
    weight = share ** exponent / (share ** exponent).sum()
    assert abs(-(weight * np.log(weight)).sum() - 0.8) < 1e-4


def test_mixture_keeps_to_a_budget(docs):
    got = source_mixing.mix_sources(docs, budget=9000, max_repeats=None)
    assert 0.8 * 9000 < got.agg(F.sum("n_tokens")).first()[0] <= 9000


def counted_again(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_text_counts_match_patterns():
    r = random.Random(4)
    for _ in range(400):
        text = "".join(r.choice(["a", "bé ", "c ", "\n", "#", " ", "\x0b", "\x85", "|x ", "a b c "]) for _ in range(r.randint(0, 60)))
        assert text_statistics.text_counts(text)[:5] == counted_again(text)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents whose quality shows in symbols and whose toxicity shows in invented insults."""
    r, found = random.Random(8), []
    for i in range(900):
        words = prose(i, r.randint(60, 150)).split()
        poor, toxic = i % 5 == 0, i % 4 == 0
        if poor:
            words = [w + "###" for w in words]
        if toxic:
            for _ in range(4):
                words.insert(r.randrange(len(words)), r.choice(["zonk", "blarg"]) + r.choice(["", "o", "ul", "an"]))
        found.append((i, " ".join(words), int(not poor), int(toxic)))
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 7}", "mine", 3, 5) for i, t, _, _ in found], SCHEMA)
    return docs, spark.createDataFrame([(i, q, x) for i, _, q, x in found] + [(5000, None, None), (None, 1, 1)], LABELS)


def test_quality_rules_find_held_out_documents(labelled):
    got = quality_rules.judge_documents(*labelled).filter(held_out()).join(labelled[1], "doc_id").collect()
    assert len(got) > 200
    assert sum(r.kept == (r.quality == 1) for r in got) >= 0.98 * len(got)


def test_site_quality_finds_held_out_documents(labelled):
    got = site_quality.site_scores(*labelled).filter(held_out()).join(labelled[1], "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_toxic_spans_are_the_insults(labelled):
    docs, labels = labelled
    chain = toxic_spans.learn_chain(docs, labels)
    got = toxic_spans.score_documents(docs, chain).filter(held_out()).join(labels, "doc_id").join(docs.select("doc_id", "text"), "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in got) >= 0.98 * len(got)
    found = Counter(bool(re.match("zonk|blarg", r.text[s.start:s.end])) for r in got for s in r.spans)
    assert found[True] > 20 * found[False]
    left = toxic_spans.drop_toxic(docs, labels)
    assert left.columns == docs.columns and 600 < left.count() < 750


def test_marginals_match_all_paths():
    rng = np.random.default_rng(5)
    chain = toxic_spans.Chain({}, 0.0, rng.normal(size=(2, 2)))
    lengths, evidence = np.array([3, 0, 5, 1]), rng.normal(size=9)
    got, at = chain.marginals(evidence, lengths), 0
    for n in lengths:
        e, total, marked = evidence[at:at + n], 0.0, np.zeros(n)
        for path in np.ndindex(*[2] * n):
            weight = np.exp(sum(e[i] for i in range(n) if path[i]) + sum(chain.moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            marked += weight * np.array(path, float)
        assert np.allclose(got[at:at + n], marked / total)
        at += n


def test_languages_of_held_out_documents(docs):
    got = cross_parsing.identify(docs, cross_parsing.learn_languages(docs, 40)).join(docs.select("doc_id", "lang", "text"), "doc_id")
    got = got.filter(held_out()).filter("length(text) > 50 and doc_id < 300").collect()
    assert all(r.lang_pred == r.lang for r in got) and len(got) > 50
    none = {r.doc_id: r for r in cross_parsing.identify(docs, cross_parsing.learn_languages(docs, 40)).filter("doc_id in (310, 311, 315)").collect()}
    assert {(r.lang_pred, r.score) for r in none.values()} == {("und", 0.0)} and len(none) == 3


def test_numerals_are_no_letters():
    assert cross_parsing.words_of("½ ² ① Ⅷ 12 x² naïve_漢字") == ["x", "naïve", "漢字"]


def test_copies_are_packed_apart(spark):
    twice = [(i, prose(i, 1 + i % 30), None, None, None, None, None) for i in range(200)] * 2 + [(None, "no id", None, None, None, None, None)] * 3
    got = packing.pack(spark.createDataFrame(twice, SCHEMA), Tokens(tokenizer_path()), room=64).collect()
    places = Counter((r.doc_id, r.start, r.sequence_id) for r in got)
    assert set(places.values()) == {1} and sum(r.start == 0 for r in got) == len(twice)


def test_languages_are_learnt_from_all_of_a_long_word(spark):
    ends = {"aa": "opqr" * 20, "bb": "stuv" * 20}
    learnt = spark.createDataFrame([(i, "m" * 64 + end, lang) for i in range(20) for lang, end in ends.items()], "doc_id long, text string, lang string")
    got = cross_parsing.identify(spark.createDataFrame([(1, ends["aa"]), (2, ends["bb"])], "doc_id long, text string"), cross_parsing.learn_languages(learnt))
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {1: "aa", 2: "bb"}


def test_phrases_are_longest_matches():
    r = random.Random(6)
    words = ["".join(r.choices("abc", k=r.randint(1, 9))) for _ in range(40)]
    language = cross_parsing.Language("x", words)
    for _ in range(300):
        word = "".join(r.choices("abcd", k=r.randint(1, 12)))
        phrases, i = 0, 0
        while i < len(word):
            n = 1
            while i + n < len(word) and any(word[i:i + n + 1] in w for w in words):
                n += 1
            i, phrases = i + n, phrases + 1
        assert language.phrases(np.array([[ord(c) for c in word]]), np.array([len(word)]))[0] == phrases


def test_page_layout():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><h1>Head &amp; more</h1><p>One <b>two</b><br>three<p>four
    <ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Qty<tr><td>apple<td>1<tr><td>kiwi fruit<td>22</table>
    <div hidden>no</div><div style="display: none">no <p>no</div><script>var t = "</p>";</script>end &lt; 5</i>"""
    assert page_text.visible_text(page) == "\n".join([
        "Head & more", "", "One two", "three", "", "four", "", "- a", "- b", "", "  1. x", "  2. y", "",
        "Name        Qty", "apple       1", "kiwi fruit  22", "", "end < 5"])


@pytest.mark.parametrize("page", [None, "", "<", "<div>" * 5000, "</p></p>", "<table><tr><td>" * 500, "<a href='", "<!--", "&#xD800;&#99999999;"])
def test_broken_pages_never_fail(page):
    assert isinstance(page_text.visible_text(page), str)


def test_empty_tables(nothing, spark):
    labels, tokens = spark.createDataFrame([], LABELS), Tokens(tokenizer_path())
    assert exact_copies.drop_copies(nothing).count() == 0
    assert near_copies.drop_near_copies(nothing).count() == 0
    assert packing.pack(nothing, tokens).count() == 0
    assert training_order.write_sequences(nothing, tokens, tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0
    assert source_mixing.mixed(nothing).count() == 0
    assert toxic_spans.drop_toxic(nothing, labels).count() == 0
    assert quality_rules.judge_documents(nothing, labels).count() == 0
    assert site_quality.site_scores(nothing, labels).count() == 0
    assert cross_parsing.identify(nothing, cross_parsing.learn_languages(nothing)).count() == 0


def test_odd_rows_pass_without_labels(docs, spark, rows):
    labels = spark.createDataFrame([], LABELS)
    assert toxic_spans.drop_toxic(docs, labels).count() == len(rows)
    assert quality_rules.judge_documents(docs, labels).count() == len(rows)
    assert site_quality.site_scores(docs, labels).count() == len(rows)


def test_pipeline_stages_pass_documents_on(spark, labelled, rows, folder):
    docs, labels = labelled
    odd = spark.createDataFrame([(None if r[0] is None else r[0] + 10_000, *r[1:], "mine", 3, 5) for r in rows], SCHEMA)
    docs.unionByName(odd).write.parquet(folder + "/documents.parquet")
    labels.write.parquet(folder + "/labels.parquet")
    left = spark.read.parquet(folder + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, folder)
        assert after.columns == left.columns, name
        after.write.parquet(f"{folder}/{name}")
        left = spark.read.parquet(f"{folder}/{name}")
    texts = Counter(r.text for r in left.collect())
    assert max(texts.values()) <= 2 and not any(re.search("zonk|blarg", t or "") for t in texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, left, folder)
    assert packed.filter("start = 0").count() == left.count()
