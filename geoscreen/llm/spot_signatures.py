"""Document fingerprints from spots in a text (SpotSigs), in DataFrame operations only.

A spot is a place right after a common word.  The next two content words make
one signature with that word.  Common words are spread over any prose, while
menus, headings and lists have few, so the signatures stand for what a text
says.  A fingerprint is the set of a text's signatures, and two fingerprints
are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscreen.llm.common import cut

#: A word is common if it makes up this share of all words, so there are at most 1000 common words.
COMMON_SHARE = 0.001
#: After so many content words in a row every further one is a spot too, so that texts without common words have signatures.
PLAIN_STRETCH = 6
#: Fingerprints whose sizes alone keep them below this likeness aren't compared; their likeness is 0.
LEAST_LIKENESS = 0.1


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def common_words(docs: DataFrame, text: str = "text", share: float = COMMON_SHARE) -> list[str]:
    """The words that each make up at least ``share`` of all words of ``docs``; at most 1 / share of them."""
    counts = cut(docs.select(F.explode(words(F.col(text))).alias("word")).groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r.word for r in counts.filter(F.col("count") >= share * total).collect())


def with_signatures(df: DataFrame, text: str, common: list[str], out: str = "signatures") -> DataFrame:
    """Add ``out``: the sorted distinct signatures of the column ``text``, each a 32-bit number.

    The start of a text counts as a common word, so every text with a word has
    a signature.  Chains are cut short by the end of the text.  A null text, an
    empty one and one without letters or digits have an empty set.  Other
    columns stay as they are, whatever their names.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c != out]

    def step(source: DataFrame, name: str, value: Column) -> DataFrame:
        # computed once behind a generator, since the next step looks into the array many times
        return source.select(*kept, F.inline(F.array(F.struct(value.alias(name)))))

    # the lowest bit of a word's code tells common words from content words
    code = F.transform(words(F.coalesce(F.col(f"`{text}`"), F.lit(""))), lambda w: F.shiftleft(F.xxhash64(w), 1) + w.isin(common).cast("long"))
    coded = step(df, "__codes", code)

    def is_common(i: Column) -> Column:
        return F.coalesce(F.get("__codes", i) % 2 != 0, F.lit(True))  # also before the first word

    def place(word: Column, i: Column) -> Column:
        plain = ~is_common(i - 2)
        for back in range(3, PLAIN_STRETCH + 1):
            plain = plain & ~is_common(i - back)
        spot = F.when(is_common(i - 1), F.coalesce(F.get("__codes", i - 1), F.lit(1))).when(plain, F.lit(0))
        return F.struct(word.alias("word"), spot.alias("spot"))

    content = step(coded, "__content", F.filter(F.transform("__codes", place), lambda c: c["word"] % 2 == 0))

    def chain(c: Column, i: Column) -> Column:
        return F.when(c["spot"].isNotNull(), F.xxhash64(c["spot"], c["word"], F.get("__content", i + 1)["word"]).bitwiseAND(0xFFFFFFFF))

    return step(content, out, F.array_sort(F.array_distinct(F.array_compact(F.transform("__content", chain)))))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits for each; '' for an empty set."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1; two empty sets are equal.

    Sets are partitioned by size, each class 1 / ``least`` times as wide as the
    one before.  Sets of classes that aren't neighbours, or of sizes too far
    apart within them, can't be alike and are never intersected.
    """
    def size_class(s: Column) -> Column:
        return F.floor(F.log(F.greatest(F.size(s), F.lit(1)).cast("double")) / math.log(1 / least))

    apart = (F.abs(size_class(a) - size_class(b)) > 1) | (F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)))
    union = F.size(a) + F.size(b) - F.size(F.array_intersect(a, b))
    return (F.when(a.isNull() | b.isNull(), F.lit(None)).when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
            .when(apart, F.lit(0.0)).otherwise((F.size(a) + F.size(b)) / union - 1))
