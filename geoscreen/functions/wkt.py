"""Well-known text of polygons parsed with native string functions.

The text is normalised (case, blanks around brackets and commas), its bracket
structure checked by position, and split into parts, rings and vertices.
Each vertex is matched against a short number pattern, so no regular
expression ever runs over a whole multi-thousand-vertex text with nested
repetition.  The work is staged over several projections so that each
generated expression stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
_VERTEX = rf"^{_NUM} {_NUM}$"
_P = "__wkt_"


def _split_rings(body: Column) -> Column:
    """'x y,x y),(x y,...' -> array of rings, each an array of 'x y' texts."""
    return F.transform(F.split(body, r"\),\("), lambda r: F.split(r, ","))


def _ring_text_ok(ring: Column) -> Column:
    return F.forall(ring, lambda p: p.rlike(_VERTEX))


def _to_vertices(ring: Column) -> Column:
    def vertex(p):
        xy = F.split(p, " ")
        return F.struct(xy.getItem(0).try_cast("double").alias("x"),
                        xy.getItem(1).try_cast("double").alias("y"))
    return F.transform(ring, vertex)


def with_parsed_wkt(df: DataFrame, wkt: str, kind: str = "kind", parts: str = "parts") -> DataFrame:
    """Add ``kind`` ('POLYGON', 'MULTIPOLYGON' or null) and ``parts``.

    ``parts`` is array<rings>, rings array<array<struct<x, y>>>; a POLYGON has
    one part.  Keyword case and surrounding blanks are ignored.  Text that is
    null, blank, EMPTY, cut short or otherwise not well formed gives a null
    kind and null parts.  Open or short rings still parse; the layer check
    rejects them.
    """
    keep = [F.col(c) for c in df.columns]
    t = F.upper(F.regexp_replace(F.col(wkt), r"^\s+|\s+$", ""))
    d = df.select(*keep, t.alias(_P + "t"))
    tt = F.col(_P + "t")
    body = F.regexp_replace(F.regexp_replace(tt, r"^[A-Z]+\s*", ""), r"\s*([(),])\s*", "$1")
    d = d.select(*keep, F.regexp_extract(tt, r"^([A-Z]+)", 1).alias(_P + "kw"),
                 F.regexp_replace(body, r"\s+", " ").alias(_P + "b"))
    kw, b = F.col(_P + "kw"), F.col(_P + "b")
    n = F.length(b)
    poly_ok = (kw == "POLYGON") & b.startswith("((") & b.endswith("))") & (n >= 5)
    multi_ok = (kw == "MULTIPOLYGON") & b.startswith("(((") & b.endswith(")))") & (n >= 7)
    d = d.select(*keep,
                 F.when(poly_ok, b.substr(F.lit(3), n - 4)).alias(_P + "pi"),
                 F.when(multi_ok, b.substr(F.lit(4), n - 6)).alias(_P + "mi"))
    pi, mi = F.col(_P + "pi"), F.col(_P + "mi")
    d = d.select(*keep,
                 _split_rings(pi).alias(_P + "pr"),
                 F.transform(F.split(mi, r"\)\),\(\("), _split_rings).alias(_P + "mp"))
    pr, mp = F.col(_P + "pr"), F.col(_P + "mp")
    poly_valid = pr.isNotNull() & F.forall(pr, _ring_text_ok)
    multi_valid = mp.isNotNull() & F.forall(mp, lambda part: F.forall(part, _ring_text_ok))
    d = d.select(*keep, pr, mp,
                 F.coalesce(poly_valid, F.lit(False)).alias(_P + "pv"),
                 F.coalesce(multi_valid, F.lit(False)).alias(_P + "mv"))
    pv, mv = F.col(_P + "pv"), F.col(_P + "mv")
    parsed = F.struct(
        F.when(pv, F.lit("POLYGON")).when(mv, F.lit("MULTIPOLYGON")).alias(kind),
        F.when(pv, F.array(F.transform(pr, _to_vertices)))
        .when(mv, F.transform(mp, lambda part: F.transform(part, _to_vertices))).alias(parts),
    )
    # A generator ends the stages, so later filters are not pushed into them.
    return d.select(*keep, F.inline(F.array(parsed)))
