import pytest

from geoscreen.functions.wkt import with_parsed_wkt
from geoscreen.sources.layers import check_zones, load_zones

GOOD = "POLYGON((20.0 -28.0, 21.0 -28.0, 21.0 -28.8, 20.0 -28.8, 20.0 -28.0))"
CASES = [
    (GOOD, "POLYGON", 1, 5),
    ("  polygon((0 0,1 0,1 1,0 1,0 0),(0.2 0.2,0.4 0.2,0.4 0.4,0.2 0.2))\n", "POLYGON", 2, 9),
    ("MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)),((5 5, 6 5, 6 6, 5 5)))", "MULTIPOLYGON", 2, 8),
    ("POLYGON((0 0, 1 0))", "POLYGON", 1, 2),
    ("POLYGON EMPTY", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("POLYGON((20.0 -28.0, 21.0 -28.0, 21.", None, None, None),
    ("POLYGON((1e1 2, 3 4, 5 6, 1e1 2))", "POLYGON", 1, 4),
]


@pytest.mark.parametrize("text,kind,n_rings,n_vertices", CASES)
def test_parse(spark, text, kind, n_rings, n_vertices):
    df = spark.createDataFrame([(text,)], "wkt string")
    row = with_parsed_wkt(df, "wkt").first()
    assert row.kind == kind
    if kind is not None:
        rings = [r for part in row.parts for r in part]
        assert len(rings) == n_rings
        assert sum(len(r) for r in rings) == n_vertices


def test_zone_checks_and_load(spark):
    rows = [(1, "a", GOOD, 4326), (1, "a", GOOD, 4326), (2, "b", GOOD, 0),
            (3, "c", "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 0)))", 4326), (4, "d", "POLYGON((0 0, 1 0, 1 1, 0 1))", 4326),
            (5, "e", "POLYGON((0 0, 1 0, 0 0))", 4326), (6, "f", "POLYGON EMPTY", 4326)]
    raw = spark.createDataFrame(rows, "id long, name string, wkt string, srid int")
    problems = {(r.id, r.problem) for r in check_zones(raw).collect()}
    assert problems == {(1, "duplicate_id"), (2, "wrong_srid"), (3, "wrong_kind"), (4, "open_ring"),
                        (5, "short_ring"), (6, "bad_text")}
    layer, quarantine = load_zones(raw)
    got = layer.collect()
    assert [r.id for r in got] == [1]
    assert (got[0].xmin, got[0].ymin, got[0].xmax, got[0].ymax) == (20.0, -28.8, 21.0, -28.0)
    assert got[0].n_vertices == 5 and got[0].n_holes == 0
    assert {r.id: r.reason for r in quarantine.collect()} == {
        2: "wrong_srid", 3: "wrong_kind", 4: "open_ring", 5: "short_ring", 6: "bad_text"}
