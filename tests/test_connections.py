"""Connections to the grid against brute force on small layers made up here."""

import glob
import math
import random

import pytest
from conftest import write_tables
from test_joins import inside_brute

from geoscreen.functions.geodesy import with_geodesic_distance
from geoscreen.operators.allocation import allocate, nth_of_each
from geoscreen.operators.crossings import line_crossings
from geoscreen.plans.connections import connection_conflicts, grid_capacity_assignment

PAIRS = "lid long, rid long, distance_m double"


def best_pairs_first(pairs, capacity):
    taken, load = {}, {}
    for lid, rid, d in sorted(pairs, key=lambda p: (round(p[2] * 100), p[0], p[1])):
        if lid not in taken and load.get(rid, 0) < capacity:
            taken[lid] = (rid, d)
            load[rid] = load.get(rid, 0) + 1
    return taken


def test_allocation_takes_the_best_pairs_first(spark):
    r = random.Random(3)
    targets = [(j, r.uniform(0, 100)) for j in range(12)]
    points = [(i, r.uniform(0, 100)) for i in range(150)] + [(200 + i, 42.0) for i in range(80)]  # many at one place
    pairs = [(i, j, abs(x - y)) for i, x in points for j, y in targets if abs(x - y) < 30]
    pairs += [(300, 1, 5.001), (300, 2, 5.0), (301, 2, 5.004)]  # equal once rounded
    for capacity in (1, 7, 20, 1000):
        found = allocate(spark.createDataFrame(pairs, PAIRS).repartition(5), capacity).collect()
        assert {p.lid: (p.rid, p.distance_m) for p in found} == best_pairs_first(pairs, capacity)
        assert len(found) == len({p.lid for p in found})
    assert allocate(spark.createDataFrame([], PAIRS), 3).collect() == []


def test_nth_of_each_group(spark):
    r = random.Random(1)
    rows = [(0 if r.random() < 0.7 else r.randrange(1, 30), r.randrange(5), i) for i in range(2000)]
    found = nth_of_each(spark.createDataFrame(rows, "g long, a long, b long").repartition(4), "g", ["a", "b"], 25).collect()
    groups = {g: sorted(x for x in rows if x[0] == g) for g, *_ in rows}
    assert {tuple(x) for x in found} == {v[24] for v in groups.values() if len(v) >= 25} and len(found) > 1


def box(x, y, u, v):
    return [(x, y), (u, y), (u, v), (x, v), (x, y)]


def metres(spark, *ends):
    return with_geodesic_distance(spark.createDataFrame([ends], "a double, b double, c double, d double"), "a", "b", "c", "d").first().distance_m


def test_rounds_do_not_store_the_pairs_again(spark):
    tables = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/pairs-*"
    before = len(glob.glob(tables))
    pairs = spark.createDataFrame([(k, r, 1000.0 * r + k) for k in range(6) for r in range(3)], PAIRS)  # all want the first target, then all others the second
    assert sorted((r.lid, r.rid) for r in allocate(pairs, 2).collect()) == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2), (5, 2)]
    assert len(glob.glob(tables)) == before + 1


def test_lines_cross_polygons(spark):
    r = random.Random(6)
    star = [(20.3 + d * math.cos(a / 20 * math.tau), -29.7 + d * math.sin(a / 20 * math.tau)) for a, d in enumerate(r.uniform(0.05, 0.4) for _ in range(20))]
    shapes = {1: [star + star[:1], box(20.28, -29.72, 20.32, -29.68)], 2: [box(20.5, -30.0, 21.0, -29.5), box(20.6, -29.9, 20.7, -29.6)], 3: [box(30.0, 10.0, 30.5, 10.5)]}
    lines = [(i, 20 + r.uniform(0, 1), -30 + r.uniform(0, 0.6), 20 + r.uniform(0, 1), -30 + r.uniform(0, 0.6)) for i in range(60)]
    # along a border, through a corner, from a corner to the next but one, upright, and no line at all
    lines += [(100, 29.9, 10.0, 30.4, 10.0), (101, 29.9, 10.1, 30.1, 9.9), (102, 30.0, 10.0, 30.5, 10.5), (103, 30.2, 9.0, 30.2, 11.0), (104, 30.2, 10.2, 30.2, 10.2),
              (105, 30.5, 9.9, 30.5, 10.6)]
    layer = spark.createDataFrame([(k, [[{"x": x, "y": y} for x, y in ring] for ring in rings]) for k, rings in shapes.items()],
                                  "id long, rings array<array<struct<x:double,y:double>>>")
    found = {(c.lid, c.pid): c.crossing_m for c in line_crossings(spark.createDataFrame(lines, "lid long, x1 double, y1 double, x2 double, y2 double"), layer).collect()}
    assert {k for k in found if k[0] >= 100} == {(102, 3), (103, 3)}
    assert found[102, 3] == pytest.approx(metres(spark, 30.0, 10.0, 30.5, 10.5), rel=1e-5)
    assert found[103, 3] == pytest.approx(metres(spark, 30.2, 10.0, 30.2, 10.5), rel=1e-7)
    n, hits = 2000, 0
    for i, x, y, u, v in lines[:60]:
        whole = metres(spark, x, y, u, v) if i < 10 else None
        for k, rings in shapes.items():
            share = sum(inside_brute(x + (j + 0.5) / n * (u - x), y + (j + 0.5) / n * (v - y), rings) for j in range(n)) / n
            if share > 0.002:
                assert (i, k) in found
                hits += 1
            if whole:
                assert found.get((i, k), 0.0) == pytest.approx(share * whole, abs=0.004 * whole)
            elif share == 0:
                assert found.get((i, k), 0.0) < 200
    assert hits > 30


def test_connection_queries(spark, folder):
    def place(i, lon, lat):
        return {"id": i, "name": None, "lon": lon, "lat": lat, "srid": 4326}

    assert grid_capacity_assignment(spark, write_tables(folder)).collect() == [] == connection_conflicts(spark, folder).collect()
    zone = {"id": 9, "name": None, "srid": 4326, "wkt": "POLYGON((20.05 -31, 20.06 -31, 20.06 -29, 20.05 -29, 20.05 -31))"}
    sites = [place(1, 20.0, -30.0), place(2, 380.01, -30.0), place(3, 20.02, -30.0), place(4, 20.12, -30.0), place(5, None, -30.0), place(6, 50.0, 0.0)]
    write_tables(folder, candidate_sites=sites, exclusion_zones=[zone, zone], substations=[place(7, 20.1, -30.0), place(8, 20.315, -30.0), place(10, 90.0, 0.0)])
    # two sites to a substation; the first site is too far from the one that has room
    assert {s.site_id: s.substation_id for s in grid_capacity_assignment(spark, folder).collect()} == {1: None, 2: 8, 3: 7, 4: 7}
    crossings = {(c.site_id, c.zone_id, c.substation_id): c.crossing_m for c in connection_conflicts(spark, folder).collect()}
    width = metres(spark, 20.05, -30.0, 20.06, -30.0)
    assert crossings == {(i, 9, 7): pytest.approx(width, rel=1e-5) for i in (1, 2, 3)}
