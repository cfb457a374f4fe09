"""Grid-cell joins against brute force on small tables built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from geoscreen.functions.geodesy import with_geodesic_distance
from geoscreen.operators.cells import join_small
from geoscreen.operators.containment import box_candidates, build_polygon_index, contains_pairs
from geoscreen.operators.proximity import distance_join
from geoscreen.plans.common import Layers, screen_sites
from seed import site


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def rings_col(rings):
    return [[{"x": x, "y": y} for x, y in r] for r in rings]


POLYS = [
    (1, [square(20.0, -28.8, 21.0, -28.0)]),
    (2, [square(0.0, 0.0, 4.0, 4.0), square(1.0, 1.0, 2.0, 2.0)]),
    (3, [square(10.0, 10.0, 11.0, 11.0), square(12.0, 10.0, 13.0, 11.0)]),
    (4, [[(0.0, 10.0), (3.0, 10.0), (3.0, 13.0), (2.0, 13.0), (2.0, 11.0), (1.0, 11.0), (1.0, 13.0),
          (0.0, 13.0), (0.0, 10.0)]]),
    (5, [square(20.5, -28.5, 21.5, -27.5)]),
]
POINTS = [
    (1, 20.0, -28.4), (2, 20.5, -28.0), (3, 21.0, -28.8), (4, 20.48, -28.4),
    (5, 1.5, 1.5), (6, 3.0, 3.0), (7, 12.5, 10.5), (8, 1.5, 12.0), (9, 0.5, 12.0),
    (10, 20.7, -28.2), (11, 11.5, 10.5), (12, 1.0, 3.0),
]
EXPECTED = {(4, 1), (6, 2), (7, 3), (9, 4), (10, 1), (10, 5), (12, 2)}


def polygon_df(spark, polys):
    return spark.createDataFrame([(i, rings_col(r)) for i, r in polys],
                                 "pid long, rings array<array<struct<x:double,y:double>>>")


def test_containment_edge_cases(spark):
    pts = spark.createDataFrame(POINTS, "id long, x double, y double")
    idx = build_polygon_index(polygon_df(spark, POLYS))
    got = {(r.point_id, r.pid) for r in contains_pairs(pts, idx).collect()}
    assert got == EXPECTED


def inside_brute(px, py, rings):
    crossings, on_edge = 0, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2) and c == 0:
                on_edge = True
            if (y1 > py) != (y2 > py) and ((c > 0) if y2 > y1 else (c < 0)):
                crossings += 1
    return crossings % 2 == 1 and not on_edge


def star(cx, cy, n, seed):
    rnd = random.Random(seed)
    pts = []
    for k in range(n):
        a = 2 * math.pi * k / n
        r = rnd.uniform(0.3, 1.0)
        pts.append((round(cx + r * math.cos(a), 6), round(cy + r * math.sin(a), 6)))
    return pts + [pts[0]]


@pytest.mark.parametrize("cell", [0.05, 0.25, 3.0])
def test_containment_matches_brute_force(spark, cell):
    polys = [(i, [star(20 + (i % 3) * 0.8, -30 + (i // 3) * 0.8, 40 + 30 * i, i)]) for i in range(6)]
    rnd = random.Random(7)
    pts = [(k, round(rnd.uniform(19, 23), 3), round(rnd.uniform(-31, -27.5), 3)) for k in range(3000)]
    pts += [(10000 + k, x, y) for k, (x, y) in enumerate(polys[0][1][0][:10])]
    idx = build_polygon_index(polygon_df(spark, polys), cell=cell)
    df = spark.createDataFrame(pts, "id long, x double, y double").repartition(5)
    got = {(r.point_id, r.pid) for r in contains_pairs(df, idx).collect()}
    want = {(k, i) for k, x, y in pts for i, rings in polys if inside_brute(x, y, rings)}
    assert got == want
    cand = {(r.point_id, r.pid): r.inside for r in box_candidates(df, idx).collect()}
    assert {k for k, v in cand.items() if v} == want


def vincenty_pairs(spark, left, right, radius):
    a = spark.createDataFrame(left, "lid long, lx double, ly double")
    b = spark.createDataFrame(right, "rid long, rx double, ry double")
    allpairs = [(i, x, y, j, u, v) for i, x, y in left for j, u, v in right]
    df = spark.createDataFrame(allpairs, "lid long, lx double, ly double, rid long, rx double, ry double")
    d = with_geodesic_distance(df, "lx", "ly", "rx", "ry")
    return a, b, {(r.lid, r.rid) for r in d.filter(F.col("distance_m") <= radius).collect()}


@pytest.mark.parametrize("radius", [100.0, 30000.0, 400000.0])
def test_distance_join_matches_brute_force(spark, radius):
    rnd = random.Random(int(radius))
    left = [(i, rnd.uniform(16, 33), rnd.uniform(-35, -22)) for i in range(400)]
    left += [(1000, 179.99, 0.0), (1001, 0.0, 89.95), (1002, 24.0 + 360.0, -30.0), (1003, 24.0, -30.0)]
    right = [(j, rnd.uniform(16, 33), rnd.uniform(-35, -22)) for j in range(40)]
    right += [(100, -179.99, 0.0), (101, 180.0, 89.95), (102, 24.0, -30.0), (103, 24.0, -30.0)]
    a, b, want = vincenty_pairs(spark, left, right, radius)
    got = distance_join(a, b, radius, "lid", "rid", "lx", "ly", "rx", "ry")
    rows = got.collect()
    assert {(r.lid, r.rid) for r in rows} == want
    assert len(rows) == len(want)


def test_distance_join_shuffle_path_matches(spark):
    rnd = random.Random(3)
    left = [(i, 24.0 + rnd.uniform(-0.01, 0.01), -30.0) for i in range(300)]
    right = [(j, rnd.uniform(23.5, 24.5), rnd.uniform(-30.5, -29.5)) for j in range(30)]
    a, b, want = vincenty_pairs(spark, left, right, 30000.0)
    got = distance_join(a, b, 30000.0, "lid", "rid", "lx", "ly", "rx", "ry", broadcast=False)
    assert {(r.lid, r.rid) for r in got.collect()} == want


def test_join_small_salted_path(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(100)], "id long, k long")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    out = join_small(big, small, ["k"], "id", broadcast=False, salt=4)
    assert out.count() == 67 and set(out.columns) == {"id", "k", "v"}


def test_site_flags_follow_the_geodesic_near_each_radius(spark, folder):
    r, radii = random.Random(5), (10000.0, 30000.0)
    sites = []
    for i in range(300):  # the sphere's bounds of these distances lie on both sides of a radius
        turn, metres = r.uniform(0, 2 * math.pi), r.choice(radii) * r.uniform(0.995, 1.005)
        sites.append(site(i, f"s{i}", "wind", 24 + metres * math.sin(turn) / 96500, -30 + metres * math.cos(turn) / 110850))
    write_tables(folder, candidate_sites=sites, substations=[{"id": 1, "name": "SS", "lon": 24.0, "lat": -30.0, "srid": 4326}])
    layers = Layers(spark, folder)
    exact = with_geodesic_distance(layers.sites.crossJoin(layers.substations.selectExpr("x as sx", "y as sy")), "x", "y", "sx", "sy", out="m")
    expected = {s.id: (s.m <= radii[0], s.m <= radii[1]) for s in exact.collect()}
    got = {s.site_id: (s.grid_within_10km, s.grid_within_30km) for s in screen_sites(layers, radii).collect()}
    assert got == expected and len(set(got.values())) == 3
