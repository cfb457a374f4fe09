"""Shared ground and distances to borders against plain calculations on small layers made up here."""

import math
import random
import struct

import numpy as np
from conftest import write_tables
from test_land_use import  square
from geoscreen.plans.boundaries import protected_area_share

A, E2 = 6378137.0, 0.0066943799901413165


def ring_area(ring):
    """Square metres in a closed lon/lat ring, summed in 5,000 steps an edge."""
    total = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        s = np.sin(np.radians(y1 + (y2 - y1) * (np.arange(5000) + 0.5) / 5000))
        e = math.sqrt(E2)
        total += math.radians(x2 - x1) * float(np.mean(A * A * (1 - E2) / 2 * (s / (1 - E2 * s * s) + np.arctanh(e * s) / e)))
    return abs(total)


def clip(ring, convex):
    """The part of a ring inside a convex counter-clockwise one, cut edge by edge."""
    for (ax, ay), (bx, by) in zip(convex, convex[1:]):
        side = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in ring]
        out = []
        for (p, d), (q, e) in zip(zip(ring, side), list(zip(ring, side))[1:]):
            if d >= 0:
                out.append(p)
            if d * e < 0:
                out.append(tuple(u + (v - u) * d / (d - e) for u, v in zip(p, q)))
        if not out:
            return []
        ring = out + out[:1]
    return ring


def edges(*rings):
    return np.array([(*p, *q) for r in rings for p, q in zip(r, r[1:])], float)


def box(x, y, half):
    return [(x - half, y - half), (x + half, y - half), (x + half, y + half), (x - half, y + half), (x - half, y - half)]


RINGS = "id long, rings array<array<struct<x: double, y: double>>>"


def layer_of(spark, shapes):
    return spark.createDataFrame([(k, rings and [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]) for k, rings in shapes], RINGS)


def test_protected_share_of_municipalities(spark, folder):
    shape = [[{"x": x, "y": y} for x, y in square(500_000.0, 6_700_000.0, 10_000)]]
    record = {"deleted": False, "shape_type": 5, "rings": shape, "municname": "A"}
    zones = [{"id": i, "name": None, "srid": 4326, "wkt": f"POLYGON(({x} -31, 28 -31, 28 -29, {x} -29, {x} -31))"} for i, x in ((1, 27), (2, 27.02), (2, 27.02))]
    write_tables(folder, municipal_boundaries=[record | {"fid": 0}, record | {"fid": 1, "rings": None, "shape_type": 0}, record | {"fid": 2, "deleted": True}], exclusion_zones=zones)
    got = {r.fid: (round(r.area_km2, 1), round(r.protected_km2, 1), r.protected_share and round(r.protected_share, 6)) for r in protected_area_share(spark, folder).collect()}
    assert got == {0: (400.3, 200.2, 0.5), 1: (0.0, 0.0, None)}  # the zone begins at the central meridian, in the middle of the square


def on_earth(lon, lat):
    lam, phi = np.radians(lon), np.radians(lat)
    n = A / np.sqrt(1 - E2 * np.sin(phi) ** 2)
    return np.stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1 - E2) * np.sin(phi)], -1)
