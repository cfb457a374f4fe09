"""The demo queries on the seed rows, and the edge rules of the screen."""

import pytest

from conftest import write_tables
from geoscreen.plans import boundaries, demo, layer_jobs
from seed import SEED_ZONE, seed_tables, site

PASS, REJECT, REVIEW = "PASS - screenable", "REJECT - protected land", "REVIEW - no grid within 30 km"


@pytest.fixture()
def seed(folder):
    return write_tables(folder, **seed_tables())


def test_site_verdicts_seed(spark, seed):
    rows = demo.site_verdicts(spark, seed).collect()
    assert [(r.site, r.verdict) for r in rows] == [
        ("De Aar Wind", PASS), ("Kimberley Solar", PASS), ("Upington Solar", PASS),
        ("Augrabies Solar", REJECT), ("Prieska Solar", REVIEW), ("Springbok Wind", REVIEW)]
    flags = {r.site: (r.grid_within_30km, r.in_exclusion_zone) for r in rows}
    assert flags["Augrabies Solar"] == (False, True)


def test_grid_pairs_seed(spark, seed):
    rows = demo.grid_pairs(spark, seed).collect()
    assert [(r.site, r.substation, r.distance_km) for r in rows] == [
        ("De Aar Wind", "De Aar SS", 2.3), ("Kimberley Solar", "Kimberley SS", 1.4),
        ("Upington Solar", "Upington SS", 2.9)]


def test_nearest_substation_seed(spark, seed):
    rows = demo.nearest_substation(spark, seed).collect()
    assert [(r.site, r.nearest_substation, r.distance_km) for r in rows] == [
        ("Kimberley Solar", "Kimberley SS", 1.4), ("De Aar Wind", "De Aar SS", 2.3),
        ("Upington Solar", "Upington SS", 2.9), ("Augrabies Solar", "Upington SS", 73.8),
        ("Prieska Solar", "De Aar SS", 161.3), ("Springbok Wind", "Upington SS", 351.9)]


def test_zone_conflicts_seed(spark, seed):
    rows = demo.zone_conflicts(spark, seed).collect()
    assert [(r.site, r.exclusion_zone) for r in rows] == [("Augrabies Solar", "Augrabies Conservation Block")]


def test_edge_rules(spark, folder):
    t = seed_tables()
    t["candidate_sites"] = [
        site(1, "edge", "solar", 20.0, -28.4), site(2, "vertex", "solar", 21.0, -28.8),
        site(3, "inside near grid", "wind", 20.99, -28.45), site(4, "no location", "wind", None, None),
        site(5, "bad srid", "wind", 24.0, -30.0, srid=0), site(6, "shifted", "solar", 381.256, -28.448),
        site(7, "ellipsoid", "solar", 24.0, -29.73), site(8, "beyond radius", "solar", 24.0, -29.7293),
    ]
    t["substations"] = t["substations"] + [{"id": 9, "name": "edge case SS", "lon": 24.0, "lat": -30.0,
                                            "srid": 4326}]
    write_tables(folder, **t)
    v = {r.site_id: r.verdict for r in demo.site_verdicts(spark, folder).collect()}
    assert v == {1: REVIEW, 2: REVIEW, 3: REJECT, 4: REVIEW, 6: PASS, 7: PASS, 8: REVIEW}
    anti = {r.site_id for r in demo.proximity_anti(spark, folder).collect()}
    assert anti == {1, 2, 4, 8}
    near = {r.site_id: r.substation_id for r in demo.nearest_join(spark, folder).collect()}
    assert near[4] is None and near[7] == 9


def test_no_substations(spark, folder):
    t = seed_tables()
    t["substations"] = []
    write_tables(folder, **t)
    assert demo.grid_pairs(spark, folder).count() == 0
    assert demo.nearest_join(spark, folder).count() == 0
    assert {r.verdict for r in demo.site_verdicts(spark, folder).collect()} == {REJECT, REVIEW}


def test_filter_by_name_exact(spark, folder):
    t = seed_tables()
    t["candidate_sites"] += [site(10, " Upington Solar", "solar", 21.0, -28.0),
                             site(11, "Upington Solar", "solar", 21.0, -28.0), site(12, None, None, 21.0, -28.0)]
    write_tables(folder, **t)
    rows = layer_jobs.filter_by_name(spark, folder, "Upington Solar").collect()
    assert [r.id for r in rows] == [1]


def test_layer_ids_and_checks(spark, folder):
    t = seed_tables()
    t["candidate_sites"] += [site(20, "late", "solar", 21.0, -28.0, day=-5), site(21, "nan", "solar", float("nan"), -28.0),
                             site(22, "south", "solar", 21.0, -91.5), site(23, "srid", "solar", 21.0, -28.0, srid=None)]
    write_tables(folder, **t)
    ids = {r.id: r.seq for r in layer_jobs.layer_ids(spark, folder).collect()}
    assert sorted(ids.values()) == list(range(1, 11)) and ids[20] == 1
    problems = {(r.id, r.problem) for r in layer_jobs.site_layer_check(spark, folder).collect()}
    assert problems == {(21, "non_finite"), (22, "latitude_out_of_range"), (23, "wrong_srid")}
    loaded = {r.id for r in layer_jobs.site_layer_load(spark, folder).collect()}
    assert loaded == {1, 2, 3, 4, 5, 6, 20}
