"""Sites inside municipalities whose rings come in UTM metres; outlines and names are made up."""

from conftest import write_tables
from geoscreen.plans import boundaries, demo
from seed import seed_tables, site


def square(x, y, half, hole=False):
    """A ring around a point of UTM zone 35S; clockwise unless it is a hole."""
    ring = [(x - half, y - half), (x - half, y + half), (x + half, y + half), (x + half, y - half), (x - half, y - half)]
    return [{"x": float(a), "y": float(b)} for a, b in (ring[::-1] if hole else ring)]


def test_municipalities_without_objectid(spark, folder):
    # the central meridian of the zone, 27 degrees east, has easting 500,000; 30 degrees south is near northing 6,681,000
    first = {"fid": 0, "deleted": False, "shape_type": 5, "municname": "Ring", "rings": [square(500_000, 6_681_000, 20_000), square(500_000, 6_681_000, 5_000, True)]}
    second = {"fid": 1, "deleted": False, "shape_type": 5, "municname": "Middle", "rings": [square(500_000, 6_681_000, 4_000), square(600_000, 6_681_000, 4_000)]}
    empty = {"fid": 2, "deleted": False, "shape_type": 0, "municname": "Empty", "rings": None}
    tables = seed_tables()
    tables["candidate_sites"] = [site(1, "in the hole", "wind", 27.0, -30.0), site(2, "in the ring", "wind", 27.1, -30.0),
                                 site(3, "outside", "solar", 20.0, -30.0), site(4, "on the island", "solar", 28.036, -30.0)]
    write_tables(folder, **tables | {"municipal_boundaries": [first, second, empty]})
    got = {(r.municipality, r.site_id) for r in boundaries.polygon_members(spark, folder).collect()}
    assert got == {("Ring", 2), ("Middle", 1), ("Middle", 4), ("Empty", None)}
    assert {r.municipality: r.site_count for r in boundaries.sites_per_municipality(spark, folder).collect()} == {"Ring": 1, "Middle": 2, "Empty": 0}


def test_changed_zones_change_the_answer(spark, folder):
    tables = seed_tables()
    write_tables(folder, **tables)
    assert demo.contains_join(spark, folder).count() > 0
    write_tables(folder, **tables | {"exclusion_zones": []})
    assert demo.contains_join(spark, folder).count() == 0


def test_common_borders(spark, folder):
    def ring(*corners):
        return [{"x": 500_000.0 + x, "y": 6_681_000.0 + y} for x, y in (*corners, corners[0])]

    west = ring((0, 0), (0, 2000), (0, 5000), (3000, 5000), (3000, 2000), (3000, 0))
    inner = ring((1000, 1000), (1000, 1500), (1500, 1500), (1500, 1000))
    shapes = {0: [west, inner], 1: [ring((3000, 2000), (3000, 5000), (7000, 5000), (7000, 2000))], 2: [inner[::-1]],
              3: [ring((7000, 5000), (7000, 9000), (9000, 9000))], 4: None, 5: [west]}
    write_tables(folder, municipal_boundaries=[{"fid": k, "deleted": k == 5, "shape_type": 0 if r is None else 5, "rings": r, "municname": "same" if k else None}
                                               for k, r in shapes.items()])
    got = {(r.fid_a, r.fid_b): r for r in boundaries.municipality_neighbours(spark, folder).collect()}
    assert got.keys() == {(0, 1), (0, 2)} and (got[0, 1].municipality_a, got[0, 1].municipality_b) == (None, "same")
    # grid metres are 0.04% short on the central meridian
    assert abs(got[0, 1].border_m - 3000 / 0.9996) < 0.01 and abs(got[0, 2].border_m - 2000 / 0.9996) < 0.01


def test_wrong_coordinates_are_put_right(spark, folder):
    area = {"deleted": False, "shape_type": 5, "rings": [square(500_000, 6_681_000, 20_000)]}
    sites = [site(1, "right", "wind", 27.0, -30.0), site(2, "turned", "wind", 387.0, -30.0), site(3, "swapped", "wind", -30.0, 27.0),
             site(4, "elsewhere", "wind", 10.0, 10.0), site(5, None, None, None, -30.0), site(6, "other system", None, 387.0, -30.0, srid=0),
             site(7, "not a number", None, float("nan"), -30.0), site(8, "swapped and turned", None, -30.0, 387.0)]
    write_tables(folder, candidate_sites=sites, municipal_boundaries=[area | {"fid": 0}, area | {"fid": 1}])
    assert sorted(map(tuple, boundaries.coordinate_repair(spark, folder).collect())) == [(2, "shifted", 27.0, -30.0), (3, "swapped", 27.0, -30.0)]
