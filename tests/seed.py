"""The demo's seed rows: six sites, three substations and one protected zone.

The substations and the zone are synthetic demo values, not real features.
"""

import datetime as dt

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

SEED_SITES = [
    (1, "Upington Solar", "solar", 21.256, -28.448),
    (2, "Kimberley Solar", "solar", 24.762, -28.741),
    (3, "Prieska Solar", "solar", 22.748, -29.664),
    (4, "Augrabies Solar", "solar", 20.480, -28.400),
    (5, "De Aar Wind", "wind", 24.012, -30.649),
    (6, "Springbok Wind", "wind", 17.886, -29.665),
]
SEED_SUBSTATIONS = [
    (1, "Upington SS", 21.230, -28.460),
    (2, "De Aar SS", 23.990, -30.640),
    (3, "Kimberley SS", 24.770, -28.730),
]
SEED_ZONE = "POLYGON((20.0 -28.0, 21.0 -28.0, 21.0 -28.8, 20.0 -28.8, 20.0 -28.0))"


def site(i, name, tech, lon, lat, srid=4326, day=0):
    return {"id": i, "name": name, "tech": tech, "lon": lon, "lat": lat, "srid": srid,
            "submitted_at": T0 + dt.timedelta(days=day)}


def seed_tables():
    return {
        "candidate_sites": [site(*r, day=i * 40) for i, r in enumerate(SEED_SITES)],
        "substations": [{"id": i, "name": n, "lon": x, "lat": y, "srid": 4326} for i, n, x, y in SEED_SUBSTATIONS],
        "exclusion_zones": [{"id": 1, "name": "Augrabies Conservation Block", "wkt": SEED_ZONE, "srid": 4326}],
    }
