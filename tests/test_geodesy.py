import math

import pytest
from pyspark.sql import functions as F

from geoscreen.functions.crs import lonlat_to_utm, utm_to_lonlat
from geoscreen.functions.geodesy import planar_distance, with_geodesic_distance

# (lon1, lat1, lon2, lat2, metres) on the WGS84 ellipsoid.
CASES = [
    (21.256, -28.448, 21.230, -28.460, 2872.96263),
    (24.0, -30.0, 24.0, -29.73, 29929.546),
    (24.0, -30.0, 24.0, -29.7293, 30007.140),
    (179.9, 0.0, -179.9, 0.0, 22263.898),
    (0.0, 89.9, 180.0, 89.9, 22338.796),
    (24.0, -30.0, 24.0, -30.0, 0.0),
    (381.256, -28.448, 21.230, -28.460, 2872.96263),
    (0.0, 0.0, 179.5, 0.5, 19936288.579),
]


def test_geodesic_reference_values(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "a double, b double, c double, d double")
    rows = with_geodesic_distance(df, "a", "b", "c", "d").collect()
    for row, case in zip(rows, CASES):
        assert row.distance_m == pytest.approx(case[4], abs=1e-3, rel=1e-9)


def test_geodesic_symmetric_and_null(spark):
    df = spark.createDataFrame([(24.012, -30.649, 23.99, -30.64), (None, -30.0, 24.0, -30.0)],
                               "a double, b double, c double, d double")
    fwd = with_geodesic_distance(df, "a", "b", "c", "d").collect()
    back = with_geodesic_distance(df, "c", "d", "a", "b").collect()
    assert fwd[0].distance_m == pytest.approx(back[0].distance_m, rel=1e-12)
    assert fwd[0].distance_m == pytest.approx(2332.978, abs=1e-3)
    assert fwd[1].distance_m is None


def test_filter_on_distance_plans_quickly(spark):
    df = spark.range(1000).select((F.col("id") / 100.0).alias("a"), F.lit(-30.0).alias("b"),
                                  F.lit(0.0).alias("c"), F.lit(-30.0).alias("d"))
    measured = with_geodesic_distance(df, "a", "b", "c", "d")
    expected = sum(1 for r in measured.collect() if r.distance_m < 50000)
    assert measured.filter("distance_m < 50000").count() == expected > 0


def test_planar_degrees(spark):
    df = spark.createDataFrame([(21.256, -28.448, 21.230, -28.460)], "a double, b double, c double, d double")
    d = df.select(planar_distance("a", "b", "c", "d").alias("d")).first().d
    assert round(d, 4) == 0.0286


UTM_VECTORS = [
    (32734, 525065.745, 6853142.076, 21.256, -28.448),
    (32734, 522517.455, 6851817.823, 21.230, -28.460),
    (32735, -383870.939, 6683354.457, 17.886, -29.665),
    (32735, -534343.5477, 6122918.7859, 15.756999, -34.513888),
    (32735, -534343.5477, 7550943.768, 17.027161, -21.841920),
    (32735, 1091130.5808, 6122918.7859, 33.462579, -34.864135),
]


@pytest.mark.parametrize("srid,e,n,lon,lat", UTM_VECTORS)
def test_utm_vectors(spark, srid, e, n, lon, lat):
    df = spark.createDataFrame([(e, n)], "e double, n double")
    lo, la = utm_to_lonlat(F.col("e"), F.col("n"), srid)
    row = df.select(lo.alias("lon"), la.alias("lat")).first()
    assert row.lon == pytest.approx(lon, abs=2e-6)
    assert row.lat == pytest.approx(lat, abs=2e-6)
    if srid == 32734:
        df2 = spark.createDataFrame([(lon, lat)], "lon double, lat double")
        ee, nn = lonlat_to_utm(F.col("lon"), F.col("lat"), srid)
        r2 = df2.select(ee.alias("e"), nn.alias("n")).first()
        assert r2.e == pytest.approx(e, abs=1e-3)
        assert r2.n == pytest.approx(n, abs=1e-3)


def test_utm_round_trip_far_from_meridian(spark):
    pts = [(27.0 + dl, lat) for dl in (-14.0, -7.0, 0.0, 7.0, 14.0) for lat in (-35.0, -22.0, -1.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    e, n = lonlat_to_utm(F.col("lon"), F.col("lat"), 32735)
    df = df.select("lon", "lat", e.alias("e"), n.alias("n"))
    lo, la = utm_to_lonlat(F.col("e"), F.col("n"), 32735)
    e2, n2 = lonlat_to_utm(lo, la, 32735)
    for r in df.select((F.abs(e2 - F.col("e")) + F.abs(n2 - F.col("n"))).alias("err")).collect():
        assert r.err < 1e-3
    assert not math.isnan(df.first().e)


def test_nearly_antipodal_pairs(spark):
    pairs = [(0.0, 0.0, 179.7, 0.5, 19944127.421), (0.0, 0.0, 180.0, 0.0, 20003931.459), (0.0, -90.0, 0.0, 90.0, 20003931.459)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double, metres double")
    for r in with_geodesic_distance(df, "a", "b", "c", "d").collect():
        assert abs(r.distance_m - r.metres) < 0.01
