"""Queries against their reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from geoscreen.plans import layer_jobs

TABLES = ["candidate_sites", "substations", "exclusion_zones", "municipal_boundaries", "distance_requests"]
QUERIES = {
    "point_layer": (layer_jobs.point_layer, layer_jobs.POINT_LAYER_SQL),
    "set_srid": (layer_jobs.set_srid, layer_jobs.SET_SRID_SQL),
    "filter_by_name": (layer_jobs.filter_by_name, layer_jobs.FILTER_BY_NAME_SQL),
    "layer_count": (layer_jobs.layer_count, layer_jobs.LAYER_COUNT_SQL),
    "project_rename": (layer_jobs.project_rename, layer_jobs.PROJECT_RENAME_SQL),
    "layer_ids": (layer_jobs.layer_ids, layer_jobs.LAYER_IDS_SQL),
    "site_layer_check": (layer_jobs.site_layer_check, layer_jobs.SITE_LAYER_CHECK_SQL),
    "spatial_layout": (layer_jobs.spatial_layout, layer_jobs.SPATIAL_LAYOUT_SQL),
}


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    query, sql = QUERIES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(v) for v in r) for r in query(spark, folder).collect()), key=repr)
    assert got == want
