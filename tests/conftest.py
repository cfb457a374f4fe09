import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geoscreen.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", 8, extra={"spark.driver.memory": "6g",
                                            "spark.geoscreen.store": scratch + "/store"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


SITES = pa.schema([("id", pa.int64()), ("name", pa.string()), ("tech", pa.string()), ("lon", pa.float64()),
                   ("lat", pa.float64()), ("srid", pa.int32()), ("submitted_at", pa.timestamp("us", tz="UTC"))])
SUBS = pa.schema([("id", pa.int64()), ("name", pa.string()), ("lon", pa.float64()), ("lat", pa.float64()),
                  ("srid", pa.int32())])
ZONES = pa.schema([("id", pa.int64()), ("name", pa.string()), ("wkt", pa.string()), ("srid", pa.int32())])
VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
BOUNDS = pa.schema([("fid", pa.int64()), ("deleted", pa.bool_()), ("shape_type", pa.int32()),
                    ("rings", pa.list_(pa.list_(VERTEX))), ("objectid", pa.int64()), ("province", pa.string()),
                    ("category", pa.string()), ("cat2", pa.string()), ("cat_b", pa.string()),
                    ("municname", pa.string()), ("namecode", pa.string()), ("map_title", pa.string()),
                    ("district", pa.string()), ("district_n", pa.string()), ("date", pa.date32())])
REQUESTS = pa.schema([("request_id", pa.int64()), ("site_id", pa.int64()), ("substation_id", pa.int64()),
                      ("requested_at", pa.timestamp("us", tz="UTC"))])
SCHEMAS = {"candidate_sites": SITES, "substations": SUBS, "exclusion_zones": ZONES,
           "municipal_boundaries": BOUNDS, "distance_requests": REQUESTS}


def write_tables(folder, **tables):
    """Write raw tables (lists of dicts) as Parquet files in ``folder``; missing ones are empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")
    return folder
