"""Shapefiles built here byte by byte, parcels under sites, and the site register."""

import datetime as dt
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import write_tables
from geoscreen.plans.register import site_register

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)


def square(x, y, half):
    """A clockwise ring around a point."""
    return [(x - half, y - half), (x - half, y + half), (x + half, y + half), (x + half, y - half), (x - half, y - half)]


def polygon(*rings):
    points = [p for r in rings for p in r]
    starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
    return struct.pack(f"<i4d2i{len(rings)}i", 5, 0, 0, 0, 0, len(rings), len(points), *starts) + b"".join(
        struct.pack("<2d", *p) for p in points)


def sheet(sheet_id, srid, encoding, records, outdated=b""):
    """One file's bytes from (deleted, parcel, land use, shape); ``outdated`` is a shape that no index entry names."""
    shp, shx, dbf = bytearray(100), bytearray(100), b""
    if outdated:
        shp += struct.pack(">2i", 1, len(outdated) // 2) + outdated
    for n, (deleted, parcel, use, shape) in enumerate(records):
        shx += struct.pack(">2i", len(shp) // 2, len(shape) // 2)
        shp += struct.pack(">2i", n + 1, len(shape) // 2) + shape
        dbf += (b"*" if deleted else b" ") + str(parcel).rjust(6).encode() + use.encode(encoding).ljust(12)
    fields = b"".join(struct.pack("<11sc4xBB14x", name, kind, size, 0) for name, kind, size in
                      ((b"Parcel_ID", b"N", 6), (b"LANDUSE", b"C", 12))) + b"\r"
    head = struct.pack("<4xIHH20x", len(records), 32 + len(fields), 19)
    return {"sheet_id": sheet_id, "srid": srid, "encoding": encoding, "shp": bytes(shp), "shx": bytes(shx), "dbf": head + fields + dbf}


def write_sheets(folder, sheets):
    schema = pa.schema([("sheet_id", pa.int64()), ("srid", pa.int32()), ("encoding", pa.string()),
                        ("shp", pa.binary()), ("shx", pa.binary()), ("dbf", pa.binary())])
    pq.write_table(pa.Table.from_pylist(sheets, schema=schema), f"{folder}/land_use_files.parquet")


def site(i, lon, lat, name="a", tech="solar", at=DAY):
    return {"id": i, "name": name, "tech": tech, "lon": lon, "lat": lat, "srid": 4326, "submitted_at": at}


def test_register_joins_repeated_submissions(spark, folder):
    later = DAY + dt.timedelta(days=3)
    write_tables(folder, candidate_sites=[
        site(1, 20.0, -30.0, " Ôu\u00a0 Farm", "Solar", later), site(2, 20.0, -30.0, "ôu farm ", "solar "), site(3, 20.0, -30.0, "ou farm"),
        site(4, 20.0, -30.0, "ôu farm", None), site(5, 0.0, -30.0, "b"), site(6, -0.0, -30.0, "b"),
        site(7, 20.0, -30.0, None), site(8, 20.0, -30.0, None), site(9, 20.0, None, "c"), site(10, 20.0, None, "c"), site(11, 20.0, 95.0)])
    got = {r.site_id: (r.name, r.submissions, (r.last_submitted_at - r.first_submitted_at).days) for r in site_register(spark, folder).collect()}
    assert got == {1: (" Ôu\u00a0 Farm", 2, 3), 3: ("ou farm", 1, 0), 4: ("ôu farm", 1, 0), 6: ("b", 2, 0), 7: (None, 1, 0),
                   8: (None, 1, 0), 9: ("c", 1, 0), 10: ("c", 1, 0)}
