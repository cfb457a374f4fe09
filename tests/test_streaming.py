"""Streaming verdicts and monthly merges: same rows as the batch job, no duplicates on replay."""

import datetime as dt
import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from conftest import write_tables
from geoscreen.plans import demo
from geoscreen.plans.common import Layers
from geoscreen.streaming import incremental, verdict_stream
from seed import seed_tables, site


def test_stream_matches_batch_and_restart_repeats_nothing(spark, folder):
    t = seed_tables()
    t["candidate_sites"].append(site(7, "bad srid", "wind", 24.0, -30.0, srid=0))
    write_tables(folder, **t)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (spark, folder, store + "/out", store + "/quarantine", store + "/checkpoint")
    verdict_stream.start_site_verdicts(*args)
    verdict_stream.start_site_verdicts(*args)
    got = sorted((r.site_id, r.verdict) for r in spark.read.parquet(store + "/out").collect())
    want = sorted((r.site_id, r.verdict) for r in demo.site_verdicts(spark, folder).collect())
    assert got == want
    assert [r.id for r in spark.read.parquet(store + "/quarantine").collect()] == [7]


def test_monthly_merge_is_idempotent(spark, folder):
    write_tables(folder, **seed_tables())
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    months = sorted({dt.date(r.submitted_at.year, r.submitted_at.month, 1)
                     for r in Layers(spark, folder).raw_sites.collect()})
    for m in reversed(months):
        incremental.merge_month(spark, folder, m, path)
    first = sorted(map(tuple, incremental.read_report(spark, path).collect()), key=repr)
    incremental.merge_month(spark, folder, months[0], path)
    again = sorted(map(tuple, incremental.read_report(spark, path).collect()), key=repr)
    assert first == again and len(first) == 6
    assert {r[4] for r in first} == {"PASS - screenable", "REJECT - protected land", "REVIEW - no grid within 30 km"}


def test_merges_share_indexes_and_read_their_month_only(spark, folder, monkeypatch):
    from geoscreen.plans import common
    t = seed_tables()
    t["candidate_sites"][0]["submitted_at"] = dt.datetime(2023, 5, 1, tzinfo=dt.UTC)
    write_tables(folder, **t)
    built, files, build, merge = [], [], common.build_reach_index, incremental.merge_sites
    monkeypatch.setattr(common, "build_reach_index", lambda *args: built.append(1) or build(*args))
    monkeypatch.setattr(incremental, "merge_sites", lambda static, raw, path: files.append(
        {r.file for r in raw.select(F.input_file_name().alias("file")).collect()}) or merge(static, raw, path))
    assert incremental.incremental_report_merge(spark, folder).count() == 6
    assert len(built) == 1 and len(files) > 1
    assert sum(map(len, files)) == len(set().union(*files))


def test_a_late_site_joins_its_month(spark, folder):
    write_tables(folder, **seed_tables())
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    static = Layers(spark, folder)
    raw = static.raw_sites
    incremental.merge_sites(static, raw.filter("id <> 3"), path)
    incremental.merge_sites(static, raw.filter("id = 3"), path)
    assert sorted(r.site_id for r in incremental.read_report(spark, path).collect()) == [1, 2, 3, 4, 5, 6]


def test_stream_reads_a_table_of_several_files(spark, folder):
    write_tables(folder, **seed_tables())
    several = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("substations", "exclusion_zones", "municipal_boundaries"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{several}/{name}.parquet")
    spark.read.parquet(f"{folder}/candidate_sites.parquet").repartition(3).write.parquet(f"{several}/candidate_sites.parquet")
    for source in (folder, several):
        assert sorted(r.site_id for r in verdict_stream.streaming_site_verdicts(spark, source).collect()) == [1, 2, 3, 4, 5, 6]


def test_files_that_arrive_late_are_read(spark, folder):
    write_tables(folder, **seed_tables())
    table = f"{folder}/candidate_sites.parquet"
    raw = spark.read.parquet(table).collect()
    several = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("substations", "exclusion_zones"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{several}/{name}.parquet")
    schema = spark.read.parquet(table).schema
    spark.createDataFrame(raw[:4], schema).coalesce(1).write.parquet(f"{several}/candidate_sites.parquet")
    assert verdict_stream.streaming_site_verdicts(spark, several).count() == 4
    before = set(glob.glob(f"{several}/candidate_sites.parquet/*.parquet"))
    spark.createDataFrame(raw[4:], schema).coalesce(1).write.mode("append").parquet(f"{several}/candidate_sites.parquet")
    (late,) = set(glob.glob(f"{several}/candidate_sites.parquet/*.parquet")) - before
    sixty_days_ago = time.time() - 60 * 86_400
    os.utime(late, (sixty_days_ago, sixty_days_ago))
    assert verdict_stream.streaming_site_verdicts(spark, several).count() == 6
