"""Jobs whose cost has to follow the input: what their plans shuffle, and how much they measure."""

import glob
import io
import math
import random
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from seed import seed_tables


@pytest.fixture()
def plan_of(spark):
    """The physical plan of a DataFrame as for tables too large for Spark to broadcast unasked."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(key, before)


def test_pairs_within_reach_are_measured_by_chords(spark, plan_of):
    from geoscreen.operators.proximity import distance_join
    points = spark.createDataFrame([(1, 24.0, -30.0), (2, 384.1, -30.1)], "id long, x double, y double")
    found = distance_join(points, points, 30000.0)
    assert "ATAN2" not in plan_of(found).upper()
    got = {(r.lid, r.rid): r.distance_m for r in found.collect()}
    assert got[1, 1] == got[2, 2] == 0 and got[1, 2] == pytest.approx(14694.2, abs=5)


def test_points_with_many_pairs_are_dealt_by_their_number(spark, plan_of, monkeypatch):
    from geoscreen.operators import proximity
    monkeypatch.setattr(proximity, "PAIRS_PER_TASK", 1, raising=False)
    points, others = (spark.range(n).select("id", F.lit(24.0).alias("x"), F.lit(-30.0).alias("y")) for n in (60, 100))
    assert "RoundRobinPartitioning(6000)" in plan_of(proximity.distance_join(points, others, 30000.0))


def test_sites_in_reach_are_shuffled_once_each(spark, folder, plan_of):
    from geoscreen.plans.demo import proximity_anti
    write_tables(folder, **seed_tables())
    assert "HashAggregate" in plan_of(proximity_anti(spark, folder))


def test_pairs_do_not_meet_site_names_in_a_join(spark, folder, plan_of):
    from geoscreen.plans.demo import grid_pairs
    write_tables(folder, **seed_tables())
    assert "SortMergeJoin" not in plan_of(grid_pairs(spark, folder))


def small_files(spark, folder):
    """The seed tables with their sites in six files."""
    write_tables(folder, **seed_tables())
    several = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("substations", "exclusion_zones"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{several}/{name}.parquet")
    spark.read.parquet(f"{folder}/candidate_sites.parquet").repartition(6, "id").write.parquet(f"{several}/candidate_sites.parquet")
    return several


def test_small_files_share_a_batch_of_counts(spark, folder):
    from geoscreen.session import store_root
    from geoscreen.streaming.submissions import streaming_submission_counts
    before = set(glob.glob(store_root(spark) + "/streams/daily_counts-*/data/batch_id=*"))
    assert streaming_submission_counts(spark, small_files(spark, folder)).agg(F.sum("submitted")).first()[0] == 6
    assert len(set(glob.glob(store_root(spark) + "/streams/daily_counts-*/data/batch_id=*")) - before) == 1


def test_small_files_share_a_batch_of_verdicts(spark, folder):
    from geoscreen.streaming.verdict_stream import start_site_verdicts
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start_site_verdicts(spark, small_files(spark, folder), store + "/out", store + "/quarantine", store + "/checkpoint")
    assert spark.read.parquet(store + "/out").count() == 6
    assert len(glob.glob(store + "/out/batch_id=*")) == 1


def test_large_files_share_a_batch_too(spark, folder):
    from geoscreen.streaming.verdict_stream import start_site_verdicts
    several = small_files(spark, folder)
    sites = pq.read_table(f"{folder}/candidate_sites.parquet")
    for k in range(2):
        pq.write_table(sites.set_column(0, "id", pc.add(sites["id"], 10 * (k + 1))), found := io.BytesIO())
        rows = found.getvalue()
        footer = len(rows) - 8 - int.from_bytes(rows[-8:-4], "little")
        with open(f"{several}/candidate_sites.parquet/large-{k}.parquet", "wb") as f:
            f.write(rows[:footer])
            f.seek(1 << 30)  # a hole between rows and footer, which takes no room on disk
            f.write(rows[footer:])
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start_site_verdicts(spark, several, store + "/out", store + "/quarantine", store + "/checkpoint")
    assert spark.read.parquet(store + "/out").count() == 18
    assert len(glob.glob(store + "/out/batch_id=*")) == 1
