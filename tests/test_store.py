"""Stored tables: replaced partitions, stops between any two steps, and what a load has to read."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import obs_row, silver, warehouse
from trendhouse.operators import dimensions as dims
from trendhouse.plans.erase import erase_channel
from trendhouse.plans.gold import load_gold_batch
from trendhouse.sources.store import Warehouse
from trendhouse.streaming.upsert import upsert_observations

DAY = dt.date(2024, 1, 1)


def rows(wh, table="silver"):
    return sorted(((r.country_code, r.ingestion_date, r.video_id) for r in wh.read(table).collect()),
                  key=repr)


def test_a_write_replaces_its_partitions_alone(spark):
    wh = warehouse(spark)
    odd = "A/B 'c' %20 \\d"
    first = [obs_row(country_code=c, ingestion_date=d) for c in ("EG", odd) for d in (DAY, None)]
    wh.write("silver", silver(spark, first))
    wh.write("silver", silver(spark, [obs_row(country_code=odd, ingestion_date=None, video_id=v)
                                      for v in ("x", "y")]), covers=[("EG", DAY)])
    want = sorted([("EG", None, first[0][0]), (odd, DAY, first[0][0]), (odd, None, "x"),
                   (odd, None, "y")], key=repr)
    assert rows(wh) == want
    assert wh.row_counts("silver", "bronze") == {"silver": 4, "bronze": 0}
    # Another catalog finds the same rows.
    assert rows(Warehouse(spark, wh.root, "another_catalog")) == want


def test_stored_texts_are_compressed_with_zstd(spark):
    wh = warehouse(spark)
    wh.write("silver", silver(spark, [obs_row()]))
    load_gold_batch(wh, wh.scan_silver())
    for table in ("silver", "dim_video", "fact_video_trending"):
        files = wh.read(table).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


@pytest.mark.parametrize("step", ["stage", "publish", "_refresh"])
def test_a_stopped_upsert_loses_nothing(spark, monkeypatch, step):
    wh = warehouse(spark)
    first = silver(spark, [obs_row(video_id=v) for v in "abc"])
    more = silver(spark, [obs_row(video_id=v) for v in "cd"])
    upsert_observations(wh, first)
    before = rows(wh)
    real, calls = getattr(Warehouse, step), []

    def stop(self, *args):
        calls.append(args)
        if step == "stage":
            real(self, *args)
        if step != "_refresh" or len(calls) > 1:  # the first call is that of the read
            raise KeyboardInterrupt(step)
        return real(self, *args)

    monkeypatch.setattr(Warehouse, step, stop)
    with pytest.raises(KeyboardInterrupt):
        upsert_observations(wh, more)
    monkeypatch.undo()
    if step != "_refresh":
        assert rows(wh) == before
    upsert_observations(wh, more)
    assert [video for *_, video in rows(wh)] == list("abcd")


def test_a_new_video_adds_one_row_and_moves_no_stored_one(spark):
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, [obs_row(video_id=f"v{i}") for i in range(50)]))
    stored = set(wh.read("dim_video").inputFiles())
    later = silver(spark, [obs_row(video_id=v, ingestion_date=dt.date(2024, 1, 2)) for v in ("v1", "w")])
    load_gold_batch(wh, later)
    added = set(wh.read("dim_video").inputFiles()) - stored
    assert stored < set(wh.read("dim_video").inputFiles()) and len(added) == 1
    assert spark.read.parquet(*added).count() == 1
    assert wh.highest_key("dim_video") == 51

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        unseen = dims.video_members(later).join(wh.read("dim_video").select("video_id"), "video_id",
                                                "left_anti")
        plan = unseen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above = plan[plan.index("SortMergeJoin"):].rpartition("Sort [video_id")[2]
    assert "Bucketed: true" in above and "Exchange" not in above


def test_one_day_lists_the_files_of_that_day(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="trendhouse-test-"))
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    wh.write("silver", silver(spark, [obs_row(ingestion_date=d) for d in days]))
    one = wh.scan_silver().filter(F.col("ingestion_date") == F.lit(days[2]))
    assert one.count() == 1
    assert len(one.inputFiles()) == 1


def test_an_erased_channel_stays_away_and_its_keys_are_not_given_again(spark):
    wh = warehouse(spark)
    first = [obs_row(video_id="a", channel_id="x"), obs_row(video_id="b", channel_id="y"),
             obs_row(video_id="a", channel_id=None, country_code="MA"), obs_row(video_id="c", channel_id="y")]
    wh.write("silver", silver(spark, first))
    load_gold_batch(wh, wh.scan_silver())
    keys = {r.video_id: r.video_key for r in wh.read("dim_video").collect()}
    lost = {r.table_name: (r.rows_before, r.rows_after) for r in erase_channel(wh, "y").collect()}
    assert lost["silver"] == (4, 2) and lost["dim_video"] == (3, 1) and lost["dim_channel"] == (2, 1)
    assert lost["fact_video_trending"] == (3, 1) and lost["dim_country"][0] == lost["dim_country"][1]
    again = erase_channel(wh, "y").collect()
    assert all(r.rows_before == r.rows_after == lost[r.table_name][1] for r in again)
    load_gold_batch(wh, silver(spark, [obs_row(video_id="n", channel_id="z",
                                               ingestion_date=dt.date(2024, 1, 9))]))
    assert {r.video_id: r.video_key for r in wh.read("dim_video").collect()} == {
        "a": keys["a"], "n": 4}
    assert {r.channel_id: r.channel_key for r in wh.read("dim_channel").collect()} == {"x": 1, "z": 3}


def test_erasing_does_not_shuffle_silver(spark, monkeypatch):
    wh = warehouse(spark)
    wh.write("silver", silver(spark, [obs_row(), obs_row(video_id="b", channel_id="y"),
                                      obs_row(channel_id=None, country_code="MA")]))
    load_gold_batch(wh, wh.scan_silver())
    plans, stage = [], type(wh).stage

    def seen(self, table, rows, covers=(), gathered=False):
        plans.append((table, gathered))
        return stage(self, table, rows, covers, gathered)

    monkeypatch.setattr(type(wh), "stage", seen)
    erase_channel(wh, "UCchan")
    assert ("silver", True) in plans
    assert [r.video_id for r in wh.scan_silver().collect()] == ["b"]
    assert [r.channel_id for r in wh.read("dim_channel").collect()] == ["y"]
