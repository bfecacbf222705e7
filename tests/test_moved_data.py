"""Gold loads give the same rows without moving the long texts of every row."""

import datetime as dt

from tests.test_edge_cases import obs_row, silver, warehouse
from trendhouse.operators import dimensions as dims
from trendhouse.operators.dedup import dedup_observations
from trendhouse.plans.gold import BATCH_COLUMNS, FACT_INPUT, load_fact, load_gold_batch


def tied(spark):
    """Made-up rows: repeats that only the description tells apart, or that nothing does."""
    return silver(spark, [obs_row(description="b", view_count=1), obs_row(description="a", view_count=2),
                          obs_row(description="a", view_count=2), obs_row(video_id=None, view_count=3),
                          obs_row(video_id=None, view_count=4, title="s"), obs_row(video_id="v2"),
                          obs_row(video_id="v2", rank=None, view_count=9)])


def test_ties_are_decided_by_texts_that_are_not_returned(spark):
    rows = tied(spark)
    for columns in (BATCH_COLUMNS, FACT_INPUT):
        for dealt_by in (None, "video_id"):
            found = dedup_observations(rows, columns, reread=True, dealt_by=dealt_by)
            assert sorted(r.view_count for r in found.collect()) == [2, 4, 100]
            assert found.exceptAll(dedup_observations(rows, columns)).isEmpty()


def test_ties_that_differ_in_where_a_number_is_missing(spark):
    rows = silver(spark, [obs_row(description="b", like_count=None, comment_count=5),
                          obs_row(description="a", like_count=5, comment_count=None)])
    found, = dedup_observations(rows, FACT_INPUT, reread=True).collect()
    assert (found.like_count, found.comment_count) == (5, None)  # of description "a"


def test_only_first_days_of_unseen_videos_are_read_whole(spark):
    day = dt.date(2025, 1, 1)
    rows = silver(spark, [obs_row(video_id=v, ingestion_date=d)
                          for v in ("new", "stored", None)
                          for d in (None, day + dt.timedelta(1), day, day + dt.timedelta(2))]
                  + [obs_row(video_id="undated", ingestion_date=None)])
    found = dims.first_day_rows(rows, spark.createDataFrame([("stored",)], "video_id string"))
    assert {(r.video_id, r.ingestion_date) for r in found.collect()} == {("new", day), ("undated", None)}


def test_video_attributes_need_no_deduplicated_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/observations.parquet")
    raw, clean = dims.video_members(rows), dims.video_members(dedup_observations(rows))
    assert raw.exceptAll(clean).isEmpty() and clean.exceptAll(raw).isEmpty()


def written_texts(wh, monkeypatch, load):
    """The plans of the fact rows that ``load`` stores."""
    plans, stage = [], type(wh).stage

    def seen(self, table, rows, *args):
        if table == "fact_video_trending":
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return stage(self, table, rows, *args)

    monkeypatch.setattr(type(wh), "stage", seen)
    load()
    return plans


def test_fact_rows_are_deduplicated_without_descriptions(spark, monkeypatch):
    wh = warehouse(spark)
    load_gold_batch(wh, tied(spark))
    before = sorted(map(tuple, wh.read_fact().collect()))
    plan, = written_texts(wh, monkeypatch, lambda: load_fact(wh, tied(spark)))
    assert "rank(ingestion_timestamp" in plan  # picked by time and rank before texts are looked at
    assert sorted(map(tuple, wh.read_fact().collect())) == before
