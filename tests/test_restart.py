"""A Gold load that stops anywhere and runs again ends like one that never stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_edge_cases import obs_row, silver, warehouse
from trendhouse.functions.columns import duration_seconds, parse_count
from trendhouse.operators.audit import audit_gold
from trendhouse.plans.gold import load_gold_batch

JANUARY = [dt.date(2024, 1, d) for d in range(1, 10)]


def state(wh):
    history = wh.read("dim_channel")
    fact = wh.read_fact().join(history.select("channel_key", "channel_name"), "channel_key")
    return (sorted(map(tuple, history.collect()), key=repr),
            sorted((r.ingestion_date, r.channel_key, r.channel_name) for r in fact.collect()))


def batches(spark):
    """Eight days of one channel, then a late day on which it has another name."""
    days = [d for d in JANUARY if d.day != 5]
    return (silver(spark, [obs_row(ingestion_date=d) for d in days]),
            silver(spark, [obs_row(ingestion_date=JANUARY[4], channel_name="Other")]))


@pytest.fixture(scope="module")
def uninterrupted(spark):
    wh = warehouse(spark)
    for batch in batches(spark):
        load_gold_batch(wh, batch)
    found = state(wh)
    assert len(found[0]) == 3 and len(found[1]) == 9
    return found


@pytest.mark.parametrize("step", ["channel_keys", "fact_video_trending", "dim_channel",
                                  "channel_days"])
def test_restart_after_a_stop(spark, uninterrupted, monkeypatch, step):
    wh = warehouse(spark)
    first, late = batches(spark)
    load_gold_batch(wh, first)
    real = wh.publish

    def stop(table, staged):
        if table != step or step == "fact_video_trending":  # the first of two fact writes is done
            real(table, staged)
        if table == step:
            raise KeyboardInterrupt(step)

    monkeypatch.setattr(wh, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        load_gold_batch(wh, late)
    monkeypatch.undo()
    load_gold_batch(wh, late)
    assert state(wh) == uninterrupted


def test_overlaps_of_one_long_version(spark):
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, [obs_row()]))
    one = wh.read("dim_channel")
    spans = [(11, 1, 20), (12, 2, 3), (13, 5, 6)]
    rows = [one.withColumn("channel_key", F.lit(k).cast("bigint"))
            .withColumn("valid_from", F.lit(dt.date(2024, 1, a)))
            .withColumn("valid_to", F.lit(dt.date(2024, 1, b))) for k, a, b in spans]
    wh.replace("dim_channel", rows[0].unionByName(rows[1]).unionByName(rows[2]))
    found = {r.check_name: r.violations for r in audit_gold(wh).collect()}
    assert found["channel_overlaps"] == 2


def test_text_with_a_line_end_or_overflow(spark):
    texts = [("123\n", None, 0), ("PT1M\n", None, 0), ("P99999999999999999W", None, 0),
             ("7", 7, 0), ("P1DT2H", None, 93600)]
    df = spark.createDataFrame([(t,) for t, *_ in texts], "t string")
    got = {r.t: (r.n, r.s) for r in df.select(
        "t", parse_count("t").alias("n"), duration_seconds("t").alias("s")).collect()}
    assert got == {t: (n, s) for t, n, s in texts}
