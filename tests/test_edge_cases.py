"""Edge cases on small rows built here; all values are made up for the tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from trendhouse.functions.columns import calendar_columns, duration_seconds, parse_count, parse_instant
from trendhouse.operators import bronze
from trendhouse.operators.checks import require_columns, require_dates
from trendhouse.operators.dedup import dedup_observations
from trendhouse.plans.gold import gold_natural_view, load_fact, load_gold_batch
from trendhouse.schemas import (
    CATEGORY_ITEMS_SCHEMA, CHART_COUNTRIES_SCHEMA, CHART_RESPONSES_SCHEMA, SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from trendhouse.sources.store import Warehouse

D = dt.date


def ts(d, h=16):
    return dt.datetime(d.year, d.month, d.day, h, 0, 0)


def obs_row(**kw):
    base = dict(video_id="v1", channel_id="UCchan", channel_name="A", title="t",
                description="d", published_at=dt.datetime(2024, 12, 1, 8), category_id="10",
                category_name="Music", duration_seconds=60, definition="hd", caption="false",
                view_count=100, like_count=5, comment_count=1, country_code="EG",
                country_name="Egypt", rank=1, ingestion_timestamp=None,
                ingestion_date=D(2024, 1, 1))
    base.update(kw)
    if base["ingestion_timestamp"] is None and base["ingestion_date"] is not None:
        base["ingestion_timestamp"] = ts(base["ingestion_date"])
    return tuple(base[c] for c in SILVER_COLUMNS)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="trendhouse-test-"))


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_durations(spark):
    got = one_col(spark, ["PT1H2M3S", "PT4M13S", "PT45S", "PT2H", "P1DT2H", "P1W", "P0D", "junk", None],
                  duration_seconds)
    assert got == [3723, 253, 45, 7200, 93600, 604800, 0, 0, 0]


def test_counts(spark):
    got = one_col(spark, ["9000000000", "", "n/a", None, "99999999999999999999"], parse_count)
    assert got == [9000000000, None, None, None, None]


def test_timestamps(spark):
    got = one_col(spark, ["2024-01-01T16:00:00Z", "2024-01-01T16:00:00.123456+00:00", "junk"],
                  parse_instant)
    assert got == [dt.datetime(2024, 1, 1, 16), dt.datetime(2024, 1, 1, 16, 0, 0, 123456), None]


def test_calendar_of_2024_12_30(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),)], "d date")
    row = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).first()
    assert (row.date_key, row.day_name, row.week, row.month_name, row.quarter, row.year) == \
        (20241230, "Monday", 1, "December", 4, 2024)


def _responses(spark, bodies, status=200):
    rows = [(i + 1, 7, dt.datetime(2024, 1, 1, 16), cc, dt.datetime(2024, 1, 1, 16, 0, i),
             status if not isinstance(body, tuple) else body[1],
             body if not isinstance(body, tuple) else body[0])
            for i, (cc, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, CHART_RESPONSES_SCHEMA)


def _item(i, **extra):
    item = {"id": f"vid{i}", "snippet": {"channelId": "UCx", "channelTitle": "مصر",
                                         "title": "مصر", "categoryId": "10",
                                         "publishedAt": "2024-01-01T08:00:00Z"},
            "contentDetails": {"duration": "PT1M"},
            "statistics": {"viewCount": "10", "likeCount": "1", "commentCount": "0"}}
    item.update(extra)
    return item


def _countries(spark, codes):
    return spark.createDataFrame([(c, f"Country {c}") for c in codes], CHART_COUNTRIES_SCHEMA)


def test_category_lookup_and_unknown(spark):
    items = spark.createDataFrame([
        (1, "10", "Music", True, dt.datetime(2024, 1, 1)),
        (2, "17", "", True, dt.datetime(2024, 1, 1)),
        (3, "10", None, True, dt.datetime(2024, 1, 1)),
        (4, "20", "Games", True, dt.datetime(2024, 1, 1)),
        (5, "20", " games ", True, dt.datetime(2024, 1, 1))], CATEGORY_ITEMS_SCHEMA)
    lookup = {r.category_id: r.category_name for r in bronze.category_lookup(items).collect()}
    assert lookup == {"10": "Music", "20": " games "}
    bodies = [("EG", json.dumps({"items": [
        _item(1, snippet={"categoryId": "17"}), _item(2, snippet={"categoryId": "99"}),
        _item(3, snippet={})]}))]
    docs = bronze.bronze_documents(_responses(spark, bodies), bronze.category_lookup(items),
                                   _countries(spark, ["EG"]))
    names = [v.category_name for v in docs.first().document.videos]
    assert names == ["Unknown", "Unknown", "Unknown"]


def test_truncated_response_makes_partial_run(spark):
    good = json.dumps({"items": [_item(1)]})
    bodies = [("EG", good), ("MA", good[:20]), ("SA", ("<html>", 503))]
    summary = bronze.run_summary(_responses(spark, bodies), _countries(spark, ["EG", "MA", "SA", "AE"])).first()
    assert summary.status == "partial"
    assert summary.successful_countries == ["EG"]
    assert [f.country_code for f in summary.failed_countries] == ["AE", "MA", "SA"]
    assert all(f.error for f in summary.failed_countries)
    q = {(r.country_code, r.reason) for r in
         bronze.quarantine(_responses(spark, bodies), _countries(spark, ["EG", "MA", "SA", "AE"])).collect()}
    assert q == {("MA", "unparsable"), ("SA", "http_error"), ("AE", "missing")}


def test_dedup_keeps_best_rank_and_latest_run(spark):
    rows = [obs_row(rank=9), obs_row(rank=3), obs_row(rank=3),
            obs_row(rank=1, ingestion_timestamp=dt.datetime(2024, 1, 1, 9)),
            obs_row(video_id=None, rank=4), obs_row(video_id=None, rank=5)]
    out = sorted((r.video_id or "", r.rank) for r in dedup_observations(silver(spark, rows)).collect())
    assert out == [("", 4), ("v1", 3)]


def test_dimension_keys_and_first_attributes(spark):
    wh = warehouse(spark)
    b1 = [obs_row(video_id="v2", category_id="2", title="first"),
          obs_row(video_id="v1", category_id="10", rank=2)]
    load_gold_batch(wh, silver(spark, b1))
    b2 = [obs_row(video_id="v2", category_id="1", title="edited", ingestion_date=D(2024, 1, 2)),
          obs_row(video_id="v0", category_id="2", ingestion_date=D(2024, 1, 2))]
    load_gold_batch(wh, silver(spark, b2))
    cats = {r.category_id: r.category_key for r in wh.read("dim_category").collect()}
    assert cats == {"10": 1, "2": 2, "1": 3}
    vids = {r.video_id: (r.video_key, r.title) for r in wh.read("dim_video").collect()}
    assert vids == {"v1": (1, "t"), "v2": (2, "first"), "v0": (3, "t")}


def _history(wh):
    return sorted((r.channel_name, r.valid_from, r.valid_to, r.is_current, r.channel_key)
                  for r in wh.read("dim_channel").collect())


def test_rename_and_rename_back(spark):
    days = [D(2024, 1, d) for d in range(1, 31)]
    rows = [obs_row(ingestion_date=d, channel_name="A" if d.day < 11 or d.day >= 21 else "B")
            for d in days]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    h = sorted(_history(wh), key=lambda x: x[1])
    assert [(x[0], x[1].day, x[2] and x[2].day) for x in h] == [("A", 1, 10), ("B", 11, 20), ("A", 21, None)]
    fact = {r.full_date.day: r.channel_key for r in gold_natural_view(wh).collect()}
    keys = {x[1].day: x[4] for x in h}
    assert fact[10] == keys[1] and fact[11] == keys[11]
    before = _history(wh), sorted(map(tuple, wh.read_fact().collect()))
    load_gold_batch(wh, silver(spark, rows))
    assert (_history(wh), sorted(map(tuple, wh.read_fact().collect()))) == before


def test_null_and_empty_names_are_one_version(spark):
    rows = [obs_row(ingestion_date=D(2024, 1, 1), channel_name=None),
            obs_row(ingestion_date=D(2024, 1, 2), channel_name="")]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    assert len(_history(wh)) == 1


def test_late_day_rebuilds_history_and_fact(spark):
    rows = [obs_row(ingestion_date=D(2024, 1, d), channel_name="A") for d in range(1, 11) if d != 5]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    assert len(_history(wh)) == 1
    load_gold_batch(wh, silver(spark, [obs_row(ingestion_date=D(2024, 1, 5), channel_name="B")]))
    h = sorted(_history(wh), key=lambda x: x[1])
    assert [(x[0], x[1].day) for x in h] == [("A", 1), ("B", 5), ("A", 6)]
    assert h[0][4] == 1
    by_day = {r.full_date.day: r.valid_from.day for r in gold_natural_view(wh).collect()}
    assert by_day[4] == 1 and by_day[5] == 5 and by_day[6] == 6 and by_day[10] == 6


def test_null_ids_stay_out_of_fact(spark):
    rows = [obs_row(video_id="a"), obs_row(video_id=None), obs_row(video_id="b", channel_id=None),
            obs_row(video_id="c", category_id=None)]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    assert wh.read_fact().count() == 1


def test_reload_replaces_or_clears_dates(spark):
    rows = [obs_row(video_id=v, ingestion_date=D(2024, 1, d)) for v in ["a", "b"] for d in (1, 2, 3)]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    shrunk = [r for r in rows if r[SILVER_COLUMNS.index("ingestion_date")] == D(2024, 1, 2)
              and r[0] == "a"]
    load_fact(wh, silver(spark, shrunk), dates=[D(2024, 1, 2), D(2024, 1, 3)])
    left = sorted((r.ingestion_date.day, r.video_key) for r in wh.read_fact().collect())
    assert left == [(1, 1), (1, 2), (2, 1)]
    assert wh.row_counts("fact_video_trending") == {"fact_video_trending": 3}


def test_checks_stop_the_load(spark):
    df = silver(spark, [obs_row()]).drop("rank", "title")
    with pytest.raises(ValueError, match="rank.*title|title.*rank"):
        require_columns(df)
    with pytest.raises(ValueError):
        require_dates(silver(spark, [obs_row(ingestion_date=None)]))


def test_corrupt_dimension_is_not_rewritten(spark):
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, [obs_row()]))
    part, = wh.read("dim_video").inputFiles()
    with open(part.removeprefix("file://"), "wb") as fh:
        fh.write(b"not parquet")
    with pytest.raises(Exception):
        load_gold_batch(wh, silver(spark, [obs_row(video_id="v9", ingestion_date=D(2024, 1, 2))]))
    assert part in wh.read("dim_video").inputFiles()


def test_audit_counts_broken_tables(spark):
    from trendhouse.operators.audit import audit_gold

    rows = [obs_row(video_id=v, ingestion_date=D(2024, 1, d)) for v in ["a", "b"] for d in (1, 2)]
    wh = warehouse(spark)
    load_gold_batch(wh, silver(spark, rows))
    clean = {r.check_name: r.violations for r in audit_gold(wh).collect()}
    assert set(clean.values()) == {0} and len(clean) == 7
    # Deliberately broken copies: one repeated fact row, one repeated video key
    # and a second open version of the channel overlapping the first.
    wh.write("fact_video_trending", wh.read_fact().unionByName(wh.read_fact().limit(1)))
    wh.replace("dim_video", wh.read("dim_video").unionByName(
        wh.read("dim_video").limit(1)))
    extra = wh.read("dim_channel").withColumn("channel_key", F.lit(99).cast("bigint")) \
        .withColumn("valid_from", F.lit(D(2024, 1, 2)))
    wh.replace("dim_channel", wh.read("dim_channel").unionByName(extra))
    broken = {r.check_name: r.violations for r in audit_gold(wh).collect()}
    assert broken["fact_grain_duplicates"] == 1
    assert broken["dimension_duplicate_keys"] == 1
    assert broken["channel_multiple_current"] == 1
    assert broken["channel_overlaps"] == 1
    assert broken["fact_version_mismatch"] == 0
