"""Physical plans: pruned scans, partition filters, no Python and no nested loops."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from trendhouse.operators import reports
from trendhouse.operators.dedup import dedup_observations
from trendhouse.operators.facts import build_fact_rows
from trendhouse.operators.scd2 import initial_history
from trendhouse.operators import dimensions as dims
from trendhouse.plans.common import deduplicated_observations
from trendhouse.plans.reports import channel_country_reach_job, rank_movement_job
from trendhouse.sources.store import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    s = deduplicated_observations(spark, sf001)
    for fn in [reports.category_chart_share, reports.trending_streaks, reports.chart_churn,
               reports.daily_view_gains, reports.nested_daily_charts, reports.category_country_rollup]:
        text = plan_text(fn(s))
        assert "EvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, fn.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(channel_country_reach_job(spark, sf001))
    assert "ReadSchema" in text
    assert "description" not in text and "channel_name" not in text


def test_timelines_are_shuffled_once(spark, sf001):
    assert plan_text(rank_movement_job(spark, sf001)).count("Exchange") == 1


@pytest.mark.parametrize("columns", [[], ["rank"], ["title"], ["view_count", "channel_id"]])
def test_fewer_columns_keep_the_same_rows(spark, odd, columns):
    rows = spark.read.parquet(f"{odd}/observations.parquet")
    narrow = dedup_observations(rows, columns)
    whole = dedup_observations(rows).select(*narrow.columns)
    assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()


def test_star_join_has_no_nested_loop(spark, sf001):
    s = deduplicated_observations(spark, sf001)
    history, days = initial_history(s)
    video = dims.video_members(s).withColumn("video_key", F.lit(1).cast("bigint"))
    category = dims.category_members(s).withColumn("category_key", F.lit(1).cast("bigint"))
    country = dims.country_members(s, "R").withColumn("country_key", F.lit(1).cast("bigint"))
    text = plan_text(build_fact_rows(s, video, category, country, history, days))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "EvalPython" not in text


def test_date_filter_prunes_silver_partitions(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="trendhouse-plan-"))
    wh.write("silver", dedup_observations(spark.read.parquet(f"{sf001}/observations.parquet")))
    df = wh.scan_silver().filter(F.col("ingestion_date") == F.lit(dt.date(2025, 3, 1)))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(ingestion_date" in text


def test_dedup_limits_before_the_shuffle(spark, sf001):
    text = plan_text(deduplicated_observations(spark, sf001))
    assert "WindowGroupLimit" in text
