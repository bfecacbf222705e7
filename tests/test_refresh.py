"""The daily job on responses that are made up for the test, some of them damaged."""

import datetime as dt
import json

import pytest

from trendhouse import schemas
from trendhouse.plans.gold_jobs import build_gold_job
from trendhouse.session import new_run_folder

ITEM = {"id": "v1", "snippet": {"publishedAt": "2024-01-01T00:00:00Z", "channelId": "c1",
                                "title": "t", "channelTitle": "C", "categoryId": "1"},
        "contentDetails": {"duration": "PT1M"}, "statistics": {"viewCount": "5"}}


def test_a_missing_column_stops_the_gold_load(spark):
    folder = new_run_folder(spark, "no-rank")
    stored = spark.createDataFrame([], schemas.SILVER_SCHEMA).drop("rank")
    stored.write.parquet(f"{folder}/observations.parquet")
    with pytest.raises(ValueError, match="rank"):
        build_gold_job(spark, folder)
