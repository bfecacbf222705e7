"""The trending fact: one row per (date, video, country) with five keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.columns import date_key
from trendhouse.operators.scd2 import day_version_keys
from trendhouse.schemas import FACT_COLUMNS


def resolvable(silver_dedup: DataFrame) -> DataFrame:
    """Rows that can enter the fact: all four natural ids and the date present."""
    return silver_dedup.filter(
        F.col("video_id").isNotNull() & F.col("channel_id").isNotNull()
        & F.col("category_id").isNotNull() & F.col("ingestion_date").isNotNull())


def build_fact_rows(silver_dedup: DataFrame, dim_video: DataFrame, dim_category: DataFrame,
                    dim_country: DataFrame, history: DataFrame,
                    days: DataFrame | None = None) -> DataFrame:
    """Resolve deduplicated Silver rows to the five dimension keys.

    The channel version valid on each row's date is found once per
    (channel, day) on the compact channel-day table and then joined on
    (channel_id, date).  That equi-join spreads a very frequent channel
    over all its days instead of sending its rows to one task.  Categories
    and countries are few and are broadcast, since a shuffle by them would
    gather all rows in a few tasks; video is joined by key.  Rows whose
    ids are missing or unmatched stay out, as in the inner star join.
    """
    rows = resolvable(silver_dedup)
    if days is None:
        days = rows.select("channel_id", F.col("ingestion_date").alias("day")).distinct()
    version_keys = day_version_keys(days.select("channel_id", "day"), history).select(
        "channel_id", F.col("day").alias("ingestion_date"), "channel_key")
    return (rows
            .join(dim_video.select("video_id", "video_key"), "video_id")
            .join(F.broadcast(dim_category.select("category_id", "category_key")), "category_id")
            .join(F.broadcast(dim_country.select("country_code", "country_key")), "country_code")
            .join(version_keys, ["channel_id", "ingestion_date"])
            .withColumn("date_key", date_key("ingestion_date"))
            .select(*FACT_COLUMNS))


def fact_with_natural_keys(fact: DataFrame, dim_video: DataFrame, history: DataFrame,
                           dim_category: DataFrame, dim_country: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """Fact rows with natural keys and the channel version beside each surrogate key."""
    return (fact
            .join(dim_date.select("date_key", "full_date"), "date_key")
            .join(dim_video.select("video_key", "video_id"), "video_key")
            .join(history.select("channel_key", "channel_id", "channel_name", "valid_from"),
                  "channel_key")
            .join(dim_category.select("category_key", "category_id"), "category_key")
            .join(dim_country.select("country_key", "country_code"), "country_key")
            .select("date_key", "full_date", "video_key", "video_id", "channel_key",
                    "channel_id", "channel_name", "valid_from", "category_key", "category_id",
                    "country_key", "country_code", "rank", "view_count"))
