"""Insert-only dimensions: video, category, country and date.

Members come from deduplicated Silver, videos from Silver as stored.  A member's attributes are taken
from its first row in a fixed order, so reruns pick the same values.
Members already stored are never changed; unseen members are appended with
keys continuing after the stored maximum, in natural-key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.functions.columns import calendar_columns, newest_first, nulls_last
from trendhouse.operators.keys import assign_dense_keys
from trendhouse.schemas import SILVER_COLUMNS

VIDEO_ATTRIBUTES = ["title", "description", "published_at", "duration_seconds",
                    "definition", "caption"]
#: Rows to look at are marked by single bits in so many words, a table of bounded size.
MARK_WORDS = 2**20


def first_row_members(silver: DataFrame, key: str, attributes: list[str],
                      order: list) -> DataFrame:
    """One row per non-NULL ``key`` with the attributes of its first row.

    ``min_by`` over a struct of sort fields runs as a partial aggregation,
    so each member is reduced before the shuffle, even a very frequent one.
    """
    picked = F.min_by(F.struct(*[F.col(a) for a in attributes]), F.struct(*order))
    return (silver.filter(F.col(key).isNotNull())
            .groupBy(key).agg(picked.alias("_m"))
            .select(key, *[F.col(f"_m.{a}").alias(a) for a in attributes]))


def first_day_rows(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Each unseen video's rows of its first day, which hold its attributes, and few others.

    The videos' first days are found without their long texts and marked by their
    hash, so that all other rows are dropped where they are read.  Rows that share a
    mark stay; the more videos are new, the more these are.
    """
    days = (silver.filter(F.col("video_id").isNotNull())
            .groupBy("video_id").agg(F.min("ingestion_date").alias("ingestion_date"))
            .join(stored.select("video_id"), "video_id", "left_anti"))
    mark = F.xxhash64("video_id", "ingestion_date")
    word, bit = mark.bitwiseAND(F.lit(MARK_WORDS - 1)), F.shiftrightunsigned(mark, 58).cast("int")
    marks = (days.select(word.alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return silver.join(F.broadcast(marks), (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1),
                       "left_semi")


def video_members(silver: DataFrame) -> DataFrame:
    """Videos with attributes of their first row by (date NULLs last, country).

    Repeats of that row are told apart by the order of ``dedup_observations``, so
    ``silver`` needn't be deduplicated.  Each row with its long texts moves once,
    and is not sorted before.
    """
    texts = SILVER_COLUMNS[SILVER_COLUMNS.index("channel_id"):SILVER_COLUMNS.index("caption") + 1]
    order = [*nulls_last("ingestion_date", "country_code"), newest_first("ingestion_timestamp"),
             *nulls_last("rank")]
    first = F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *texts))
    return (silver.filter(F.col("video_id").isNotNull()).repartition("video_id")
            .groupBy("video_id").agg(first.alias("_m"))
            .select("video_id", *[F.col(f"_m.{a}").alias(a) for a in VIDEO_ATTRIBUTES]))


def category_members(silver: DataFrame) -> DataFrame:
    """Categories named by their first row by (date, country, rank, video; NULLs last)."""
    return first_row_members(silver, "category_id", ["category_name"],
                             nulls_last("ingestion_date", "country_code", "rank", "video_id"))


def country_members(silver: DataFrame, region: str) -> DataFrame:
    """Countries named by their first row by (date, rank, video; NULLs last)."""
    return (first_row_members(silver, "country_code", ["country_name"],
                              nulls_last("ingestion_date", "rank", "video_id"))
            .withColumn("region", F.lit(region)))


def date_members(silver: DataFrame) -> DataFrame:
    """Each observed non-NULL date with its key and calendar attributes."""
    dates = (silver.select(F.col("ingestion_date").alias("full_date"))
             .filter(F.col("full_date").isNotNull()).distinct())
    return dates.withColumns(calendar_columns("full_date"))


def new_members(existing: DataFrame, members: DataFrame, natural_key: str, surrogate_key: str,
                highest: int) -> DataFrame:
    """The members that are not stored yet, keyed after ``highest`` in natural-key order."""
    unseen = members.join(existing.select(natural_key), natural_key, "left_anti")
    return assign_dense_keys(unseen, [natural_key], surrogate_key, highest)
