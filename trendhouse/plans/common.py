"""Inputs shared by the query jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trendhouse.operators.dedup import dedup_observations
from trendhouse.schemas import SILVER_COLUMNS
from trendhouse.session import prepare_session
from trendhouse.sources.tables import read_observations


def deduplicated_observations(spark: SparkSession, folder: str,
                              columns: Iterable[str] = SILVER_COLUMNS) -> DataFrame:
    """Silver observations of ``folder`` with one row per video, country and day.

    Only the key and ``columns`` are returned; naming few keeps the scan narrow.
    """
    prepare_session(spark)
    return dedup_observations(read_observations(spark, folder), columns)


def video_timelines(spark: SparkSession, folder: str, columns: Iterable[str] = ()) -> DataFrame:
    """The same rows, shuffled once so that a video's days in a country lie together.

    Deduplication and windows over (video, country) both use that one shuffle.
    """
    prepare_session(spark)
    rows = read_observations(spark, folder).repartition("video_id", "country_code")
    return dedup_observations(rows, columns)


# DuckDB form of the same deduplication, used by the DuckDB statements of the
# report queries; ``observations`` is the table registered as a view.
DEDUP_SQL = """
s AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, country_code, ingestion_date
      ORDER BY ingestion_timestamp DESC NULLS LAST, rank ASC NULLS LAST,
        video_id NULLS FIRST, channel_id NULLS FIRST, channel_name NULLS FIRST,
        title NULLS FIRST, description NULLS FIRST, published_at NULLS FIRST,
        category_id NULLS FIRST, category_name NULLS FIRST, duration_seconds NULLS FIRST,
        definition NULLS FIRST, caption NULLS FIRST, view_count NULLS FIRST,
        like_count NULLS FIRST, comment_count NULLS FIRST, country_code NULLS FIRST,
        country_name NULLS FIRST, rank NULLS FIRST, ingestion_timestamp NULLS FIRST,
        ingestion_date NULLS FIRST) AS _rn
    FROM observations) WHERE _rn = 1)
"""
