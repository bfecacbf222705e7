"""Channel history jobs: the first Type 2 history and questions asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.operators.scd2 import (
    channel_days, current_names, day_version_keys, initial_history, rename_events,
    versions_from_days,
)
from trendhouse.plans.common import DEDUP_SQL, deduplicated_observations
from trendhouse.session import new_run_folder
from trendhouse.sources.store import Warehouse


#: The columns that channel history is derived from, beside the key.
NAME_COLUMNS = ["channel_id", "channel_name", "rank", "ingestion_timestamp"]


def _history(spark: SparkSession, folder: str):
    s = deduplicated_observations(spark, folder, NAME_COLUMNS)
    history, days = initial_history(s)
    return s, history, days


def scd2_channel_initial_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the first channel history and store it (staged, then replaced)."""
    _, history, _ = _history(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "channel-history"))
    wh.replace("dim_channel", history)
    return wh.read("dim_channel")


def channel_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """The name that stands for each channel on each day; channel history follows from it."""
    days = channel_days(deduplicated_observations(spark, folder, NAME_COLUMNS))
    return days.select("channel_id", F.col("day").alias("ingestion_date"), "channel_name")


def channel_rename_events_job(spark: SparkSession, folder: str) -> DataFrame:
    s = deduplicated_observations(spark, folder, NAME_COLUMNS)
    return rename_events(versions_from_days(channel_days(s)))


def current_channel_names_job(spark: SparkSession, folder: str) -> DataFrame:
    _, history, _ = _history(spark, folder)
    return current_names(history)


def channel_versions_of_rows(s: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """Each row with a channel and date, beside the version valid on its date."""
    keys = day_version_keys(days.select("channel_id", "day"), history).select(
        "channel_id", F.col("day").alias("ingestion_date"), "channel_key",
        F.col("version_name").alias("version_channel_name"), "valid_from")
    rows = s.filter(F.col("channel_id").isNotNull() & F.col("ingestion_date").isNotNull())
    return rows.join(keys, ["channel_id", "ingestion_date"])


def channel_name_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    s, history, days = _history(spark, folder)
    return channel_versions_of_rows(s, history, days).select(
        "video_id", "country_code", "ingestion_date", "channel_id", "channel_key",
        F.col("version_channel_name").alias("channel_name"), "valid_from")


def channel_version_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    s, history, days = _history(spark, folder)
    return (channel_versions_of_rows(s, history, days)
            .groupBy("channel_key", "channel_id", "valid_from").agg(
                F.count(F.lit(1)).alias("entries"),
                F.countDistinct("video_id").alias("distinct_videos"),
                F.countDistinct("ingestion_date").cast("int").alias("observed_days"),
                F.min("rank").alias("best_rank")))


# DuckDB statement of the first channel history over ``observations``.
HISTORY_SQL = "WITH " + DEDUP_SQL + """,
d AS (SELECT channel_id, ingestion_date AS day,
        arg_min_null(channel_name, (coalesce(-epoch_us(ingestion_timestamp), 9223372036854775807),
                country_code, rank, video_id IS NULL, video_id)) AS channel_name
      FROM s WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL),
st AS (SELECT *, lag(channel_name) OVER (PARTITION BY channel_id ORDER BY day) AS prev,
         row_number() OVER (PARTITION BY channel_id ORDER BY day) AS n FROM d),
v AS (SELECT channel_id, channel_name, day AS valid_from FROM st
      WHERE n = 1 OR coalesce(channel_name, '') <> coalesce(prev, '')),
h AS (SELECT row_number() OVER (ORDER BY channel_id, valid_from) AS channel_key, channel_id,
        channel_name, valid_from,
        CAST(lead(valid_from) OVER (PARTITION BY channel_id ORDER BY valid_from) - 1 AS DATE) AS valid_to
      FROM v),
hist AS (SELECT *, valid_to IS NULL AS is_current FROM h)"""

SCD2_CHANNEL_INITIAL_SQL = HISTORY_SQL + " SELECT * FROM hist"

CHANNEL_DAYS_SQL = HISTORY_SQL + " SELECT channel_id, day AS ingestion_date, channel_name FROM d"

CHANNEL_RENAME_EVENTS_SQL = HISTORY_SQL + """,
e AS (SELECT channel_id, valid_from AS change_date,
        lag(channel_name) OVER (PARTITION BY channel_id ORDER BY valid_from) AS old_name,
        channel_name AS new_name,
        row_number() OVER (PARTITION BY channel_id ORDER BY valid_from) AS n FROM hist)
SELECT channel_id, change_date, old_name, new_name FROM e WHERE n > 1"""

CURRENT_CHANNEL_NAMES_SQL = HISTORY_SQL + """
SELECT channel_id, max(channel_key) FILTER (WHERE is_current) AS channel_key,
       max(channel_name) FILTER (WHERE is_current) AS channel_name,
       max(valid_from) FILTER (WHERE is_current) AS current_since,
       min(valid_from) AS first_seen, CAST(count(*) AS INT) AS versions
FROM hist GROUP BY channel_id"""

_MATCHED = """,
m AS (SELECT s.video_id, s.country_code, s.ingestion_date, s.channel_id, s.rank, h.channel_key,
        h.channel_name, h.valid_from
      FROM s JOIN hist h ON s.channel_id = h.channel_id AND h.valid_from <= s.ingestion_date
        AND (h.valid_to IS NULL OR s.ingestion_date <= h.valid_to)
      WHERE s.channel_id IS NOT NULL AND s.ingestion_date IS NOT NULL)"""

CHANNEL_NAME_AS_OF_SQL = HISTORY_SQL + _MATCHED + """
SELECT video_id, country_code, ingestion_date, channel_id, channel_key, channel_name, valid_from
FROM m"""

CHANNEL_VERSION_ACTIVITY_SQL = HISTORY_SQL + _MATCHED + """
SELECT channel_key, channel_id, valid_from, count(*) AS entries,
       count(DISTINCT video_id) AS distinct_videos,
       CAST(count(DISTINCT ingestion_date) AS INT) AS observed_days, min(rank) AS best_rank
FROM m GROUP BY ALL"""
