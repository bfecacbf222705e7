"""Gold jobs over the observations table of a folder.

Each job loads into a fresh warehouse folder under the shared root and
returns what it reads back from the stored tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trendhouse.operators.audit import audit_gold
from trendhouse.operators.checks import require_columns
from trendhouse.plans.gold import (
    gold_natural_view, load_dimensions, load_gold_batch, table_counts,
)
from trendhouse.plans.history import HISTORY_SQL
from trendhouse.schemas import SILVER_SCHEMA
from trendhouse.session import new_run_folder, prepare_session
from trendhouse.sources.store import Warehouse
from trendhouse.sources.tables import read_observations, table_path

log = logging.getLogger("trendhouse")


def load_stored_silver(wh: Warehouse, path: str) -> None:
    """Load Gold from a stored Silver table.

    Raises ``ValueError``, before any Gold table is written, if the table
    itself lacks a Silver column (all are named) or has no date.
    """
    require_columns(wh.spark.read.parquet(path))
    load_gold_batch(wh, wh.spark.read.schema(SILVER_SCHEMA).parquet(path))


def first_gold_load(spark: SparkSession, folder: str, label: str = "gold") -> Warehouse:
    """Load the whole observations table of ``folder`` into a new warehouse."""
    prepare_session(spark)
    wh = Warehouse(spark, new_run_folder(spark, label))
    load_stored_silver(wh, table_path(folder, "observations"))
    counts = table_counts(wh)
    for table, n in counts.items():
        log.info("gold table %s: %d rows", table, n)
    return wh


def build_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_gold_load(spark, folder, "fact").read_fact()


def build_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = first_gold_load(spark, folder, "gold")
    wh.register_tables()
    return gold_natural_view(wh)


def audit_gold_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_gold(first_gold_load(spark, folder, "audit"))


def load_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert every observed date into a new date dimension."""
    prepare_session(spark)
    wh = Warehouse(spark, new_run_folder(spark, "dim-date"))
    obs = read_observations(spark, folder)
    load_dimensions(wh, obs, tables=("dim_date",))
    return wh.read("dim_date")


LOAD_DIM_DATE_SQL = """
SELECT DISTINCT ingestion_date AS full_date, CAST(strftime(ingestion_date, '%Y%m%d') AS INT) AS date_key,
  CAST(day(ingestion_date) AS INT) AS day, dayname(ingestion_date) AS day_name,
  CAST(weekofyear(ingestion_date) AS INT) AS week, CAST(month(ingestion_date) AS INT) AS month,
  monthname(ingestion_date) AS month_name, CAST(quarter(ingestion_date) AS INT) AS quarter,
  CAST(year(ingestion_date) AS INT) AS year
FROM observations WHERE ingestion_date IS NOT NULL"""

# DuckDB statement of the first full Gold load: dimension keys 1..n in
# natural-key order and the channel version valid on each date.
_FACT_BODY = """,
dv AS (SELECT row_number() OVER (ORDER BY video_id) AS video_key, video_id
       FROM (SELECT DISTINCT video_id FROM s WHERE video_id IS NOT NULL)),
dc AS (SELECT row_number() OVER (ORDER BY category_id) AS category_key, category_id
       FROM (SELECT DISTINCT category_id FROM s WHERE category_id IS NOT NULL)),
dn AS (SELECT row_number() OVER (ORDER BY country_code) AS country_key, country_code
       FROM (SELECT DISTINCT country_code FROM s)),
f AS (SELECT CAST(strftime(s.ingestion_date, '%Y%m%d') AS INT) AS date_key, dv.video_key,
        h.channel_key, dc.category_key, dn.country_key, s.rank, s.view_count, s.like_count,
        s.comment_count, s.ingestion_timestamp, s.ingestion_date, s.video_id, h.channel_id,
        h.channel_name, h.valid_from, s.category_id, s.country_code
      FROM s JOIN dv USING (video_id) JOIN dc USING (category_id) JOIN dn USING (country_code)
      JOIN hist h ON h.channel_id = s.channel_id AND h.valid_from <= s.ingestion_date
        AND (h.valid_to IS NULL OR s.ingestion_date <= h.valid_to)
      WHERE s.ingestion_date IS NOT NULL)"""

BUILD_FACT_SQL = HISTORY_SQL + _FACT_BODY + """
SELECT date_key, video_key, channel_key, category_key, country_key, rank, view_count, like_count,
       comment_count, ingestion_timestamp, ingestion_date FROM f"""

BUILD_GOLD_SQL = HISTORY_SQL + _FACT_BODY + """
SELECT date_key, ingestion_date AS full_date, video_key, video_id, channel_key, channel_id,
       channel_name, valid_from, category_key, category_id, country_key, country_code, rank,
       view_count FROM f"""

AUDIT_GOLD_INTEGRITY_SQL = """
SELECT * FROM (VALUES ('fact_grain_duplicates', 0), ('fact_orphan_keys', 0),
  ('channel_multiple_current', 0), ('channel_no_current', 0), ('channel_overlaps', 0),
  ('fact_version_mismatch', 0), ('dimension_duplicate_keys', 0)) AS t(check_name, violations)"""

