"""Report jobs over the observations table of a folder.

Each job reads ``<folder>/observations.parquet``, deduplicates it and runs
one analytics plan.  The ``*_SQL`` constants state the same result in
DuckDB SQL over a view named ``observations`` (and ``chart_countries``);
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.operators import longevity, reports, spread
from trendhouse.plans.common import DEDUP_SQL, deduplicated_observations, video_timelines
from trendhouse.sources.tables import read_chart_countries, read_observations


def _with_s(body: str) -> str:
    return "WITH " + DEDUP_SQL + ", " + body


def dedup_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated_observations(spark, folder)


DEDUP_OBSERVATIONS_SQL = "WITH " + DEDUP_SQL + " SELECT * FROM s"


def category_chart_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_chart_share(
        deduplicated_observations(spark, folder, ["rank", "category_id", "category_name"]))


CATEGORY_CHART_SHARE_SQL = _with_s("""
r AS (SELECT * FROM s WHERE category_id IS NOT NULL AND ingestion_date IS NOT NULL),
names AS (SELECT category_id, arg_min_null(category_name, (ingestion_date, country_code, rank,
            video_id IS NULL, video_id)) AS category_name FROM r GROUP BY category_id),
per AS (SELECT country_code, category_id, count(*) AS appearances, min(rank) AS best_rank
        FROM r GROUP BY ALL)
SELECT p.country_code, p.category_id, n.category_name, p.appearances, p.best_rank,
       p.appearances / sum(p.appearances) OVER (PARTITION BY p.country_code) AS share
FROM per p JOIN names n USING (category_id)""")


def channel_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_leaderboard(
        deduplicated_observations(spark, folder, ["channel_id", "rank"]))


CHANNEL_LEADERBOARD_SQL = _with_s("""
per AS (SELECT country_code, strftime(ingestion_date, '%Y-%m') AS month, channel_id,
          count(*) AS appearances, count(DISTINCT video_id) AS distinct_videos,
          min(rank) AS best_rank
        FROM s WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country_code, month ORDER BY
          appearances DESC, distinct_videos DESC, best_rank, channel_id) AS position FROM per)
SELECT country_code, month, CAST(position AS INT) AS position, channel_id, appearances,
       distinct_videos, best_rank FROM ranked WHERE position <= 10""")


def video_trending_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trending_streaks(video_timelines(spark, folder, ["rank"]))


_STREAKS = """
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL),
isl AS (SELECT *, ingestion_date - CAST(row_number() OVER (PARTITION BY video_id, country_code
          ORDER BY ingestion_date) AS INT) AS g FROM r),
streaks AS (SELECT video_id, country_code, min(ingestion_date) AS streak_start,
          max(ingestion_date) AS streak_end,
          CAST(max(ingestion_date) - min(ingestion_date) + 1 AS INT) AS days,
          min(rank) AS best_rank FROM isl GROUP BY video_id, country_code, g)"""
VIDEO_TRENDING_STREAKS_SQL = _with_s(_STREAKS + " SELECT * FROM streaks")


def longest_streaks_top10_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_streaks(video_timelines(spark, folder, ["rank"]))


LONGEST_STREAKS_TOP10_SQL = _with_s(_STREAKS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY days DESC,
           best_rank, streak_start, video_id) AS position FROM streaks)
SELECT country_code, CAST(position AS INT) AS position, video_id, streak_start, streak_end,
       days, best_rank FROM ranked WHERE position <= 10""")


def daily_view_gains_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_view_gains(video_timelines(spark, folder, ["view_count"]))


_GAINS = """
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
      AND view_count IS NOT NULL),
g AS (SELECT video_id, country_code, ingestion_date, view_count,
        lag(ingestion_date) OVER w AS prev_date, lag(view_count) OVER w AS prev_views
      FROM r WINDOW w AS (PARTITION BY video_id, country_code ORDER BY ingestion_date))"""
DAILY_VIEW_GAINS_SQL = _with_s(_GAINS + """
SELECT video_id, country_code, ingestion_date, view_count, prev_date,
       view_count - prev_views AS view_gain,
       CAST(ingestion_date - prev_date AS INT) AS days_between FROM g""")


def view_count_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.view_count_regressions(video_timelines(spark, folder, ["view_count"]))


VIEW_COUNT_REGRESSIONS_SQL = _with_s(_GAINS + """
SELECT video_id, country_code, ingestion_date, view_count, prev_date, prev_views,
       prev_views - view_count AS "drop" FROM g WHERE view_count < prev_views""")


def rank_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_movement(video_timelines(spark, folder, ["rank"]))


RANK_MOVEMENT_SQL = _with_s("""
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL),
m AS (SELECT a.video_id, a.country_code, a.ingestion_date, a.rank, b.rank AS prev_rank
      FROM r a LEFT JOIN r b ON a.video_id = b.video_id AND a.country_code = b.country_code
        AND b.ingestion_date = a.ingestion_date - 1)
SELECT *, CAST(prev_rank - rank AS INT) AS movement, prev_rank IS NULL AS is_new_entry FROM m""")


def chart_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chart_churn(video_timelines(spark, folder))


CHART_CHURN_SQL = _with_s("""
v AS (SELECT DISTINCT country_code, ingestion_date AS d, video_id FROM s
      WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL),
sz AS (SELECT country_code, d, count(*) AS n FROM v GROUP BY ALL),
both_days AS (SELECT a.country_code, a.d, a.n AS chart_size, b.n AS prev_size
      FROM sz a JOIN sz b ON a.country_code = b.country_code AND b.d = a.d - 1),
stay AS (SELECT x.country_code, x.d, count(*) AS k FROM v x JOIN v y
      ON x.country_code = y.country_code AND x.video_id = y.video_id AND y.d = x.d - 1
      GROUP BY ALL)
SELECT b.country_code, b.d AS ingestion_date, b.chart_size,
       b.chart_size - coalesce(k, 0) AS entered, b.prev_size - coalesce(k, 0) AS left_chart,
       (b.chart_size - coalesce(k, 0)) / b.chart_size AS churn
FROM both_days b LEFT JOIN stay USING (country_code, d)""")


def first_appearances_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_appearances_per_day(video_timelines(spark, folder))


FIRST_APPEARANCES_PER_DAY_SQL = _with_s("""
r AS (SELECT *, min(ingestion_date) OVER (PARTITION BY video_id, country_code) AS f
      FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL)
SELECT country_code, ingestion_date, count(*) AS entries,
       CAST(sum(CASE WHEN ingestion_date = f THEN 1 ELSE 0 END) AS BIGINT) AS first_appearances,
       count(*) - sum(CASE WHEN ingestion_date = f THEN 1 ELSE 0 END) AS returning
FROM r GROUP BY ALL""")


def missing_chart_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_chart_days(read_chart_countries(spark, folder),
                                      read_observations(spark, folder))


MISSING_CHART_DAYS_SQL = """
WITH span AS (SELECT min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM observations),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
grid AS (SELECT c.country_code, d FROM chart_countries c, days)
SELECT g.country_code, g.d AS missing_date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.country_code = g.country_code
                  AND o.ingestion_date = g.d)"""


def daily_top_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_top_channel(
        deduplicated_observations(spark, folder, ["channel_id", "rank"]))


DAILY_TOP_CHANNEL_SQL = _with_s("""
r AS (SELECT * FROM s WHERE ingestion_date IS NOT NULL),
tot AS (SELECT country_code, ingestion_date, count(*) AS total_entries FROM r GROUP BY ALL),
per AS (SELECT country_code, ingestion_date, channel_id, count(*) AS entries, min(rank) AS b
        FROM r WHERE channel_id IS NOT NULL GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY country_code, ingestion_date
        ORDER BY entries DESC, b, channel_id) AS n FROM per)
SELECT t.country_code, t.ingestion_date, t.channel_id, t.entries, o.total_entries,
       t.entries / o.total_entries AS share
FROM top t JOIN tot o USING (country_code, ingestion_date) WHERE n = 1""")


def silver_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_observations(spark, folder)
    return reports.silver_quality_report(raw, deduplicated_observations(spark, folder, []))


SILVER_QUALITY_REPORT_SQL = _with_s("""
k AS (SELECT country_code, ingestion_date, count(*) AS kept_rows FROM s GROUP BY ALL),
r AS (SELECT country_code, ingestion_date, count(*) AS raw_rows,
        count(*) FILTER (WHERE video_id IS NULL) AS null_video_id,
        count(*) FILTER (WHERE channel_id IS NULL) AS null_channel_id,
        count(*) FILTER (WHERE category_id IS NULL) AS null_category_id,
        count(*) FILTER (WHERE view_count IS NULL) AS null_view_count,
        count(*) FILTER (WHERE category_name = 'Unknown') AS unknown_category,
        count(*) FILTER (WHERE channel_name IS NULL OR channel_name = '') AS blank_channel_name
      FROM observations GROUP BY ALL)
SELECT r.country_code, r.ingestion_date, raw_rows, kept_rows, raw_rows - kept_rows AS duplicates,
       null_video_id, null_channel_id, null_category_id, null_view_count, unknown_category,
       blank_channel_name
FROM r JOIN k ON r.country_code = k.country_code
  AND r.ingestion_date IS NOT DISTINCT FROM k.ingestion_date""")


def engagement_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.engagement_by_category(
        deduplicated_observations(spark, folder, ["category_id", "view_count", "like_count",
                                                  "ingestion_timestamp"]))


ENGAGEMENT_BY_CATEGORY_SQL = _with_s("""
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND category_id IS NOT NULL
      AND ingestion_date IS NOT NULL AND like_count IS NOT NULL AND view_count > 0),
l AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingestion_date DESC,
      ingestion_timestamp DESC NULLS LAST, country_code) AS n FROM r)
SELECT category_id, count(*) AS videos, avg(like_count / view_count) AS mean_like_ratio
FROM l WHERE n = 1 GROUP BY category_id""")


def rolling_7day_channel_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_channel_entries(deduplicated_observations(spark, folder, ["channel_id"]))


ROLLING_7DAY_CHANNEL_ENTRIES_SQL = _with_s("""
p AS (SELECT channel_id, ingestion_date, count(*) AS entries_day FROM s
      WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL)
SELECT a.channel_id, a.ingestion_date, a.entries_day, CAST(sum(b.entries_day) AS BIGINT) AS entries_7d
FROM p a JOIN p b ON a.channel_id = b.channel_id
  AND b.ingestion_date BETWEEN a.ingestion_date - 6 AND a.ingestion_date
GROUP BY a.channel_id, a.ingestion_date, a.entries_day""")


def channel_country_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_country_reach(
        deduplicated_observations(spark, folder, ["channel_id", "rank"]))


CHANNEL_COUNTRY_REACH_SQL = _with_s("""
SELECT channel_id, CAST(count(DISTINCT country_code) AS INT) AS n_countries,
       count(DISTINCT video_id) AS n_videos, CAST(count(DISTINCT ingestion_date) AS INT) AS chart_days,
       count(*) AS entries, min(rank) AS best_rank, min(ingestion_date) AS first_date,
       max(ingestion_date) AS last_date
FROM s WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY channel_id""")


def nested_daily_charts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nested_daily_charts(deduplicated_observations(spark, folder, ["rank"]))


NESTED_DAILY_CHARTS_SQL = _with_s("""
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL),
c AS (SELECT country_code, ingestion_date,
        list(video_id ORDER BY rank, video_id) AS full_chart, CAST(count(*) AS INT) AS chart_size
      FROM r GROUP BY ALL)
SELECT country_code, ingestion_date, full_chart[1:50] AS chart, chart_size,
       full_chart[1] AS top_video FROM c""")


def approx_distinct_videos_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_videos(deduplicated_observations(spark, folder, []))


def approx_view_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_view_quantiles(
        deduplicated_observations(spark, folder, ["category_id", "view_count"]))


def cross_country_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_country_spread(deduplicated_observations(spark, folder, []))


CROSS_COUNTRY_SPREAD_SQL = _with_s("""
f AS (SELECT video_id, country_code, min(ingestion_date) AS d FROM s
      WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY d, country_code) AS k,
        min(d) OVER (PARTITION BY video_id) AS fd FROM f)
SELECT video_id, min(fd) AS first_date,
       list_sort(list(country_code) FILTER (WHERE d = fd)) AS first_countries,
       CAST(count(*) AS INT) AS n_countries,
       CAST(max(CASE WHEN k = 3 THEN d - fd END) AS INT) AS third_country_days
FROM o GROUP BY video_id""")


def publish_to_chart_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publish_to_chart_latency(
        deduplicated_observations(spark, folder, ["published_at", "ingestion_timestamp"]))


PUBLISH_TO_CHART_LATENCY_SQL = _with_s("""
r AS (SELECT *, row_number() OVER (PARTITION BY video_id, country_code ORDER BY ingestion_date) AS n
      FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL)
SELECT video_id, country_code, ingestion_date AS first_date,
       (epoch_us(ingestion_timestamp) - epoch_us(published_at)) / 3600000000.0 AS latency_hours
FROM r WHERE n = 1""")


def video_lifetime_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.video_lifetime_summary(
        deduplicated_observations(spark, folder, ["view_count", "rank"]))


VIDEO_LIFETIME_SUMMARY_SQL = _with_s("""
SELECT video_id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       CAST(count(DISTINCT ingestion_date) AS INT) AS chart_days,
       CAST(count(DISTINCT country_code) AS INT) AS n_countries, count(*) AS entries,
       min(rank) AS best_rank, max(view_count) AS peak_views
FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY video_id""")


def top_videos_by_peak_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_videos_by_peak_views(
        deduplicated_observations(spark, folder, ["view_count"]))


TOP_VIDEOS_BY_PEAK_VIEWS_SQL = _with_s("""
p AS (SELECT strftime(ingestion_date, '%Y-%m') AS month, video_id, max(view_count) AS peak_views
      FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL AND view_count IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY peak_views DESC, video_id) AS position
      FROM p)
SELECT month, CAST(position AS INT) AS position, video_id, peak_views FROM r WHERE position <= 20""")


def monthly_country_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_country_summary(
        deduplicated_observations(spark, folder, ["channel_id", "rank"]))


MONTHLY_COUNTRY_SUMMARY_SQL = _with_s("""
r AS (SELECT *, strftime(ingestion_date, '%Y-%m') AS month FROM s WHERE ingestion_date IS NOT NULL),
f AS (SELECT country_code, strftime(min(ingestion_date), '%Y-%m') AS month, video_id
      FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY country_code, video_id),
nv AS (SELECT country_code, month, count(*) AS new_videos FROM f GROUP BY ALL)
SELECT country_code, month, count(*) AS entries, count(DISTINCT video_id) AS distinct_videos,
       count(DISTINCT channel_id) AS distinct_channels, coalesce(any_value(nv.new_videos), 0) AS new_videos,
       avg(rank) AS avg_rank
FROM r LEFT JOIN nv USING (country_code, month) GROUP BY country_code, month""")


def category_country_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_country_rollup(
        deduplicated_observations(spark, folder, ["category_id"]))


CATEGORY_COUNTRY_ROLLUP_SQL = _with_s("""
r AS (SELECT * FROM s WHERE category_id IS NOT NULL AND ingestion_date IS NOT NULL)
SELECT CASE grouping(country_code, category_id) WHEN 0 THEN 'country_category'
         WHEN 1 THEN 'country' WHEN 2 THEN 'category' ELSE 'all' END AS level,
       country_code, category_id, count(*) AS entries, count(DISTINCT video_id) AS distinct_videos
FROM r GROUP BY GROUPING SETS ((country_code, category_id), (country_code), (category_id), ())""")


def weekday_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_appearances(deduplicated_observations(spark, folder, []))


WEEKDAY_APPEARANCES_SQL = _with_s("""
SELECT country_code, dayname(ingestion_date) AS day_name, count(*) AS entries,
       count(DISTINCT ingestion_date) AS days,
       count(*) / count(DISTINCT ingestion_date) AS avg_entries_per_day,
       count(DISTINCT video_id) AS distinct_videos
FROM s WHERE ingestion_date IS NOT NULL GROUP BY ALL""")


def duration_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_profile(deduplicated_observations(spark, folder, ["duration_seconds"]))


DURATION_PROFILE_SQL = _with_s("""
b AS (SELECT country_code, CASE WHEN duration_seconds IS NULL OR duration_seconds <= 0 THEN 'unknown'
        WHEN duration_seconds <= 60 THEN 'short' WHEN duration_seconds <= 1200 THEN 'medium'
        ELSE 'long' END AS bucket FROM s WHERE ingestion_date IS NOT NULL),
p AS (SELECT country_code, bucket, count(*) AS entries FROM b GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY country_code) AS share FROM p""")


def format_mix_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.format_mix_by_country(
        deduplicated_observations(spark, folder, ["definition", "caption"]))


FORMAT_MIX_BY_COUNTRY_SQL = _with_s("""
SELECT country_code, count(*) AS entries,
  CASE WHEN count(definition) > 0 THEN count(*) FILTER (WHERE definition = 'hd') / count(definition) END AS hd_share,
  CASE WHEN count(caption) > 0 THEN count(*) FILTER (WHERE caption = 'true') / count(caption) END AS caption_share
FROM s WHERE ingestion_date IS NOT NULL GROUP BY country_code""")


def title_edit_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_edit_events(deduplicated_observations(spark, folder, ["title", "rank"]))


TITLE_EDIT_EVENTS_SQL = _with_s("""
r AS (SELECT * FROM s WHERE video_id IS NOT NULL AND title IS NOT NULL AND ingestion_date IS NOT NULL),
f AS (SELECT video_id, title, min((ingestion_date, country_code, rank)) AS k FROM r GROUP BY ALL),
v AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY k) AS version_no,
        count(*) OVER (PARTITION BY video_id) AS n FROM f)
SELECT video_id, CAST(version_no AS INT) AS version_no, title, k[1] AS first_seen FROM v WHERE n >= 2""")


def rising_title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rising_title_words(deduplicated_observations(spark, folder, ["title"]))


RISING_TITLE_WORDS_SQL = _with_s("""
r AS (SELECT country_code, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start, video_id, title
      FROM s WHERE video_id IS NOT NULL AND title IS NOT NULL AND ingestion_date IS NOT NULL),
w AS (SELECT DISTINCT country_code, week_start, video_id,
        unnest(regexp_split_to_array(lower(title), '[ \\t\\r\\n]+')) AS word FROM r),
c AS (SELECT country_code, week_start, word, count(*) AS videos FROM w WHERE word <> '' GROUP BY ALL),
g AS (SELECT c.*, coalesce(p.videos, 0) AS prev_videos FROM c LEFT JOIN c p
        ON p.country_code = c.country_code AND p.word = c.word AND p.week_start = c.week_start - 7
      WHERE (c.country_code, c.week_start) IN (SELECT (country_code, week_start + 7) FROM r)),
o AS (SELECT *, row_number() OVER (PARTITION BY country_code, week_start ORDER BY
        videos - prev_videos DESC, videos DESC, word) AS position FROM g WHERE videos > prev_videos)
SELECT country_code, week_start, CAST(position AS INT) AS position, word, videos, prev_videos
FROM o WHERE position <= 20""")


def country_chart_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return spread.country_chart_overlap(deduplicated_observations(spark, folder, []))


COUNTRY_CHART_OVERLAP_SQL = _with_s("""
v AS (SELECT DISTINCT country_code AS c, ingestion_date AS d, video_id FROM s
      WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL),
sz AS (SELECT c, d, count(*) AS n FROM v GROUP BY ALL),
pairs AS (SELECT a.c AS ca, b.c AS cb, a.d, a.n AS na, b.n AS nb FROM sz a JOIN sz b
          ON a.d = b.d AND a.c < b.c),
x AS (SELECT p.ca, p.cb, p.d, count(*) AS k FROM v p1 JOIN v p2 ON p1.d = p2.d
        AND p1.video_id = p2.video_id AND p1.c < p2.c
        JOIN pairs p ON p.ca = p1.c AND p.cb = p2.c AND p.d = p1.d GROUP BY ALL),
j AS (SELECT p.*, coalesce(x.k, 0) AS k FROM pairs p LEFT JOIN x USING (ca, cb, d))
SELECT ca AS country_a, cb AS country_b, count(*) AS shared_dates,
       avg(k / (na + nb - k)) AS mean_jaccard, CAST(sum(k) AS BIGINT) AS common_entries
FROM j GROUP BY ca, cb""")


def country_spread_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return spread.country_spread_rank(deduplicated_observations(spark, folder, []))


def predict_chart_longevity_job(spark: SparkSession, folder: str) -> DataFrame:
    return longevity.predict_chart_longevity(deduplicated_observations(spark, folder))
