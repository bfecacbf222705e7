"""Each report job against its DuckDB statement, on two data folders."""

import pytest

from trendhouse.plans import history as H
from trendhouse.plans import reports as R
from tests.compare import assert_same, duck

CASES = [
    (R.dedup_observations_job, R.DEDUP_OBSERVATIONS_SQL),
    (R.category_chart_share_job, R.CATEGORY_CHART_SHARE_SQL),
    (R.channel_leaderboard_job, R.CHANNEL_LEADERBOARD_SQL),
    (R.video_trending_streaks_job, R.VIDEO_TRENDING_STREAKS_SQL),
    (R.longest_streaks_top10_job, R.LONGEST_STREAKS_TOP10_SQL),
    (R.daily_view_gains_job, R.DAILY_VIEW_GAINS_SQL),
    (R.view_count_regressions_job, R.VIEW_COUNT_REGRESSIONS_SQL),
    (R.rank_movement_job, R.RANK_MOVEMENT_SQL),
    (R.chart_churn_job, R.CHART_CHURN_SQL),
    (R.first_appearances_per_day_job, R.FIRST_APPEARANCES_PER_DAY_SQL),
    (R.missing_chart_days_job, R.MISSING_CHART_DAYS_SQL),
    (R.daily_top_channel_job, R.DAILY_TOP_CHANNEL_SQL),
    (R.silver_quality_report_job, R.SILVER_QUALITY_REPORT_SQL),
    (R.engagement_by_category_job, R.ENGAGEMENT_BY_CATEGORY_SQL),
    (R.rolling_7day_channel_entries_job, R.ROLLING_7DAY_CHANNEL_ENTRIES_SQL),
    (R.channel_country_reach_job, R.CHANNEL_COUNTRY_REACH_SQL),
    (R.nested_daily_charts_job, R.NESTED_DAILY_CHARTS_SQL),
    (R.cross_country_spread_job, R.CROSS_COUNTRY_SPREAD_SQL),
    (R.publish_to_chart_latency_job, R.PUBLISH_TO_CHART_LATENCY_SQL),
    (R.video_lifetime_summary_job, R.VIDEO_LIFETIME_SUMMARY_SQL),
    (R.top_videos_by_peak_views_job, R.TOP_VIDEOS_BY_PEAK_VIEWS_SQL),
    (R.monthly_country_summary_job, R.MONTHLY_COUNTRY_SUMMARY_SQL),
    (R.category_country_rollup_job, R.CATEGORY_COUNTRY_ROLLUP_SQL),
    (R.weekday_appearances_job, R.WEEKDAY_APPEARANCES_SQL),
    (R.duration_profile_job, R.DURATION_PROFILE_SQL),
    (R.format_mix_by_country_job, R.FORMAT_MIX_BY_COUNTRY_SQL),
    (R.title_edit_events_job, R.TITLE_EDIT_EVENTS_SQL),
    (R.rising_title_words_job, R.RISING_TITLE_WORDS_SQL),
    (R.country_chart_overlap_job, R.COUNTRY_CHART_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)




HISTORY_CASES = [
    (H.scd2_channel_initial_job, H.SCD2_CHANNEL_INITIAL_SQL),
    (H.channel_days_job, H.CHANNEL_DAYS_SQL),
    (H.channel_rename_events_job, H.CHANNEL_RENAME_EVENTS_SQL),
    (H.current_channel_names_job, H.CURRENT_CHANNEL_NAMES_SQL),
    (H.channel_name_as_of_job, H.CHANNEL_NAME_AS_OF_SQL),
    (H.channel_version_activity_job, H.CHANNEL_VERSION_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_history_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)
