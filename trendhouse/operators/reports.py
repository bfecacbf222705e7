"""Chart analytics over deduplicated Silver observations.

Every function takes deduplicated Silver (one row per video, country and
day) and returns one DataFrame plan.  View counters are snapshots, so they
are compared or maximised, never summed across days.  Per-video or
per-channel windows hold at most one row per day and country; groups keyed
only by country are reduced map-side (partial aggregation or a partial
group limit) before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions.columns import month_text, newest_first, nulls_last


def _present(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def _ratio(num, den):
    return (num.cast("double") / den.cast("double"))


def category_names(s: DataFrame) -> DataFrame:
    """Each category's name on its first row by (date, country, rank, video; NULLs last)."""
    order = F.struct(*nulls_last("ingestion_date", "country_code", "rank", "video_id"))
    return (s.filter(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.min_by("category_name", order).alias("category_name")))


def category_chart_share(s: DataFrame) -> DataFrame:
    """Appearances, best rank and share of each category in each country's chart."""
    rows = _present(s, "category_id", "ingestion_date")
    per = rows.groupBy("country_code", "category_id").agg(
        F.count(F.lit(1)).alias("appearances"), F.min("rank").alias("best_rank"))
    total = F.sum("appearances").over(Window.partitionBy("country_code"))
    return (per.join(category_names(rows), "category_id")
            .withColumn("share", _ratio(F.col("appearances"), total))
            .select("country_code", "category_id", "category_name", "appearances",
                    "best_rank", "share"))


def channel_leaderboard(s: DataFrame, top: int = 10) -> DataFrame:
    """Top channels per country and month by chart appearances."""
    rows = _present(s, "channel_id", "ingestion_date").withColumn("month", month_text("ingestion_date"))
    per = rows.groupBy("country_code", "month", "channel_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.countDistinct("video_id").alias("distinct_videos"),
        F.min("rank").alias("best_rank"))
    w = Window.partitionBy("country_code", "month").orderBy(
        F.desc("appearances"), F.desc("distinct_videos"), F.asc("best_rank"), F.asc("channel_id"))
    return (per.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= top)
            .select("country_code", "month", "position", "channel_id", "appearances",
                    "distinct_videos", "best_rank"))


def trending_streaks(s: DataFrame) -> DataFrame:
    """Maximal runs of consecutive chart days per (video, country)."""
    rows = _present(s, "video_id", "ingestion_date")
    w = Window.partitionBy("video_id", "country_code").orderBy("ingestion_date")
    island = F.date_sub(F.col("ingestion_date"), F.row_number().over(w))
    return (rows.withColumn("_island", island)
            .groupBy("video_id", "country_code", "_island").agg(
                F.min("ingestion_date").alias("streak_start"),
                F.max("ingestion_date").alias("streak_end"),
                F.min("rank").alias("best_rank"))
            .withColumn("days", (F.datediff("streak_end", "streak_start") + 1).cast("int"))
            .select("video_id", "country_code", "streak_start", "streak_end", "days", "best_rank"))


def longest_streaks(s: DataFrame, top: int = 10) -> DataFrame:
    """The longest streaks of each country."""
    w = Window.partitionBy("country_code").orderBy(
        F.desc("days"), F.asc("best_rank"), F.asc("streak_start"), F.asc("video_id"))
    return (trending_streaks(s).withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= top)
            .select("country_code", "position", "video_id", "streak_start", "streak_end",
                    "days", "best_rank"))


def daily_view_gains(s: DataFrame) -> DataFrame:
    """Change of each video's view counter since its previous chart day in the country."""
    rows = _present(s, "video_id", "ingestion_date", "view_count")
    w = Window.partitionBy("video_id", "country_code").orderBy("ingestion_date")
    prev_date = F.lag("ingestion_date").over(w)
    prev_views = F.lag("view_count").over(w)
    return (rows.select("video_id", "country_code", "ingestion_date", "view_count",
                        prev_date.alias("prev_date"), prev_views.alias("_pv"))
            .withColumn("view_gain", F.col("view_count") - F.col("_pv"))
            .withColumn("days_between", F.datediff("ingestion_date", "prev_date").cast("int"))
            .drop("_pv"))


def view_count_regressions(s: DataFrame) -> DataFrame:
    """Chart entries whose view counter fell since the previous chart day."""
    gains = daily_view_gains(s)
    return (gains.filter(F.col("view_gain") < 0)
            .select("video_id", "country_code", "ingestion_date", "view_count", "prev_date",
                    (F.col("view_count") - F.col("view_gain")).alias("prev_views"),
                    (-F.col("view_gain")).alias("drop")))


def rank_movement(s: DataFrame) -> DataFrame:
    """Rank change against the previous calendar day, flagging new entries."""
    rows = _present(s, "video_id", "ingestion_date")
    w = Window.partitionBy("video_id", "country_code").orderBy("ingestion_date")
    prev_rank = F.when(F.lag("ingestion_date").over(w) == F.date_sub("ingestion_date", 1),
                       F.lag("rank").over(w))
    return (rows.select("video_id", "country_code", "ingestion_date", "rank",
                        prev_rank.cast("int").alias("prev_rank"))
            .withColumn("movement", (F.col("prev_rank") - F.col("rank")).cast("int"))
            .withColumn("is_new_entry", F.col("prev_rank").isNull()))


def chart_churn(s: DataFrame) -> DataFrame:
    """Videos entering and leaving each country's chart since the previous day."""
    rows = _present(s, "video_id", "ingestion_date")
    w = Window.partitionBy("video_id", "country_code").orderBy("ingestion_date")
    stayed = (F.lag("ingestion_date").over(w) == F.date_sub("ingestion_date", 1)).cast("int")
    per_day = (rows.select("country_code", "ingestion_date", F.coalesce(stayed, F.lit(0)).alias("_stay"))
               .groupBy("country_code", "ingestion_date").agg(
                   F.count(F.lit(1)).alias("chart_size"), F.sum("_stay").alias("_stayed")))
    prev = per_day.select("country_code", F.date_add("ingestion_date", 1).alias("ingestion_date"),
                          F.col("chart_size").alias("_prev_size"))
    return (per_day.join(prev, ["country_code", "ingestion_date"])
            .select("country_code", "ingestion_date", "chart_size",
                    (F.col("chart_size") - F.col("_stayed")).alias("entered"),
                    (F.col("_prev_size") - F.col("_stayed")).alias("left_chart"))
            .withColumn("churn", _ratio(F.col("entered"), F.col("chart_size"))))


def first_appearances_per_day(s: DataFrame) -> DataFrame:
    """Entries per country and day split into first-ever and returning videos."""
    rows = _present(s, "video_id", "ingestion_date")
    first = F.min("ingestion_date").over(Window.partitionBy("video_id", "country_code"))
    return (rows.select("country_code", "ingestion_date",
                        (F.col("ingestion_date") == first).cast("int").alias("_first"))
            .groupBy("country_code", "ingestion_date").agg(
                F.count(F.lit(1)).alias("entries"), F.sum("_first").cast("bigint").alias("first_appearances"))
            .withColumn("returning", F.col("entries") - F.col("first_appearances")))


def daily_top_channel(s: DataFrame) -> DataFrame:
    """The channel with most entries per country and day, with its share."""
    rows = _present(s, "ingestion_date")
    totals = rows.groupBy("country_code", "ingestion_date").agg(
        F.count(F.lit(1)).alias("total_entries"))
    per = (rows.filter(F.col("channel_id").isNotNull())
           .groupBy("country_code", "ingestion_date", "channel_id").agg(
               F.count(F.lit(1)).alias("entries"), F.min("rank").alias("_best")))
    w = Window.partitionBy("country_code", "ingestion_date").orderBy(
        F.desc("entries"), F.asc("_best"), F.asc("channel_id"))
    top = per.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
    return (top.join(totals, ["country_code", "ingestion_date"])
            .select("country_code", "ingestion_date", "channel_id", "entries", "total_entries",
                    _ratio(F.col("entries"), F.col("total_entries")).alias("share")))


def engagement_by_category(s: DataFrame) -> DataFrame:
    """Mean like-to-view ratio per category over each video's latest snapshot."""
    rows = (_present(s, "video_id", "category_id", "ingestion_date", "like_count")
            .filter(F.col("view_count") > 0))
    latest = rows.groupBy("video_id").agg(F.min_by(
        F.struct("category_id", "like_count", "view_count"),
        F.struct(-F.unix_date("ingestion_date"), newest_first("ingestion_timestamp"),
                 F.col("country_code"))).alias("_l"))
    return (latest.groupBy(F.col("_l.category_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(_ratio(F.col("_l.like_count"), F.col("_l.view_count"))).alias("mean_like_ratio")))


def rolling_channel_entries(s: DataFrame, days: int = 7) -> DataFrame:
    """Each channel's entries per day and over the trailing ``days`` days."""
    per = (_present(s, "channel_id", "ingestion_date")
           .groupBy("channel_id", "ingestion_date").agg(F.count(F.lit(1)).alias("entries_day")))
    w = (Window.partitionBy("channel_id").orderBy(F.unix_date("ingestion_date"))
         .rangeBetween(-(days - 1), 0))
    return per.withColumn("entries_7d", F.sum("entries_day").over(w))


def channel_country_reach(s: DataFrame) -> DataFrame:
    """Countries, videos, days, entries, best rank and chart span per channel."""
    return (_present(s, "channel_id", "ingestion_date").groupBy("channel_id").agg(
        F.countDistinct("country_code").cast("int").alias("n_countries"),
        F.countDistinct("video_id").alias("n_videos"),
        F.countDistinct("ingestion_date").cast("int").alias("chart_days"),
        F.count(F.lit(1)).alias("entries"),
        F.min("rank").alias("best_rank"),
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date")))


def nested_daily_charts(s: DataFrame, top: int = 50) -> DataFrame:
    """Each country's daily chart as an ordered array of its first ``top`` video ids.

    Positions beyond ``top`` are dropped by a group limit before anything is
    collected, so the array never holds more than ``top`` entries.
    """
    rows = _present(s, "video_id", "ingestion_date")
    sizes = rows.groupBy("country_code", "ingestion_date").agg(
        F.count(F.lit(1)).cast("int").alias("chart_size"))
    w = Window.partitionBy("country_code", "ingestion_date").orderBy("rank", "video_id")
    kept = rows.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= top)
    charts = kept.groupBy("country_code", "ingestion_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "video_id"))),
                    lambda x: x["video_id"]).alias("chart"))
    return (charts.join(sizes, ["country_code", "ingestion_date"])
            .select("country_code", "ingestion_date", "chart", "chart_size",
                    F.col("chart")[0].alias("top_video")))


def approx_distinct_videos(s: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per country and month."""
    rows = _present(s, "video_id", "ingestion_date").withColumn("month", month_text("ingestion_date"))
    return rows.groupBy("country_code", "month").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"),
        F.count(F.lit(1)).alias("entries"))


def approx_view_quantiles(s: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of view counts per category."""
    rows = _present(s, "category_id", "view_count")
    q = F.percentile_approx("view_count", [0.5, 0.9], accuracy)
    return (rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category_id", "n", F.col("_q")[0].cast("bigint").alias("p50_views"),
                    F.col("_q")[1].cast("bigint").alias("p90_views")))


def video_first_dates(s: DataFrame) -> DataFrame:
    """First chart date of each (video, country)."""
    return (_present(s, "video_id", "ingestion_date")
            .groupBy("video_id", "country_code").agg(F.min("ingestion_date").alias("first_date")))


def cross_country_spread(s: DataFrame) -> DataFrame:
    """Where and when each video first charted and how fast it reached a third country.

    Per video the (first date, country) pairs are collected; a video has at
    most one pair per country, so the array is bounded by the country list.
    """
    firsts = video_first_dates(s)
    per = firsts.groupBy("video_id").agg(
        F.array_sort(F.collect_list(F.struct("first_date", "country_code"))).alias("_c"))
    first_date = F.col("_c")[0]["first_date"]
    return per.select(
        "video_id",
        first_date.alias("first_date"),
        F.array_sort(F.transform(F.filter("_c", lambda x: x["first_date"] == first_date),
                                 lambda x: x["country_code"])).alias("first_countries"),
        F.size("_c").alias("n_countries"),
        F.when(F.size("_c") >= 3, F.datediff(F.col("_c")[2]["first_date"], first_date))
        .cast("int").alias("third_country_days"))


def publish_to_chart_latency(s: DataFrame) -> DataFrame:
    """Hours from publication to the first chart appearance in each country."""
    rows = _present(s, "video_id", "ingestion_date")
    first = rows.groupBy("video_id", "country_code").agg(
        F.min_by(F.struct("ingestion_date", "ingestion_timestamp", "published_at"),
                 F.col("ingestion_date")).alias("_f"))
    hours = (F.unix_micros("_f.ingestion_timestamp") - F.unix_micros("_f.published_at")) / 3.6e9
    return first.select("video_id", "country_code", F.col("_f.ingestion_date").alias("first_date"),
                        hours.cast("double").alias("latency_hours"))


def video_lifetime_summary(s: DataFrame) -> DataFrame:
    """One row per video over its whole chart life."""
    return (_present(s, "video_id", "ingestion_date").groupBy("video_id").agg(
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
        F.countDistinct("ingestion_date").cast("int").alias("chart_days"),
        F.countDistinct("country_code").cast("int").alias("n_countries"),
        F.count(F.lit(1)).alias("entries"),
        F.min("rank").alias("best_rank"),
        F.max("view_count").alias("peak_views")))


def top_videos_by_peak_views(s: DataFrame, top: int = 20) -> DataFrame:
    """The videos with the highest view counter in each month, all countries together."""
    rows = (_present(s, "video_id", "ingestion_date", "view_count")
            .withColumn("month", month_text("ingestion_date")))
    peaks = rows.groupBy("month", "video_id").agg(F.max("view_count").alias("peak_views"))
    w = Window.partitionBy("month").orderBy(F.desc("peak_views"), F.asc("video_id"))
    return (peaks.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= top)
            .select("month", "position", "video_id", "peak_views"))


def monthly_country_summary(s: DataFrame) -> DataFrame:
    """Monthly entries, distinct videos and channels, new videos and mean rank per country."""
    rows = _present(s, "ingestion_date").withColumn("month", month_text("ingestion_date"))
    new = (video_first_dates(s).withColumn("month", month_text("first_date"))
           .groupBy("country_code", "month").agg(F.count(F.lit(1)).alias("new_videos")))
    per = rows.groupBy("country_code", "month").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("video_id").alias("distinct_videos"),
        F.countDistinct("channel_id").alias("distinct_channels"),
        F.avg("rank").cast("double").alias("avg_rank"))
    return (per.join(new, ["country_code", "month"], "left")
            .select("country_code", "month", "entries", "distinct_videos", "distinct_channels",
                    F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos"),
                    "avg_rank"))


def category_country_rollup(s: DataFrame) -> DataFrame:
    """Entries and distinct videos per (country, category) with all subtotals."""
    rows = _present(s, "category_id", "ingestion_date")
    g = (rows.cube("country_code", "category_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("video_id").alias("distinct_videos"),
        F.grouping_id("country_code", "category_id").alias("_g")))
    level = (F.when(F.col("_g") == 0, "country_category").when(F.col("_g") == 1, "country")
             .when(F.col("_g") == 2, "category").otherwise("all"))
    return g.select(level.alias("level"), "country_code", "category_id", "entries",
                    "distinct_videos")


def weekday_appearances(s: DataFrame) -> DataFrame:
    """Entries per country and weekday, with the mean per observed day."""
    rows = _present(s, "ingestion_date").withColumn("day_name", F.date_format("ingestion_date", "EEEE"))
    return (rows.groupBy("country_code", "day_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("ingestion_date").alias("days"),
        F.countDistinct("video_id").alias("distinct_videos"))
        .withColumn("avg_entries_per_day", _ratio(F.col("entries"), F.col("days")))
        .select("country_code", "day_name", "entries", "days", "avg_entries_per_day",
                "distinct_videos"))


def duration_bucket(seconds) -> F.Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return (F.when(c.isNull() | (c <= 0), "unknown").when(c <= 60, "short")
            .when(c <= 1200, "medium").otherwise("long"))


def duration_profile(s: DataFrame) -> DataFrame:
    """Share of chart entries per country by video length bucket."""
    per = (_present(s, "ingestion_date").withColumn("bucket", duration_bucket("duration_seconds"))
           .groupBy("country_code", "bucket").agg(F.count(F.lit(1)).alias("entries")))
    total = F.sum("entries").over(Window.partitionBy("country_code"))
    return per.withColumn("share", _ratio(F.col("entries"), total))


def format_mix_by_country(s: DataFrame) -> DataFrame:
    """Share of HD and captioned chart entries per country."""
    return (_present(s, "ingestion_date").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum((F.col("definition") == "hd").cast("int")).alias("_hd"),
        F.count("definition").alias("_d"),
        F.sum((F.col("caption") == "true").cast("int")).alias("_cap"),
        F.count("caption").alias("_c"))
        .select("country_code", "entries",
                F.when(F.col("_d") > 0, _ratio(F.col("_hd"), F.col("_d"))).alias("hd_share"),
                F.when(F.col("_c") > 0, _ratio(F.col("_cap"), F.col("_c"))).alias("caption_share")))


def title_edit_events(s: DataFrame) -> DataFrame:
    """Successive titles of each edited video with the date each was first seen."""
    rows = _present(s, "video_id", "title", "ingestion_date")
    firsts = rows.groupBy("video_id", "title").agg(
        F.min(F.struct("ingestion_date", "country_code", "rank")).alias("_f"))
    w = Window.partitionBy("video_id").orderBy("_f")
    return (firsts.withColumn("version_no", F.row_number().over(w).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("video_id")))
            .filter(F.col("_n") >= 2)
            .select("video_id", "version_no", "title",
                    F.col("_f.ingestion_date").alias("first_seen")))


def silver_quality_report(raw: DataFrame, dedup: DataFrame) -> DataFrame:
    """Data quality per (country, day) of stored Silver; a NULL date is its own group."""
    def n(cond):
        return F.sum(cond.cast("int")).cast("bigint")
    per = raw.groupBy("country_code", "ingestion_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        n(F.col("video_id").isNull()).alias("null_video_id"),
        n(F.col("channel_id").isNull()).alias("null_channel_id"),
        n(F.col("category_id").isNull()).alias("null_category_id"),
        n(F.col("view_count").isNull()).alias("null_view_count"),
        n(F.coalesce(F.col("category_name") == "Unknown", F.lit(False))).alias("unknown_category"),
        n(F.col("channel_name").isNull() | (F.col("channel_name") == "")).alias("blank_channel_name"))
    kept = dedup.groupBy("country_code", "ingestion_date").agg(F.count(F.lit(1)).alias("kept_rows"))
    cond = ((per["country_code"] == kept["country_code"])
            & per["ingestion_date"].eqNullSafe(kept["ingestion_date"]))
    return (per.join(kept, cond, "left")
            .select(per["country_code"], per["ingestion_date"], "raw_rows",
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                    (F.col("raw_rows") - F.coalesce("kept_rows", F.lit(0))).alias("duplicates"),
                    "null_video_id", "null_channel_id", "null_category_id", "null_view_count",
                    "unknown_category", "blank_channel_name"))


def missing_chart_days(countries: DataFrame, raw: DataFrame) -> DataFrame:
    """(country, date) pairs of the requested countries with no observation at all.

    The span runs from the earliest to the latest observed date; the two
    bounds are a one-row aggregate, so each country's span is generated by
    ``sequence`` without joining two tables by a product.
    """
    span = raw.agg(F.min("ingestion_date").alias("lo"), F.max("ingestion_date").alias("hi")).first()
    if span["lo"] is None:
        return countries.sparkSession.createDataFrame([], "country_code string, missing_date date")
    grid = countries.select("country_code", F.explode(
        F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("missing_date"))
    seen = (raw.filter(F.col("ingestion_date").isNotNull())
            .select("country_code", F.col("ingestion_date").alias("missing_date")).distinct())
    return grid.join(seen, ["country_code", "missing_date"], "left_anti")


def rising_title_words(s: DataFrame, keep: int = 20) -> DataFrame:
    """Title words that more videos of a country's charts have than in the week before.

    Words are what white space separates in the lower-cased title.  A week is
    compared only if the country has titles in the week before it.  Videos are
    counted per word with a partial aggregation, so a very common word never
    gathers its rows in one task.
    """
    rows = (s.filter(F.col("video_id").isNotNull() & F.col("title").isNotNull()
                     & F.col("ingestion_date").isNotNull())
            .withColumn("week_start", F.trunc("ingestion_date", "week")))
    compared = rows.select("country_code", F.date_add("week_start", 7).alias("week_start")).distinct()
    words = F.array_distinct(F.split(F.lower("title"), "[ \\t\\r\\n]+"))
    counts = (rows.select("country_code", "week_start", "video_id", F.explode(words).alias("word"))
              .filter(F.col("word") != "")
              .groupBy("country_code", "week_start", "word")
              .agg(F.count_distinct("video_id").alias("videos")))
    by_week = Window.partitionBy("country_code", "word").orderBy("week_start")
    last_week = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    gained = F.col("videos") - F.col("prev_videos")
    order = Window.partitionBy("country_code", "week_start").orderBy(
        gained.desc(), F.col("videos").desc(), "word")
    return (counts.withColumn("prev_videos", F.when(last_week, F.lag("videos").over(by_week))
                              .otherwise(F.lit(0)))
            .filter(gained > 0)
            .join(compared, ["country_code", "week_start"], "left_semi")
            .withColumn("position", F.row_number().over(order)).filter(F.col("position") <= keep)
            .select("country_code", "week_start", "position", "word", "videos", "prev_videos"))
