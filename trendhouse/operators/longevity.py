"""Predict how long a video stays on a country's chart from its first chart day.

The label is the length of the video's first run of consecutive chart days
in the country.  Features come from that first day only: chart rank, view,
like and comment counters, video length, hours since publication, HD and
caption flags, country and category.  A gradient-boosted tree regressor is
trained on a deterministic 80% of videos (by a hash of the video id) and
scored on all rows; ``holdout`` marks the 20% it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.operators.reports import trending_streaks

HOLDOUT_BUCKETS = 5

NUMERIC = ["first_rank", "log_views", "log_likes", "log_comments", "duration_seconds",
           "hours_since_publish", "is_hd", "has_caption"]


def first_day_examples(s: DataFrame) -> DataFrame:
    """One example per (video, country): first-day features and first-run length."""
    rows = s.filter(F.col("video_id").isNotNull() & F.col("ingestion_date").isNotNull())
    first = Window.partitionBy("video_id", "country_code").orderBy("ingestion_date")
    day1 = (rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
            .select("video_id", "country_code", F.col("ingestion_date").alias("first_date"),
                    F.col("rank").cast("double").alias("first_rank"),
                    F.log1p(F.coalesce("view_count", F.lit(0))).alias("log_views"),
                    F.log1p(F.coalesce("like_count", F.lit(0))).alias("log_likes"),
                    F.log1p(F.coalesce("comment_count", F.lit(0))).alias("log_comments"),
                    F.col("duration_seconds").cast("double").alias("duration_seconds"),
                    F.coalesce((F.unix_micros("ingestion_timestamp") - F.unix_micros("published_at"))
                               / 3.6e9, F.lit(-1.0)).alias("hours_since_publish"),
                    (F.col("definition") == "hd").cast("double").alias("is_hd"),
                    (F.col("caption") == "true").cast("double").alias("has_caption"),
                    F.coalesce("category_id", F.lit("none")).alias("category")))
    runs = trending_streaks(s).select("video_id", "country_code",
                                      F.col("streak_start").alias("first_date"),
                                      F.col("days").alias("actual_days"))
    return (day1.join(runs, ["video_id", "country_code", "first_date"])
            .fillna(0.0, subset=NUMERIC)
            .withColumn("holdout", F.pmod(F.xxhash64("video_id"), F.lit(HOLDOUT_BUCKETS)) == 0))


def predict_chart_longevity(s: DataFrame, max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Predicted and actual first-run days per (video, country), with the holdout flag."""
    examples = first_day_examples(s)
    stages = [
        StringIndexer(inputCols=["country_code", "category"], outputCols=["_ci", "_ki"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ci", "_ki"], outputCols=["_cv", "_kv"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["_cv", "_kv"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=4,
                     seed=seed),
    ]
    train = examples.filter(~F.col("holdout")).withColumn("label", F.col("actual_days").cast("double"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(examples.withColumn("label", F.col("actual_days").cast("double")))
    return scored.select("video_id", "country_code", "first_date", "actual_days",
                         F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_days"),
                         "holdout")
