"""From landed chart responses to ranked, enriched Bronze documents.

A response is *good* when its HTTP status is 200 and its body is one
complete JSON object whose ``items`` (when present) is an array; a missing
``items`` is an empty chart.  Everything else is set aside with a reason
so the other countries of the run still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions.columns import iso_utc_text
from trendhouse.schemas import CHART_ITEM_SCHEMA

# Chart positions kept per response; the collector asks for one page of 50.
CHART_LENGTH = 50
# Constant labels written into every Bronze document and record.
SOURCE_LABEL = "chart_api"
ENDPOINT_LABEL = "videos.list"
CHART_LABEL = "mostPopular"
UNKNOWN_CATEGORY = "Unknown"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a good response) and the raw ``items`` texts."""
    keys = F.json_object_keys("body")
    # Inside another object, only a complete body leaves that object's one key; text
    # after a further bracket would close that object, but not an array as well.
    whole = F.json_object_keys(F.concat(F.lit('{"b":'), "body", F.lit("}")))
    single = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]")))
    items = F.from_json("body", "items array<string>")["items"]
    unparsable = (F.col("body").isNull() | keys.isNull()
                  | ~whole.eqNullSafe(F.array(F.lit("b"))) | ~single.eqNullSafe(F.lit(1))
                  | (F.array_contains(keys, "items") & items.isNull()))
    reason = (F.when(F.col("http_status").isNull(), "timeout")
              .when(F.col("http_status") != 200, "http_error")
              .when(unparsable, "unparsable"))
    return (responses.withColumn("reason", reason)
            .withColumn("items", F.when(F.col("reason").isNull(),
                                        F.coalesce(items, F.array().cast("array<string>")))))


def good_responses(responses: DataFrame) -> DataFrame:
    return classify_responses(responses).filter(F.col("reason").isNull())


def flatten_items(good: DataFrame, keep: int = CHART_LENGTH) -> DataFrame:
    """One record per item among the first ``keep`` items, rank from 1.

    Fields are kept as the text given, NULL when the field or its parent is
    missing.  Also returns the raw item text as ``item`` for Bronze.
    """
    exploded = good.select("*", F.posexplode(F.slice("items", 1, keep)).alias("_pos", "item"))
    parsed = exploded.withColumn("_i", F.from_json("item", CHART_ITEM_SCHEMA))
    return parsed.select(
        *[c for c in good.columns if c not in ("items", "body")],
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_i.id").alias("video_id"),
        F.col("_i.snippet.channelId").alias("channel_id"),
        F.col("_i.snippet.channelTitle").alias("channel_name"),
        F.col("_i.snippet.title").alias("title"),
        F.col("_i.snippet.description").alias("description"),
        F.col("_i.snippet.publishedAt").alias("published_at"),
        F.col("_i.snippet.categoryId").alias("category_id"),
        F.col("_i.contentDetails.duration").alias("duration"),
        F.col("_i.contentDetails.definition").alias("definition"),
        F.col("_i.contentDetails.caption").alias("caption"),
        F.col("_i.statistics.viewCount").alias("view_count"),
        F.col("_i.statistics.likeCount").alias("like_count"),
        F.col("_i.statistics.commentCount").alias("comment_count"),
        "item")


def category_lookup(items: DataFrame) -> DataFrame:
    """Category id to title; blank titles are skipped and the last remaining item wins."""
    usable = items.filter(F.col("title").isNotNull() & (F.length("title") > 0))
    return usable.groupBy("category_id").agg(
        F.max_by("title", "item_id").alias("category_name"))


def requested_pairs(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Every (run_id, country_code) pair a run was meant to request."""
    codes = countries.agg(F.collect_set("country_code")).scalar()
    return (responses.select("run_id").distinct().withColumn("_codes", codes)
            .select("run_id", F.explode("_codes").alias("country_code")))


def quarantine(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Failed, unparsable and missing responses with their reason."""
    bad = (classify_responses(responses).filter(F.col("reason").isNotNull())
           .select("run_id", "country_code", "response_id", "http_status", "reason"))
    missing = (requested_pairs(responses, countries)
               .join(responses.select("run_id", "country_code"), ["run_id", "country_code"],
                     "left_anti")
               .select("run_id", "country_code", F.lit(None).cast("bigint").alias("response_id"),
                       F.lit(None).cast("int").alias("http_status"), F.lit("missing").alias("reason")))
    return bad.unionByName(missing)


def run_summary(responses: DataFrame, countries: DataFrame, keep: int = CHART_LENGTH) -> DataFrame:
    """One row per collector run: outcome counts, kept videos, failures and status."""
    classified = classify_responses(responses).join(
        countries.select("country_code"), "country_code", "left_semi")
    latest = Window.partitionBy("run_id", "country_code").orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc())
    good = (classified.filter(F.col("reason").isNull())
            .withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
            .select("run_id", "country_code",
                    F.least(F.size("items"), F.lit(keep)).cast("bigint").alias("_videos")))
    last_bad = (classified.filter(F.col("reason").isNotNull())
                .withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
                .select("run_id", "country_code",
                        F.when(F.col("reason") == "http_error",
                               F.concat(F.lit("http_error "), F.col("http_status").cast("string")))
                        .otherwise(F.col("reason")).alias("_error")))
    runs = responses.groupBy("run_id").agg(F.min("run_ts").alias("ingestion_timestamp"))
    pairs = (requested_pairs(responses, countries)
             .join(countries, "country_code")
             .join(good, ["run_id", "country_code"], "left")
             .join(last_bad, ["run_id", "country_code"], "left"))
    ok = F.col("_videos").isNotNull()
    failure = F.struct(F.col("country_code"), F.col("country_name"),
                       F.coalesce(F.col("_error"), F.lit("missing")).alias("error"))
    per_run = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("countries_requested"),
        F.count_if(ok).cast("int").alias("countries_successful"),
        F.count_if(~ok).cast("int").alias("countries_failed"),
        F.coalesce(F.sum("_videos"), F.lit(0)).cast("bigint").alias("total_videos"),
        F.array_sort(F.collect_list(F.when(ok, F.col("country_code")))).alias("successful_countries"),
        F.array_sort(F.collect_list(F.when(~ok, failure))).alias("failed_countries"))
    status = (F.when(F.col("countries_failed") == 0, "completed")
              .when(F.col("countries_successful") == 0, "failed").otherwise("partial"))
    return (per_run.join(runs, "run_id")
            .select("run_id", status.alias("status"), "ingestion_timestamp",
                    F.to_date("ingestion_timestamp").alias("ingestion_date"),
                    "countries_requested", "countries_successful", "countries_failed",
                    "total_videos", "successful_countries", "failed_countries"))


def bronze_documents(responses: DataFrame, categories: DataFrame, countries: DataFrame,
                     keep: int = CHART_LENGTH) -> DataFrame:
    """One Bronze document per (country, chart date): metadata plus ranked videos.

    A rerun on the same day replaces the earlier document, so only the
    latest good response per country and date is kept.  A chart without
    items still gets a document with ``video_count`` 0.  The raw item is
    kept whole (unknown fields included) as a variant value.
    """
    good = (good_responses(responses)
            .join(countries, "country_code")
            .withColumn("date", F.to_date("run_ts")))
    latest = Window.partitionBy("country_code", "date").orderBy(
        F.col("run_ts").desc(), F.col("fetched_at").desc(), F.col("response_id").desc())
    chosen = (good.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1)
              .drop("_n").withColumn("_ts_text", iso_utc_text("run_ts")))
    records = (flatten_items(chosen, keep)
               .join(categories, "category_id", "left")
               .withColumn("category_name", F.coalesce("category_name", F.lit(UNKNOWN_CATEGORY))))
    video = F.struct(
        F.col("_ts_text").alias("ingestion_timestamp"), "country_code", "country_name",
        F.lit(CHART_LABEL).alias("chart"), "rank", "video_id", "channel_id", "channel_name",
        "title", "description", "published_at", "category_id", "category_name", "duration",
        "definition", "caption", "view_count", "like_count", "comment_count",
        F.coalesce(F.try_parse_json("item"), F.col("item").cast("variant"))
        .alias("raw_api_response"))
    nested = (records.groupBy("country_code", "date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("_r"), video.alias("_v"))),
                     lambda a, b: F.signum(a["_r"] - b["_r"]).cast("int"))
        .alias("_vs")))
    docs = chosen.select("country_code", "date", "_ts_text").join(
        nested, ["country_code", "date"], "left")
    videos = F.transform(F.coalesce("_vs", F.array().cast(nested.schema["_vs"].dataType)),
                         lambda x: x["_v"])
    metadata = F.struct(
        F.lit(SOURCE_LABEL).alias("source"), F.lit(ENDPOINT_LABEL).alias("endpoint"),
        F.lit(CHART_LABEL).alias("chart"), F.col("country_code"),
        F.col("_ts_text").alias("ingestion_timestamp"),
        F.date_format("date", "yyyy-MM-dd").alias("ingestion_date"),
        F.size(videos).cast("int").alias("video_count"))
    return docs.select(F.col("country_code").alias("country"), "date",
                       F.struct(metadata.alias("metadata"), videos.alias("videos")).alias("document"))
