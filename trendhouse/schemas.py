"""Declared schemas for every layer; no layer is ever inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(ddl_pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in ddl_pairs])


# Silver: one observation of one video on one country's chart on one day.
SILVER_COLUMNS = [
    "video_id", "channel_id", "channel_name", "title", "description", "published_at",
    "category_id", "category_name", "duration_seconds", "definition", "caption",
    "view_count", "like_count", "comment_count", "country_code", "country_name",
    "rank", "ingestion_timestamp", "ingestion_date",
]
SILVER_SCHEMA = _struct([
    ("video_id", StringType()), ("channel_id", StringType()), ("channel_name", StringType()),
    ("title", StringType()), ("description", StringType()), ("published_at", TimestampType()),
    ("category_id", StringType()), ("category_name", StringType()),
    ("duration_seconds", LongType()), ("definition", StringType()), ("caption", StringType()),
    ("view_count", LongType()), ("like_count", LongType()), ("comment_count", LongType()),
    ("country_code", StringType()), ("country_name", StringType()), ("rank", IntegerType()),
    ("ingestion_timestamp", TimestampType()), ("ingestion_date", DateType()),
])
# Fields of the raw chart items that can be stored beside the Silver columns.
RAW_FIELDS_SCHEMA = _struct([
    ("tags", ArrayType(StringType())), ("default_audio_language", StringType()),
    ("dimension", StringType()), ("licensed_content", BooleanType()),
    ("concurrent_viewers", LongType()),
])
SILVER_KEY = ["video_id", "country_code", "ingestion_date"]
SILVER_PARTITIONS = ["country_code", "ingestion_date"]

# Input tables as landed by the collector.
CHART_COUNTRIES_SCHEMA = _struct([("country_code", StringType()), ("country_name", StringType())])
CATEGORY_ITEMS_SCHEMA = _struct([
    ("item_id", LongType()), ("category_id", StringType()), ("title", StringType()),
    ("assignable", BooleanType()), ("fetched_at", TimestampType()),
])
CHART_RESPONSES_SCHEMA = _struct([
    ("response_id", LongType()), ("run_id", LongType()), ("run_ts", TimestampType()),
    ("country_code", StringType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()),
])
QUARANTINE_SCHEMA = _struct([
    ("run_id", LongType()), ("country_code", StringType()), ("response_id", LongType()),
    ("http_status", IntegerType()), ("reason", StringType()),
])
DAMAGED_FILE_SCHEMA = _struct([("path", StringType()), ("reason", StringType())])
RUN_SUMMARY_SCHEMA = _struct([
    ("run_id", LongType()), ("status", StringType()), ("ingestion_timestamp", TimestampType()),
    ("ingestion_date", DateType()), ("countries_requested", IntegerType()),
    ("countries_successful", IntegerType()), ("countries_failed", IntegerType()),
    ("total_videos", LongType()), ("successful_countries", ArrayType(StringType())),
    ("failed_countries", ArrayType(_struct([
        ("country_code", StringType()), ("country_name", StringType()), ("error", StringType())]))),
])
# What chart counts need of an observation, and what decides between repeats of it.
CHART_ENTRY_SCHEMA = _struct([
    ("video_id", StringType()), ("country_code", StringType()), ("rank", IntegerType()),
    ("ingestion_timestamp", TimestampType()), ("ingestion_date", DateType()),
])
CHART_COUNTS_SCHEMA = _struct([
    ("country_code", StringType()), ("ingestion_date", DateType()), ("entries", LongType()),
    ("distinct_videos", LongType()), ("best_rank", IntegerType()),
])
BRONZE_DOCS_SCHEMA = _struct([
    ("doc_id", LongType()), ("path", StringType()), ("country", StringType()),
    ("date", DateType()), ("document", StringType()),
])

# One item of a chart response: only the fields the pipeline reads.
CHART_ITEM_SCHEMA = _struct([
    ("id", StringType()),
    ("snippet", _struct([
        ("channelId", StringType()), ("channelTitle", StringType()), ("title", StringType()),
        ("description", StringType()), ("publishedAt", StringType()), ("categoryId", StringType()),
    ])),
    ("contentDetails", _struct([
        ("duration", StringType()), ("definition", StringType()), ("caption", StringType()),
    ])),
    ("statistics", _struct([
        ("viewCount", StringType()), ("likeCount", StringType()), ("commentCount", StringType()),
    ])),
])

# Bronze video record: all text except rank; the raw item is kept whole.
BRONZE_TEXT_FIELDS = [
    "ingestion_timestamp", "country_code", "country_name", "chart", "rank", "video_id",
    "channel_id", "channel_name", "title", "description", "published_at", "category_id",
    "category_name", "duration", "definition", "caption", "view_count", "like_count",
    "comment_count",
]
BRONZE_VIDEO_SCHEMA = _struct(
    [(name, IntegerType() if name == "rank" else StringType()) for name in BRONZE_TEXT_FIELDS]
    + [("raw_api_response", StringType())]
)
BRONZE_METADATA_SCHEMA = _struct([
    ("source", StringType()), ("endpoint", StringType()), ("chart", StringType()),
    ("country_code", StringType()), ("ingestion_timestamp", StringType()),
    ("ingestion_date", StringType()), ("video_count", IntegerType()),
])
BRONZE_DOCUMENT_SCHEMA = _struct([
    ("metadata", BRONZE_METADATA_SCHEMA),
    ("videos", ArrayType(BRONZE_VIDEO_SCHEMA)),
])

# Gold star schema.
DIM_VIDEO_SCHEMA = _struct([
    ("video_key", LongType()), ("video_id", StringType()), ("title", StringType()),
    ("description", StringType()), ("published_at", TimestampType()),
    ("duration_seconds", LongType()), ("definition", StringType()), ("caption", StringType()),
])
DIM_CHANNEL_SCHEMA = _struct([
    ("channel_key", LongType()), ("channel_id", StringType()), ("channel_name", StringType()),
    ("valid_from", DateType()), ("valid_to", DateType()), ("is_current", BooleanType()),
])
DIM_CATEGORY_SCHEMA = _struct([
    ("category_key", LongType()), ("category_id", StringType()), ("category_name", StringType()),
])
DIM_COUNTRY_SCHEMA = _struct([
    ("country_key", LongType()), ("country_code", StringType()),
    ("country_name", StringType()), ("region", StringType()),
])
DIM_DATE_SCHEMA = _struct([
    ("full_date", DateType()), ("date_key", IntegerType()), ("day", IntegerType()),
    ("day_name", StringType()), ("week", IntegerType()), ("month", IntegerType()),
    ("month_name", StringType()), ("quarter", IntegerType()), ("year", IntegerType()),
])
FACT_SCHEMA = _struct([
    ("date_key", IntegerType()), ("video_key", LongType()), ("channel_key", LongType()),
    ("category_key", LongType()), ("country_key", LongType()), ("rank", IntegerType()),
    ("view_count", LongType()), ("like_count", LongType()), ("comment_count", LongType()),
    ("ingestion_timestamp", TimestampType()), ("ingestion_date", DateType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_GRAIN = ["date_key", "video_key", "country_key"]

# Per-day channel names kept beside the history so that a late or replayed
# day can rebuild a channel's versions without rereading Silver.
CHANNEL_DAY_SCHEMA = _struct([
    ("channel_id", StringType()), ("day", DateType()), ("channel_name", StringType()),
    ("pick_ts", TimestampType()), ("pick_country", StringType()), ("pick_rank", IntegerType()),
    ("pick_video", StringType()),
])

# Every channel key ever given and the version it was given to, which is known
# by its channel and first day.  Keys stay here when a version vanishes.
CHANNEL_KEY_SCHEMA = _struct([
    ("channel_key", LongType()), ("channel_id", StringType()), ("valid_from", DateType()),
])
