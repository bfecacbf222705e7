"""Invariants of a stored star schema, each reported as a count of violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.schemas import FACT_GRAIN


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations"))


def audit_gold(wh) -> DataFrame:
    """One row per check; every count is 0 on correct Gold.

    Each check is an aggregation or an equi-join on keys; version overlaps
    compare each version only with the next one of the same channel, which
    finds every overlap because overlapping versions are neighbours in
    ``valid_from`` order.
    """
    fact = wh.read_fact()
    video, channel = wh.read("dim_video"), wh.read("dim_channel")
    category, country = wh.read("dim_category"), wh.read("dim_country")
    date = wh.read("dim_date")

    grain = fact.groupBy(*FACT_GRAIN).agg(F.count(F.lit(1)).alias("n"))
    grain_dups = grain.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))

    orphan = (fact
              .join(video.select("video_key", F.lit(1).alias("_v")).distinct(), "video_key", "left")
              .join(channel.select("channel_key", "valid_from", "valid_to",
                                   F.lit(1).alias("_c")).dropDuplicates(["channel_key"]),
                    "channel_key", "left")
              .join(category.select("category_key", F.lit(1).alias("_k")).distinct(), "category_key", "left")
              .join(country.select("country_key", F.lit(1).alias("_n")).distinct(), "country_key", "left")
              .join(date.select("date_key", F.lit(1).alias("_d")).distinct(), "date_key", "left"))
    orphans = _count(orphan.filter(F.col("_v").isNull() | F.col("_c").isNull() | F.col("_k").isNull()
                                   | F.col("_n").isNull() | F.col("_d").isNull()))
    mismatch = _count(orphan.filter(F.col("_c").isNotNull() & (
        (F.col("ingestion_date") < F.col("valid_from"))
        | (F.col("valid_to").isNotNull() & (F.col("ingestion_date") > F.col("valid_to"))))))

    current = channel.groupBy("channel_id").agg(F.count_if("is_current").alias("c"))
    multiple = _count(current.filter(F.col("c") > 1))
    none = _count(current.filter(F.col("c") == 0))

    # Every version overlaps those still open when it starts.  An end counts from the
    # next day on, so it comes before a start on that day.
    sound = channel.filter("valid_to is null or valid_to >= valid_from")
    events = (sound.select("channel_id", F.col("valid_from").alias("day"), F.lit(1).alias("step"))
              .unionByName(sound.filter("valid_to is not null").select(
                  "channel_id", F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("step"))))
    earlier = (Window.partitionBy("channel_id").orderBy("day", "step")
               .rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (events.withColumn("open", F.coalesce(F.sum("step").over(earlier), F.lit(0)))
                .filter("step = 1").agg(F.coalesce(F.sum("open"), F.lit(0)).alias("violations")))

    dup_keys = None
    for table, key in [(video, "video_key"), (channel, "channel_key"), (category, "category_key"),
                       (country, "country_key"), (date, "date_key")]:
        d = (table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")))
        dup_keys = d if dup_keys is None else dup_keys.unionByName(d)
    dup_keys = dup_keys.agg(F.sum("violations").alias("violations"))

    checks = [("fact_grain_duplicates", grain_dups), ("fact_orphan_keys", orphans),
              ("channel_multiple_current", multiple), ("channel_no_current", none),
              ("channel_overlaps", overlaps), ("fact_version_mismatch", mismatch),
              ("dimension_duplicate_keys", dup_keys)]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"),
                        F.col("violations").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out
