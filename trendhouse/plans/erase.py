"""Erasing a channel from the stored tables, as after a takedown request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.sources.store import DIMENSIONS, FACT_TABLE, Warehouse


def erase_channel(wh: Warehouse, channel_id: str) -> DataFrame:
    """Remove a channel from Silver and Gold; returns each table's rows before and after.

    Silver loses the channel's rows, and those without a channel whose video also
    occurs with it.  The fact and the channel history lose the channel's versions,
    the video dimension every video without a Silver row.  All other rows keep their
    keys, and an erased key is never given again: the log of channel keys keeps the
    key without the channel, and video keys go on after the highest ever given.

    Each table changes at once, and what a step removes doesn't depend on steps
    before it having run just now.  So after a stop, erasing again finishes the work.
    Folders of earlier writes hold the channel until they are deleted.
    """
    tables = ["silver", *DIMENSIONS, FACT_TABLE]
    before = wh.row_counts(*tables)
    own = F.col("channel_id").eqNullSafe(F.lit(channel_id))

    silver = wh.read_stored("silver")
    videos = silver.where(own & F.col("video_id").isNotNull()).select(
        "video_id", F.lit(True).alias("shared")).distinct()
    # Only the few rows without a channel have to meet the channel's videos.
    unnamed = silver.where("channel_id IS NULL").join(videos, "video_id", "left").withColumn(
        "gone", F.col("shared").isNotNull())
    named = silver.where("channel_id IS NOT NULL").withColumn("gone", own)
    wh.drop_rows("silver", named.unionByName(unnamed.drop("shared")), gathered=True)

    versions = wh.read_channel_keys().where(own).select("channel_key", F.lit(True).alias("erased"))
    wh.drop_rows(FACT_TABLE, wh.read_stored(FACT_TABLE).join(F.broadcast(versions), "channel_key", "left")
                 .withColumn("gone", F.col("erased").isNotNull()))
    known = wh.read("silver").select("video_id").distinct().withColumn("known", F.lit(True))
    wh.drop_rows("dim_video", wh.read_stored("dim_video").join(known, "video_id", "left")
                 .withColumn("gone", F.col("known").isNull()))
    for table in ("channel_days", "dim_channel"):
        wh.drop_rows(table, wh.read_stored(table).withColumn("gone", own))
    # Last, because the fact's rows are found by these keys.
    keys = wh.read_stored("channel_keys")
    loads = [(r.load,) for r in keys.where(own).select("load").distinct().collect()]
    if loads:
        wh.write("channel_keys", keys.where(F.col("load").isin([load for load, in loads])).withColumn(
            "channel_id", F.when(~own, F.col("channel_id"))), loads)

    after = wh.row_counts(*tables)
    return wh.spark.createDataFrame([(t, before[t], after[t]) for t in tables],
                                    "table_name string, rows_before long, rows_after long")
