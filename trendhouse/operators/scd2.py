"""Type 2 history of channel names.

The history is derived from one chosen name per channel and day (the
"channel days").  In date order a version starts on a channel's first day
and on every day whose name differs from the previous day's, NULL and ""
counting as the same name; A, then B, then A gives three versions.
``valid_to`` is the day before the next version starts, and the open
version is the current one.

A version is identified by (channel_id, valid_from) and keeps its key for
ever.  Merging a batch replaces the channel days of the batch's dates,
rebuilds the versions of every channel those days touch, keeps stored keys
for versions that still exist and numbers the rest after the stored
maximum: versions of known channels first, then new channels, each in
(channel_id, valid_from) order.  Windows run per channel over at most one
row per day, so even the most frequent channel stays a small group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions.columns import names_differ, newest_first
from trendhouse.operators.keys import assign_dense_keys, max_key

DAY_COLUMNS = ["channel_id", "day", "channel_name", "pick_ts", "pick_country",
               "pick_rank", "pick_video"]
HISTORY_COLUMNS = ["channel_key", "channel_id", "channel_name", "valid_from",
                   "valid_to", "is_current"]


def channel_days(silver: DataFrame) -> DataFrame:
    """One name per (channel_id, day) from deduplicated Silver.

    The name is taken from the row with the latest ingestion_timestamp (NULL
    oldest), then the lowest country_code, rank and video_id (NULL last).
    Rows without a channel id or date play no part.
    """
    order = F.struct(newest_first("ingestion_timestamp"), F.col("country_code"),
                     F.col("rank"), F.col("video_id").isNull(), F.col("video_id"))
    value = F.struct(F.col("channel_name"), F.col("ingestion_timestamp").alias("pick_ts"),
                     F.col("country_code").alias("pick_country"),
                     F.col("rank").alias("pick_rank"), F.col("video_id").alias("pick_video"))
    return (silver.filter(F.col("channel_id").isNotNull() & F.col("ingestion_date").isNotNull())
            .groupBy("channel_id", F.col("ingestion_date").alias("day"))
            .agg(F.min_by(value, order).alias("_p"))
            .select("channel_id", "day", "_p.*"))


def versions_from_days(days: DataFrame) -> DataFrame:
    """Versions (channel_id, channel_name, valid_from, valid_to, is_current)."""
    by_day = Window.partitionBy("channel_id").orderBy("day")
    starts = (days.select("channel_id", "day", "channel_name")
              .withColumn("_prev", F.lag("channel_name").over(by_day))
              .withColumn("_first", F.row_number().over(by_day) == 1)
              .filter(F.col("_first") | names_differ("channel_name", "_prev")))
    by_start = Window.partitionBy("channel_id").orderBy("day")
    next_start = F.lead("day").over(by_start)
    return (starts.select(
        "channel_id", "channel_name", F.col("day").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull()))


def merge_channel_history(history: DataFrame, stored_days: DataFrame, batch_days: DataFrame,
                          batch_dates: DataFrame, first_day,
                          given_keys: DataFrame) -> tuple[DataFrame, DataFrame, list]:
    """Merge a batch into the stored history.

    ``given_keys`` (channel_key, channel_id, valid_from) has every key ever
    given.  A version keeps the key of its channel and first day, even if a
    load that stopped has given it; other new versions get keys above all.

    ``batch_dates`` (one column ``day``) lists every date the batch carries
    and ``first_day`` is the earliest of them; stored channel days on those
    dates are replaced by ``batch_days``.

    Only what can change is rebuilt.  For each touched channel let m be its
    earliest touched day and s the start of its last stored version that
    begins before m.  Versions before s are kept as stored; s stays a
    version start with the same name, so the rebuild needs just a seed row
    (s, name) plus the channel's days from m on.  Stored days are read only
    from ``first_day`` on, which prunes the day partitions; a plain daily
    append reads no stored day at all.

    Returns (new history, touched channels with their first touched day
    ``_m``, cached frames to unpersist once the new history is stored).
    """
    later_stored = stored_days.filter(F.col("day") >= F.lit(first_day))
    replaced = later_stored.join(batch_dates, "day", "left_semi")
    touched = (batch_days.select("channel_id", "day")
               .unionByName(replaced.select("channel_id", "day"))
               .groupBy("channel_id").agg(F.min("day").alias("_m"))).persist()
    anchors = (history.join(touched, "channel_id").filter(F.col("valid_from") < F.col("_m"))
               .groupBy("channel_id").agg(F.max_by(F.struct("valid_from", "channel_name"),
                                                   "valid_from").alias("_a"))
               .select("channel_id", F.col("_a.valid_from").alias("_s"),
                       F.col("_a.channel_name").alias("_s_name")))
    later_days = (later_stored.join(batch_dates, "day", "left_anti")
                  .select("channel_id", "day", "channel_name")
                  .unionByName(batch_days.select("channel_id", "day", "channel_name"))
                  .join(touched, "channel_id").filter(F.col("day") >= F.col("_m"))
                  .select("channel_id", "day", "channel_name"))
    seeds = anchors.select("channel_id", F.col("_s").alias("day"), F.col("_s_name").alias("channel_name"))
    rebuilt = versions_from_days(later_days.unionByName(seeds))
    prefix = (history.join(anchors.select("channel_id", "_s"), "channel_id")
              .filter(F.col("valid_from") < F.col("_s")))
    stored_ids = history.select("channel_id").distinct().withColumn("_known", F.lit(True))
    old_keys = given_keys.select("channel_id", "valid_from", "channel_key")
    matched = (rebuilt.join(old_keys, ["channel_id", "valid_from"], "left")
               .join(stored_ids, "channel_id", "left")).persist()
    keep = matched.filter(F.col("channel_key").isNotNull())
    fresh_members = (matched.filter(F.col("channel_key").isNull()).drop("channel_key")
                     .withColumn("_new_channel", F.col("_known").isNull()).persist())
    fresh = assign_dense_keys(fresh_members, ["_new_channel", "channel_id", "valid_from"],
                              "channel_key", max_key(given_keys, "channel_key"))
    untouched = history.join(touched, "channel_id", "left_anti")
    merged = (untouched.select(*HISTORY_COLUMNS)
              .unionByName(prefix.select(*HISTORY_COLUMNS))
              .unionByName(keep.select(*HISTORY_COLUMNS))
              .unionByName(fresh.select(*HISTORY_COLUMNS)))
    return merged, touched, [touched, matched, fresh_members]


def day_version_keys(days: DataFrame, history: DataFrame) -> DataFrame:
    """(channel_id, day) to the key and start of the version valid that day.

    This is the point-in-time join (valid_from <= day <= valid_to, an open
    valid_to matching every later day) evaluated on the compact channel-day
    table: an equi-join on channel_id with the date bounds as a residual
    condition, never a nested loop.
    """
    versions = history.select("channel_id", "channel_key", "valid_from", "valid_to",
                              F.col("channel_name").alias("version_name"))
    valid = ((F.col("valid_from") <= F.col("day"))
             & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    return (days.select("channel_id", "day").join(versions, "channel_id").filter(valid)
            .select("channel_id", "day", "channel_key", "version_name", "valid_from"))


def initial_history(silver_dedup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First channel history from deduplicated Silver: (history, channel days).

    With nothing stored every version is new, so keys simply run 1..n in
    (channel_id, valid_from) order, the order a merge into an empty history
    would give.
    """
    days = channel_days(silver_dedup)
    versions = versions_from_days(days)
    history = assign_dense_keys(versions, ["channel_id", "valid_from"], "channel_key")
    return history.select(*HISTORY_COLUMNS), days


def rename_events(history: DataFrame) -> DataFrame:
    """Every version that is not its channel's first, with the previous name."""
    w = Window.partitionBy("channel_id").orderBy("valid_from")
    return (history.withColumn("old_name", F.lag("channel_name").over(w))
            .withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") > 1)
            .select("channel_id", F.col("valid_from").alias("change_date"), "old_name",
                    F.col("channel_name").alias("new_name")))


def current_names(history: DataFrame) -> DataFrame:
    """Each channel's current version, first start and number of versions."""
    return (history.groupBy("channel_id").agg(
        F.max_by(F.struct("channel_key", "channel_name", "valid_from"),
                 F.col("is_current").cast("int")).alias("_c"),
        F.min("valid_from").alias("first_seen"),
        F.count(F.lit(1)).cast("int").alias("versions"))
        .select("channel_id", F.col("_c.channel_key").alias("channel_key"),
                F.col("_c.channel_name").alias("channel_name"),
                F.col("_c.valid_from").alias("current_since"), "first_seen", "versions"))
