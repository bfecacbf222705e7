"""Loading Silver batches into the Gold star schema.

One batch load:

1. checks that Silver has its 19 columns and at least one date;
2. deduplicates the batch;
3. adds unseen videos, categories, countries and dates (stored members are
   neither changed nor rewritten);
4. merges the batch's channel days into the channel history and stages the
   new history;
5. re-resolves the channel key of stored fact rows on other dates whose
   version changed (late or replaced days), and writes the batch's fact
   rows, replacing exactly the loaded dates (a loaded date without rows is
   cleared);
6. publishes the staged channel history.

Every step is idempotent, so a rerun or a restart after a failure ends with
the same tables: stored members are never re-inserted, versions keep their
keys and fact dates are replaced rather than appended.  New channel keys are
logged before any table uses them, so a restart gives the same keys and can
still read fact rows that the stopped load has already re-resolved.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.operators import dimensions as dims
from trendhouse.operators.checks import require_columns
from trendhouse.operators.dedup import dedup_observations
from trendhouse.operators.facts import build_fact_rows, fact_with_natural_keys
from trendhouse.operators.scd2 import (
    DAY_COLUMNS, channel_days, day_version_keys, merge_channel_history,
)
from trendhouse.schemas import FACT_COLUMNS, SILVER_KEY
from trendhouse.sources.store import DIMENSIONS, FACT_TABLE, Staged, Warehouse

# Region label stamped on every country of the country dimension.
DEFAULT_REGION = "MENA"


INSERT_ONLY = ("dim_video", "dim_category", "dim_country", "dim_date")
#: The Silver columns that Gold needs of each row; all others belong to the video.
FACT_INPUT = ["channel_id", "category_id", "view_count", "like_count", "comment_count", "rank",
              "ingestion_timestamp"]
BATCH_COLUMNS = [*FACT_INPUT, "channel_name", "category_name", "country_name"]


def load_dimensions(wh: Warehouse, batch: DataFrame, region: str = DEFAULT_REGION,
                    tables: tuple[str, ...] = INSERT_ONLY) -> None:
    """Add the batch's unseen members to the insert-only dimensions; stored ones aren't rewritten."""
    members = {
        "dim_video": lambda stored: (dims.video_members(dims.first_day_rows(batch, stored)),
                                     "video_id", "video_key"),
        "dim_category": lambda _: (dims.category_members(batch), "category_id", "category_key"),
        "dim_country": lambda _: (dims.country_members(batch, region), "country_code", "country_key"),
    }
    for table in tables:
        stored = wh.read(table)
        if table == "dim_date":
            new = dims.date_members(batch).join(stored.select("full_date"), "full_date", "left_anti")
        else:
            new = dims.new_members(stored, *members[table](stored), wh.highest_key(table))
        wh.add(table, new)


def batch_dates(batch: DataFrame) -> list[dt.date]:
    """Distinct non-NULL dates of a batch (one value per day, a small list)."""
    return sorted(r[0] for r in batch.select("ingestion_date")
                  .filter(F.col("ingestion_date").isNotNull()).distinct().collect())


@dataclass
class StagedHistory:
    """A merged channel history written to staging but not yet published."""

    stored_history: DataFrame
    dates_df: DataFrame
    new_days_batch: DataFrame
    touched: DataFrame
    staged: Staged
    history: DataFrame
    all_days: DataFrame
    first_load: bool
    dates: list


def stage_channel_history(wh: Warehouse, batch: DataFrame, dates: list[dt.date]) -> StagedHistory:
    """Merge the batch's channel days into the stored history and stage the result."""
    spark = wh.spark
    first_load = not wh.has("dim_channel")
    stored_history = wh.read("dim_channel")
    stored_days = wh.read("channel_days")
    given_keys = wh.read_channel_keys()
    dates_df = spark.createDataFrame([(d,) for d in dates], "day date")
    new_days_batch = channel_days(batch).persist()
    merged, touched, cached = merge_channel_history(
        stored_history, stored_days, new_days_batch, dates_df, min(dates), given_keys)
    staged = wh.stage_whole("dim_channel", merged)
    wh.add("channel_keys", staged.rows.join(given_keys, "channel_key", "left_anti"))
    for df in cached:
        if df is not touched:
            df.unpersist()
    # The batch's channel days are cached and computed from the batch, never from
    # the stored table they later replace, so they need no staged copy.
    all_days = (stored_days.join(dates_df, "day", "left_anti").select(*DAY_COLUMNS)
                .unionByName(new_days_batch.select(*DAY_COLUMNS)))
    return StagedHistory(stored_history, dates_df, new_days_batch, touched, staged,
                         staged.rows, all_days, first_load, dates)


def finish_channels_and_fact(wh: Warehouse, batch: DataFrame, dates: list[dt.date],
                             staged: StagedHistory, write_fact: bool = True) -> None:
    """Load the fact dates against the staged history, then publish the history."""
    if write_fact and not staged.first_load:
        # Other dates whose version changed: compare the version valid on each
        # untouched day of a touched channel before and after the merge.
        # Only days on or after a channel's first touched day can change.
        other_days = (staged.all_days.filter(F.col("day") >= F.lit(min(dates)))
                      .join(staged.touched, "channel_id").filter(F.col("day") >= F.col("_m"))
                      .join(staged.dates_df, "day", "left_anti").select("channel_id", "day"))
        before = day_version_keys(other_days, staged.stored_history).select(
            "channel_id", "day", F.col("channel_key").alias("_old"))
        after = day_version_keys(other_days, staged.history).select(
            "channel_id", "day", F.col("channel_key").alias("_new"))
        moved = (before.join(after, ["channel_id", "day"], "full")
                 .filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("day", "_old"))
        keys_in_use = (wh.read_fact().filter(F.col("ingestion_date") >= F.lit(min(dates)))
                       .select(F.col("ingestion_date").alias("day"), F.col("channel_key").alias("_old")))
        changed = sorted(r[0] for r in keys_in_use.join(moved, ["day", "_old"])
                         .select("day").distinct().collect())
        if changed:
            reresolve_channel_keys(wh, staged.history, staged.all_days, changed)
    if write_fact:
        rows = build_fact_rows(batch, wh.read("dim_video"), wh.read("dim_category"),
                               wh.read("dim_country"), staged.history,
                               staged.new_days_batch)
        wh.write(FACT_TABLE, rows, [(d,) for d in dates])
    wh.publish("dim_channel", staged.staged)
    wh.write("channel_days", staged.new_days_batch, [(d,) for d in staged.dates])
    staged.touched.unpersist()
    staged.new_days_batch.unpersist()


def load_channels_and_fact(wh: Warehouse, batch: DataFrame, dates: list[dt.date],
                           write_fact: bool = True) -> None:
    """Merge the batch into the channel history and load the fact dates."""
    finish_channels_and_fact(wh, batch, dates, stage_channel_history(wh, batch, dates), write_fact)


def reresolve_channel_keys(wh: Warehouse, new_history: DataFrame, days: DataFrame,
                           changed: list[dt.date]) -> None:
    """Point stored fact rows of ``changed`` dates at the version now valid.

    Only the listed date partitions are read (partition pruning) and
    replaced, all of them at once.  A row whose channel or version can't be
    found stops the load.
    """
    spark = wh.spark
    changed_df = spark.createDataFrame([(d,) for d in changed], "ingestion_date date")
    stored = wh.read_fact().filter(F.col("ingestion_date").isin(changed))
    mapping = day_version_keys(
        days.join(changed_df.withColumnRenamed("ingestion_date", "day"), "day", "left_semi")
        .select("channel_id", "day"), new_history).select(
        "channel_id", F.col("day").alias("ingestion_date"), F.col("channel_key").alias("_key"))
    lost = F.raise_error(F.concat(F.lit("no channel version for the fact row with channel key "),
                                  F.col("channel_key"))).cast("bigint")
    rows = (stored.join(wh.read_channel_keys().select("channel_key", "channel_id"),
                        "channel_key", "left")
            .join(mapping, ["channel_id", "ingestion_date"], "left")
            .withColumn("channel_key", F.when(F.col("_key").isNull(), lost)
                        .otherwise(F.col("_key")))
            .select(*FACT_COLUMNS))
    wh.write(FACT_TABLE, rows)


def load_gold_batch(wh: Warehouse, silver: DataFrame, region: str = DEFAULT_REGION,
                    dates: list[dt.date] | None = None,
                    arrived: DataFrame | None = None) -> list[dt.date]:
    """Load one Silver batch into Gold; returns the fact dates it replaced.

    If the other rows of ``silver`` were loaded before, ``arrived`` can give
    those that were not; only they are searched for unseen videos.

    ``dates`` defaults to every distinct non-NULL date of the batch; a listed
    date without rows is cleared.  The four insert-only dimensions and the staging of the channel history do
    not depend on each other, so they run as concurrent Spark jobs; the
    fact is loaded once all of them are stored.
    """
    require_columns(silver)
    load_dates = dates or batch_dates(silver)
    if not load_dates:
        raise ValueError("Silver has no row with a non-null ingestion_date")
    videos = silver if arrived is None else arrived
    # The videos' long texts stay out of the batch, which is used many times.
    # It is dealt like the stored videos, which the fact joins without moving it again.
    batch = dedup_observations(silver, BATCH_COLUMNS, reread=True, dealt_by="video_id",
                               parts=wh.buckets("dim_video")).persist()
    try:
        with ThreadPoolExecutor(max_workers=len(INSERT_ONLY) + 1) as pool:
            loads = [pool.submit(load_dimensions, wh, videos if t == "dim_video" else batch, region, (t,))
                     for t in INSERT_ONLY]
            history = pool.submit(stage_channel_history, wh, batch, load_dates)
            for job in loads:
                job.result()
            staged = history.result()
        finish_channels_and_fact(wh, batch, load_dates, staged)
    finally:
        batch.unpersist()
    return load_dates


def load_fact(wh: Warehouse, silver: DataFrame, dates: list[dt.date] | None = None) -> list[dt.date]:
    """Replace the fact rows of ``dates`` from Silver, using the stored dimensions.

    ``dates`` defaults to every distinct non-NULL date of ``silver``.  Only
    rows of the listed dates are resolved; a listed date that resolves to no
    row is cleared, and every other stored date is left untouched.
    """
    load_dates = dates if dates is not None else batch_dates(silver)
    listed = wh.spark.createDataFrame([(d,) for d in load_dates], "ingestion_date date")
    # Dealt by video once, for the deduplication and the join with the video dimension.
    found = (silver.join(F.broadcast(listed), "ingestion_date", "left_semi")
             .dropna(subset=SILVER_KEY))  # rows without a whole key can't enter the fact
    days = found.select("channel_id", F.col("ingestion_date").alias("day")).distinct()
    rows = build_fact_rows(
        dedup_observations(found, FACT_INPUT, reread=True, dealt_by="video_id"), wh.read("dim_video"),
        wh.read("dim_category"), wh.read("dim_country"), wh.read("dim_channel"), days)
    wh.write(FACT_TABLE, rows, [(d,) for d in load_dates])
    return load_dates


def rekeyed_fact_dates(wh: Warehouse, previous_history: DataFrame,
                       loaded: list[dt.date]) -> DataFrame:
    """The stored fact dates whose channel keys the last load changed.

    ``previous_history`` is the channel history before that load, which gave
    the fact rows of the dates ``loaded``.  Returns, for each other date with a
    changed row: ingestion_date, changed_rows, and the number of distinct keys
    that these rows had before and have now.
    """
    rows = (wh.read_fact().filter(~F.col("ingestion_date").isin(loaded))
            .groupBy("channel_key", F.col("ingestion_date").alias("day")).agg(F.count("*").alias("n"))
            .join(wh.read("dim_channel").select("channel_key", "channel_id"), "channel_key"))
    before = day_version_keys(rows, previous_history).withColumnRenamed("channel_key", "old_key")
    return (rows.join(before.select("channel_id", "day", "old_key"), ["channel_id", "day"])
            .filter("channel_key != old_key")
            .groupBy(F.col("day").alias("ingestion_date"))
            .agg(F.sum("n").alias("changed_rows"), F.count_distinct("old_key").alias("old_keys"),
                 F.count_distinct("channel_key").alias("new_keys")))


def gold_natural_view(wh: Warehouse) -> DataFrame:
    """Stored fact rows with natural keys beside their surrogate keys."""
    return fact_with_natural_keys(
        wh.read_fact(), wh.read("dim_video"), wh.read("dim_channel"),
        wh.read("dim_category"), wh.read("dim_country"), wh.read("dim_date"))


def table_counts(wh: Warehouse) -> dict[str, int]:
    """Row count of every stored Gold table."""
    return wh.row_counts(*DIMENSIONS, FACT_TABLE)
