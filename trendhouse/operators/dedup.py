"""Keep one Silver observation per video, country and day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.schemas import SILVER_COLUMNS, SILVER_KEY

#: Keys with undecided ties are marked by their hash, so the marks stay few.
TIE_MARKS = 2**20


def dedup_observations(silver: DataFrame, columns: Iterable[str] = SILVER_COLUMNS,
                       beside: Iterable[str] = (), reread: bool = False,
                       dealt_by: str | None = None, parts: int | None = None) -> DataFrame:
    """One row per (video_id, country_code, ingestion_date), NULL matching NULL.

    The kept row has the latest ``ingestion_timestamp`` (NULL oldest), then
    the lowest rank, then comes first when all columns are compared in table
    order with NULLs first; strings compare by code point.  Exact repeats
    collapse to one.

    Returns the key and ``columns``.  Rows that tie on every column up to the
    last one asked for agree on all of them, so later columns are neither
    compared nor read, and the key alone is a plain ``distinct``.

    ``beside`` names further columns of ``silver`` to return with all Silver
    columns; rows that agree in these are ordered by them.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated rows are dropped map-side and only survivors move.

    With ``reread``, the long texts of ``silver`` are moved only where they
    decide between rows, at the price of reading ``silver`` twice.  Then
    ``dealt_by`` can name the one key column by which rows are shuffled, which
    serves a later join on it, and ``parts`` the number of partitions they are dealt to.
    """
    if reread:
        return _dedup_without_texts(silver, [*columns], [c for c in (parts, dealt_by) if c])
    wanted = {*columns, *SILVER_KEY}
    kept = [c for c in SILVER_COLUMNS if c in wanted] + [*beside]
    if len(kept) == len(SILVER_KEY):
        return silver.select(*kept).distinct()
    compared = [c for c in SILVER_COLUMNS if c not in (*SILVER_KEY, "ingestion_timestamp", "rank")]
    last = max((i for i, c in enumerate(compared, 1) if c in wanted), default=0)
    order = ([F.col("ingestion_timestamp").desc_nulls_last(), F.col("rank").asc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in [*compared[:last], *beside]])
    w = Window.partitionBy(*SILVER_KEY).orderBy(*order)
    return (silver.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1)
            .select(*kept))


def _dedup_without_texts(silver: DataFrame, columns: list[str], dealt: list[int | str]) -> DataFrame:
    """The same rows, with all columns compared only where that can matter.

    Latest time and best rank leave one row for nearly every key, or several
    that agree on ``columns``.  Keys with rows of one time and rank that don't agree
    are picked from whole rows, together with the few that share their mark.
    """
    kept = [c for c in SILVER_COLUMNS if c in {*columns, *SILVER_KEY}]
    newest = Window.partitionBy(*SILVER_KEY).orderBy(F.col("ingestion_timestamp").desc_nulls_last(),
                                                     F.col("rank").asc_nulls_last())
    mark = F.xxhash64(*SILVER_KEY).bitwiseAND(F.lit(TIE_MARKS - 1)).alias("_mark")
    narrow = (silver.select(*dict.fromkeys([*kept, "ingestion_timestamp", "rank"]))
              .repartition(*(dealt or SILVER_KEY)))  # one shuffle for both uses
    best = (narrow.withColumn("_pick", F.rank().over(newest)).filter(F.col("_pick") == 1)
            .select(*kept, mark).distinct())
    # A hash passes over NULLs, so it is told where they are.
    content = F.xxhash64(*kept, *[F.col(c).isNull() for c in kept])
    tied = (narrow.groupBy(*SILVER_KEY, "ingestion_timestamp", "rank")
            .agg(F.min(content).alias("_least"), F.max(content).alias("_most"))
            .filter("_least != _most"))
    undecided = F.broadcast(tied.select(mark).distinct()
                            .withColumn("_again", F.lit(True)))
    again = silver.select("*", mark).join(undecided, "_mark", "left_semi")
    # An outer join stays above the shuffle, so both uses of ``best`` share it.
    return (best.join(undecided, "_mark", "left").filter(F.col("_again").isNull()).select(*kept)
            .unionByName(dedup_observations(again.repartition(*dealt) if dealt else again, columns)))
