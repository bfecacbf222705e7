"""Exact deduplication that no group of copies can slow down.

A Misra-Gries summary of the text digests finds every digest that may hold a
noticeable share of the rows.  Their exact counts confirm the frequent ones,
whose surviving rows are broadcast, so their copies are marked where they are
read.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendhouse.llm.selection import keep_rows
from trendhouse.session import ensure_checkpoint_dir


def misra_gries(counts: Counter, capacity: int) -> Counter:
    """Shrink counts to at most ``capacity`` keys, each too low by the same bounded amount.

    Of n counted rows, no key's count falls by more than n / (capacity + 1).
    """
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, share: int) -> DataFrame:
    """Digests that hold at least 1/``share`` of the rows, with their count and largest doc_id.

    At most ``share`` rows come out, however many rows there are.
    """
    capacity = 2 * share

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: Counter = Counter()
        for batch in batches:
            for found in batch.column(0).value_counts().to_pylist():
                summary[found["values"]] += found["counts"]
            summary = misra_gries(summary, capacity)
        yield pa.RecordBatch.from_arrays(
            [pa.array(summary.keys(), pa.binary()), pa.array(summary.values(), pa.int64())],
            ["digest", "n"])

    rows = digests.count()
    # A summary's count is too low by n / (capacity + 1) at most, so a digest with
    # rows / share rows keeps over half of them, which fewer than 2 * share can have.
    candidates = (digests.select("digest").mapInArrow(summarise, "digest binary, n long")
                  .groupBy("digest").agg(F.sum("n").alias("n"))
                  .where(F.col("n") * 2 * share >= rows).select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
            .where(F.col("n") * share >= rows))


def find_copies(docs: DataFrame, share: int = 1000) -> DataFrame:
    """Group identical texts and choose the row that stays.

    Returns a row for each input row: doc_id, keep_id (the largest doc_id of
    the same text), group_size, kept, text_sha256.  A null text equals an
    empty one.  Rows that repeat doc_id and text count in group_size; one of
    them is kept.  Rows without a doc_id rank last; if a text has no other,
    keep_id is null and one of them is kept.  Digests with 1/``share`` of
    the rows or more are resolved by broadcast (at most ``share`` of them).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    digests = docs.select(F.col("doc_id").cast("long"),
                          F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    winners = frequent_digests(digests, share).checkpoint()
    # Of repeated rows with the winning doc_id, the first one stays.
    keepers = (digests.join(F.broadcast(winners), "digest")
               .where(F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy("digest", "n", "last").agg(F.min("row").alias("keep_row")))
    marked = digests.join(F.broadcast(keepers), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (marked.where("keep_row is null").select("doc_id", "digest", "row")
            .withColumn("n", F.count("*").over(same))
            .withColumn("best", F.max(F.struct("doc_id", (-F.col("row")).alias("first"))).over(same))
            .select("doc_id", "digest", "row", "n", F.col("best.doc_id").alias("last"),
                    (-F.col("best.first")).alias("keep_row")))
    columns = ["doc_id", "digest", "row", "n", "last", "keep_row"]
    return (marked.where("keep_row is not null").select(columns).unionByName(rest)
            .select("doc_id", F.col("last").alias("keep_id"), F.col("n").alias("group_size"),
                    (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, share: int = 1000) -> DataFrame:
    """``docs`` with one document of each group of identical texts, the one of largest doc_id."""
    stays = find_copies(docs, share).where("kept").select("doc_id", F.col("text_sha256")
                                                          .alias("text_key"))
    return keep_rows(docs, stays, F.sha2(F.coalesce("text", F.lit("")), 256))
