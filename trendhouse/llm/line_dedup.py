"""Removal of lines that many documents share (navigation, licences, boilerplate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Lines are equal when they agree after trimming blanks and lower-casing A-Z."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop every line found in ``min_docs`` documents or more, save in one of them.

    Lines are hashed by their key (two 64-bit hashes, so equal hashes mean
    equal keys); keys shorter than ``min_chars`` characters never count.  A
    shared line stays in the document with the largest doc_id that holds it,
    as often as it stands there.  Only hashes and positions are shuffled until
    the texts are put together again.

    Returns a row for each input row: doc_id, n_lines, n_dropped, text (the
    lines that stay, joined by newlines).  A null or empty text is one empty
    line.  Rows without a doc_id don't count as documents, and lose the lines
    that others share; rows that repeat a doc_id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    row = docs.withColumn("text_hash", F.xxhash64("text"))
    key = F.transform(F.split("text", "\n", -1), line_key)
    hashes = F.transform(key, lambda k: F.when(
        F.length(k) >= min_chars,
        F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    lines = (row.select("doc_id", "text_hash", F.posexplode(hashes).alias("position", "key"))
             .where("key is not null")
             .select("doc_id", "text_hash", "position", "key.h1", "key.h2"))

    # Stored, so that the join below can split the rows of a very common line.
    shared = (lines.groupBy("h1", "h2")
              .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("stays_in"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs").checkpoint())
    dropped = (lines.join(shared, ["h1", "h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("stays_in")))
               .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
               .agg(F.collect_set("position").alias("dropped")))

    split = F.split("text", "\n", -1)
    # Inside a transform, the text is split once and not for every line that stays.
    stays = F.array_except(F.sequence(F.lit(0), F.size(split) - 1),
                           F.coalesce("dropped", F.array().cast("array<int>")))
    return (row.join(dropped, F.col("doc_id").eqNullSafe(F.col("of_doc"))
                     & (F.col("text_hash") == F.col("of_text")), "left")
            .select("doc_id", F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                        F.transform(F.array(split), lambda lines: F.array_join(
                            F.transform(stays, lambda i: F.get(lines, i)), "\n"))[0])
                    .alias("text")))
