"""What each document filter adds to the others, in every order of the filters.

A document is described by the set of filters that it fails (its mask).  Spark
counts the documents of each part by mask.  Every mask has one wide integer with
a 64-bit field for each step of each order, 1 where that step removes the
document.  Adding these integers up, as often as their mask occurs, counts all
steps of all orders at once; no field can overflow into the next one.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The filters, in the order of their bits in a mask.
FILTERS = "ABCDE"
_FIELD_BITS = 64
_BLANKS = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at the text alone.

    A: fewer than 200 words; B: fewer than half of the words are distinct;
    C: over 3% of the characters are A-Z; D: any of ``#$%&*|`` occurs.
    """
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    return [n_words < 200, 100 * n_distinct < 50 * n_words,
            100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (lang), mask, good and toxic.

    Besides the filters of ``text_failures``, filter E fails documents whose text
    one with a smaller doc_id has as well.  Copies are counted before they meet,
    so a text that fills much of the table makes no large group.
    """
    text = F.coalesce("text", F.lit(""))
    fails = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.array(*text_failures(text)).alias("fails"))
    mask = sum((F.col("fails")[i].cast("int") * (1 << i) for i in range(1, len(FILTERS) - 1)),
               F.col("fails")[0].cast("int"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    rows = (fails.select("doc_id", "part", "digest", mask.alias("mask"))
            .join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]))
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    last = F.lit(2**63 - 1)  # a document without an id comes after all others
    by_kind = by_id.groupBy(kind).agg(
        F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", last).alias("id"), "n")).alias("first"))
    first_id = F.min("first.id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.id") == first_id, F.col("first.n")).otherwise(0)
    split = by_kind.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").alias("n")),
        F.struct((F.col("mask") + (1 << len(FILTERS) - 1)).alias("mask"),
                 (F.col("n") - F.col("originals")).alias("n")))).alias("x"))
    return (split.groupBy("part", "x.mask", "good", "toxic").agg(F.sum("x.n").alias("n"))
            .where("n > 0"))


def wide_counters(filters: str) -> list[int]:
    """For each mask, the integer whose fields mark the step that removes it in each order."""
    orders = list(permutations(range(len(filters))))
    return [sum(1 << _FIELD_BITS * (len(filters) * i + next(
        step for step, f in enumerate(order) if mask >> f & 1)) for i, order in enumerate(orders))
        if mask else 0 for mask in range(1 << len(filters))]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of ``counts``.

    ``counts``: part, mask, good, toxic, n; a part has at most four rows for each
    mask.  Returns part, filter_order, step (from 1), and numbers of documents:
    kept after the step, removed by it, redundant (fail its filter but were removed
    before), unique_fails (fail its filter alone), good_lost and toxic_lost (removed
    here); shapley adds up what its filter removes over all orders.
    """
    def audit(rows: pa.Table) -> pa.Table:
        wide, size = wide_counters(filters), len(filters)
        orders = ["".join(order) for order in permutations(filters)]
        masks, n = rows.column("mask").to_pylist(), rows.column("n").to_pylist()

        def steps(chosen: list[bool]) -> np.ndarray:
            total = sum(k * wide[mask] for mask, k, c in zip(masks, n, chosen) if c)
            fields = total.to_bytes(len(orders) * size * _FIELD_BITS // 8, "little")
            return np.frombuffer(fields, "<i8").reshape(len(orders), size)

        removed = steps([True] * len(n))
        of_filter = np.array([[filters.index(f) for f in order] for order in orders])
        fails, alone = np.zeros(size, np.int64), np.zeros(size, np.int64)
        fails[of_filter[:, 0]] = removed[:, 0]  # the first step removes all that fail it
        alone[of_filter[:, -1]] = removed[:, -1]  # the last one those that fail nothing else
        shapley = np.array([removed[of_filter == f].sum() for f in range(size)])
        columns = [sum(n) - removed.cumsum(axis=1), removed, fails[of_filter] - removed,
                   alone[of_filter], steps(rows.column("good").to_pylist()),
                   steps(rows.column("toxic").to_pylist()), shapley[of_filter]]
        return pa.Table.from_arrays(
            [pa.array([rows.column("part")[0].as_py()] * removed.size),
             pa.array(np.repeat(orders, size)),
             pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))]
            + [pa.array(c.ravel(), pa.int64()) for c in columns],
            [field.split()[0] for field in RESULT.split(", ")])

    return counts.groupBy("part").applyInArrow(audit, RESULT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` for the filters A to E over ``docs`` (doc_id, text, lang).

    A null text counts as empty and a null lang as the part ``""``; repeated rows
    count as often as they occur.  ``labels``: doc_id, quality, toxic (1: good, toxic).
    """
    return audit_orders(count_failures(docs, labels))
