"""Document quality as perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of characters.  Its
n-gram counts, context totals and continuation counts are joined shard by
shard in Spark.  A document is accepted if its perplexity lies within the range that
trusted documents of its language have: junk is far less predictable than
prose, and repetition far more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.hashtable import HashTable
from trendhouse.llm.sampling import sample_per_group, share
from trendhouse.session import ensure_checkpoint_dir, new_run_folder

#: All code points: what the shortest context leaves over is spread evenly over them.
_ALPHABET = 0x110000
_CHARS_AT_ONCE = 1 << 20
#: Perplexity quantiles are kept for texts of similar length: short ones vary more.
_LENGTH_STEPS = (100, 400, 1600)
_BASE = np.uint64(0xBF58476D1CE4E5B9)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def _hash(size: int, characters: Iterable[np.ndarray]) -> np.ndarray:
    """64-bit hashes of ``size`` n-grams, given their first characters, second ones and so on."""
    out = np.zeros(size, np.uint64)
    for column in characters:
        out = out * _BASE + column
    return out


def _hash_up_to(points: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` characters up to each position in ``ends``."""
    return _hash(len(ends), (points[ends - back] for back in range(n - 1, -1, -1)))


def _hash_column(grams: pa.ChunkedArray, n: int) -> np.ndarray:
    """Hashes of n-grams held as bytes, four for each character."""
    points = np.frombuffer(b"".join(grams.to_pylist()), "<u4").reshape(len(grams), n)
    return _hash(len(grams), points.T)


def _without_first(gram: str, n: int) -> Column:
    return F.substring(gram, 5, 4 * (n - 1))


def _without_last(gram: str, n: int) -> Column:
    return F.substring(gram, 1, 4 * (n - 1))


@dataclass
class CharacterModel:
    """For each order from 1: hashes of n-grams with log probabilities, of contexts with weights.

    Texts start as if after characters U+0000.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        self._tables = None

    def __getstate__(self) -> dict:
        return {"levels": self.levels, "_tables": None}

    @property
    def trained(self) -> bool:
        return len(self.levels[0][0]) > 0

    def log_probabilities(self, text: str) -> Iterator[np.ndarray]:
        """Natural log probabilities of the text's characters, in parts of bounded size."""
        if self._tables is None:
            self._tables = [(HashTable(g, p, np.nan), HashTable(c, w, 0.0))
                            for g, p, c, w in self.levels]
        order = len(self.levels)
        points = np.zeros(order - 1, "<u4")
        for at in range(0, len(text), _CHARS_AT_ONCE):
            before = points[len(points) - order + 1:]
            points = np.concatenate([before, _points(text[at:at + _CHARS_AT_ONCE])])
            out = np.zeros(len(points))
            todo = np.arange(order - 1, len(points))
            for n in range(order, 0, -1):
                seen, weights = self._tables[n - 1]
                found = seen.get(_hash_up_to(points, todo, n))
                known = ~np.isnan(found)
                out[todo[known]] += found[known]
                todo = todo[~known]
                out[todo] += weights.get(_hash_up_to(points, todo - 1, n - 1))
            out[todo] -= math.log(_ALPHABET)
            yield out[order - 1:]

    def perplexity(self, text: str) -> float | None:
        """Per-character perplexity; None for an empty text."""
        if not text:
            return None
        return math.exp(-sum(float(p.sum()) for p in self.log_probabilities(text)) / len(text))


def train_character_model(texts: DataFrame, order: int = 5) -> CharacterModel:
    """Estimate the model from the column text (no nulls) of a bounded sample."""
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.zeros(order - 1, "<u4")
            parts = [np.concatenate([start, _points(t.as_py())]) for t in batch.column(0)]
            ends = np.flatnonzero(np.concatenate([np.arange(len(p)) >= order - 1 for p in parts]))
            points = np.concatenate(parts)
            _, first, n = np.unique(_hash_up_to(points, ends, order),
                                    return_index=True, return_counts=True)
            grams = points[ends[first][:, None] + np.arange(1 - order, 1)]
            packed = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * order), len(grams), [None, pa.py_buffer(grams.tobytes())])
            yield pa.RecordBatch.from_arrays([packed.cast(pa.binary()),
                                              pa.array(n.astype(np.int64))], ["gram", "n"])

    counts = [texts.select("text").mapInArrow(count_grams, "gram binary, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()]
    for n in range(order, 1, -1):  # lower orders count the n-grams that continue into them
        counts.insert(0, counts[0].groupBy(_without_first("gram", n).alias("gram"))
                      .agg(F.count("*").alias("n")).checkpoint())
    levels, lower = [], None
    for n, table in enumerate(counts, 1):
        once, twice, thrice, more = table.agg(*[F.count_if(F.col("n") == i)
                                                for i in (1, 2, 3, 4)]).first()
        y = once / (once + 2 * twice) if once else 0.5
        cuts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) if a and b else 0.5 * k
                for k, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, more))]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        shards = table.withColumn("context", _without_last("gram", n)).withColumn("cut", cut)
        contexts = shards.groupBy("context").agg(F.sum("n").alias("total"),
                                                 (F.sum("cut") / F.sum("n")).alias("weight"))
        shards = shards.join(contexts, "context")
        if lower is None:
            below = F.lit(1 / _ALPHABET)
        else:
            shards = shards.withColumn("lower", _without_first("gram", n)).join(lower, "lower")
            below = F.col("p_lower")
        shards = shards.select("gram", ((F.col("n") - F.col("cut")) / F.col("total")
                                        + F.col("weight") * below).alias("p")).checkpoint()
        lower = shards.select(F.col("gram").alias("lower"), F.col("p").alias("p_lower"))
        seen, context = shards.toArrow(), contexts.select("context", "weight").toArrow()
        levels.append((_hash_column(seen.column(0), n), np.log(seen.column(1).to_numpy()),
                       _hash_column(context.column(0), n - 1),
                       np.log(context.column(1).to_numpy())))
    return CharacterModel(levels)


def _trusted(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select(F.col("doc_id").alias("trusted_id")).distinct()


def _in_first_half() -> Column:
    return share("doc_id", "half") < 0.5


def train_trusted_models(docs: DataFrame, labels: DataFrame,
                         docs_per_language: int = 4000) -> list[CharacterModel]:
    """Models of the documents that ``labels`` (doc_id, quality) gives quality 1.

    Documents are split in halves by their id.  The first model has learned from
    the first half and the second from the other, so that every document can be
    scored by a model that has not seen it: a model predicts what it was fitted
    to far too well.  Both learn from a sample of about ``docs_per_language``
    documents for each lang value.
    """
    known = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"))
             .join(_trusted(labels), F.col("doc_id") == F.col("trusted_id"), "left_semi"))
    chosen = sample_per_group(known, "lang", docs_per_language).select(
        F.col("doc_id").alias("chosen_id")).distinct()
    # The sample's ids are few, whatever the number of documents.
    sample = (docs.select("doc_id", "text")
              .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi")
              .where("text != ''").withColumn("first", _in_first_half()).checkpoint())
    return [train_character_model(sample.where(half)) for half in ("first", "not first")]


def accepted_ranges(scores: DataFrame, labels: DataFrame, tail: float = 0.001) -> DataFrame:
    """The perplexities from quantile ``tail`` to ``1 - tail`` of all trusted documents.

    ``scores`` has doc_id, lang, step (of length) and perplexity of every document.
    Returns of_lang, of_step, low and high for each language and length with
    trusted documents, and with of_lang null for all languages together.

    Few documents show their median, but not yet such quantiles.  So a language's
    own quantiles count by its number of documents, beside those that it would
    have if its documents lay around their median as those of all languages do;
    these count as ``1 / tail`` documents.  The range always holds that between a
    language's own quantiles.
    """
    trusted = (scores.where("perplexity is not null")
               .join(_trusted(labels), F.col("doc_id") == F.col("trusted_id"), "left_semi")
               .select(F.col("step").alias("of_step"), F.coalesce("lang", F.lit("")).alias("of_lang"),
                       "perplexity").checkpoint())

    def quantiles(value: Column, *shares: float) -> Column:
        # The sketch needs bounded memory and misses a rank by a hundredth of the tail at most.
        return F.percentile_approx(value, [*shares], round(100 / tail))

    own = trusted.groupBy("of_lang", "of_step").agg(
        quantiles(F.col("perplexity"), tail, 0.5, 1 - tail).alias("own"), F.count("*").alias("n"))
    around = (trusted.join(F.broadcast(own), ["of_lang", "of_step"]).groupBy("of_step")
              .agg(quantiles(F.col("perplexity") / F.col("own")[1], tail, 1 - tail).alias("around")))

    def end(i: int, j: int, wider: Callable[..., Column]) -> Column:
        ours, expected = F.col("own")[i], F.col("own")[1] * F.col("around")[j]
        both = (F.col("n") * F.log(ours) + F.log(expected) / tail) / (F.col("n") + 1 / tail)
        return wider(ours, F.exp(both))

    every = trusted.groupBy("of_step").agg(
        quantiles(F.col("perplexity"), tail, 1 - tail).alias("ends"))
    return (own.join(around, "of_step")
            .select("of_lang", "of_step", end(0, 0, F.least).alias("low"),
                    end(2, 1, F.greatest).alias("high"))
            .unionByName(every.select(F.lit(None).cast("string").alias("of_lang"), "of_step",
                                      F.col("ends")[0].alias("low"),
                                      F.col("ends")[1].alias("high"))))


def judge_documents(docs: DataFrame, labels: DataFrame,
                    columns: Sequence[str] = ("*",)) -> DataFrame:
    """``columns`` of ``docs`` in a struct named row, with perplexity and accepted.

    ``labels`` (doc_id, quality) tells which documents are trusted.  Each
    language has a range for texts of similar length; where it has no trusted
    document, the range of all languages holds.  Repeated rows are judged alike.
    Without trusted documents to
    learn from and others to compare with, every text that is not empty is
    accepted.  Null and empty texts have no perplexity and are not accepted.
    Documents are scored once and stored with their perplexity, so ``columns``
    should name only what is needed.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    models = train_trusted_models(docs, labels)

    def perplexities(texts: pa.Array, first: pa.Array) -> pa.Array:
        return pa.array([models[half.as_py()].perplexity(text.as_py() or "")
                         for text, half in zip(texts, first)], pa.float64())

    step = sum(F.when(F.length("text") >= n, 1).otherwise(0) for n in _LENGTH_STEPS)
    folder = new_run_folder(spark, "quality")
    # Model 1 has not seen the first half (true), nor model 0 the second (false).
    (docs.select(F.struct(*columns).alias("row"), "doc_id", "lang", step.alias("step"),
                 F.arrow_udf(perplexities, "double")("text", _in_first_half()).alias("perplexity"))
     .write.parquet(folder))
    scored = spark.read.parquet(folder)
    ranges = accepted_ranges(scored.drop("row"), labels).where(
        F.lit(all(model.trained for model in models))).checkpoint()
    own = ranges.where("of_lang is not null")
    shared = ranges.where("of_lang is null").select(
        F.col("of_step").alias("any_step"), F.col("low").alias("any_low"),
        F.col("high").alias("any_high"))
    within = F.col("perplexity").between(F.coalesce("low", "any_low", F.lit(0.0)),
                                         F.coalesce("high", "any_high", F.lit(math.inf)))
    return (scored.join(F.broadcast(own), (F.coalesce("lang", F.lit("")) == F.col("of_lang"))
                        & (F.col("step") == F.col("of_step")), "left")
            .join(F.broadcast(shared), F.col("step") == F.col("any_step"), "left")
            .select("row", "perplexity", F.coalesce(within, F.lit(False)).alias("accepted")))
