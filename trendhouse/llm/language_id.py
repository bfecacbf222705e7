"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one filter whose every slot is a bitmask, one bit for each
language.  The slots of an n-gram, combined with AND, name all languages that
use it.  A text's language is the one with most of its n-grams, after the
share that the filter finds by chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.sampling import sample_per_group
from trendhouse.session import new_run_folder

NGRAM = 4
_HASHES = 3
#: Characters looked up at a time, which bounds the memory for one long text.
_CHARS_AT_ONCE = 1 << 20
_SPACE = np.uint64(32)


def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, a space if not."""
    points = np.arange(0x110000, dtype=np.uint64)
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, _SPACE)


_LETTERS: list[np.ndarray] = []


def ngrams(text: str) -> np.ndarray:
    """64-bit hashes of the n-grams of a text's letters, none without a letter.

    Everything but letters counts as blank.
    """
    if not _LETTERS:
        _LETTERS.append(_letters())
    raw = text.lower().encode("utf-32-le", "replace")
    points = _LETTERS[0][np.frombuffer(raw, "<u4")]
    if not (points != _SPACE).any():
        return np.empty(0, np.uint64)
    points = points[np.r_[True, (points[1:] != _SPACE) | (points[:-1] != _SPACE)]]
    points = np.concatenate([[_SPACE], points, [_SPACE] * (NGRAM - 1)]).astype(np.uint64)
    grams = np.zeros(len(points) - NGRAM + 1, np.uint64)
    for i in range(NGRAM):
        grams = grams * np.uint64(0x100000001B3) + points[i:len(grams) + i]
    return grams * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageFilter:
    """Languages and, for each slot of the Bloom filter, the bitmask of languages set there."""

    languages: list[str]
    slots: np.ndarray  # (slots, words): 64 languages to a word
    chance: np.ndarray  # for each language, the share of unknown n-grams that it seems to use

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """``owners``: the position in ``languages`` of the language that uses each n-gram."""
        bits = max(10, int(8 * len(grams)).bit_length())
        slots = np.zeros((1 << bits, (len(languages) + 63) // 64 or 1), np.uint64)
        for at in cls._places(grams, bits):
            np.bitwise_or.at(slots, (at, owners // 64),
                             np.uint64(1) << (owners % 64).astype(np.uint64))
        return cls(languages, slots, (_popcounts(slots, len(languages)) / len(slots)) ** _HASHES)

    @staticmethod
    def _places(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
        for i in range(_HASHES):
            mixed = (grams ^ (grams >> np.uint64(29 + i))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * i)
            yield (mixed >> np.uint64(64 - bits)).astype(np.int64)

    def scores(self, text: str) -> np.ndarray | None:
        """For each language, the share of the text's n-grams that it uses; None without letters."""
        bits, hits, total = len(self.slots).bit_length() - 1, 0, 0
        for at in range(0, len(text), _CHARS_AT_ONCE):
            grams, masks = ngrams(text[at:at + _CHARS_AT_ONCE]), None
            for places in self._places(grams, bits):
                found = self.slots[places]
                masks = found if masks is None else masks & found
            hits = hits + _popcounts(masks, len(self.languages))
            total += len(grams)
        return np.clip((hits / total - self.chance) / (1 - self.chance), 0, 1) if total else None


def _popcounts(masks: np.ndarray, languages: int) -> np.ndarray:
    """How many of the bitmasks name each language."""
    return np.array([np.count_nonzero(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1))
                     for i in range(languages)], float)


def train_language_filter(docs: DataFrame, docs_per_language: int = 3000,
                          min_share: float = 0.01) -> LanguageFilter:
    """Learn the n-grams of each language from text and lang of labelled documents.

    Uses a sample of about ``docs_per_language`` documents for each lang value
    (all, if there are fewer); rows without text or lang teach nothing.  An
    n-gram belongs to a language if at least ``min_share`` of its sampled
    documents use it, so the filter's size depends on the length of documents
    and not on their number.
    """
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(np.unique(ngrams(text)))
            for lang, parts in found.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                     pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sample = sample_per_group(labelled, "lang", docs_per_language).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter.build([], np.empty(0, np.uint64), np.empty(0, np.int64))
    least = F.element_at(F.create_map(*[x for lang in languages for x in (
        F.lit(lang), F.lit(max(1.0, min_share * sizes[lang])))]), F.col("lang"))
    used = (sample.mapInArrow(count_grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("lang", "gram").toArrow())
    number = {lang: i for i, lang in enumerate(languages)}
    owners = np.array([number[x] for x in used.column("lang").to_pylist()], np.int64)
    return LanguageFilter.build(languages, used.column("gram").to_numpy().view(np.uint64), owners)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """All columns of ``docs`` in a struct named row, with lang_pred and score.

    ``score`` is the share of the text's n-grams that the language uses, from
    0 to 1.  A text that is null or has no letter is ``und`` with score 0, as
    is every text if the model has learned nothing.
    """
    return docs.select(F.struct("*").alias("row"), _predict(model)(F.col("text")).alias("found")
                       ).select("row", "found.lang_pred", "found.score")


def drop_unknown_languages(docs: DataFrame, tail: float = 0.001) -> DataFrame:
    """``docs`` without those in none of the languages that ``lang`` names.

    A document stays if its score is one that labelled documents of that
    language have, all but the lowest share ``tail`` of them.  Without any labelled
    text nothing is known about languages, and all stay.  Null texts and those without a
    letter go otherwise; repeated rows share their fate.  Documents are scored once and
    stored with their score.
    """
    spark = docs.sparkSession
    model = train_language_filter(docs)
    if not model.languages:
        return docs
    folder = new_run_folder(spark, "language")
    identify_languages(docs, model).write.parquet(folder)
    found = spark.read.parquet(folder).where("lang_pred != 'und'")
    # The sketch needs bounded memory and misses a rank by a hundredth of the tail at most.
    least = (found.where("row.lang = lang_pred").groupBy(F.col("lang_pred").alias("of_lang"))
             .agg(F.percentile_approx("score", tail, round(100 / tail)).alias("least")))
    return (found.join(F.broadcast(least), F.col("lang_pred") == F.col("of_lang"))
            .where("score >= least").select("row.*"))


def _predict(model: LanguageFilter):
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = model.scores(text.as_py() or "") if model.languages else None
            best = 0 if found is None else int(found.argmax())
            out.append({"lang_pred": "und", "score": 0.0} if found is None else
                       {"lang_pred": model.languages[best], "score": float(found[best])})
        return pa.array(out, kind)

    return F.arrow_udf(predict, "lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of a row's id falls in the part that training must not see."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part
