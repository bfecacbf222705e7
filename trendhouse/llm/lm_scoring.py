"""Scores of documents under a language model of the corpus itself.

Documents are encoded in blocks that number their own words.  Each block sends
its distinct words, word pairs and triples, with their training counts, to
shards; a shard adds the counts up, builds a trie of them and answers with what
the block needs to score its documents.  So every distinct sequence of a block
travels once, a common one weighs no more than a rare one, and no machine ever
holds the whole model.  The number of shards grows with the corpus and has no
effect on the scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm.ngram_trie import TrieLevel, quantise, restore
from trendhouse.session import ensure_checkpoint_dir

_BLOCK_TOKENS = 1_500_000
#: A word with this share of the tokens or more has its pairs spread over several shards.
_BUSY = 0.001
#: The end of a text; it also stands before the first word.
_END = b""


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers; equal bytes of all numbers stand together."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``_pack`` has packed."""
    if not size:
        return np.empty(0, np.int64)
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<i8").ravel()


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as token numbers and a table of the block's words."""
    def block(ids: list, trains: list, texts: list[np.ndarray], words: dict) -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        sizes = [len(t) for t in texts]
        counts = np.bincount(tokens, np.repeat(trains, sizes), len(words)).astype(np.int64)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        busy = np.flatnonzero(counts >= _BUSY * len(tokens))
        values = [[ids], [trains], [sizes],
                  [_pack(tokens)], [hashes.tobytes()], [_pack(counts)],
                  [int(counts.sum())], [hashes[busy].view(np.int64)], [counts[busy]]]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(values, _BLOCK.types)], _BLOCK.names)

    def start() -> tuple:
        words: dict[bytes, int] = defaultdict(count().__next__)
        words[_END]
        return [], [], [], words, 0

    ids, trains, texts, words, held = start()
    for batch in batches:
        for doc_id, train, text in zip(*batch.columns):
            doc_id, train, found = doc_id.as_py(), train.as_py(), text.as_py().lower().split()
            found.append(_END)
            ids.append(doc_id)
            trains.append(train)
            texts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
            held += len(found)
            if held >= _BLOCK_TOKENS:
                yield block(ids, trains, texts, words)
                ids, trains, texts, words, held = start()
    if ids:
        yield block(ids, trains, texts, words)


_BLOCK = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("trains", pa.list_(pa.bool_())),
    ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()), ("words", pa.binary()),
    ("counts", pa.binary()), ("train_tokens", pa.int64()), ("busy", pa.list_(pa.int64())),
    ("busy_counts", pa.list_(pa.int64()))])
_BLOCK_DDL = ("doc_ids array<long>, trains array<boolean>, sizes array<long>, tokens binary, "
              "words binary, counts binary, train_tokens long, busy array<long>, "
              "busy_counts array<long>")


def _shorten(hashes: np.ndarray, width: int) -> bytes:
    """The low bytes of each hash: enough to tell the followers of one context apart."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _lengthen(short: bytes, width: int) -> np.ndarray:
    """The numbers that ``_shorten`` has left."""
    out = np.zeros((len(short) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(short, np.uint8).reshape(-1, width)
    return out.view(np.int64).ravel()


#: Bytes kept of the hash of a pair's second word and of a triple's third.
_SECOND, _THIRD = 5, 4


def _home(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each word and of the pairs and triples that begin with it."""
    return (words >> np.uint64(32)).astype(np.int64) % shards


class _Grams:
    """The words, pairs and triples of a block in the order in which the shards see them.

    ``contexts`` are words, ``seconds`` the words that follow them and ``thirds``
    the words that follow those pairs; ``pairs`` and ``triples`` say how many
    follow each.  The pairs of a very frequent word are spread over several
    shards, and the word itself is then sent to all of them.
    """

    def __init__(self, row: dict, shards: int, spread: dict[int, int]) -> None:
        self.words, self.sizes = np.frombuffer(row["words"], np.uint64), np.array(row["sizes"])
        self.tokens = _unpack(row["tokens"], int(self.sizes.sum()))
        self.starts = np.cumsum(self.sizes) - self.sizes
        trained = np.repeat(row["trains"], self.sizes)
        self._number_pairs(trained, shards, spread)
        self._number_triples(trained)

    def _number_pairs(self, trained: np.ndarray, shards: int, spread: dict[int, int]) -> None:
        size = len(self.words)
        home, ways = _home(self.words, shards), np.ones(size, np.int64)
        places = [home * size + np.arange(size)]
        for i in np.flatnonzero(np.isin(self.words, np.array(list(spread), np.uint64))).tolist():
            ways[i] = spread[int(self.words[i])]
            places.append((home[i] + np.arange(ways[i])) % shards * size + i)
        places = np.unique(np.concatenate(places))
        self.shard, self.contexts = np.divmod(places, size)

        codes = np.roll(self.tokens, 1)  # the end of one text stands before the next
        codes *= size
        codes += self.tokens
        codes, of_token = np.unique(codes, return_inverse=True)
        context, second = np.divmod(codes, size)
        part = (self.words[second] >> np.uint64(40)).astype(np.int64) % ways[context]
        place = (home[context] + part) % shards * size + context
        order = np.argsort(place, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.pair_at, self.seconds = rank[of_token], second[order]
        self.pair_counts = np.bincount(self.pair_at, trained, len(order))
        self.pairs = np.bincount(np.searchsorted(places, place), minlength=len(places))

    def _number_triples(self, trained: np.ndarray) -> None:
        # The first word of a text has only the end of another before it.
        self.later = np.delete(np.arange(len(self.tokens)), self.starts)
        codes = self.pair_at[self.later - 1]
        codes *= len(self.words)
        codes += self.tokens[self.later]
        codes, self.triple_at = np.unique(codes, return_inverse=True)
        pair, self.thirds = np.divmod(codes, len(self.words))
        self.triple_counts = np.bincount(self.triple_at, trained[self.later], len(codes))
        self.triples = np.bincount(pair, minlength=len(self.seconds))

    def parts(self) -> Iterator[tuple[int, slice, slice, slice]]:
        """For each shard, its contexts, pairs and triples."""
        pairs, triples = (np.append(0, np.cumsum(n)) for n in (self.pairs, self.triples))
        shards, first = np.unique(self.shard, return_index=True)
        for shard, a, b in zip(shards.tolist(), first, np.append(first[1:], len(self.shard))):
            c, d = pairs[a], pairs[b]
            yield shard, slice(a, b), slice(c, d), slice(triples[c], triples[d])


_MESSAGE = ["shard", "block", "contexts", "counts", "pairs", "seconds", "pair_counts", "triples",
            "thirds", "triple_counts"]
_ANSWER = ["counts", "reserves", "pair_codes", "pair_reserves", "triple_codes"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: batch.column(n)[i].as_py() for n in batch.schema.names}


def _ask(shards: int, spread: dict[int, int]):
    """Messages of a block to the shards."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = _Grams(row, shards, spread)
            counts = _unpack(row["counts"], len(grams.words))
            for shard, words, pairs, triples in grams.parts():
                contexts = grams.contexts[words]
                parts = [grams.words[contexts].tobytes(), _pack(counts[contexts]),
                         _pack(grams.pairs[words]),
                         _shorten(grams.words[grams.seconds[pairs]], _SECOND),
                         _pack(grams.pair_counts[pairs]), _pack(grams.triples[pairs]),
                         _shorten(grams.words[grams.thirds[triples]], _THIRD),
                         _pack(grams.triple_counts[triples])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([row["block"]], pa.int64()),
                     *(pa.array([p], pa.binary()) for p in parts)], _MESSAGE)

    return ask, "shard int, block long, " + ", ".join(f"{n} binary" for n in _MESSAGE[2:])


def _level(parents: np.ndarray, words: np.ndarray, counts: np.ndarray, width: int,
           totals: np.ndarray) -> tuple[TrieLevel, np.ndarray]:
    """A level of the trie from the followers that all messages name, and its counts."""
    seen = counts > 0
    keys, back = np.unique(parents[seen] << 8 * width | words[seen], return_inverse=True)
    sums = np.bincount(back, counts[seen], len(keys)).astype(np.int64)
    level = TrieLevel(keys >> 8 * width, keys & ((1 << 8 * width) - 1), sums, totals)
    return level, sums


def _answer(shards: int):
    """Add up a shard's counts and answer each of its messages."""
    def answer(messages: pa.Table) -> pa.Table:
        rows = list(_rows(messages.to_batches()))
        for row in rows:
            row["contexts"] = np.frombuffer(row["contexts"], np.uint64)
            row["seconds"] = _lengthen(row["seconds"], _SECOND)
            row["thirds"] = _lengthen(row["thirds"], _THIRD)
            for of, names in (("contexts", ("counts", "pairs")),
                              ("seconds", ("pair_counts", "triples")),
                              ("thirds", ("triple_counts",))):
                row |= {n: _unpack(row[n], len(row[of])) for n in names}

        def all_(name: str) -> np.ndarray:
            return np.concatenate([row[name] for row in rows])

        known, context = np.unique(all_("contexts"), return_inverse=True)
        totals = np.bincount(context, all_("counts")).astype(np.int64)
        seconds, pair_totals = _level(np.repeat(context, all_("pairs")), all_("seconds"),
                                      all_("pair_counts"), _SECOND, totals)
        for row in rows:
            row["context"] = np.searchsorted(known, row["contexts"])
            row["pair"] = seconds.find(row["context"], row["pairs"], row["seconds"])
        thirds, _ = _level(np.repeat(all_("pair"), all_("triples")), all_("thirds"),
                           all_("triple_counts"), _THIRD, pair_totals)
        # A pair that was never seen leaves everything to the shorter context.
        left = np.append(quantise(thirds.reserves / pair_totals), quantise(np.ones(1)))

        def packed(codes: np.ndarray) -> bytes:
            return pa.compress(codes.tobytes(), "zstd", asbytes=True)

        answers = [
            [_pack(totals[row["context"]]) for row in rows],
            [_pack(4 * seconds.reserves[row["context"]]) for row in rows],
            [packed(seconds.codes(row["pair"])) for row in rows],
            [packed(left[row["pair"]]) for row in rows],
            [packed(thirds.codes(thirds.find(row["pair"], row["triples"], row["thirds"])))
             for row in rows]]
        own = _home(known, shards) == rows[0]["shard"]
        return pa.table({
            "shard": messages.column("shard"), "block": messages.column("block"),
            **{n: pa.array(a, pa.binary()) for n, a in zip(_ANSWER, answers)},
            "types": pa.array([int((own & (totals > 0)).sum())] + [0] * (len(rows) - 1),
                              pa.int64())})

    return answer, ("shard int, block long, " + ", ".join(f"{n} binary" for n in _ANSWER)
                    + ", types long")


def _score(shards: int, spread: dict[int, int], train_tokens: int, types: int):
    """Scores of a block's documents from the answers of all shards."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = _Grams(row, shards, spread)
            answers = {a["shard"]: a for a in row["answers"]}
            counts, reserve = np.zeros((2, len(grams.words)))
            pair, left = np.zeros((2, len(grams.seconds)), np.uint8)
            triple = np.zeros(len(grams.thirds), np.uint8)
            for shard, words, pairs, triples in grams.parts():
                found, contexts = answers[shard], grams.contexts[words]
                counts[contexts] = _unpack(found["counts"], len(contexts))
                reserve[contexts] += _unpack(found["reserves"], len(contexts)) / 4
                for codes, part, name in ((pair, pairs, "pair_codes"),
                                          (left, pairs, "pair_reserves"),
                                          (triple, triples, "triple_codes")):
                    if size := part.stop - part.start:
                        codes[part] = np.frombuffer(pa.decompress(
                            found[name], int(size), "zstd", asbytes=True), np.uint8)

            base = (counts + 0.1) / (train_tokens + 0.1 * (types + 1))
            reserve = np.where(counts > 0, reserve / np.maximum(counts, 1), 1)
            chance = (restore(pair)
                      + np.repeat(reserve[grams.contexts], grams.pairs) * base[grams.seconds])
            chance = chance[grams.pair_at]
            chance[grams.later] = (restore(triple)[grams.triple_at] + chance[grams.later]
                                   * restore(left)[grams.pair_at[grams.later - 1]])
            per_doc = [np.add.reduceat(v, grams.starts) for v in (
                (counts > 0).astype(np.int64)[grams.tokens], np.log10(base)[grams.tokens],
                np.minimum(np.log10(chance), 0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()),
                 pa.array([not t for t in row["trains"]], pa.bool_()),
                 pa.array(grams.sizes, pa.int64()), *map(pa.array, per_doc)],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score, ("doc_id long, held_out boolean, n_tokens long, n_known long, "
                   "base_score double, score double")


@contextmanager
def _free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this, shuffle files are deleted as soon as the result they serve is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score_documents(docs: DataFrame, trains: Column) -> DataFrame:
    """Base-10 log probabilities of whole texts under a model of the rows chosen by ``trains``.

    A-Z are lower-cased; tokens are the words between ASCII white space and one
    end for each text.  Returns a row for each input row: doc_id, held_out
    (not trained on), n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (the words alone, add-0.1 smoothed) and score
    (triples interpolated with pairs, and pairs with words, by the discounts of
    ``ngram_trie``; the first word of a text has no triple).  A null text is an
    empty one, a null ``trains`` is false; repeated rows count and are scored
    each time.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(trains, F.lit(False)),
                       F.coalesce("text", F.lit("")).cast("binary"))
    blocks = (rows.mapInArrow(_encode_blocks, _BLOCK_DDL)
              .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    tokens, size = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.count("*")).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // 2)
    # At most 1 / _BUSY words have that share of all tokens.
    busy = (blocks.select(F.explode(F.arrays_zip("busy", "busy_counts")).alias("b"))
            .groupBy("b.busy").agg(F.sum("b.busy_counts").alias("n"))
            .where(F.col("n") >= _BUSY * tokens).collect())
    spread = {r["busy"] % (1 << 64): min(shards, 1 + int(4 * shards * r["n"] / tokens))
              for r in busy}

    ask, message = _ask(shards, spread)
    answer, reply = _answer(shards)
    with _free_shuffles(spark):
        answers = (blocks.select("block", "tokens", "sizes", "trains", "words", "counts")
                   .mapInArrow(ask, message).groupBy("shard").applyInArrow(answer, reply)
                   .checkpoint())
    types = answers.agg(F.sum("types")).first()[0] or 0
    score, result = _score(shards, spread, tokens, types)
    replies = answers.groupBy("block").agg(F.collect_list(
        F.struct("shard", *_ANSWER)).alias("answers"))
    return (blocks.select("block", "doc_ids", "trains", "sizes", "tokens", "words")
            .join(replies, "block").mapInArrow(score, result)
            .withColumn("train_tokens", F.lit(tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                    "score"))
