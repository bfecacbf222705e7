"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits link when they differ in at most ``max_bits`` bits.
They are cut into so few segments that one segment of a linked pair differs
in one bit at most.  Every segment is indexed as it is and once for each of
its bits left out; linked fingerprints share an index key, so an equality
join finds them and the full distance confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendhouse.llm.components import connected_components
from trendhouse.llm.selection import keep_rows
from trendhouse.session import ensure_checkpoint_dir

#: Words hashed at a time, which bounds the memory for one long text.
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is set if most shingle hashes have it.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES_AT_ONCE):
        part = words[at:at + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = (zip(*(part[i:] for i in range(shingle_words)))
                    if len(words) > shingle_words else [words])
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint as a long) of every row; a null text is an empty one.

    ``text_key`` is a 64-bit hash of the text as it stands.
    """
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text), text.cast("binary"))
    return rows.mapInArrow(hash_batches, "doc_id long, text_key long, fingerprint long")


def similar_fingerprints(prints: DataFrame, max_bits: int = 3, dense: int = 1024) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct fingerprints in the column fingerprint.  Keys
    shared by up to ``dense`` fingerprints give the pairs within the distance.
    More crowded keys would give too many pairs, so there the segments that
    the key leaves open are indexed by the strings near them: whatever lies
    close to the same string is linked to one of its members.  The links then
    join the same fingerprints into components as all pairs would.
    """
    segments = (max_bits + 2) // 2
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [_signed((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    keys = []
    for low, high, mask in zip(cuts, cuts[1:], masks):
        segment = F.col("fingerprint").bitwiseAND(F.lit(mask))
        keys.append(F.struct(F.lit(-1 - low).alias("open"), segment.alias("value"),
                             F.lit(False).alias("side")))
        for bit in range(low, high):
            one = F.lit(_signed(1 << bit))
            keys.append(F.struct(F.lit(bit).alias("open"),
                                 segment.bitwiseAND(F.lit(~_signed(1 << bit))).alias("value"),
                                 (segment.bitwiseAND(one) != 0).alias("side")))
    shared = Window.partitionBy("open", "value")
    index = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
             .select("fingerprint", "key.*")
             .withColumn("members", F.count("*").over(shared))
             .where("members > 1").checkpoint())

    few = index.where(F.col("members") <= dense)
    left, right = few.alias("l"), few.alias("r")
    # An untouched segment pairs equal ones, smaller with larger; a left-out bit
    # pairs those without it with those that have it, so no pair comes twice.
    pairs = (left.join(right, ["open", "value"])
             .where("(open < 0 and l.fingerprint < r.fingerprint) "
                    "or (open >= 0 and not l.side and r.side)")
             .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")))
    many = index.where(F.col("members") > dense)
    return (pairs.unionByName(_links_of_crowded_keys(many, cuts, max_bits))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def _links_of_crowded_keys(index: DataFrame, cuts: list[int], max_bits: int) -> DataFrame:
    """Links within keys of many fingerprints, in number proportional to these.

    Two fingerprints within ``d`` bits have a string within d // 2 bits of the
    one and (d + 1) // 2 bits of the other.  So each fingerprint is filed under
    the strings around it; where one is within d // 2 bits of a string, all
    others filed there are within d bits of it, and links to it suffice.
    """
    def around(bits: int, reach: int) -> list[int]:
        flips = [0]
        for _ in range(reach):
            flips = sorted({f ^ (1 << b) for f in flips for b in range(bits)} | set(flips))
        return flips

    reach = (max_bits + 1) // 2
    flips = [_signed(f) for f in around(64, reach)]
    filed = (index.select("fingerprint").distinct()
             .select("fingerprint", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near"),
                     (F.bit_count("flip") <= max_bits // 2).alias("close")))
    hubs = (filed.groupBy("near").agg(F.count("*").alias("n"), F.min(
        F.when(F.col("close"), F.col("fingerprint"))).alias("hub"))
        .where("n > 1 and hub is not null"))
    return (filed.join(hubs, "near").where("fingerprint != hub")
            .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b")))


def _signed(value: int) -> int:
    """The signed 64-bit number with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents that chains of similar fingerprints connect.

    Returns a row for each input row: doc_id, fingerprint (16 hex digits),
    component_id, the smallest doc_id that the row's links reach, its own
    included, text_key, a 64-bit hash of the text, and component, a number that
    only the rows of one group share, with or without ids.  Rows of equal
    fingerprints are one node, so copies make no pairs.  Texts without words
    share fingerprint 0.  Rows without a doc_id are linked too; a group that has
    no other rows has no component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(similar_fingerprints(nodes.select("fingerprint"), max_bits))
    grouped = nodes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select(
        "fingerprint", "component_id", "component")
    return (prints.join(of_print, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id", "text_key", "component"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of smallest doc_id.

    Groups are told apart by their texts alone: ids may be null or repeat.
    """
    stays = (near_duplicates(docs, shingle_words, max_bits)
             .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component", "doc_id").agg(F.min("text_key").alias("text_key")))
    return keep_rows(docs, stays, F.xxhash64(F.coalesce("text", F.lit(""))))
