"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words.  Nearly all windows of a corpus
occur once, so a count-min sketch tells first which ones may occur again:

1. Documents are stored in blocks of bounded size.  A window is counted by its
   anchor, the part of half its length with the lowest hash.  Equal windows have
   equal anchors, and neighbours mostly share theirs, so there are few to count.
2. Each block sends the cells of its anchors to the shards of the sketch; a shard
   adds up how many blocks use each cell and tells every block which of its cells
   others use too.
3. Only windows whose cells are all shared are grouped exactly.  A sketch never
   counts too low, so no repeated window is lost.

The sketch grows with the corpus and so keeps its accuracy, while a shard's size
is fixed.  A block sends a window once, however often it occurs there, so even a
passage in every document has at most one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendhouse.session import ensure_checkpoint_dir

_BLOCK_BYTES = 3 << 20
#: Bytes of text for each cell of a sketch row; an anchor of common prose has over 80.
_BYTES_PER_CELL = 8
#: Rows of the sketch; each uses its own hash.
_ROWS = 2
#: Odd bases of the two rolling hashes, and what each byte adds to them.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, (_ROWS, 256), np.uint64)
#: Documents without an id come after all others.
_NO_ID = 2**63 - 1


def _store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents into blocks, in ascending order of their ids.

    A block's text has a line for each document, with single spaces between words.
    """
    def block(docs: list[tuple]) -> pa.RecordBatch:
        docs.sort(key=lambda doc: _NO_ID if doc[0] is None else doc[0])
        text = b"\n".join([text for _, text in docs])
        return pa.RecordBatch.from_arrays(
            [pa.array([[i for i, _ in docs]], pa.list_(pa.int64())), pa.array([len(text)], pa.int64()),
             pa.array([codec.compress(text, asbytes=True)], pa.binary())],
            ["ids", "size", "text"])

    codec = pa.Codec("zstd", compression_level=6)  # blocks are shuffled twice
    docs, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            docs.append((doc_id, b" ".join(text.split())))
            size += len(text) + 64
            if size >= _BLOCK_BYTES:
                yield block(docs)
                docs, size = [], 0
    if docs:
        yield block(docs)


class _Block:
    """A block's documents, and the hashes of their windows of words."""

    def __init__(self, ids: list, size: int, text: bytes, width: int) -> None:
        self.ids = ids
        #: Ids to compare by.
        self.ranks = np.array([_NO_ID if i is None else i for i in ids], np.int64)
        self.text = pa.decompress(text, size, "zstd", asbytes=True)
        data = np.frombuffer(self.text, np.uint8)
        breaks = np.flatnonzero((data == 0x20) | (data == 0x0A))
        begins, ends = np.r_[0, breaks + 1], np.r_[breaks, size]
        #: The document of each word; an empty document has one empty word.
        self.owner = np.r_[0, np.cumsum(data[breaks] == 0x0A)]
        last = np.arange(width - 1, len(begins))
        #: The first word of each window, and the windows' two hashes.
        self.starts = np.flatnonzero((self.owner[:len(last)] == self.owner[last])
                                     & (ends[last] > begins[:len(last)]))
        half = (width + 1) // 2
        parts = np.arange(max(len(begins) - half + 1, 0))
        self.hashes, anchors = [], []
        for values, base in zip(_BYTE_VALUES, _BASES):
            hash_slices = _slice_hasher(values[data], base)
            self.hashes.append(hash_slices(begins[self.starts], ends[self.starts + width - 1]))
            anchors.append(hash_slices(begins[parts], ends[parts + half - 1]))
        #: The anchor of each window, and the hashes of all anchors.
        places, self.anchor = np.unique(_lowest(anchors[0], width - half + 1)[self.starts],
                                        return_inverse=True)
        self.anchors = [found[places] for found in anchors]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The first and last place (among the windows) of each distinct window, by its hash."""
        order = np.argsort(self.hashes[0], kind="stable")
        found = self.hashes[0][order]
        new = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        last = np.r_[new[1:], len(found)][:len(new)] - 1
        return order[new], order[last]


def _slice_hasher(values: np.ndarray, base: int):
    """A function that gives a polynomial hash of each slice of the values, modulo 2**64."""
    def powers(of: int) -> np.ndarray:
        out = np.full(len(values) + 1, of, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, out=out)

    sums, back = powers(base), powers(pow(base, -1, 2**64))
    np.cumsum(values * sums[:-1], out=sums[1:])
    sums[0] = 0

    def hash_slices(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (sums[ends] - sums[begins]) * back[begins]
        found ^= found >> np.uint64(32)
        found *= np.uint64(_BASES[0])
        return found ^ (found >> np.uint64(29))

    return hash_slices


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the lowest of the next ``width`` values stands (the first of equals)."""
    if len(values) < width:
        return np.empty(0, np.int64)
    best, covers = np.arange(len(values)), 1
    while covers < width:
        step = min(covers, width - covers)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covers += step
    return best


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as compressed steps; like bytes lie together."""
    steps = np.diff(cells, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    return len(cells).to_bytes(8, "little") + pa.compress(
        np.ascontiguousarray(steps.T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    steps = np.frombuffer(pa.decompress(packed[8:], 4 * size, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(4, size).T).view("<u4")[:, 0],
                     dtype=np.int64)


def drop_repeated_passages(docs: DataFrame, width: int = 50,
                           shard_cells: int = 1 << 25) -> DataFrame:
    """Remove every word of a passage that also starts in a document with a smaller doc_id.

    A passage is ``width`` consecutive words of one document; words are what
    stands between blanks.  Passages are judged on the texts as given, not on
    what is left of them.

    Returns a row for each input row: doc_id, n_words, n_removed and text (the
    words that stay, joined by single spaces).  A null text has no words.  Rows
    without a doc_id rank after all others; rows that repeat a doc_id don't lose
    words to each other.  Other columns are ignored.  A task holds ``shard_cells``
    cells of the sketch, one byte each; results don't depend on it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Stored, so that a block keeps its number whatever is computed again.
    blocks = (rows.mapInArrow(_store_blocks, "ids array<long>, size long, text binary")
              .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    shards = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_CELL // shard_cells

    def read(block: pa.Table | pa.RecordBatch, at: int = 0) -> _Block:
        return _Block(*(block.column(c)[at].as_py() for c in ("ids", "size", "text")), width)

    def cells_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct cells of the hashes in a sketch row, and which one each hash has."""
        cells, back = np.unique(hashes % np.uint64(shards * shard_cells), return_inverse=True)
        return cells.astype(np.int64), back

    def send_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = read(batch, at)
                out: list[tuple] = []
                for row in range(_ROWS):
                    cells, _ = cells_of(found.anchors[row])
                    edges = np.searchsorted(cells, np.arange(1, shards) * shard_cells)
                    for shard, part in enumerate(np.split(cells, edges)):
                        if len(part):
                            out.append((row * shards + shard, _pack(part - shard * shard_cells)))
                number = batch.column("block")[at].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(out), pa.int64()),
                     pa.array([shard for shard, _ in out], pa.int64()),
                     pa.array([cells for _, cells in out], pa.binary())],
                    ["block", "shard", "cells"])

    def count_cells(messages: pa.Table) -> pa.Table:
        """Add up one shard of the sketch; answer each block with a bit for each of its cells."""
        counts = np.zeros(shard_cells, np.uint8)
        packed = messages.column("cells")
        for message in packed:
            cells = _unpack(message.as_py())
            counts[cells] += counts[cells] < 255
        shared = [np.packbits(counts[_unpack(message.as_py())] > 1).tobytes() for message in packed]
        return pa.table({"block": messages.column("block"), "shard": messages.column("shard"),
                         "shared": pa.array(shared, pa.binary())})

    def choose(block: pa.Table, replies: pa.Table) -> pa.Table:
        """Windows of a block that may occur in another document, too."""
        found = read(block)
        first, last = found.distinct()
        repeated = np.ones(len(found.anchors[0]), bool)
        sent = sorted(zip(replies.column("shard").to_pylist(), replies.column("shared").to_pylist()))
        for row in range(_ROWS):
            cells, back = cells_of(found.anchors[row])
            sizes = np.bincount(cells // shard_cells, minlength=shards)
            shared = [np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[shard % shards])
                      for shard, bits in sent if shard // shards == row]
            if shared:
                repeated &= np.concatenate(shared).astype(bool)[back]
        low, high = (found.ranks[found.owner[found.starts[at]]] for at in (first, last))
        keep = np.flatnonzero(repeated[found.anchor[first]] | (low != high))
        return pa.table({
            "h1": found.hashes[0][first[keep]].view(np.int64),
            "h2": (found.hashes[1][first[keep]] >> np.uint64(32)).astype(np.int64),
            "block": np.full(len(keep), block.column("block")[0].as_py()),
            "low": low[keep], "several": (low != high)[keep]})

    def remove(block: pa.Table, repeats: pa.Table) -> pa.Table:
        """Cut the words of repeated windows out of a block's documents."""
        found = read(block)
        covered = np.zeros(len(found.owner) + 1, np.int64)
        if repeats.num_rows:
            keys = repeats.column("h1").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, earliest = keys[order], repeats.column("earliest").to_numpy()[order]
            at = np.minimum(np.searchsorted(keys, found.hashes[0]), len(keys) - 1)
            gone = found.starts[(keys[at] == found.hashes[0])
                                & (earliest[at] < found.ranks[found.owner[found.starts]])]
            np.add.at(covered, gone, 1)
            np.add.at(covered, gone + width, -1)
        goes = np.cumsum(covered)[:-1] > 0
        texts = found.text.decode().split("\n")
        sizes = np.bincount(found.owner)
        removed = np.bincount(found.owner, goes).astype(np.int64)
        first_word = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(removed).tolist():
            stays = np.flatnonzero(~goes[first_word[i]:first_word[i] + sizes[i]])
            words = texts[i].split(" ")
            texts[i] = " ".join([words[j] for j in stays])
        sizes[[at for at, text in enumerate(texts) if not text and not removed[at]]] = 0
        return pa.table({"doc_id": pa.array(found.ids, pa.int64()), "n_words": pa.array(sizes),
                         "n_removed": pa.array(removed), "text": pa.array(texts, pa.string())})

    replies = (blocks.mapInArrow(send_cells, "block long, shard long, cells binary")
               .groupBy("shard").applyInArrow(count_cells, "block long, shard long, shared binary"))
    likely = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        choose, "h1 long, h2 long, block long, low long, several boolean")
    earliest = F.min("low").over(Window.partitionBy("h1", "h2"))
    repeats = (likely.withColumn("earliest", earliest).where("several or low > earliest")
               .select("block", "h1", "earliest"))
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
