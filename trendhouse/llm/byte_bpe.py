"""Byte-level BPE encoding and decoding by a table of ranks.

Texts are split by the vocabulary's pattern and each distinct piece is
encoded once per worker.  New pieces of similar length form the rows of a
padded matrix; every round merges each row's leftmost pair of lowest rank and
closes the gap, until no row has a pair left to merge.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.bpe import DOCS_AT_ONCE, NO_MERGE, PairTable, PieceIds

#: The split pattern published with the 50k vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: A matrix round costs a row's length, so longer pieces are merged one by one with a heap.
_LONGEST_ROW = 512
_MATRIX_CELLS = 1 << 22


class ByteBpe:
    """Encoder and decoder for a rank file: lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self._pieces = regex.compile(pattern).findall
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._tokens = [b""] * (max(self._ids.values()) + 1)
        for token, rank in self._ids.items():
            self._tokens[rank] = token
        self._single = np.array([self._ids[bytes([b])] for b in range(256)], np.int32)
        joins = [(self._ids[t[:i]], self._ids[t[i:]], rank) for t, rank in self._ids.items()
                 for i in range(1, len(t)) if t[:i] in self._ids and t[i:] in self._ids]
        left, right, rank = np.array(joins, np.int32).T
        self._pairs = PairTable(left, right, rank)
        self._cache = PieceIds(self.encode_pieces)

    def encode_texts(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text; special tokens are ordinary text."""
        return self._cache.encode(map(self._pieces, texts))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and the number of ids of each."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        whole = np.fromiter((self._ids.get(p, -1) for p in raw), np.int64, len(raw))
        out: list = [None] * len(raw)
        for i in np.flatnonzero(whole >= 0).tolist():
            out[i] = whole[i:i + 1]
        width = 2
        while width <= _LONGEST_ROW:
            bucket = np.flatnonzero((whole < 0) & (sizes > width // 2) & (sizes <= width))
            step = _MATRIX_CELLS // width
            for at in range(0, len(bucket), step):
                self._merge_rows(raw, sizes, bucket[at:at + step], width, out)
            width *= 2
        for i in np.flatnonzero((whole < 0) & (sizes > _LONGEST_ROW)).tolist():
            out[i] = self._merge_long(raw[i])
        lengths = np.fromiter(map(len, out), np.int64, len(out))
        return np.concatenate(out) if out else np.empty(0, np.int64), lengths

    def _merge_rows(self, raw: list[bytes], sizes: np.ndarray, rows: np.ndarray, width: int,
                    out: list) -> None:
        """Encode pieces of at most ``width`` bytes in one padded matrix."""
        joined = b"".join([raw[i].ljust(width, b"\0") for i in rows.tolist()])
        symbols = self._single[np.frombuffer(joined, np.uint8).reshape(len(rows), width)]
        lengths = sizes[rows]
        ranks = self._pairs.ranks(symbols[:, :-1].ravel(), symbols[:, 1:].ravel())
        ranks = ranks.reshape(len(rows), width - 1)
        ranks[np.arange(1, width) >= lengths[:, None]] = NO_MERGE
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NO_MERGE
            for i, row, n in zip(rows[over].tolist(), symbols[over], lengths[over].tolist()):
                out[i] = row[:n]
            go = ~over
            rows, symbols, ranks, at, best = rows[go], symbols[go], ranks[go], at[go], best[go]
            lengths = lengths[go] - 1
            if not len(rows):
                return
            each = np.arange(len(rows))
            symbols[each, at] = best
            keep = np.ones(symbols.shape, bool)
            keep[each, at + 1] = False
            symbols = symbols[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._pairs.ranks(
                symbols[before, at[before] - 1], symbols[before, at[before]])
            after = np.flatnonzero(at < lengths - 1)
            ranks[after, at[after]] = self._pairs.ranks(
                symbols[after, at[after]], symbols[after, at[after] + 1])
            last = np.flatnonzero((at >= lengths - 1) & (at < ranks.shape[1]))
            ranks[last, at[last]] = NO_MERGE

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with its pairs in a heap."""
        symbols = self._single[np.frombuffer(piece, np.uint8)]
        first = self._pairs.ranks(symbols[:-1], symbols[1:])
        texts = [bytes([b]) for b in piece]
        after = list(range(1, len(texts) + 1))
        before = list(range(-1, len(texts) - 1))
        found = np.flatnonzero(first != NO_MERGE)
        heap = list(zip(first[found].tolist(), found.tolist()))
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if texts[i] else len(texts)
            if j >= len(texts) or self._ids.get(texts[i] + texts[j]) != rank:
                continue
            texts[i], texts[j] = texts[i] + texts[j], b""
            after[i] = after[j]
            if after[i] < len(texts):
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(texts)
                new = self._ids.get(texts[a] + texts[b]) if b < len(texts) else None
                if new is not None:
                    heapq.heappush(heap, (new, a))
        return np.array([self._ids[t] for t in texts if t], np.int64)


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes, pattern: str) -> ByteBpe:
    """The encoder of a rank file, built once in each worker."""
    return ByteBpe(ranks, pattern)


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) of every row; ids are little-endian unsigned 32-bit, in one binary value.

    ``ranks``: content of the vocabulary's rank file.  A null or empty text
    gives empty ids; repeated rows come out as often as they go in; other
    columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                texts = (t.as_py().decode("utf-8", "replace") for t in part.column(1))
                ids = [row.astype("<u4").tobytes() for row in bpe.encode_texts(texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids, decoded): the rows of ``encode_documents`` with the bytes of their ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks, pattern)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids.as_py(), "<u4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, "doc_id long, ids binary, decoded binary"))
