"""Exact top-k inner products on a bit-sliced index.

Vectors are stored as integers, cut into bit slices: slice b of an attribute is
a bitmap with bit b of that attribute for every row of a block.  A query's score
for all rows of a block is the sum of slices, shifted by the set bits of the
query's values, worked out with bitmap adders.  The best rows are then picked
from the most significant slice of the sums downward, and ties for the last
place are settled by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendhouse.session import ensure_checkpoint_dir

BLOCK_ROWS = 1 << 16
QUERIES_AT_ONCE = 64


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of every component x, worked out as doubles.

    Rows whose id or vector is null, or whose vector holds a null, infinite or
    NaN component, are left out, as are empty vectors.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(usable)
            .select(F.col("vec_id").cast("long"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")))


class BitSlices:
    """The slices of a block of rows, and top-k search in it."""

    def __init__(self, ids: bytes, low: bytes, depths: bytes, slices: bytes) -> None:
        self.ids, self.low = np.frombuffer(ids, "<i8"), np.frombuffer(low, "<i8")
        self.depths = np.frombuffer(depths, "<i8")
        self.words = -(-len(self.ids) // 64)
        self.slices = np.frombuffer(slices, "<u8").reshape(-1, self.words)

    @staticmethod
    def build(ids: list[int], vectors: list[np.ndarray]) -> tuple[bytes, bytes, bytes, bytes]:
        """The parts of a new block: ids, lowest values, bits per attribute, bitmaps."""
        order = np.argsort(ids, kind="stable")
        rows = np.array(vectors, np.int64)[order]
        low = rows.min(axis=0)
        depths = [int(n).bit_length() for n in rows.max(axis=0) - low]
        maps = [_bitmap(column >> b & 1) for column, depth in zip((rows - low).T, depths)
                for b in range(depth)]
        return (np.array(ids, "<i8")[order].tobytes(), low.astype("<i8").tobytes(),
                np.array(depths, "<i8").tobytes(), b"".join(m.tobytes() for m in maps))

    def sums(self, query: np.ndarray) -> tuple[int, list[np.ndarray]]:
        """A constant, and the slices of what each row's inner product exceeds it by.

        A negative value is multiplied with the complement of its attribute.
        """
        # By weight: the bitmaps still to be added.  Three of one weight become one of
        # the same and one of double weight, until no weight has more than one.
        waiting: list[list[np.ndarray]] = []
        base, first = 0, 0
        for value, low, depth in zip(query.tolist(), self.low.tolist(), self.depths.tolist()):
            maps = self.slices[first:first + depth]
            base, first = base + value * low, first + depth
            if value < 0:
                maps, base, value = ~maps, base + value * ((1 << depth) - 1), -value
            for shift in range(value.bit_length()):
                if value >> shift & 1:
                    while len(waiting) < shift + depth:
                        waiting.append([])
                    for weight, bitmap in enumerate(maps, shift):
                        waiting[weight].append(bitmap)
        out: list[np.ndarray] = []
        while len(out) < len(waiting):
            maps = waiting[len(out)]
            if len(maps) > 1 and len(out) + 1 == len(waiting):
                waiting.append([])
            while len(maps) > 1:
                a, b = maps.pop(), maps.pop()
                c = maps.pop() if maps else None
                half, carry = a ^ b, a & b
                if c is not None:
                    half, carry = half ^ c, carry | (half & c)
                maps.append(half)
                waiting[len(out) + 1].append(carry)
            out.append(maps[0] if maps else np.zeros(self.words, np.uint64))
        return base, out

    def best(self, query: np.ndarray, k: int, but: int) -> list[tuple[int, int]]:
        """The k highest (score, id) of rows other than ``but``, ties to smaller ids."""
        base, slices = self.sums(query)
        tied = _bitmap(self.ids != but)
        sure: list[np.ndarray] = []
        left = min(k, int(np.bitwise_count(tied).sum()))
        for bitmap in reversed(slices):
            ones = tied & bitmap
            found = int(np.bitwise_count(ones).sum())
            if found > left:
                tied = ones
            else:
                sure.append(ones)
                left, tied = left - found, tied & ~bitmap
            if not left:
                break
        rows = [r for bitmap in sure for r in _set_rows(bitmap)] + _set_rows(tied)[:left]
        scores = [base + sum((int(s[r >> 6]) >> (r & 63) & 1) << weight
                             for weight, s in enumerate(slices)) for r in rows]
        return [(score, int(self.ids[r])) for score, r in zip(scores, rows)]


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """One bit for each row, in 64-bit words."""
    packed = np.zeros(-(-len(bits) // 64) * 8, np.uint8)
    found = np.packbits(bits.astype(bool), bitorder="little")
    packed[:len(found)] = found
    return packed.view(np.uint64)


def _set_rows(bitmap: np.ndarray) -> list[int]:
    """The rows whose bit is set, in order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")).tolist()


def _in_blocks(vectors: DataFrame, size: int, pack, columns: list[str]) -> DataFrame:
    """Rows (vec_id, vector) in blocks of at most ``size`` with vectors of one length.

    ``pack`` makes the binary ``columns`` of a block from its ids and vectors.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def block(width: int) -> pa.RecordBatch:
            parts = pack(*waiting.pop(width))
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), *(pa.array([p], pa.binary()) for p in parts)],
                ["width", *columns])

        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy()
            values = batch.column(1).values.to_numpy(zero_copy_only=False)
            for key, start, end in zip(batch.column(0).to_pylist(), offsets, offsets[1:]):
                ids, rows = waiting.setdefault(int(end - start), ([], []))
                ids.append(key)
                rows.append(values[start:end])
                if len(ids) == size:
                    yield block(int(end - start))
        for width in list(waiting):
            yield block(width)

    return vectors.mapInArrow(gather, "width int, " + ", ".join(f"{c} binary" for c in columns))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For every row chosen by ``queries``, the k other rows of highest inner product.

    Returns query_id, rank from 1, vec_id and score, the inner product of the
    quantised vectors; ties go to the smaller id.  Every row is a candidate,
    save those with the query's own id.  Rows that ``quantised`` leaves out
    take no part, and vectors only meet vectors of the same length.  A
    repeated id is a candidate each time it occurs and one query.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = quantised(vectors, scale)
    parts = ["ids", "low", "depths", "slices"]
    index = (_in_blocks(rows, BLOCK_ROWS, BitSlices.build, parts)
             .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    asked = _in_blocks(rows.where(queries).dropDuplicates(["vec_id"]), QUERIES_AT_ONCE,
                       lambda ids, rows: (np.array(ids, "<i8").tobytes(),
                                          np.array(rows, "<i8").tobytes()), ["names", "asked"])
    # The list of blocks takes 12 bytes for up to 65,536 rows, so it can be broadcast;
    # the queries then travel to the blocks, and only k rows a query leave a block.
    visits = asked.join(F.broadcast(index.select("width", "block")), "width").drop("width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                if row["block"].as_py() != at:
                    at, block = row["block"].as_py(), BitSlices(*(row[p].as_py() for p in parts))
                names = np.frombuffer(row["names"].as_py(), "<i8")
                vectors = np.frombuffer(row["asked"].as_py(), "<i8").reshape(len(names), -1)
                found = [(name, *best) for name, query in zip(names.tolist(), vectors)
                         for best in block.best(query, k, name)]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["query_id", "score", "vec_id"])

    found = visits.join(index.drop("width"), "block").mapInArrow(
        search, "query_id long, score long, vec_id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
