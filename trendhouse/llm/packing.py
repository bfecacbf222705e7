"""Packing of documents into training sequences without mixing documents.

Each document's token ids are cut into pieces whose lengths are powers of
two, at most the sequence length: whole sequences first, then the binary
digits of the rest from the largest to the smallest.  A piece is a sequence
of its own, so no sequence crosses documents and none needs padding.  Batches
are drawn from buckets of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.token_counts import word_bpe

#: Sequence numbers hold the bucket, the task and the sequence in the task in these bits.
_TASK_BITS, _ROW_BITS = 24, 34
_DOCS_AT_ONCE = 256


def binary_lengths(tokens: int, max_length: int) -> list[int]:
    """Lengths of a document's pieces: powers of two of at most ``max_length``."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, definition: bytes, end_id: int = 1,
                   max_length: int = 2048) -> DataFrame:
    """Every document's tokens, cut into sequences of power-of-two lengths.

    ``definition``: content of the vocabulary's JSON file; ``end_id`` follows
    each document; ``max_length`` must be a power of two.  Returns a row for
    each piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit, in one binary value), doc_tokens (with the
    end id), sequence_id and offset (always 0: one piece fills a sequence).
    Sequence numbers are unique and ascend with the length, so each bucket is
    one range of them.  A null text is an empty document (its end id alone);
    repeated rows are packed as often as they occur; other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, made = word_bpe(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                part = batch.slice(at, _DOCS_AT_ONCE)
                columns: list[list] = [[], [], [], [], [], []]
                encoded = bpe.encode_texts(part.column(1).to_pylist())
                for doc_id, body in zip(part.column(0).to_pylist(), encoded):
                    ids, start = np.append(body, end_id).astype("<u4"), 0
                    for length in binary_lengths(len(ids), max_length):
                        bucket = length.bit_length() - 1
                        number = ((bucket << _TASK_BITS | task) << _ROW_BITS) + made
                        for column, value in zip(columns, (
                                doc_id, start, length, ids[start:start + length].tobytes(),
                                len(ids), number)):
                            column.append(value)
                        start, made = start + length, made + 1
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long")
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed pieces with one folder for each length, ready for equal-length batches."""
    pieces.write.partitionBy("length").parquet(path)
