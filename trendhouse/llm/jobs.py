"""Training-data jobs over a folder of tables: each takes (spark, folder).

``folder`` holds documents.parquet (doc_id, text, lang, source), and for some
jobs labels.parquet or embeddings.parquet.  Vocabularies are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm import (
    byte_bpe,
    exact_dedup,
    filter_audit,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    vector_search,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; it is sent to the workers with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped because others share them, and the rest's digest."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of them, chosen by id, teaches nothing."""
    docs = documents(spark, folder)
    apart = language_id.held_out(F.col("doc_id"), 3, 1)
    model = language_id.train_language_filter(docs.where(~apart))
    found = language_id.identify_languages(docs.withColumn("held_out", apart), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 2,048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy that stays and the number of copies."""
    return exact_dedup.find_copies(documents(spark, folder))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.token_counts(documents(spark, folder), vocabulary("word_bpe_49k.json"))


def corpus_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a tenth of them, chosen by id, is not trained on."""
    apart = language_id.held_out(F.col("doc_id"), 10, 0)
    return lm_scoring.score_documents(documents(spark, folder), ~apart)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group that it belongs to."""
    return simhash.near_duplicates(documents(spark, folder)).drop("text_key", "component")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def byte_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, folder), ranks),
                                     ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is accepted."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_documents(documents(spark, folder), labels, ["doc_id", "lang"])
    return judged.select("row.*", "perplexity", "accepted")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed with passages of earlier documents, and the rest's digest."""
    kept = passages.drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes at each step of every order of the filters."""
    return filter_audit.audit_filters(documents(spark, folder),
                                      spark.read.parquet(f"{folder}/labels.parquet"))
