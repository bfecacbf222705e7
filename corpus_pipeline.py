"""From raw documents to training sequences.

Each stage works on what the one before it kept.  ``run`` stores every stage's
result as Parquet in the shared folder and reads it again, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.llm import exact_dedup, language_id, packing, quality, simhash
from trendhouse.llm.jobs import documents, vocabulary
from trendhouse.session import new_run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity no trusted document of their language has."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.judge_documents(docs, labels).where("accepted").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with."""
    return language_id.drop_unknown_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the documents in ``sf_dir``."""
    docs, folder = documents(spark, sf_dir), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
