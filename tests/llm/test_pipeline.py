"""The corpus pipeline from documents to training sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from trendhouse.llm import language_id


def test_documents_become_sequences(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.select("doc_id").distinct().join(docs, "doc_id")
    assert kept.count() == kept.select("text").distinct().count() > docs.count() / 2
    whole = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("found"))
    assert whole.where("found != doc_tokens").count() == 0


def test_without_languages_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)],
                                 "doc_id long, text string, lang string")
    assert language_id.drop_unknown_languages(docs).count() == 2
