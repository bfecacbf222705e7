"""Keeping the documents that an operator has chosen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def keep_rows(docs: DataFrame, stays: DataFrame, text_key: Column) -> DataFrame:
    """One row of ``docs``, with all its columns, for each (doc_id, text_key) in ``stays``.

    ``text_key``: the expression over ``docs`` that the column text_key of
    ``stays`` was made with.  Ids may be null or repeat with other texts.
    """
    # Plain columns serve both the join and the window, so texts are shuffled once.
    of_row = F.col("doc_id").cast("long")
    place = [F.coalesce(of_row, F.lit(0)).alias("id"), of_row.isNull().alias("no_id")]
    rows = docs.select(F.struct("*").alias("row"), *place, text_key.alias("key"))
    chosen = stays.select(*place, F.col("text_key").alias("key"))
    same = Window.partitionBy("id", "no_id", "key").orderBy("key")
    return (rows.join(chosen, ["id", "no_id", "key"], "left_semi")
            .withColumn("n", F.row_number().over(same)).where("n = 1").select("row.*"))
