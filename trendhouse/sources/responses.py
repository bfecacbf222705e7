"""Chart responses saved as files, one for each request.

A response lies at ``country=<code>/date=<chart date>/run=<run id>/<response id>.json``
below one folder.  Characters of a country code that paths can't hold are
percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACE = r"country=([^/]*)/date=([^/]*)/run=([^/]*)/([^/]*)\.json$"


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved response as one row, however many lines it has.

    Returns path, country_code, ingestion_date, run_id, response_id, http_status (200:
    only answers are saved) and body.  A body that isn't UTF-8 is NULL.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.json").load(folder))
    text = F.col("content").cast("string")

    def part(number: int):
        return F.regexp_extract("path", _PLACE, number)

    return files.select(
        "path", F.url_decode(part(1)).alias("country_code"),
        part(2).try_cast("date").alias("ingestion_date"), part(3).try_cast("long").alias("run_id"),
        part(4).try_cast("long").alias("response_id"), F.lit(200).alias("http_status"),
        F.when(F.is_valid_utf8(text), text).alias("body"))
