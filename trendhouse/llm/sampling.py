"""Bounded samples of labelled rows for models that are trained on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, size: int) -> DataFrame:
    """About ``size`` rows of each group (all, if it has fewer), chosen by a hash of doc_id.

    ``group`` names a column without nulls and with few values, such as
    language codes; the table of their sizes is broadcast.
    """
    counts = rows.groupBy(F.col(group).alias("of_group")).agg(F.count("*").alias("n_rows"))
    return (rows.join(F.broadcast(counts), F.col(group) == F.col("of_group"))
            .where(share("doc_id") * F.col("n_rows") < size)
            .drop("of_group", "n_rows"))


def share(key: str, purpose: str = "sample") -> Column:
    """A number from 0 to 1 that depends on key and purpose alone, spread evenly over keys."""
    return F.pmod(F.xxhash64(F.lit(purpose), key), F.lit(1 << 30)) / float(1 << 30)
