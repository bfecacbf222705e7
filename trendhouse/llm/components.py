"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has two long columns, a and b.  Each round hangs a node's larger
    neighbours, then its smaller ones, on its smallest neighbour (the
    large-star and small-star steps); the number of rounds grows with the
    logarithm of the graph, and a node's neighbours are never gathered in one
    place.  Rounds are cut by checkpoints.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
             .where("node != low").distinct().checkpoint())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.withColumn("low", F.least("node", "low"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("node"), "low").distinct())
        root = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "node")
        edges = (smaller.where("low != root").select(F.col("low").alias("node"), "root")
                 .union(root).toDF("node", "low").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            return edges.select("node", F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")),
                           F.sum(F.col("low").cast("decimal(38,0)"))).first())
