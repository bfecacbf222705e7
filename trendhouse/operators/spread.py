"""How videos spread between countries: pairwise chart overlap and a PageRank.

Both questions compare pairs of countries.  A video's countries form one small
array (at most one entry per country), and pairs are counted map-side as the
arrays are expanded, so what is shuffled never exceeds the pairs of countries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.operators.reports import _present, video_first_dates


def country_chart_overlap(s: DataFrame) -> DataFrame:
    """Mean daily Jaccard overlap of the video sets of each pair of countries.

    Most videos chart in the same few combinations of countries, so the
    videos of each combination and day are counted first; sizes and shared
    videos both come from that small table.
    """
    combinations = (_present(s, "video_id", "ingestion_date").groupBy("video_id", "ingestion_date")
                    .agg(F.array_sort(F.collect_set("country_code")).alias("countries"))
                    .groupBy("ingestion_date", "countries").agg(F.count(F.lit(1)).alias("n")))
    sizes = (combinations.select("ingestion_date", F.explode("countries").alias("country"), "n")
             .groupBy("ingestion_date", "country").agg(F.sum("n").alias("size")))
    shared = (combinations
              .select("ingestion_date", "countries", "n", F.explode("countries").alias("country_a"))
              .select("ingestion_date", "country_a", "n", F.explode(
                  F.filter("countries", lambda c: c > F.col("country_a"))).alias("country_b"))
              .groupBy("ingestion_date", "country_a", "country_b").agg(F.sum("n").alias("x")))
    a = sizes.select("ingestion_date", F.col("country").alias("country_a"), F.col("size").alias("na"))
    b = sizes.select("ingestion_date", F.col("country").alias("country_b"), F.col("size").alias("nb"))
    pairs = (a.join(b, "ingestion_date").filter(F.col("country_a") < F.col("country_b"))
             .join(shared, ["ingestion_date", "country_a", "country_b"], "left")
             .withColumn("x", F.coalesce("x", F.lit(0))))
    jaccard = F.col("x").cast("double") / (F.col("na") + F.col("nb") - F.col("x"))
    return pairs.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("shared_dates"), F.avg(jaccard).alias("mean_jaccard"),
        F.sum("x").cast("bigint").alias("common_entries"))


def spread_edges(s: DataFrame) -> DataFrame:
    """Edges src -> dst weighted by videos whose first date in src precedes that in dst.

    Every country also has an edge of weight 0 to itself, so that countries
    without any other edge are in the graph.
    """
    per_video = video_first_dates(s).groupBy("video_id").agg(
        F.collect_list(F.struct("first_date", "country_code")).alias("charts"))
    return (per_video.select("charts", F.explode("charts").alias("to"))
            .select("to", F.explode(F.filter(
                "charts", lambda c: (c["first_date"] < F.col("to.first_date"))
                | (c["country_code"] == F.col("to.country_code")))).alias("from"))
            .groupBy(F.col("from.country_code").alias("src"), F.col("to.country_code").alias("dst"))
            .agg(F.count_if(F.col("from.first_date") < F.col("to.first_date")).alias("weight")))


def pagerank(damping: float = 0.85, tol: float = 1e-13, max_iter: int = 1000):
    """Build the pandas function that ranks the nodes of one weighted edge table."""

    def rank(edges: pd.DataFrame) -> pd.DataFrame:
        codes = sorted({*edges["src"], *edges["dst"]})
        n = len(codes)
        index = {c: i for i, c in enumerate(codes)}
        m = np.zeros((n, n))
        for src, dst, w in edges[["src", "dst", "weight"]].itertuples(index=False):
            m[index[src], index[dst]] += float(w)
        out_w = m.sum(axis=1)
        dangling = out_w == 0
        trans = np.divide(m, out_w[:, None], out=np.zeros_like(m), where=~dangling[:, None])
        score = np.full(n, 1.0 / n)
        for _ in range(max_iter):
            nxt = (1 - damping) / n + damping * (score @ trans + score[dangling].sum() / n)
            if np.abs(nxt - score).sum() < tol:
                score = nxt
                break
            score = nxt
        score = score / score.sum()
        order = sorted(range(n), key=lambda i: (-score[i], codes[i]))
        pos = {i: p + 1 for p, i in enumerate(order)}
        return pd.DataFrame({"country_code": codes, "score": score,
                             "position": [pos[i] for i in range(n)]})

    return rank


def country_spread_rank(s: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of countries over the 'charted here first' graph.

    The graph has one node per country, so the fixed point is solved in one
    pandas task over the aggregated edge table.
    """
    return spread_edges(s).withColumn("graph", F.lit(0)).groupBy("graph").applyInPandas(
        pagerank(damping), "country_code string, score double, position int")
