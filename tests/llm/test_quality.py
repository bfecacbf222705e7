"""The quality model against probabilities worked out with plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trendhouse.llm import quality


def plain_kneser_ney(texts, order):
    """probability(context, character) by interpolated modified Kneser-Ney smoothing."""
    counts = {order: Counter(("\0" * (order - 1) + t)[i:i + order]
                             for t in texts for i in range(len(t)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts, followers = {}, {}
    for n, table in counts.items():
        one, two, three, four = (sum(c == i for c in table.values()) for i in (1, 2, 3, 4))
        y = one / (one + 2 * two) if one else 0.5
        discounts[n] = [0] + [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) if a and b else k / 2
                              for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
        followers[n] = defaultdict(list)
        for gram, count in table.items():
            followers[n][gram[:-1]].append(count)

    def probability(context, character):
        n = len(context) + 1
        below = probability(context[1:], character) if context else 1 / 0x110000
        after = followers[n].get(context)
        if not after:
            return below
        cut = discounts[n]
        own = counts[n].get(context + character, 0)
        left = sum(cut[min(c, 3)] for c in after)
        return (own - cut[min(own, 3)] + left * below) / sum(after)

    return probability


def test_probabilities_equal_plain_kneser_ney(spark, monkeypatch):
    random.seed(5)
    # Characters that lie far apart in Unicode must not be confused with each other.
    letters = "aaaabbbcd  e\n\0好楼𐀡!é\U0001f600"
    texts = ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(80)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    for order in (1, 3, 5):
        model, plain = quality.train_character_model(rows, order), plain_kneser_ney(texts, order)
        for size in (1 << 20, 7):
            monkeypatch.setattr(quality, "_CHARS_AT_ONCE", size)
            for text in [*texts[:5], "abba好好!", "zz\U0001f601a", "楼", "ab" * 30]:
                found = [p for part in model.log_probabilities(text) for p in part]
                padded = "\0" * (order - 1) + text
                assert found == pytest.approx(
                    [math.log(plain(padded[i:i + order - 1], c)) for i, c in enumerate(text)])


def test_every_language_has_its_own_range(spark):
    # Made-up scores: the second language has twice the perplexities of the first, and few documents.
    scores = spark.range(20_020).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("step"),
        F.when(F.col("id") < 20_000, "en").otherwise("da").alias("lang"),
        F.when(F.col("id") < 20_000, 5 + F.col("id") / 10_000)
        .otherwise(11.8 + (F.col("id") - 20_000) / 50).alias("perplexity"))
    labels = scores.select("doc_id", F.lit(1).alias("quality"))
    found = {r.of_lang: (r.low, r.high) for r in quality.accepted_ranges(scores, labels).collect()}
    assert found["en"] == pytest.approx((5, 7), rel=0.01)
    assert found["da"] == pytest.approx((10, 14), rel=0.03)
