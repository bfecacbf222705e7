"""Approximate and model queries checked against exact or brute-force answers."""

import numpy as np

from trendhouse.plans import reports as R
from trendhouse.plans.common import DEDUP_SQL
from tests.compare import duck


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.country_code, r.month): (r.approx_videos, r.entries)
           for r in R.approx_distinct_videos_job(spark, sf001).collect()}
    exact = duck(sf001).sql("WITH " + DEDUP_SQL + """
        SELECT country_code, strftime(ingestion_date, '%Y-%m'), count(DISTINCT video_id), count(*)
        FROM s WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for cc, month, n, entries in exact:
        approx, e = got[(cc, month)]
        assert e == entries
        assert abs(approx - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, sf001):
    got = {r.category_id: r for r in R.approx_view_quantiles_job(spark, sf001).collect()}
    rows = duck(sf001).sql("WITH " + DEDUP_SQL + """
        SELECT category_id, list(view_count) FROM s
        WHERE category_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(rows)
    for cat, values in rows:
        v = np.array(values)
        n = len(v)
        r = got[cat]
        assert r.n == n
        for q, value in ((0.5, r.p50_views), (0.9, r.p90_views)):
            assert value in set(values)
            below = int((v <= value).sum())
            assert abs(below - q * n) <= 0.01 * n + 1


def test_spread_rank_matches_power_iteration(spark, sf001):
    firsts = duck(sf001).sql("WITH " + DEDUP_SQL + """
        SELECT video_id, country_code, min(ingestion_date) FROM s
        WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL""").fetchall()
    codes = sorted({c for _, c, _ in firsts})
    idx = {c: i for i, c in enumerate(codes)}
    per_video = {}
    for v, c, d in firsts:
        per_video.setdefault(v, []).append((c, d))
    n = len(codes)
    w = np.zeros((n, n))
    for pairs in per_video.values():
        for a, da in pairs:
            for b, db in pairs:
                if da < db:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1 / n)
    for _ in range(5000):
        spread = np.array([sum(score[a] * w[a, b] / out[a] for a in range(n) if out[a] > 0)
                           for b in range(n)])
        score = 0.15 / n + 0.85 * (spread + score[out == 0].sum() / n)
    got = {r.country_code: r for r in R.country_spread_rank_job(spark, sf001).collect()}
    assert set(got) == set(codes)
    assert abs(sum(r.score for r in got.values()) - 1) < 1e-9
    for c in codes:
        assert abs(got[c].score - score[idx[c]]) < 1e-9
    order = sorted(codes, key=lambda c: (-got[c].score, c))
    assert [got[c].position for c in order] == list(range(1, n + 1))


def test_longevity_beats_mean_on_holdout(spark, sf001):
    rows = R.predict_chart_longevity_job(spark, sf001).collect()
    train = [r.actual_days for r in rows if not r.holdout]
    held = [r for r in rows if r.holdout]
    assert held and train
    mean = float(np.mean(train))
    model_err = np.mean([abs(r.predicted_days - r.actual_days) for r in held])
    base_err = np.mean([abs(mean - r.actual_days) for r in held])
    assert model_err < base_err
