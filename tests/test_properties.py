"""Property tests: Spark results against plain-Python statements of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendhouse.functions.columns import duration_seconds
from trendhouse.operators.dedup import dedup_observations
from trendhouse.operators.scd2 import initial_history
from trendhouse.schemas import SILVER_COLUMNS, SILVER_SCHEMA

NAMES = ["A", "a", "A ", "B", "", None]


def _row(channel, day, name, country, rank, hour, video):
    d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    values = dict(video_id=video, channel_id=channel, channel_name=name, title="t",
                  description=None, published_at=None, category_id="1", category_name="x",
                  duration_seconds=0, definition=None, caption=None, view_count=None,
                  like_count=None, comment_count=None, country_code=country, country_name="c",
                  rank=rank, ingestion_timestamp=dt.datetime(d.year, d.month, d.day, hour),
                  ingestion_date=d)
    return tuple(values[c] for c in SILVER_COLUMNS)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]), st.integers(0, 12), st.sampled_from(NAMES),
              st.sampled_from(["EG", "MA"]), st.integers(1, 5), st.integers(8, 20),
              st.sampled_from(["v1", "v2", "v3", None])),
    min_size=1, max_size=60)


def expected_history(rows):
    """The version rule written out directly over deduplicated rows."""
    best = {}
    for ch, day, name, country, rank, hour, video in rows:
        key = (video, country, day)
        cand = (-hour, rank, ch, name is not None, name or "")
        if key not in best or cand < best[key][0]:
            best[key] = (cand, (ch, day, name, country, rank, hour, video))
    picks = {}
    for _, (ch, day, name, country, rank, hour, video) in best.values():
        order = (-hour, country, rank, video is None, video or "")
        if (ch, day) not in picks or order < picks[(ch, day)][0]:
            picks[(ch, day)] = (order, name)
    versions = []
    for ch in sorted({c for c, _ in picks}):
        days = sorted(d for c, d in picks if c == ch)
        starts = []
        prev = object()
        for d in days:
            name = picks[(ch, d)][1]
            if not starts or (name or "") != (prev or ""):
                starts.append((d, name))
            prev = name
        for i, (d, name) in enumerate(starts):
            end = starts[i + 1][0] - 1 if i + 1 < len(starts) else None
            versions.append((ch, d, end, name))
    base = dt.date(2024, 1, 1)
    return [(k + 1, ch, name, base + dt.timedelta(days=d),
             None if e is None else base + dt.timedelta(days=e), e is None)
            for k, (ch, d, e, name) in enumerate(sorted(versions, key=lambda v: (v[0], v[1])))]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_history_matches_rule(spark, rows):
    df = spark.createDataFrame([_row(*r) for r in rows], SILVER_SCHEMA)
    history, _ = initial_history(dedup_observations(df))
    got = sorted(tuple(r) for r in history.select("channel_key", "channel_id", "channel_name",
                                                  "valid_from", "valid_to", "is_current").collect())
    assert got == expected_history(rows)


DURATION = re.compile(r"P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?")


def expected_seconds(text):
    m = DURATION.fullmatch(text) if text is not None else None
    if not m:
        return 0
    return sum(int(g or 0) * u for g, u in zip(m.groups(), [604800, 86400, 3600, 60, 1]))


duration_text = st.one_of(
    st.none(),
    st.builds(lambda w, d, h, mi, s: "P" + w + d + ("T" + h + mi + s if h or mi or s else ""),
              *[st.sampled_from(["", f"{n}{u}"]) for n, u in
                [(2, "W"), (3, "D"), (4, "H"), (59, "M"), (7, "S")]]),
    st.text(alphabet="PTWDHMS0123456789.", max_size=8))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(duration_text, min_size=1, max_size=40))
def test_duration_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(duration_seconds("s")).collect()]
    assert got == [expected_seconds(t) for t in texts]
