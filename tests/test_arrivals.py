"""What the streams store of arriving observations."""

import datetime as dt
import tempfile

from tests.test_edge_cases import obs_row, silver, warehouse
from trendhouse.streaming import upsert


def test_a_day_of_many_loads_is_merged(spark, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_LOADS", 2)
    wh, day = warehouse(spark), dt.date(2024, 1, 1)
    for n in (3, 2, 1):
        assert upsert.add_arrivals(wh, silver(spark, [obs_row(rank=n), obs_row(video_id=f"w{n}")])) == [day]
    stored = wh.read_stored("arrivals_by_day")
    assert stored.select("load").distinct().count() == 1
    assert sorted((r.video_id, r.rank) for r in stored.collect()) == [
        ("v1", 1), ("w1", 1), ("w2", 1), ("w3", 1)]
