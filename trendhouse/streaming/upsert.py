"""Upserting arriving observations into a stored, deduplicated table.

A micro-batch touches some partitions.  Their stored rows are read (partition
pruning keeps the read to them), joined by the arrivals, deduplicated by the
Silver rule and stored in their place, all partitions at once.  Because the rule
is a total order, the result does not depend on arrival order or batch
boundaries, and a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.operators.dedup import dedup_observations
from trendhouse.schemas import SILVER_COLUMNS
from trendhouse.sources.store import TABLES, Warehouse

#: Loads of one day that are kept apart before they are merged.
MOST_LOADS = 16


def upsert_observations(wh: Warehouse, arrivals: DataFrame, table: str = "silver") -> list[dt.date]:
    """Merge ``arrivals`` into a stored table of observations; return the days they touch.

    Of each row, the Silver columns that the table has are stored.
    ``silver`` is stored by country and date, the tables ``..._by_day`` by date
    only, which keeps the number of partitions small that a batch replaces when
    its rows spread over many countries.  A micro-batch touches at most its
    countries times its days, so their list is small.
    """
    columns = TABLES[table].partitions
    kept = [c for c in SILVER_COLUMNS if c in TABLES[table].schema.names]
    rows = arrivals.select(*kept)
    places = rows.select(*columns).distinct().collect()
    if not places:
        return []
    stored = wh.read(table).select(*kept)
    touched = F.lit(True)
    for column in columns:  # a filter on each column, which the scan can prune by
        values = {place[column] for place in places}
        found = F.col(column).isin(sorted(values - {None}))
        touched &= found | F.col(column).isNull() if None in values else found
    keys = wh.spark.createDataFrame(places, stored.select(*columns).schema)
    same = [stored[c].eqNullSafe(keys[c]) for c in columns]
    current = stored.filter(touched).join(F.broadcast(keys), same, "left_semi")
    wh.write(table, dedup_observations(current.unionByName(rows), kept))
    return sorted({place.ingestion_date for place in places} - {None})


def add_arrivals(wh: Warehouse, arrivals: DataFrame) -> list[dt.date]:
    """Store dated ``arrivals`` beside earlier ones in ``arrivals_by_day``; return their days.

    Each row is written once, however often its day is touched again, and repeats
    are left to readers.  Only a day with many loads is deduplicated and stored anew.
    """
    table = "arrivals_by_day"
    rows = arrivals.select(*SILVER_COLUMNS).filter(F.col("ingestion_date").isNotNull())
    written = wh.write(table, rows.withColumn("load", F.lit(uuid.uuid4().hex)))
    days = sorted({dt.date.fromisoformat(day) for day, _ in written.places})
    stored = wh.read_stored(table).filter(F.col("ingestion_date").isin(days))
    loads = [tuple(place) for place in stored.select("ingestion_date", "load").distinct().collect()]
    crowded = {day for day, n in Counter(day for day, _ in loads).items() if n > MOST_LOADS}
    if crowded:
        merged = dedup_observations(stored.filter(F.col("ingestion_date").isin(sorted(crowded))))
        wh.write(table, merged.withColumn("load", F.lit(uuid.uuid4().hex)),
                 [place for place in loads if place[0] in crowded])
    return days
