"""Where the warehouse keeps its tables, and how they are written.

Every write goes to a folder of its own, so no stored file is ever changed or
removed.  Under one root folder (on a cluster, on storage that every executor can
reach) lie

* ``data/<table>/<load>/<partition>=.../``  the rows of one write, and
* ``loads/<table>/<number>/``  one small file for each finished write, which lists
  the partitions that it replaces, adds or clears, and their numbers of rows.

A write counts from the moment its list is stored.  A job that stops before leaves
the tables as they were; there is nothing to repair.

Tables are read through the session catalog, whose partitions point at the folders
that count.  So Spark prunes partitions before it lists any file, and each table can
be queried by name.  A write changes only the catalog's entries of its own
partitions.  A new catalog is filled from the lists.

Folders that no longer count stay until your retention policy removes them.
"""

from __future__ import annotations

import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from trendhouse import schemas


@dataclass(frozen=True)
class Table:
    """How a table is stored: its columns, the partitions that loads replace, and
    the column whose values are dealt to buckets, so that joins needn't move it."""

    schema: StructType
    partitions: list[str]
    file_format: str = "parquet"
    bucketed_by: str | None = None


def _by_load(schema: StructType, bucketed_by: str | None = None) -> Table:
    """A table to which loads add rows, each in a partition of its own."""
    return Table(StructType([*schema.fields, StructField("load", StringType())]), ["load"],
                 bucketed_by=bucketed_by)


#: The partition of a ``_by_load`` table that each load replaces as a whole.
WHOLE = "all"
FACT_TABLE = "fact_video_trending"
DIMENSIONS = {
    "dim_video": schemas.DIM_VIDEO_SCHEMA,
    "dim_channel": schemas.DIM_CHANNEL_SCHEMA,
    "dim_category": schemas.DIM_CATEGORY_SCHEMA,
    "dim_country": schemas.DIM_COUNTRY_SCHEMA,
    "dim_date": schemas.DIM_DATE_SCHEMA,
}
TABLES = {
    "bronze": Table(StructType([*schemas.BRONZE_DOCUMENT_SCHEMA.fields,
                                StructField("country", StringType()), StructField("date", DateType())]),
                    ["country", "date"], "json"),
    "quarantine": Table(schemas.QUARANTINE_SCHEMA, ["run_id"]),
    "damaged_files": _by_load(schemas.DAMAGED_FILE_SCHEMA),
    "run_summary": Table(schemas.RUN_SUMMARY_SCHEMA, ["run_id"]),
    "silver": Table(StructType([*schemas.SILVER_SCHEMA.fields, *schemas.RAW_FIELDS_SCHEMA.fields]),
                    schemas.SILVER_PARTITIONS),
    "arrivals_by_day": Table(StructType([*schemas.SILVER_SCHEMA.fields, StructField("load", StringType())]),
                             ["ingestion_date", "load"]),
    "entries_by_day": Table(schemas.CHART_ENTRY_SCHEMA, ["ingestion_date"]),
    "chart_counts": Table(schemas.CHART_COUNTS_SCHEMA, ["ingestion_date"]),
    **{name: _by_load(schema, "video_id" if name == "dim_video" else None)
       for name, schema in DIMENSIONS.items()},
    "channel_keys": _by_load(schemas.CHANNEL_KEY_SCHEMA),
    "channel_days": Table(schemas.CHANNEL_DAY_SCHEMA, ["day"]),
    FACT_TABLE: Table(schemas.FACT_SCHEMA, ["ingestion_date"]),
}
#: One row for each partition that a load touches; without a location, it was cleared.
_LOAD_SCHEMA = ("number long, place array<string>, location string, rows long, buckets int")
_LAST_LOAD = "last_load"
#: Long texts take about half as much room with zstd as with Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Staged:
    """Rows that are written but don't count yet."""

    rows: DataFrame
    #: Where the files lie.
    folder: str
    places: dict[tuple, tuple[str | None, int]]
    buckets: int | None


class Warehouse:
    """The stored tables of one warehouse root.

    ``database`` is the catalog's name for them; by default it depends on the root.
    What ``read`` returns follows later writes until it is first used.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"trendhouse_{zlib.crc32(self.root.encode()):08x}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")

    # -- reading -----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """A stored table; before its first load, an empty one."""
        rows = self.read_stored(table)
        return rows.select(*[c for c in rows.columns if c != "load"])

    def read_stored(self, table: str) -> DataFrame:
        """The same with all partition columns, ``load`` included."""
        if not self._refresh(table):
            return self.spark.createDataFrame([], TABLES[table].schema)
        return self.spark.table(self.name(table))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def has(self, table: str) -> bool:
        return bool(self._finished(table))

    def scan_bronze(self) -> DataFrame:
        return self.read("bronze")

    def scan_silver(self) -> DataFrame:
        return self.read("silver").select(*schemas.SILVER_COLUMNS)

    def read_fact(self) -> DataFrame:
        return self.read(FACT_TABLE).select(*schemas.FACT_COLUMNS)

    def read_channel_keys(self) -> DataFrame:
        """Every channel key ever given: (channel_key, channel_id, valid_from)."""
        return self.read("channel_keys").unionByName(
            self.read("dim_channel").select(*schemas.CHANNEL_KEY_SCHEMA.names)).distinct()

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Rows of each table, added up from the lists of its loads without reading the table."""
        paths = {t: f"{self.root}/loads/{t}" for t in tables if self.has(t)}
        lists = [self._lists([f"{path}/*"]).withColumn("of", F.lit(t)) for t, path in paths.items()]
        counts = dict.fromkeys(tables, 0)
        if lists:
            rows = lists[0]
            for more in lists[1:]:
                rows = rows.unionByName(more)
            latest = rows.groupBy("of", "place").agg(F.max_by("rows", "number").alias("n"))
            counts.update(latest.groupBy("of").agg(F.sum("n")).collect())
        return counts

    def highest_key(self, table: str) -> int:
        """The highest key that an insert-only dimension ever gave, to members since erased too.

        Its keys run from 1 without gaps, so it is the number of members ever added.
        """
        if not self.has(table):
            return 0
        added = self._lists([f"{self.root}/loads/{table}/*"]).groupBy("place").agg(
            F.max("rows").alias("n"))
        return added.agg(F.sum("n")).first()[0] or 0

    # -- writing -----------------------------------------------------------
    def write(self, table: str, rows: DataFrame, covers: list[tuple] = (),
              gathered: bool = False) -> Staged:
        """Replace the partitions that ``rows`` hold, and all of ``covers``; keep the others.

        ``covers`` lists partitions by their values; those without rows are cleared.
        The rows may be computed from the partitions that they replace.
        ``gathered`` rows lie together by partition already and aren't shuffled.
        """
        staged = self.stage(table, rows, covers, gathered)
        self.publish(table, staged)
        return staged

    def add(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table that is stored by load."""
        self.write(table, rows.withColumn("load", F.lit(uuid.uuid4().hex)))

    def drop_rows(self, table: str, marked: DataFrame, gathered: bool = False) -> None:
        """Remove the rows marked ``gone``; only partitions that hold any are written again.

        ``marked``: ``read_stored`` of the table, with the column ``gone``; ``gathered``
        if no shuffle has moved its rows since they were read.
        """
        columns = TABLES[table].partitions
        places = [tuple(r) for r in marked.where("gone").select(*columns).distinct().collect()]
        if places:
            touched = self.spark.createDataFrame(places, marked.select(*columns).schema)
            same = [marked[c].eqNullSafe(touched[c]) for c in columns]
            self.write(table, marked.where("not gone").join(F.broadcast(touched), same, "left_semi"),
                       places, gathered)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace all rows of a table that is stored by load."""
        self.publish(table, self.stage_whole(table, rows))

    def stage_whole(self, table: str, rows: DataFrame) -> Staged:
        """Write rows that are to replace a whole table that is stored by load."""
        others = [] if not self._refresh(table) else [
            (r.load,) for r in self.spark.table(self.name(table)).select("load").distinct().collect()]
        return self.stage(table, rows.withColumn("load", F.lit(WHOLE)), [(WHOLE,), *others])

    def stage(self, table: str, rows: DataFrame, covers: list[tuple] = (),
              gathered: bool = False) -> Staged:
        """Write rows to a folder of their own; they don't count before ``publish``."""
        stored, spark = TABLES[table], self.spark
        folder = f"data/{table}/{uuid.uuid4().hex[:16]}"
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields
                              if f.name in rows.columns])
        options = PARQUET_OPTIONS if stored.file_format == "parquet" else {"ignoreNullFields": "false"}
        buckets = None
        if stored.bucketed_by:
            buckets = self.buckets(table)
            own = f"`{self.database}`.`written_{uuid.uuid4().hex[:16]}`"
            (typed.repartition(buckets, stored.bucketed_by).write.options(**options)
             .partitionBy(*stored.partitions)
             .bucketBy(buckets, stored.bucketed_by).option("path", f"{self.root}/{folder}").saveAsTable(own))
            spark.sql(f"DROP TABLE {own}")  # the name alone; the files stay
        else:
            # Each partition's rows are gathered; Spark splits large ones over several tasks.
            dealt = typed if gathered else typed.hint("rebalance", *[F.col(c) for c in stored.partitions])
            (dealt.write
             .partitionBy(*stored.partitions).options(**options)
             .format(stored.file_format).save(f"{self.root}/{folder}"))
        written = spark.read.format(stored.file_format).schema(stored.schema).load(f"{self.root}/{folder}")
        found = written.groupBy(*stored.partitions).agg(
            F.count("*").alias("rows"), F.min("_metadata.file_path").alias("file")).collect()
        places: dict = {tuple(None if v is None else str(v) for v in place): (None, 0) for place in covers}
        for row in found:
            parts = unquote(row.file).split("/")[-1 - len(stored.partitions):-1]
            place = tuple(None if row[c] is None else str(row[c]) for c in stored.partitions)
            places[place] = ("/".join([folder, *parts]), row.rows)
        return Staged(written.select(*[c for c in typed.columns if c != "load"]),
                      f"{self.root}/{folder}", places, buckets)

    def publish(self, table: str, staged: Staged) -> None:
        """Make staged rows count, all at once."""
        finished = self._finished(table)
        if not staged.places and finished:
            return
        number = max(finished, default=0) + 1
        rows = [(number, list(place), location, n, staged.buckets)
                for place, (location, n) in staged.places.items()]
        (self.spark.createDataFrame(rows, _LOAD_SCHEMA).coalesce(1)
         .write.json(f"{self.root}/loads/{table}/{number:09d}"))
        self._refresh(table)

    # -- catalog -----------------------------------------------------------
    def register_tables(self) -> list[str]:
        """Bring the catalog's tables up to date; returns the names of those that are stored."""
        return [table for table in TABLES if self._refresh(table)]

    def _finished(self, table: str) -> list[int]:
        """Numbers of the loads whose list is stored."""
        jvm = self.spark.sparkContext._jvm
        lists = jvm.org.apache.hadoop.fs.Path(f"{self.root}/loads/{table}/*/part-*")
        fs = lists.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted({int(f.getPath().getParent().getName()) for f in fs.globStatus(lists) or []})

    def _lists(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_LOAD_SCHEMA).json(paths)

    def buckets(self, table: str) -> int:
        """Buckets of a table: as many as the session's shuffle partitions at its first load."""
        finished = self._finished(table)
        known = self._lists([f"{self.root}/loads/{table}/{n:09d}" for n in finished[:1]]).first() \
            if finished else None
        return known.buckets if known else int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _refresh(self, table: str) -> bool:
        """Apply loads that the catalog doesn't know; False if the table has none."""
        finished, spark, stored = self._finished(table), self.spark, TABLES[table]
        if not finished:
            return False
        name = self.name(table)
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
            buckets = (f"CLUSTERED BY ({stored.bucketed_by}) INTO {self.buckets(table)} BUCKETS"
                       if stored.bucketed_by else "")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {stored.file_format} "
                      f"PARTITIONED BY ({', '.join(stored.partitions)}) {buckets} "
                      f"LOCATION '{self.root}/catalog/{table}' TBLPROPERTIES ('{_LAST_LOAD}' = '0')")
        last = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{_LAST_LOAD}')").first().value)
        new = [n for n in finished if n > last]
        if not new:
            return True
        places: dict[tuple, str | None] = {}
        lists = self._lists([f"{self.root}/loads/{table}/{n:09d}" for n in new])
        for row in sorted(lists.collect(), key=lambda row: row.number):
            places[tuple(row.place)] = row.location

        def spec(place: tuple) -> str:
            values = ("NULL" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
                      for v in place)
            return f"PARTITION ({', '.join(f'{c} = {v}' for c, v in zip(stored.partitions, values))})"

        def location(place: tuple) -> str:
            path = f"{self.root}/{places[place]}".replace("\\", "\\\\").replace("'", "\\'")
            return f"LOCATION '{path}'"

        filled = [place for place, folder in places.items() if folder]
        cleared = [place for place, folder in places.items() if not folder]
        if filled:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS "
                      + " ".join(f"{spec(place)} {location(place)}" for place in filled))
        # Partitions that were there before move on to their new folders.
        replaced = filled if last else []
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda place: spark.sql(
                f"ALTER TABLE {name} {spec(place)} SET {location(place)}"), replaced))
        if cleared and last:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(spec, cleared))}")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_LAST_LOAD}' = '{new[-1]}')")
        return True
