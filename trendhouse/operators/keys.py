"""Dense surrogate keys.

Keys must not change if a task is recomputed, so they are computed from a
total order over the members only.  The members are range-partitioned and
sorted, checkpointed (range bounds are sampled, so the layout is fixed before
it is read twice), counted per partition, and each row gets the running count
of the partitions before it plus its position in its partition.  The table of
counts has one row per partition, so joining it back as a broadcast is bounded
by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.session import ensure_checkpoint_dir


def _order_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def assign_dense_keys(members: DataFrame, order: list[Column | str], key_name: str,
                      offset: int = 0) -> DataFrame:
    """Add ``key_name`` numbering rows ``offset + 1 ..`` in ``order``.

    ``order`` must identify rows uniquely.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _order_cols(order)
    laid_out = (members.repartitionByRange(*order_cols)
                .sortWithinPartitions(*order_cols)
                .checkpoint(eager=True))
    tagged = (laid_out
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(key_name, (F.lit(offset) + F.coalesce(F.col("_before"), F.lit(0))
                                   + position + 1).cast("bigint"))
            .drop("_part", "_row", "_before"))


def max_key(table: DataFrame, key: str) -> int:
    """Highest surrogate key of a table, 0 when it is empty."""
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
