"""Dense keys follow the order of the members, however they are laid out."""

from pyspark.sql import functions as F

from trendhouse.operators import keys


def test_parallel_numbering_is_dense_and_ordered(spark):
    members = (spark.range(0, 5000).repartition(7)
               .select(F.format_string("id%05d", (F.col("id") * 7919) % 5000).alias("natural")))
    parallel = keys.assign_dense_keys(members, ["natural"], "k", offset=10)
    got = sorted((r.natural, r.k) for r in parallel.collect())
    expected = [(f"id{i:05d}", 11 + i) for i in range(5000)]
    assert got == expected
    again = sorted((r.natural, r.k) for r in parallel.collect())
    assert again == got


def test_text_order(spark):
    members = spark.createDataFrame([("10",), ("2",), ("1",)], "natural string")
    got = sorted((r.natural, r.k) for r in keys.assign_dense_keys(members, ["natural"], "k").collect())
    assert got == [("1", 1), ("10", 2), ("2", 3)]
