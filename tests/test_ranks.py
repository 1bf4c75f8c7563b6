"""Exact ranks and sample sizes on inputs larger than a range sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsframe.operators import corpus as C
from newsframe.operators.common import positions


def wide_rows(spark, n=240_000):
    return spark.range(n).select(
        F.col("id").alias("article_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("grp"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"), F.xxhash64("id").alias("key"))


def test_positions_count_every_row_once(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = positions(wide_rows(spark), ["grp"], ["key"], num_ranges=16)
        found = ranked.groupBy("grp").agg(
            F.count_distinct("pos").alias("distinct"), F.count(F.lit(1)).alias("n"), F.min("pos").alias("lo"),
            F.max("pos").alias("hi"), F.count_distinct("payload").alias("payloads")).orderBy("grp").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [tuple(r) for r in found] == [("a", 80_000, 80_000, 0, 79_999, 80_000), ("b", 160_000, 160_000, 0, 159_999, 160_000)]


def test_sample_sizes_are_exact_and_repeatable(spark):
    rows = wide_rows(spark, 100_005)
    first = C.sample_fraction(rows, ["grp"], 0.1)
    assert {r["grp"]: r["count"] for r in first.groupBy("grp").count().collect()} == {"a": 3334, "b": 6667}
    again = C.sample_fraction(rows.repartition(7), ["grp"], 0.1)
    assert first.select("article_id").exceptAll(again.select("article_id")).isEmpty()
    few = spark.createDataFrame([(i, "x") for i in range(5)] + [(i, "y") for i in range(15)], "article_id long, grp string")
    assert {r["grp"]: r["count"] for r in C.sample_fraction(few, ["grp"], 0.1).groupBy("grp").count().collect()} == {"y": 2}
    assert C.sample_fraction(few, ["grp"], 1.0).count() == 20
