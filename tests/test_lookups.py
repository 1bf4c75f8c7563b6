"""Dictionary look-ups give the same rows whether the dictionary is broadcast or the join is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsframe.operators import common
from tests.conftest import rows


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Small tables are neither broadcast by size nor merged into fewer partitions."""
    monkeypatch.setattr(common, "FREQUENT_KEYS", 2)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def words(spark, n):
    """Made-up tokens: a third one word, a third another that no dictionary has, some null, the rest rare."""
    word = (F.when(F.col("id") % 3 == 0, "the").when(F.col("id") % 3 == 1, "unknown")
            .when(F.col("id") % 4 == 0, F.lit(None)).otherwise(F.concat(F.lit("w"), F.col("id") % 97)))
    return spark.range(n).select("id", word.alias("word"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_join_equals_plain_join(spark, no_broadcast, how):
    big = words(spark, 3_000)
    entries = [("the", 1, None), *[(f"w{k}", k, f"v{k}") for k in range(0, 97, 2)], ("unused", 5, "x")]
    dictionary = spark.createDataFrame(entries, "word string, a int, b string")
    split = common.join_words(big, dictionary, "word", how, max_rows=0)
    assert split.columns == ["word", "id", "a", "b"]
    assert rows(split) == rows(big.join(dictionary, "word", how))
    assert rows(common.join_words(big, dictionary, "word", how)) == rows(split)


def test_no_task_gets_all_rows_of_a_frequent_word(spark, no_broadcast):
    dictionary = spark.createDataFrame([("the", 1), *[(f"w{k}", k) for k in range(97)]], "word string, a int")
    split = common.join_words(words(spark, 12_000), dictionary, "word", max_rows=0)
    sizes = sorted(r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) == 4 and sizes[-1] < 1.5 * sizes[len(sizes) // 2]


def test_empty_tables(spark, no_broadcast):
    dictionary = spark.createDataFrame([("the", 1)], "word string, a int")
    assert common.join_words(words(spark, 0), dictionary, "word", max_rows=0).count() == 0
    assert common.join_words(words(spark, 6), dictionary.limit(0), "word", "inner", max_rows=-1).count() == 0
