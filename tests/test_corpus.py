"""Corpus preparation: dedup, temporal split cuts, sampling, stored splits."""

from __future__ import annotations

import datetime as dt
import re

import duckdb

from newsframe.operators import corpus as C
from tests.conftest import rows


def test_temporal_split_cut_in_double_arithmetic(spark):
    # 90 rows over three dates, one of them hot: cuts at 62 and 76.
    data = [(i, dt.date(2017, 1, 1 + (0 if i < 60 else 1 if i < 70 else 2))) for i in range(90)]
    df = spark.createDataFrame(data, "article_id long, parsed_date date")
    out = {r["article_id"]: r["split"] for r in C.temporal_split(df).collect()}
    assert [out[i] for i in (61, 62, 75, 76, 89)] == ["train", "val", "val", "test", "test"]
    assert sum(v == "train" for v in out.values()) == 62 and sum(v == "val" for v in out.values()) == 14


def test_dedup_null_keys_equal_and_earliest_wins(spark):
    data = [(1, None, "b", dt.date(2017, 3, 1), 1), (2, None, "b", dt.date(2017, 1, 1), 0),
            (3, "t", "b", dt.date(2017, 1, 1), 1), (4, "t", "b ", dt.date(2016, 1, 1), 0)]
    df = spark.createDataFrame(data, "article_id long, title string, text string, parsed_date date, label int")
    first = rows(C.dedup_first(df).select("article_id", "label"))
    earliest = rows(C.dedup_earliest(df).select("article_id", "label"))
    assert first == [(1, 1), (3, 1), (4, 0)]
    assert earliest == [(2, 0), (3, 1), (4, 0)]
    once = df.join(C.dedup_first(df).select("article_id"), "article_id")
    assert rows(C.dedup_first(once)) == rows(C.dedup_first(df))


def test_sample_fraction_exact_sizes(spark):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(1, 206)], "article_id long, split string")
    out = C.sample_fraction(df, ["split"], 0.1, seed=42)
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    n_a = sum(1 for i in range(1, 206) if i % 3)
    assert sizes == {"a": round(0.1 * n_a), "b": round(0.1 * (205 - n_a))}
    assert rows(out) == rows(C.sample_fraction(df.repartition(7), ["split"], 0.1, seed=42))


PREPARE_SQL = """
WITH raw AS (SELECT * FROM read_parquet('{d}/news_articles.parquet')),
parsed AS (
  SELECT *, coalesce(
    try_strptime(trim(date), '%B %d, %Y'), try_strptime(trim(date), '%d-%b-%y'),
    try_strptime(trim(date), '%b %d, %Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS pd
  FROM raw),
dated AS (SELECT * FROM parsed WHERE pd IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY title, text ORDER BY pd, article_id) AS rn FROM dated),
kept AS (SELECT * FROM ranked WHERE rn = 1),
scoped AS (
  SELECT 'full_dataset' AS scope, * FROM kept
  UNION ALL
  SELECT 'politics', * FROM kept
  WHERE (label = 0 AND subject = 'politicsNews') OR (label = 1 AND subject = 'politics')),
pos AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY pd, article_id) - 1 AS p,
               count(*) OVER (PARTITION BY scope) AS n FROM scoped)
SELECT scope, CASE WHEN p < floor(n * 0.7::DOUBLE) THEN 'train'
                   WHEN p < floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split,
       article_id, label, pd AS parsed_date
FROM pos
"""
