"""Error slices, shared errors, stored style features, style coefficients, scored streams and class files."""

from __future__ import annotations

import csv
import os
import shutil
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from newsframe.operators import models as M
from newsframe.operators.corpus import SCOPE_FULL
from newsframe.operators.review import AnnotationError
from newsframe.plans import  review, sparse, streams
from newsframe.sources.tables import read_labeled_csv
from newsframe.streaming import ingest


def write_class(path, records):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(["title", "text", "subject", "date"])
        out.writerows(records)
    return str(path)


def test_class_files_come_back_unchanged(spark, tmp_path):
    # Made-up records with characters that CSV treats specially.
    fake = [(' outer "quoted" ', "two\r\nlines, one\nmore", "NA", "null"), ("a\\", 'b\\"c', "", "Ünï ☃")] * 2
    real = [("x", "", "", "\t")]
    got = read_labeled_csv(spark, write_class(tmp_path / "f.csv", fake), write_class(tmp_path / "r.csv", real))
    expected = [(i, int(i < 4), *[v or None for v in r]) for i, r in enumerate(fake + real)]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_class_files_may_be_empty_but_not_missing(spark, tmp_path):
    empty = write_class(tmp_path / "f.csv", [])
    real = write_class(tmp_path / "r.csv", [("t", "b", "s", "d")])
    assert [tuple(r) for r in read_labeled_csv(spark, empty, real).collect()] == [(0, 0, "t", "b", "s", "d")]
    with pytest.raises(AnalysisException):
        read_labeled_csv(spark, empty, str(tmp_path / "absent.csv"))


def test_newton_reaches_the_minimum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=200), 50 * rng.random(200), np.full(200, 7.0)])
    y = (x[:, 0] + rng.normal(size=200) > 0.3).astype(int)
    rows = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(y, x)], "label int, features array<double>")
    w, svm = M.fit_newton(rows, 3, [("logistic", 2.0), ("squared_hinge", 0.5)])
    p = 1 / (1 + np.exp(-(x @ w[:3] + w[3])))
    assert np.abs(2.0 * (p - y) @ x + w[:3]).max() < 1e-5
    assert abs((p - y).sum()) < 1e-6
    assert abs(w[2]) < 1e-9  # a constant feature gets no weight
    side, ones = np.where(y == 1, 1.0, -1.0), np.column_stack([x, np.ones(200)])
    slack = np.maximum(0, 1 - side * (ones @ svm))
    assert np.abs(svm - (side * slack) @ ones).max() < 1e-5  # its intercept is penalised too
    one_class = M.fit_newton(rows.where("label = 1"), 3, [("logistic", 1.0), ("squared_hinge", 1.0)])
    assert one_class[0].tolist() == [0, 0, 0, np.inf]
    assert np.isfinite(one_class[1]).all()


def changed_copy(spark, source, target, change):
    """Copy the tables of ``source`` and apply ``change`` to the articles."""
    shutil.copytree(source, target)
    articles = spark.read.parquet(f"{source}/news_articles.parquet")
    change(articles).write.parquet(f"{target}/changed")
    os.remove(f"{target}/news_articles.parquet")
    os.rename(f"{target}/changed", f"{target}/news_articles.parquet")
    return str(target)


def test_scored_stream_equals_the_batch_scores_and_restarts(spark, sf001, tmp_path):
    got = {r["article_id"]: r for r in streams.streaming_article_scoring(spark, sf001).collect()}
    batch = sparse.fit_and_score(spark, sf001).collect()
    assert all(abs(got[r["article_id"]]["margin"] - r["margin"]) < 1e-9 for r in batch)

    weights = spark.createDataFrame([("good", -1.0), ("hoax", 2.0)], "term string, weight double")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(*texts):
        spark.createDataFrame([(i, None, t, None, None, 0) for i, t in texts],
                              "article_id long, title string, text string, subject string, date string, label int"
                              ).write.mode("append").parquet(source)
        ingest.scoring_stream(spark, source, out, str(tmp_path / "state"), weights, 0.5, ["the"]).awaitTermination()
        return sorted((r["article_id"], r["margin"], r["prediction"])
                      for r in ingest.scoring_result(spark, out).collect())

    first = arrive((1, "The HOAX, a hoax!"), (2, None))
    assert first == [(1, 4.5, 1), (2, 0.5, 1)]
    assert arrive((3, "good good unknown")) == [*first, (3, -1.5, 0)]


def test_annotation_review_stores_quarantine_and_status(spark, tmp_path):
    # Made-up annotations: model a is complete, b has an unknown category.
    rows = [(1, "a", "FP", 0, 1, " otro "), (2, "b", "FN", 1, 0, "Otro"), (3, "b", "FN", 1, 0, "otro")]
    spark.createDataFrame(rows, "news_id long, model string, error_type string, true_label int, prediction int, "
                                "category string").write.parquet(f"{tmp_path}/error_reviews.parquet")
    counts = review.annotation_review(spark, str(tmp_path), output=f"{tmp_path}/out").collect()
    assert [(r["model"], r["category"], r["n"]) for r in counts] == [("a", "otro", 1)]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [tuple(r) for r in quarantine] == [(2, "b", "Otro", "unknown_category")]
    status = spark.read.parquet(f"{tmp_path}/out/status").collect()
    assert {r["model"]: r["complete"] for r in status} == {"a": True, "b": False}
    with pytest.raises(AnnotationError, match="2/b: 'Otro'"):
        review.annotation_review(spark, str(tmp_path), strict=True)
