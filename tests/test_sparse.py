"""Vocabulary, TF-IDF, Naive Bayes, linear solvers and evaluation metrics."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from newsframe.operators import evaluate as EV
from newsframe.operators import models as M
from newsframe.operators import vectorize as V
from tests.conftest import rows

KEYS = ["cfg"]


def small_features(spark, texts, labels=None, splits=None):
    labels = labels or [0] * len(texts)
    splits = splits or ["train"] * len(texts)
    docs = spark.createDataFrame([(1, i + 1, s, l, t) for i, (t, l, s) in enumerate(zip(texts, labels, splits))],
                                 "cfg int, article_id long, split string, label int, text string")
    docs = docs.withColumn("terms", V.term_tokens(F.col("text")))
    counts = V.term_counts(docs, KEYS, "terms")
    train = docs.where(F.col("split") == "train")
    vocab = V.vocabulary(counts.where(F.col("split") == "train"), train, KEYS, 10)
    return docs, counts, V.cut_vocabulary(vocab, KEYS, [10])


def test_vocabulary_and_tfidf_example(spark):
    _, counts, vocab = small_features(spark, ["aa aa bb", "aa bb cc", "bb x"])
    got = {r["term"]: (r["doc_freq"], round(r["idf"], 6), r["term_idx"]) for r in vocab.collect()}
    assert got == {"aa": (2, 1.287682, 0), "bb": (3, 1.0, 1)}
    tf = V.weighted_terms(counts, vocab, KEYS, ("tfidf",))
    first = {r["term"]: round(r["value"], 6) for r in tf.where("article_id = 1").collect()}
    assert first == {"aa": 0.932192, "bb": 0.361965}
    norms = tf.groupBy("article_id").agg(F.sum(F.col("value") ** 2).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-12 for r in norms)


def test_naive_bayes_example(spark):
    # Two terms; class 0 documents hold counts (1,0), (2,1), (1,1); class 1 holds (0,3).
    feats = [(1, 0, "t1", 1.0), (2, 0, "t1", 2.0), (2, 0, "t2", 1.0), (3, 0, "t1", 1.0), (3, 0, "t2", 1.0),
             (4, 1, "t2", 3.0)]
    f = spark.createDataFrame([(1, *r) for r in feats], "cfg int, article_id long, label int, term string, value double")
    vocab = spark.createDataFrame([(1, "t1"), (1, "t2")], "cfg int, term string")
    docs = spark.createDataFrame([(1, 1, 0), (1, 2, 0), (1, 3, 0), (1, 4, 1)], "cfg int, article_id long, label int")
    lp, pri = M.naive_bayes(f, vocab, docs, KEYS, (1.0,))
    priors = {r["label"]: math.exp(r["log_prior"]) for r in pri.collect()}
    assert abs(priors[0] - 0.75) < 1e-12 and abs(priors[1] - 0.25) < 1e-12
    w, _ = M.naive_bayes_linear(lp, pri, KEYS)
    got = {r["term"]: round(r["weight"], 6) for r in w.collect()}
    assert got == {"t1": -1.139434, "t2": 0.757686}


def test_metrics_examples(spark):
    preds = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3
    df = spark.createDataFrame([("s", y, p) for y, p in preds], "split string, label int, prediction int")
    m = EV.classification_metrics(df, ["split"]).collect()[0]
    assert [round(m[k], 6) for k in EV.METRIC_COLUMNS] == [0.625, 0.666667, 0.5, 0.571429, 0.526316]
    zeros = spark.createDataFrame([("s", 0, 0)] * 3, "split string, label int, prediction int")
    z = EV.classification_metrics(zeros, ["split"]).collect()[0]
    assert [z[k] for k in EV.METRIC_COLUMNS] == [1.0, 0.0, 0.0, 0.0, 0.0]
    cm = rows(EV.confusion_matrix(zeros, ["split"]))
    assert cm == [("s", 0, 0, 3), ("s", 0, 1, 0), ("s", 1, 0, 0), ("s", 1, 1, 0)]


def test_roc_auc_and_curve_with_ties(spark):
    df = spark.createDataFrame([("s", 1, 0.9), ("s", 1, 0.5), ("s", 0, 0.5), ("s", 0, 0.1), ("t", 1, 0.3)],
                               "split string, label int, score double")
    auc = {r["split"]: r["roc_auc"] for r in EV.roc_auc(df, ["split"]).collect()}
    assert auc == {"s": 0.875, "t": None}
    curve = rows(EV.roc_curve(df, ["split"]))
    assert curve == [("s", 0.1, 1.0, 1.0), ("s", 0.5, 0.5, 1.0), ("s", 0.9, 0.0, 0.5), ("s", None, 0.0, 0.0)]


def test_running_totals_many_ranges(spark):
    df = spark.createDataFrame([("g", float(i), 1) for i in range(500)], "g string, k double, v int")
    out = EV.running_totals(df, ["g"], "k", ["v"], buckets=7)
    assert all(r["cum_v"] == int(r["k"]) + 1 for r in out.collect())


def _sparse_problem(spark, seed=1, n=40, dim=12):
    rng = np.random.default_rng(seed)
    data = []
    for i in range(n):
        idx = np.sort(rng.choice(dim, 4, replace=False))
        val = rng.integers(1, 4, size=4).astype(float)
        data.append((int(rng.integers(0, 2)), idx.tolist(), val.tolist()))
    return spark.createDataFrame(data, "label int, indices array<int>, values array<double>"), data


def _dense(data, dim):
    X = np.zeros((len(data), dim))
    for i, (_, idx, val) in enumerate(data):
        X[i, idx] = val
    y = np.array([1.0 if d[0] == 1 else -1.0 for d in data])
    return X, y


def test_squared_hinge_svm_is_stationary(spark):
    df, data = _sparse_problem(spark)
    w, b = M.fit_squared_hinge(df, 12, C=1.0)
    X, y = _dense(data, 12)
    slack = np.maximum(0, 1 - y * (X @ w + b))
    grad_w = w - 2 * (X.T @ (y * slack))
    grad_b = b - 2 * np.sum(y * slack)
    assert np.max(np.abs(grad_w)) < 1e-4 and abs(grad_b) < 1e-4


def test_sparse_logistic_is_stationary(spark):
    df, data = _sparse_problem(spark, seed=2)
    w, b = M.fit_logistic_sparse(df, 12, C=1.0)
    X, y = _dense(data, 12)
    s = 1 / (1 + np.exp(y * (X @ w + b)))
    assert np.max(np.abs(w - X.T @ (y * s))) < 1e-4 and abs(np.sum(y * s)) < 1e-4


def test_models_fitted_side_by_side_equal_single_fits(spark):
    df, data = _sparse_problem(spark, seed=3)
    models = [("logistic_regression", 1.0), ("linear_svm", 1.0)]
    for (w, b), (family, c) in zip(M.fit_sparse_models(df, 12, models), models):
        alone, intercept = M.fit_sparse(df, 12, family, c)
        np.testing.assert_allclose([*w, b], [*alone, intercept], atol=1e-6)
    one_class = df.where("label = 1")
    (w, b), (_, bounded) = M.fit_sparse_models(one_class, 12, models)
    assert not w.any() and b == np.inf and np.isfinite(bounded)
