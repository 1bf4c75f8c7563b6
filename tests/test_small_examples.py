"""Profiles, rankings, samples, weights and records on small made-up rows with results worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe.functions import text as T
from newsframe.operators import corpus as C
from newsframe.operators import evaluate as EV
from newsframe.operators import models as M
from newsframe.operators import profile as PR
from newsframe.operators import results as R
from newsframe.operators import vectorize as V
from newsframe.operators.fingerprint import corpus_fingerprint
from newsframe.plans import sparse, studies
from tests.conftest import rows


def test_length_stats(spark):
    df = spark.createDataFrame([(1, "a b", "one two three"), (1, None, "one"), (0, "x", None)],
                               "label int, title string, text string")
    got = {(r["label"], r["field"]): (r["mean"], r["median"], r["std"]) for r in PR.length_stats(df).collect()}
    assert got == {(1, "title"): (1.0, 1.0, 1.41), (1, "body"): (2.0, 2.0, 1.41), (1, "full"): (3.0, 3.0, 2.83),
                   (0, "title"): (1.0, 1.0, None), (0, "body"): (0.0, 0.0, None), (0, "full"): (1.0, 1.0, None)}


def test_length_histogram(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a b c"), (1, "a b c d e")], "label int, text string")
    assert rows(PR.length_histogram(df, bins=2)) == [
        (0, 0, 1.0, 3.0, 1, 0.25), (0, 1, 3.0, 5.0, 1, 0.25), (1, 0, 1.0, 3.0, 0, 0.0), (1, 1, 3.0, 5.0, 1, 0.5)]


def test_pattern_prevalence(spark):
    df = spark.createDataFrame([(0, "why? www.a.org"), (0, "no"), (1, "wow!"), (1, None)], "label int, full_text string")
    got = {(r["label"], r["pattern"]): r["pct"] for r in PR.pattern_prevalence(df).collect()}
    assert got == {(0, "!"): 0, (0, "?"): 50, (0, "URL"): 50, (1, "!"): 50, (1, "?"): 0, (1, "URL"): 0}


def test_fingerprints_follow_content_not_order(spark):
    def of(data, **kw):
        df = spark.createDataFrame(data, "article_id long, text string").repartition(3)
        return corpus_fingerprint(df, **kw).first()["fingerprint"]

    base = of([(1, "a"), (2, None)])
    assert base == of([(2, ""), (1, "a")])
    assert len({base, of([(1, None), (2, "a")]), of([(1, "a"), (2, "b")]), of([(1, "a"), (2, None)], width=50)}) == 4


def test_top_words_and_bigrams(spark):
    df = spark.createDataFrame([(0, "The cat, THE cat dog2 ab zoo"), (0, "a b a b"), (1, None)], "label int, full_text string")
    assert rows(PR.top_words(df, k=2)) == [(0, 1, "cat", 2), (0, 2, "the", 2)]
    assert rows(PR.top_ngrams(df, "full_text", k=3)) == [(0, 1, "a b", 2), (0, 2, "the cat", 2), (0, 3, "ab zoo", 1)]


def test_errors_and_scaled_margins(spark):
    pred = spark.createDataFrame([("a", 0, 1, 3.0), ("a", 1, 0, -1.0), ("a", 1, 1, 1.0), ("b", 0, 1, 7.0)],
                                 "split string, label int, prediction int, margin double")
    assert rows(EV.error_summary(pred)) == [(2, 1, 3, True)]
    assert rows(EV.error_summary(pred, min_sample=3)) == [(2, 1, 3, False)]
    scaled = {(r["split"], r["margin"]): r["score"] for r in EV.minmax_scores(pred, ["split"]).collect()}
    assert scaled == pytest.approx({("a", 3.0): 1, ("a", -1.0): 0, ("a", 1.0): 0.5, ("b", 7.0): 0}, abs=1e-8)


def test_samples_per_class_are_seeded_and_capped(spark):
    df = spark.createDataFrame([(i, int(i < 4)) for i in range(50)], "article_id long, label int")
    once = rows(C.sample_per_class(df, 10))
    assert once == rows(C.sample_per_class(df.repartition(5), 10)) != rows(C.sample_per_class(df, 10, seed=1))
    assert [sum(r[1] == k for r in once) for k in (0, 1)] == [10, 4]


def test_bags_of_words_hold_known_terms_only(spark):
    docs = spark.createDataFrame([(1, i, "train", 0, t) for i, t in enumerate(["aa bb aa", "bb aa", "cc x"])],
                                 "cfg int, article_id long, split string, label int, text string")
    counts = V.term_counts(docs.withColumn("terms", V.term_tokens(F.col("text"))), ["cfg"], "terms")
    vocab = V.cut_vocabulary(V.vocabulary(counts, docs, ["cfg"], 10), ["cfg"], [10])
    bag = V.weighted_terms(counts, vocab, ["cfg"], ("bow",)).select("article_id", "term", "value")
    assert rows(bag) == [(0, "aa", 2.0), (0, "bb", 1.0), (1, "aa", 1.0), (1, "bb", 1.0)]


def test_weights_are_ranked_in_both_directions(spark):
    weights = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c d", -3.0), ("e", 0.5)], "term string, weight double")
    ranked = sparse._ranked_weights(weights).select("rank", "term")
    assert rows(ranked) == [(1, "c d"), (2, "a"), (3, "b"), (4, "e")]
    assert rows(sparse.directional_top(weights, 2)) == [
        ("fake", 1, "a", 2.0), ("fake", 2, "b", 2.0), ("real", 1, "c d", -3.0), ("real", 2, "e", 0.5)]


def test_overlap_of_top_terms(spark):
    tops = spark.createDataFrame([("m", "fake", "a"), ("m", "fake", "b"), ("n", "fake", "b"), ("n", "fake", "c")],
                                 "model string, direction string, term string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sparse.term_overlap_table(tops, ("m", "n")).collect()}
    assert got["fake", "m", "m"] == (2, 1.0) and got["fake", "m", "n"] == (1, 1 / 3)
    assert got["real", "m", "n"] == (0, 0.0) and len(got) == 6


def test_masking_is_decided_on_validation_alone(spark):
    def decided(original, normalized):
        f2 = [("original", "val", original), ("normalized", "val", normalized), ("original", "test", 1.0),
              ("normalized", "test", 0.0)]
        return sparse.decision_from_rows(spark.createDataFrame(
            f2, "source_condition string, split string, f2 double")).first()["use_source_normalization"]

    assert decided(0.75, 0.5) and not decided(0.75, 0.74) and not decided(0.5, 0.9)


def test_logistic_regression_is_stationary(spark):
    rng = np.random.default_rng(4)
    words = [[f"w{k}" for k in rng.integers(0, 6, rng.integers(0, 9))] for _ in range(80)]
    y = np.array([int("w1" in w or rng.random() < 0.3) for w in words])
    docs = spark.createDataFrame([(int(a), w) for a, w in zip(y, words)], "label int, terms array<string>")
    known = [f"w{k}" for k in range(6)]
    model = M.logistic_regression(M.count_vectors(docs, "terms", known), C=2.0)
    x = np.array([[w.count(k) for k in known] for w in words])
    p = 1 / (1 + np.exp(-(x @ model.coefficients.toArray() + model.intercept)))
    assert np.abs(2 * x.T @ (p - y) + model.coefficients.toArray()).max() < 1e-3
    assert abs((p - y).sum()) < 1e-3


def test_truncated_texts(spark):
    df = spark.createDataFrame([("  abc def ",), (None,)], "t string")
    assert [r[0] for r in df.select(T.truncate_text(F.col("t"), 5)).collect()] == ["abc d", ""]


def test_display_labels(spark):
    runs = spark.createDataFrame([("svm", None, "tfidf", "body"), ("lr", "glove_avg", None, None), ("style", None, None, None)],
                                 "model string, representation string, vectorizer string, text_field string")
    assert [r["display_label"] for r in R.with_display_label(runs).collect()] == ["svm (tfidf, body)", "lr (glove_avg)", "style"]


def test_the_whole_study_in_one_table(spark, sf0001, tmp_path):
    found = studies.study_results(spark, sf0001, str(tmp_path / "study")).orderBy("place").collect()
    assert [r["place"] for r in found] == list(range(1, 8))
    kinds = sorted((r["result_source"], r["dataset_scope"], r["representation"]) for r in found if r["representation"])
    assert kinds == [("embedding", "politics", v) for v in ("glove_avg", "glove_avg", "word2vec_avg", "word2vec_avg")]
    assert [r["dataset_scope"] for r in found] == ["politics"] * 6 + ["full_dataset"]
    f2 = [r["f2"] for r in found[:6]]
    assert f2 == sorted(f2, reverse=True) and all(math.isfinite(v) for v in f2)
    assert len({r["use_source_normalization"] for r in found}) == 1
    assert spark.read.csv(f"{tmp_path}/study/csv", header=True).count() == 7
