"""Result-log selection and annotation review on made-up rows."""

from __future__ import annotations

import math

import pytest

from newsframe.operators import results as R
from newsframe.operators import review as RV
from newsframe.sources.tables import ERROR_REVIEWS, EXPERIMENT_RUNS
from tests.conftest import rows


def runs(spark, items):
    full = []
    for it in items:
        row = {f.name: None for f in EXPERIMENT_RUNS.fields}
        row.update(accuracy=0.9, precision_fake=0.9, recall_fake=0.9, f1_fake=0.9)
        row.update(it)
        full.append(tuple(row[f.name] for f in EXPERIMENT_RUNS.fields))
    return spark.createDataFrame(full, EXPERIMENT_RUNS)


def test_comparable_runs_and_leaderboard(spark):
    df = runs(spark, [
        dict(run_id=1, result_source="baseline", model="m", dataset_scope="politics", split="val", f2_fake=0.8),
        dict(run_id=2, result_source="baseline", model="m", dataset_scope="politics", split="test", f2_fake=0.7),
        dict(run_id=2, result_source="baseline", model="m", dataset_scope="politics", split="test", f2_fake=0.7),
        dict(run_id=3, result_source="embedding", model="m", dataset_scope=None, split="val", f2_fake=0.9,
             roc_auc=float("nan")),
        dict(run_id=4, result_source="embedding", model="m", dataset_scope="full_dataset", split="val",
             f2_fake=0.95, sample_frac=0.5),
    ])
    assert rows(R.comparable_runs(df).select("run_id", "split")) == [(2, "test"), (3, "val")]
    board = {r["run_id"]: (r["place"], r["roc_auc"]) for r in R.leaderboard(df).collect()}
    assert board[2][0] == 1 and board[3][0] == 2 and board[3][1] is None


def test_best_config_and_scope_comparison(spark):
    df = runs(spark, [
        dict(run_id=5, result_source="baseline", model="a", dataset_scope="politics", split="val", f2_fake=0.8),
        dict(run_id=4, result_source="baseline", model="b", dataset_scope="politics", split="val", f2_fake=0.8),
        dict(run_id=6, result_source="baseline", model="a", dataset_scope=None, split="val", f2_fake=0.99),
        dict(run_id=7, result_source="baseline", model="a", dataset_scope="politics", split="test", f2_fake=0.6),
    ])
    best = R.best_config(df).collect()
    assert [(r["dataset_scope"], r["run_id"]) for r in best] == [("politics", 4)]
    comp = R.scope_comparison(df).collect()[0]
    assert comp["best_val_f2"] == 0.8 and math.isclose(comp["top5_val_f2"], 0.8) and comp["best_test_f2"] == 0.6


def reviews(spark, items):
    return spark.createDataFrame([(i, m, "FP", "t", "x", 0, 1, 0.5, c, None) for i, (m, c) in enumerate(items)],
                                 ERROR_REVIEWS)


def test_annotation_status_and_categories(spark):
    df = reviews(spark, [("a", " otro "), ("a", "titulo_ambiguo"), ("a", "otro"), ("b", "Otro"), ("b", None),
                         ("c", "  "), (None, "otro")])
    status = {r["model"]: (r["rows"], r["blank"], r["invalid"], r["complete"])
              for r in RV.annotation_status(df).collect()}
    assert status == {"a": (3, 0, 0, True), "b": (2, 1, 1, False), "c": (1, 1, 0, False), None: (1, 0, 0, True)}
    cats = rows(RV.error_categories(df).where("model = 'a'"))
    assert cats == [("a", "otro", 7, 2), ("a", "titulo_ambiguo", 2, 1)]
    assert rows(RV.bad_rows(df).select("model", "category")) == [("b", "Otro")]


def test_category_comparison_requires_both_complete(spark):
    complete = reviews(spark, [("bow_linear_svm", "otro"), ("seq_classifier", "sesgo_fuente")])
    assert RV.category_comparison(complete).count() == 2
    partial = reviews(spark, [("bow_linear_svm", "otro"), ("seq_classifier", "")])
    assert RV.category_comparison(partial).count() == 0


def test_missing_columns_fail(spark):
    with pytest.raises(RV.AnnotationError):
        RV.check_columns(reviews(spark, [("a", "otro")]).drop("category"))
