"""Edge cases of histograms, metrics, caches and absent tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsframe.operators import evaluate as EV
from newsframe.operators.fingerprint import fingerprint_value
from newsframe.plans import review
from newsframe.sources.cache import KeyedCache


def test_curves_of_no_predictions_are_empty(spark):
    none = spark.createDataFrame([], "grp string, label int, score double")
    assert EV.roc_auc(none, ["grp"]).count() == 0


def test_forced_results_replace_earlier_ones(spark, tmp_path):
    cache = KeyedCache(spark, str(tmp_path))
    for k in range(6):
        cache.get_or_compute("key", lambda: spark.range(1).select(F.lit(k).alias("k")), force=True)
        assert cache.get_or_compute("key", lambda: None).first()["k"] == k


def test_fingerprints_tell_null_from_empty(spark):
    a, b = (spark.createDataFrame([(1, t)], "id long, t string") for t in (None, ""))
    assert fingerprint_value(a, ["id", "t"]) != fingerprint_value(b, ["id", "t"])


def test_leaderboard_without_logged_runs_is_empty(spark, tmp_path):
    assert review.results_leaderboard(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
