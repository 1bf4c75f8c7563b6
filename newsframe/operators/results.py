"""Logged experiment results: comparable runs, best configurations, leaderboards.

Result tables hold one row per logged run and split; they are small next to
the corpus, but every operator here is still a grouped DataFrame job so a log
of any length works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIMARY_SCOPE = "politics"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Exact repeat rows count once."""
    return runs.distinct()


def comparable_runs(runs: DataFrame) -> DataFrame:
    """Full-data runs; within a source with any test row, only its test rows."""
    full = distinct_runs(runs).where(F.coalesce(F.col("sample_frac"), F.lit(1.0)) >= 1.0)
    has_test = Window.partitionBy("result_source")
    flagged = full.withColumn("_has_test", F.max((F.col("split") == "test").cast("int")).over(has_test) == 1)
    return flagged.where(~F.col("_has_test") | (F.col("split") == "test")).drop("_has_test")


def validation_rows(runs: DataFrame, source: str = "baseline", scope: str | None = None) -> DataFrame:
    rows = distinct_runs(runs).where((F.col("result_source") == source) & (F.col("split") == "val"))
    if scope is not None:
        rows = rows.where(F.col("dataset_scope") == scope)
    return rows


def with_display_label(runs: DataFrame) -> DataFrame:
    """Add ``display_label``, a run's model and what else tells it apart, such as ``linear_svm (tfidf, body)``."""
    details = F.concat_ws(", ", "representation", "vectorizer", "text_field")
    return runs.withColumn("display_label", F.when(details == "", F.col("model")).otherwise(
        F.concat(F.coalesce("model", F.lit("unnamed")), F.lit(" ("), details, F.lit(")"))))


def best_per(rows: DataFrame, group_col: str) -> DataFrame:
    """Row with the highest F2 per group value, ties by lowest run id."""
    w = Window.partitionBy(group_col).orderBy(F.desc("f2_fake"), F.asc("run_id"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def best_config(runs: DataFrame) -> DataFrame:
    rows = validation_rows(runs).where(F.col("dataset_scope").isNotNull())
    return best_per(rows, "dataset_scope").select(
        "dataset_scope", "run_id", "model", "vectorizer", "text_field", F.col("f2_fake").alias("f2"))


def best_per_group(runs: DataFrame, scope: str = PRIMARY_SCOPE) -> DataFrame:
    rows = validation_rows(runs, scope=scope)
    parts = [best_per(rows, g).select(F.lit(g).alias("grouping"), F.col(g).alias("group_value"), "run_id",
                                      F.col("f2_fake").alias("f2"))
             for g in ("model", "text_field")]
    return parts[0].unionByName(parts[1])


def top_configs(runs: DataFrame, n: int = 10, scope: str = PRIMARY_SCOPE) -> DataFrame:
    rows = validation_rows(runs, scope=scope)
    w = Window.orderBy(F.desc("f2_fake"), F.asc("run_id"))
    ranked = rows.withColumn("place", F.row_number().over(w)).where(F.col("place") <= n)
    return ranked.select("place", "run_id", "model", "vectorizer", "text_field", F.col("f2_fake").alias("f2"))


def scope_comparison(runs: DataFrame, top: int = 5) -> DataFrame:
    rows = distinct_runs(runs).where((F.col("result_source") == "baseline") & F.col("dataset_scope").isNotNull())
    val = rows.where(F.col("split") == "val")
    w = Window.partitionBy("dataset_scope").orderBy(F.desc("f2_fake"), F.asc("run_id"))
    val_stats = val.withColumn("_r", F.row_number().over(w)).groupBy("dataset_scope").agg(
        F.max("f2_fake").alias("best_val_f2"),
        F.avg(F.when(F.col("_r") <= top, F.col("f2_fake"))).alias("top5_val_f2"))
    test_stats = rows.where(F.col("split") == "test").groupBy("dataset_scope").agg(
        F.max("f2_fake").alias("best_test_f2"))
    scopes = rows.select("dataset_scope").distinct()
    return (scopes.join(val_stats, "dataset_scope", "left").join(test_stats, "dataset_scope", "left")
            .select("dataset_scope", "best_val_f2", "top5_val_f2", "best_test_f2"))


def leaderboard(runs: DataFrame) -> DataFrame:
    """Comparable runs of every family, primary scope first, then by F2."""
    rows = comparable_runs(runs)
    primary = F.coalesce(F.col("dataset_scope") == PRIMARY_SCOPE, F.lit(False))
    w = Window.orderBy(F.when(primary, 0).otherwise(1), F.desc("f2_fake"), F.asc("run_id"))
    auc = F.when(F.isnan("roc_auc"), F.lit(None)).otherwise(F.col("roc_auc"))
    return rows.select("run_id", "result_source", "model", "dataset_scope", "split",
                       F.col("f2_fake").alias("f2"), "accuracy", auc.alias("roc_auc"),
                       F.row_number().over(w).alias("place"))


CHART_SOURCES = ("baseline", "linguistic", "embedding", "transformer")
READABLE_MODELS = {"distilbert": "DistilBERT", "distilbert-base-uncased": "DistilBERT"}


def model_comparison(runs: DataFrame, scope: str = PRIMARY_SCOPE) -> DataFrame:
    """The best comparable run of each source and readable model label, in order of F2.

    A run whose F2 is not a number ranks last.
    """
    rows = comparable_runs(runs).where(F.col("result_source").isin(*CHART_SOURCES) & (F.col("dataset_scope") == scope))
    label = F.coalesce(*[F.when(F.col("model") == m, F.lit(name)) for m, name in READABLE_MODELS.items()],
                       F.concat("representation", F.lit(" / "), "model"), "model")
    f2 = F.when(~F.isnan("f2_fake"), F.col("f2_fake"))
    best = rows.groupBy("result_source", label.alias("label")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct(f2.alias("_f2"), -F.col("run_id"), "run_id", "split", F.col("f2_fake").alias("f2"),
                       F.col("recall_fake").alias("recall"), "accuracy")).alias("_best"))
    order = Window.orderBy(F.desc_nulls_last("_best._f2"), "result_source", "label")
    return best.select(F.row_number().over(order).alias("place"), "result_source", "label", "runs",
                       *[F.col(f"_best.{c}").alias(c) for c in ("run_id", "split", "f2", "recall", "accuracy")])
