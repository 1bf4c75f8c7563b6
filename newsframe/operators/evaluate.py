"""Evaluation of predictions tables: metrics, exact ROC AUC and curve, confusion cells.

Every operator takes a predictions table with ``label`` and ``prediction``
(and ``score`` where needed) plus the group columns that identify a run, so one
job evaluates any number of models, configurations and splits.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.operators.common import safe_div
from newsframe.session import checkpoint_root

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "f2"]


def metric_columns(tp, fp, fn, tn) -> dict:
    """Accuracy and class-1 precision, recall, F1 and F2; a zero denominator gives 0."""
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    return {
        "accuracy": safe_div(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": safe_div(2 * precision * recall, precision + recall),
        "f2": safe_div(5 * tp, 5 * tp + 4 * fn + fp),
    }


def confusion_counts(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return pred.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def classification_metrics(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group: tp, fp, fn, tn and the five metrics."""
    cells = confusion_counts(pred, group_cols)
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return cells.select(*group_cols, "tp", "fp", "fn", "tn", *[c.alias(k) for k, c in m.items()])


def confusion_matrix(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """Four rows per group, (label, prediction) in {0, 1}^2, zero cells included."""
    cells = confusion_counts(pred, group_cols)
    quad = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(c).alias("n"))
                     for a, b, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return cells.select(*group_cols, F.inline(quad))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                   buckets: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order within each group.

    ``order_col`` must be unique within a group (aggregate ties first).  The
    rows are cut into value ranges at approximate quantiles of ``order_col``
    (a bounded boundary list), each range is summed on its own, offsets come
    from a running sum over the small per-range totals table, and a window
    inside each range finishes the job.  No task sees more than about one
    range of one group, so a single large group does not end up in one task.
    Adds ``cum_<col>`` for every value column.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The input is read twice (range boundaries, then sums); a checkpoint in
    # the shared folder computes it once and cuts its lineage.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(v for v in df.approxQuantile(order_col, probs, 0.001) if v is not None))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    staged = df.withColumn("_oc", F.col(order_col).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_oc", outputCol="_range",
                        handleInvalid="keep").transform(staged).drop("_oc")
    g = list(group_cols)
    totals = ranged.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) if g else \
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                            for c in value_cols])
    inside = Window.partitionBy(*g, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in value_cols])
    out = local.join(F.broadcast(offsets), [*g, "_range"], "inner")
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in value_cols])


def _score_counts(pred: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    return pred.groupBy(*group_cols, F.col("score").alias(order)).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def roc_auc(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact area under the ROC curve per group; null when a class is missing.

    Sums, over distinct scores, positives times (negatives scoring lower plus
    half the negatives scoring the same), divided by ``P * N``.
    """
    counts = _score_counts(pred, group_cols, "_s")
    cum = running_totals(counts, group_cols, "_s", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_area"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p") * F.col("_n")))
    return agg.select(*group_cols, auc.cast("double").alias("roc_auc"))


def roc_curve(pred: DataFrame, group_cols: list[str]) -> DataFrame:
    """ROC points per distinct score threshold, plus the origin, for groups with both classes."""
    counts = _score_counts(pred, group_cols, "_s").withColumn("_desc", -F.col("_s"))
    cum = running_totals(counts, group_cols, "_desc", ["pos", "neg"])
    g = list(group_cols)
    totals = cum.groupBy(*g).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")).where(
        (F.col("_p") > 0) & (F.col("_n") > 0))
    points = cum.join(F.broadcast(totals), g, "inner").select(
        *g, F.col("_s").alias("threshold"),
        (F.col("cum_neg") / F.col("_n")).alias("fpr"), (F.col("cum_pos") / F.col("_p")).alias("tpr"))
    origin = totals.select(*g, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def minmax_scores(pred: DataFrame, group_cols: list[str], margin_col: str = "margin") -> DataFrame:
    """Scores in [0, 1] by min-max scaling of margins over each scored set."""
    bounds = pred.groupBy(*group_cols).agg(F.min(margin_col).alias("_lo"), F.max(margin_col).alias("_hi"))
    out = pred.join(F.broadcast(bounds), list(group_cols), "inner")
    score = (F.col(margin_col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9))
    return out.withColumn("score", score).drop("_lo", "_hi")


def error_summary(pred: DataFrame, min_sample: int = 30) -> DataFrame:
    """False positives and negatives, and whether there are too few errors to study."""
    agg = pred.agg(F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("n_fp"),
                   F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("n_fn"))
    return agg.select("n_fp", "n_fn", (F.col("n_fp") + F.col("n_fn")).alias("n_errors"),
                      ((F.col("n_fp") + F.col("n_fn")) < min_sample).alias("small_sample"))


def confidence(prediction, p_fake):
    """Probability of the predicted class."""
    return F.when(prediction == 1, p_fake).otherwise(F.lit(1.0) - p_fake)
