"""Jobs over logged results and reviewers' error annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from newsframe.operators import results as R
from newsframe.operators import review as RV
from newsframe.session import checkpoint_root, fresh_workspace
from newsframe.sources import tables
from newsframe.sources.records import write_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.experiment_runs(spark, data_dir)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.error_reviews(spark, data_dir)


def comparable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs that are comparable: full-data rows, test rows where a source has them."""
    return R.comparable_runs(_runs(spark, data_dir)).select("run_id", "result_source", "split")


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best logged sparse-model validation run per scope."""
    return R.best_config(_runs(spark, data_dir))


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best logged validation run per model and per text field (politics)."""
    return R.best_per_group(_runs(spark, data_dir))


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best logged validation runs of sparse models (politics)."""
    return R.top_configs(_runs(spark, data_dir))


def scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and top-five validation F2 and best test F2 per scope."""
    return R.scope_comparison(_runs(spark, data_dir))


def results_leaderboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One comparable leaderboard over all model families, written as a table and a CSV file.

    Without a table of logged runs the leaderboard is empty.
    """
    try:
        runs = _runs(spark, data_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        runs = spark.createDataFrame([], tables.EXPERIMENT_RUNS)
    board = R.leaderboard(runs)
    write_table(board, output or fresh_workspace(spark, "results", "leaderboard"))
    return board


def validate_annotations(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Annotation rows whose category is outside the taxonomy, written to a new quarantine table."""
    reviews = _reviews(spark, data_dir)
    RV.check_columns(reviews)
    bad = RV.bad_rows(reviews)
    bad.write.parquet(quarantine or fresh_workspace(spark, "review", "quarantine"))
    return bad


def annotation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed model: rows, blank and invalid categories, completeness."""
    return RV.annotation_status(_reviews(spark, data_dir))


def error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated errors per model and category, in taxonomy order."""
    return RV.error_categories(_reviews(spark, data_dir))


def error_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts of the sparse model and the sequence classifier when both are complete."""
    return RV.category_comparison(_reviews(spark, data_dir))


def annotation_review(spark: SparkSession, data_dir: str, strict: bool = False,
                      output: str | None = None) -> DataFrame:
    """Category counts of every model whose annotations are complete.

    Required columns are checked first.  Two tables are written to the new folder
    ``output``: ``quarantine`` lists the rows with unknown categories and ``status``
    tells which models are complete.  With ``strict`` the job then fails if any row is
    in quarantine, and names them all.
    """
    reviews = _reviews(spark, data_dir)
    RV.check_columns(reviews)
    output = output or fresh_workspace(spark, "review", "annotations")
    RV.bad_rows(reviews).write.parquet(f"{output}/quarantine")
    RV.annotation_status(reviews).write.parquet(f"{output}/status")
    if strict:
        offending = spark.read.parquet(f"{output}/quarantine").collect()
        if offending:
            listed = "; ".join(f"{r['news_id']}/{r['model']}: {r['category']!r}" for r in offending)
            raise RV.AnnotationError(f"categories outside the taxonomy: {listed}")
    complete = spark.read.parquet(f"{output}/status").where(F.col("complete")).select("model")
    cats = RV.error_categories(reviews)
    return cats.join(complete, cats["model"].eqNullSafe(complete["model"]), "left_semi")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready comparison of all models on politics: the best comparable logged run of each."""
    return R.model_comparison(_runs(spark, data_dir))


def audit_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Numbers of reviews that no longer fit their article, for each article, model and issue.

    The new folder ``output`` gets two tables: ``sound`` reviews, and ``set_aside`` those with issues.
    """
    reviews = _reviews(spark, data_dir)
    RV.check_columns(reviews)
    output = output or fresh_workspace(spark, "review", "audit")
    checkpoint_root(spark)
    audited = RV.with_issues(reviews, tables.news_articles(spark, data_dir)).checkpoint()
    sound = F.size("issues") == 0
    audited.where(sound).drop("issues").write.parquet(f"{output}/sound")
    audited.where(~sound).write.parquet(f"{output}/set_aside")
    return audited.select("news_id", "model", F.explode("issues").alias("issue")).groupBy(
        "news_id", "model", "issue").agg(F.count(F.lit(1)).alias("reviews"))
