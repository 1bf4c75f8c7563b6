"""Review of misclassified articles: annotation validation, completeness, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import strip_ws
from newsframe.operators.common import join_lookup

# The error taxonomy reviewers choose from, in reporting order.
TAXONOMY = (
    "lenguaje_neutral_en_fake",
    "titulo_ambiguo",
    "ironia_sarcasmo",
    "informacion_parcialmente_verdadera",
    "sesgo_fuente",
    "tema_politico_cargado",
    "otro",
)

REQUIRED_COLUMNS = ("news_id", "model", "error_type", "true_label", "prediction", "category")


class AnnotationError(ValueError):
    """Raised when annotations are missing columns or carry unknown categories."""


def check_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise AnnotationError(f"annotations lack required columns: {', '.join(missing)}")


def _stripped() -> F.Column:
    return strip_ws(F.coalesce(F.col("category"), F.lit("")))


def _valid(taxonomy: tuple[str, ...]) -> F.Column:
    return _stripped().isin(*taxonomy)


def classified(df: DataFrame, taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    """Adds ``_cat`` (stripped category), ``_blank`` and ``_invalid``."""
    cat = _stripped()
    return df.withColumns({"_cat": cat, "_blank": cat == "", "_invalid": (cat != "") & ~_valid(taxonomy)})


def bad_rows(df: DataFrame, taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    """Rows whose non-blank category lies outside the taxonomy."""
    return classified(df, taxonomy).where(F.col("_invalid")).select(
        "news_id", "model", "category", F.lit("unknown_category").alias("reason"))


def annotation_status(df: DataFrame, taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    c = classified(df, taxonomy)
    agg = c.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_blank").alias("blank"),
                                 F.count_if("_invalid").alias("invalid"))
    return agg.withColumn("complete", (F.col("rows") > 0) & (F.col("blank") == 0) & (F.col("invalid") == 0))


def error_categories(df: DataFrame, taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    """Non-zero counts per model and taxonomy category, with the category's position."""
    spark = df.sparkSession
    order = spark.createDataFrame([(t, i + 1) for i, t in enumerate(taxonomy)], "category string, ord int")
    counts = classified(df, taxonomy).groupBy("model", F.col("_cat").alias("category")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(order), "category", "inner").select("model", "category", "ord", "n")


def complete_models(df: DataFrame, taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    return annotation_status(df, taxonomy).where(F.col("complete")).select("model")


def category_comparison(df: DataFrame, models: tuple[str, ...] = ("bow_linear_svm", "seq_classifier"),
                        taxonomy: tuple[str, ...] = TAXONOMY) -> DataFrame:
    """Category counts of the given models, only when every one of them is complete."""
    status = annotation_status(df.where(F.col("model").isin(*models)), taxonomy)
    n_complete = status.agg(F.count_if("complete").alias("_k"))
    cats = error_categories(df.where(F.col("model").isin(*models)), taxonomy)
    one = F.lit(1).alias("_one")
    gate = n_complete.where(F.col("_k") == len(models)).select(one)
    return cats.select("*", one).join(F.broadcast(gate), "_one", "inner").drop("_one")


ISSUES = ("no_article", "label_changed", "text_changed", "wrong_type", "two_categories")


def with_issues(reviews: DataFrame, articles: DataFrame, fragment_len: int = 300) -> DataFrame:
    """Distinct reviews with the array ``issues``: why a review does not fit its article, empty if it does.

    * ``no_article``: no article has its id; the next two then don't apply
    * ``label_changed``, ``text_changed``: the label, or the title or start of the text, differs
    * ``wrong_type``: neither a false positive nor a false negative by its own label and prediction
    * ``two_categories``: reviews of the same model's error name different categories
    """
    reviews = reviews.distinct()
    named = reviews.groupBy("news_id", "model").agg((F.min(_stripped()) != F.max(_stripped())).alias("_differ"))
    start = F.substring(F.coalesce("text", F.lit("")), 1, fragment_len)
    wanted = reviews.select(F.col("news_id").alias("article_id")).distinct()
    found = join_lookup(articles, wanted, "article_id", "left_semi").select(
        F.col("article_id").alias("news_id"),
        F.struct(F.col("label"), F.col("title"), start.alias("start")).alias("_article"))
    article, kind = F.col("_article"), F.upper("error_type")
    same_text = F.col("title").eqNullSafe(article["title"]) & F.col("text_fragment").eqNullSafe(article["start"])
    false_alarm = (kind == "FP") & (F.col("true_label") == 0) & (F.col("prediction") == 1)
    missed = (kind == "FN") & (F.col("true_label") == 1) & (F.col("prediction") == 0)
    tests = (article.isNull(),
             article.isNotNull() & ~F.col("true_label").eqNullSafe(article["label"]),
             article.isNotNull() & ~same_text,
             ~F.coalesce(false_alarm | missed, F.lit(False)),
             F.col("_differ"))
    issues = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in zip(ISSUES, tests)]))
    return reviews.join(named, ["news_id", "model"]).join(found, "news_id", "left").select(
        *reviews.columns, issues.alias("issues"))
