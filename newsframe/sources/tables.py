"""Readers for the input tables, each with a declared schema.

Every table lives in ``<data_dir>/<name>.parquet``.  Schemas are declared so a
reader never infers types and so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("label", T.IntegerType(), False),
])

ERROR_REVIEWS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text_fragment", T.StringType()),
    T.StructField("true_label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("comment", T.StringType()),
])

EXPERIMENT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("result_source", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vectorizer", T.StringType()),
    T.StructField("text_field", T.StringType()),
    T.StructField("stopwords", T.StringType()),
    T.StructField("ngram_range", T.StringType()),
    T.StructField("max_features", T.IntegerType()),
    T.StructField("representation", T.StringType()),
    T.StructField("dataset_scope", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("best_param", T.DoubleType()),
    T.StructField("source_condition", T.StringType()),
    T.StructField("use_source_normalization", T.BooleanType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("warmup_ratio", T.DoubleType()),
    T.StructField("sample_frac", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision_fake", T.DoubleType()),
    T.StructField("recall_fake", T.DoubleType()),
    T.StructField("f1_fake", T.DoubleType()),
    T.StructField("f2_fake", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
])

VECTOR_LINES = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType()),
])

TAG_LEXICON = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("person", T.IntegerType()),
])

VALENCE_LEXICON = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("valence", T.DoubleType()),
])

STOP_TERMS = T.StructType([T.StructField("word", T.StringType(), False)])

SCHEMAS = {
    "news_articles": NEWS_ARTICLES,
    "error_reviews": ERROR_REVIEWS,
    "experiment_runs": EXPERIMENT_RUNS,
    "vector_lines": VECTOR_LINES,
    "tag_lexicon": TAG_LEXICON,
    "valence_lexicon": VALENCE_LEXICON,
    "stop_terms": STOP_TERMS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def read_labeled_csv(spark: SparkSession, fake_path: str, real_path: str) -> DataFrame:
    """Articles as published: one CSV file per class with the header title,text,subject,date.

    ``label`` is 1 for the fake file and 0 for the real one.  ``load_order`` counts the
    fake file's records from 0 in file order, then the real file's.  Empty values are
    null; everything else is kept to the character.  A missing file is an error.

    Values may hold line breaks, so Spark reads each file in one task.  Load large
    corpora once and keep them as Parquet.
    """
    def one(path: str, label: int) -> DataFrame:
        rows = spark.read.csv(path, "title string, text string, subject string, date string", header=True,
                              multiLine=True, escape='"', mode="FAILFAST")
        return rows.select(F.monotonically_increasing_id().alias("load_order"), F.lit(label).alias("label"),
                           *[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])

    fake, real = one(fake_path, 1), one(real_path, 0)
    return fake.unionByName(real.withColumn("load_order", F.col("load_order") + F.lit(fake.count())))


def error_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "error_reviews")


def experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_lines")


def tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_lexicon")


def valence_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valence_lexicon")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")


# The stopword list is a small fixed dictionary; refuse anything that is not.
MAX_STOPWORDS = 100_000


def stopword_list(stop_df: DataFrame, limit: int = MAX_STOPWORDS) -> list[str]:
    """Collect a stopword table after checking that it is dictionary-sized."""
    words = [r[0] for r in stop_df.where("word IS NOT NULL").select("word").distinct().limit(limit + 1).collect()]
    if len(words) > limit:
        raise ValueError(f"stopword table exceeds {limit} entries")
    return sorted(words)
