"""Profiling jobs over the raw corpus and the prepared splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.functions import text as TX
from newsframe.operators import corpus as C
from newsframe.operators import profile as PR
from newsframe.operators.fingerprint import corpus_fingerprint as _fingerprint
from newsframe.plans.corpus import politics_splits, prepare_corpus
from newsframe.operators.common import widen
from newsframe.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen(tables.news_articles(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class size, missing fields, surplus copies, punctuation, links and length."""
    return PR.corpus_profile(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and nulls per column of the raw table."""
    return PR.null_profile(_raw(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies by whole row and by (title, text)."""
    return PR.duplicate_profile(tables.news_articles(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of every prepared scope and split."""
    return PR.class_distribution(prepare_corpus(spark, data_dir), (C.SCOPE_FULL, C.SCOPE_POLITICS), C.SPLITS)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last readable date per class."""
    return PR.date_range(C.dated(_raw(spark, data_dir)))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated articles per month, by class and in total."""
    return PR.monthly_counts(C.dated(_raw(spark, data_dir)))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count mean, median and deviation of three fields per class."""
    return PR.length_stats(_raw(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body word-count histogram, 50 shared bins, density per class."""
    return PR.length_histogram(_raw(spark, data_dir))


def subject_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject by class with margins and fake share."""
    return PR.subject_crosstab(_raw(spark, data_dir))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fake articles per prepared scope and split."""
    return PR.split_balance(prepare_corpus(spark, data_dir))


def corpus_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free fingerprint of all (article_id, text) pairs with tag and width."""
    return _fingerprint(_raw(spark, data_dir), "article_id", "text", tag="glove", width=100)


def pattern_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of politics articles per class with !, ? or a link."""
    rows = politics_splits(spark, data_dir).select("label", "full_text")
    return PR.pattern_prevalence(rows)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 commonest 3+ letter ASCII words per class in full texts."""
    raw = _raw(spark, data_dir)
    full = TX.text_fields(F.col("title"), F.col("text"))["full_text"]
    return PR.top_words(raw.select("label", full.alias("full_text")))


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 commonest bigrams per class over politics train and test."""
    rows = politics_splits(spark, data_dir).where(F.col("split").isin("train", "test"))
    return PR.top_ngrams(rows.select("label", "clean_body_without"), "clean_body_without")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cleaned body tokens per class (HyperLogLog++)."""
    from newsframe.plans.corpus import _stopwords
    rows = C.with_clean_variants(_raw(spark, data_dir), _stopwords(spark, data_dir))
    return PR.approx_distinct_terms(rows.select("label", "clean_body_without"), "clean_body_without")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate body word-count quantiles per class."""
    return PR.approx_length_quantiles(_raw(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words per class from mergeable counter summaries."""
    raw = _raw(spark, data_dir)
    full = TX.text_fields(F.col("title"), F.col("text"))["full_text"]
    return PR.approx_top_words(raw.select("label", full.alias("full_text")))
