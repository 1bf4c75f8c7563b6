"""Streaming ingest jobs over the article table, run until the available input is consumed.

Each job keeps its checkpoint and output below the shared work folder, in a
folder derived from the source path, so calling it again resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from newsframe.plans import sparse
from newsframe.session import workspace
from newsframe.sources import tables
from newsframe.sources.models import ModelStore
from newsframe.streaming import ingest

# The article table inside the input folder: one file, or a folder of part files.
# As a pattern it may name either; a plain path of a stream must be a folder.
ARTICLE_TABLE = "news_articles.parque[t]"


def _base(spark: SparkSession, name: str, source: str) -> str:
    return workspace(spark, "streams", name, hashlib.sha256(source.encode()).hexdigest()[:24])


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of each (title, text) among arriving dated articles, surviving restarts."""
    source = f"{data_dir.rstrip('/')}/{ARTICLE_TABLE}"
    base = _base(spark, "dedup", source)
    ingest.dedup_stream(spark, source, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return ingest.dedup_result(spark, f"{base}/out")


def streaming_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month article counts by class maintained over arriving articles."""
    source = f"{data_dir.rstrip('/')}/{ARTICLE_TABLE}"
    base = _base(spark, "monthly", source)
    ingest.monthly_count_stream(spark, source, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return ingest.monthly_count_result(spark, f"{base}/out")


def scoring_model(spark: SparkSession, data_dir: str, source: str, refit: bool) -> tuple[str, DataFrame, dict]:
    """Version, weights and settings of the model that scores ``source``, fitted only once or on request."""
    name = "scoring-" + hashlib.sha256(source.encode()).hexdigest()[:24]
    store = ModelStore(spark, workspace(spark, "models"))
    if refit or store.latest_config(name) is None:
        nb = sparse.default_model(spark, data_dir)
        intercept = nb.intercepts.select("intercept")
        store.save(name, nb.weights.select("term", "weight"), intercept, {
            "model": "multinomial_nb", "stopwords": tables.stopword_list(tables.stop_terms(spark, data_dir))})
    version, _ = store.latest_config(name)
    weights, intercept, config = store.load(name)
    return version, weights, config | {"intercept": intercept.first()["intercept"]}


def streaming_article_scoring(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Margin, prediction and probability of fake of every arriving article, surviving restarts.

    The model is fitted on the articles that are there at the first call, and stored with
    its stopwords.  Later calls load it and score what has arrived since.  ``refit`` fits a
    new model, which scores all articles again in a stream of its own.
    """
    source = f"{data_dir.rstrip('/')}/{ARTICLE_TABLE}"
    version, weights, config = scoring_model(spark, data_dir, source, refit)
    base = f"{_base(spark, 'scoring', source)}/{version}"
    ingest.scoring_stream(spark, source, f"{base}/out", f"{base}/checkpoint", weights, config["intercept"],
                          config["stopwords"]).awaitTermination()
    return ingest.scoring_result(spark, f"{base}/out")
