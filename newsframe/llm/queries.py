"""Jobs ``(spark, data_dir) -> DataFrame`` that apply this package to stored tables.

The tables are ``<data_dir>/<name>.parquet``.  Tokenizer files are read from the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm import (
    bpe, importance, licences, neardup, neighbours, packing, perplexity, quality, sharding, toxicity, urls, whitening)
from newsframe.llm.tables import stored, table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_all(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from confirmed examples and unlabelled text."""
    return toxicity.score_all(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of their decoded text."""
    return bpe.token_digests(table(spark, data_dir, "documents"), byte_bpe_path())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the verdict of the repetition and perplexity rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    scored = perplexity.score(docs, perplexity.fit(docs), keep_text=False)
    return perplexity.apply_rules(stored(scored, "scored")).drop("lang")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), byte_bpe_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rule_table(spark, URL_RULES)).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document over links of at least 85 % shared three-word shingles."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards of equal row counts; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        text.alias("text"))
    return sharding.balanced_shards(docs, ["text"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of the 5 % drawn by it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample_documents(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whitening.whitened_components(table(spark, data_dir, "embeddings"), 32)
