"""Cleaning and packing a document corpus, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with
the columns of ``documents``; the last returns packed sequences.  :func:`run` stores
every stage's result in the shared checkpoint folder, so a lost executor costs no
more than the stage it worked on, and deletes a result once the next one is complete.

Stages read ``doc_id``, ``text`` and ``lang``.  All other columns keep their values,
also those named like something that a stage computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsframe.llm import neardup, packing, perplexity, quality
from newsframe.llm.queries import byte_bpe_path
from newsframe.llm.tables import set_aside, stored, table, temporary_tables

USED = ["doc_id", "text", "lang"]


def follow_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the word, repetition or perplexity rules."""
    def operate(rows: DataFrame) -> DataFrame:
        scored = stored(perplexity.score(rows, perplexity.fit(rows)), "scored")
        return perplexity.apply_rules(scored).where("kept")

    return set_aside(docs, USED, operate)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = table(spark, data_dir, "labels")
    return set_aside(docs, USED, lambda rows: quality.score(rows, quality.fit(rows, labels)).where("predicted = 1"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return set_aside(docs, USED, neardup.keep_one)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs, byte_bpe_path())


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    with temporary_tables(spark) as delete_earlier:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            delete_earlier()
    return docs
