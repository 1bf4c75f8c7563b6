"""Bounded samples of labelled documents, and the split that keeps rows for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for evaluation: one in five by its id, and those without id."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def sample_ids(labels: DataFrame, label: str, rows: int, where: Column | None = None) -> DataFrame:
    """At most ``rows`` documents for learning: ``doc_id`` and ``target``.

    They are chosen by a hash of the id, so that the sample is the same in every
    run.  An id with contradicting labels takes the higher one.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out("doc_id"))
    single = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("target"))
    if where is not None:
        single = single.where(where)
    return single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
