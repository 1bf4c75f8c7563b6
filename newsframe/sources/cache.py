"""Keyed result cache: reuse a stored table only when its input key matches.

A cached table lives at ``<root>/<key>/data`` (Parquet) and is published by
``<root>/<key>/_key`` (JSON, one row) written after the data, so an
interrupted write is never reused.  The key is a content fingerprint of the
inputs and the parameters; any change in a text, a lexicon, a vector table or
a parameter yields another key and therefore another table.

Values that depend on one text each are kept by that text's digest as well
(:func:`computed_by_text`), so that another table computes only what is new.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_KEY = T.StructType([T.StructField("key", T.StringType()), T.StructField("version", T.StringType())])


def computed_by_text(rows: DataFrame, folder: str, compute: Callable[[DataFrame], DataFrame],
                     force: bool = False) -> DataFrame:
    """Replace ``text`` by what ``compute`` derives from it, computing each new text once.

    ``rows``: ``digest``, ``text`` and other columns, the digest telling texts apart.
    ``compute`` gets ``digest, text`` and returns ``digest`` and the derived columns, which are
    added to ``folder``; name it by everything else they depend on.  Every stored row is
    right by itself, so an interrupted run leaves nothing to repair.  ``force`` computes
    all texts again.
    """
    spark = rows.sparkSession
    texts, known = rows.select("digest", "text"), None
    if not force:
        try:
            known = spark.read.parquet(f"{folder}/*")
        except AnalysisException:
            pass
    new = texts if known is None else texts.join(known.select("digest"), "digest", "left_anti")
    part = f"{folder}/{uuid.uuid4().hex}"
    compute(new.dropDuplicates(["digest"])).write.parquet(part)
    found = spark.read.parquet(part if known is None else f"{folder}/*").dropDuplicates(["digest"])
    return rows.drop("text").join(found, "digest").drop("digest")


class KeyedCache:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, key: str) -> str:
        return f"{self.root}/{hashlib.sha256(key.encode()).hexdigest()[:32]}"

    def lookup(self, key: str, schema: T.StructType | None = None) -> DataFrame | None:
        folder = self._folder(key)
        try:
            rows = self.spark.read.schema(_KEY).json(f"{folder}/_key/*").collect()
        except AnalysisException:
            return None
        matches = sorted(r["version"] for r in rows if r["key"] == key)
        if not matches:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        try:
            return reader.parquet(f"{folder}/data/{matches[-1]}")
        except AnalysisException:
            return None

    def store(self, key: str, df: DataFrame) -> DataFrame:
        folder = self._folder(key)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"  # the latest sorts last
        df.write.mode("errorifexists").parquet(f"{folder}/data/{version}")
        (self.spark.createDataFrame([(key, version)], _KEY).coalesce(1).write
         .mode("errorifexists").json(f"{folder}/_key/{version}"))
        return self.spark.read.schema(df.schema).parquet(f"{folder}/data/{version}")

    def get_or_compute(self, key: str, compute, force: bool = False) -> DataFrame:
        """The stored table for ``key``, or ``compute()`` stored under it."""
        if not force:
            found = self.lookup(key)
            if found is not None:
                return found
        return self.store(key, compute())
