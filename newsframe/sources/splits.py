"""Stored splits: Parquet and CSV copies partitioned by scope and split.

Layout below a store root::

    attempts/<attempt>/parquet/scope=<s>/split=<t>/part-*.parquet
    attempts/<attempt>/csv/scope=<s>/split=<t>/part-*.csv.gz
    _manifest/<millis>-<attempt>/part-*.json     one row: key, attempt, formats, row counts

A write goes to a fresh attempt folder and becomes visible only when its
manifest row is written afterwards; readers follow the newest manifest.  An
interrupted run therefore leaves an attempt nobody reads, and a restart with
the same input key finds the committed manifest and does nothing.  Because
every scope and split of an attempt is published by one manifest, no reader can
see a mix of partitions from two runs.  Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Columns stored for every prepared article.
SPLIT_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("parsed_date", T.DateType()),
    T.StructField("subject", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("body_text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("clean_title_with", T.StringType()),
    T.StructField("clean_title_without", T.StringType()),
    T.StructField("clean_body_with", T.StringType()),
    T.StructField("clean_body_without", T.StringType()),
    T.StructField("clean_full_with", T.StringType()),
    T.StructField("clean_full_without", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("split", T.StringType()),
])

STRING_COLUMNS = [f.name for f in SPLIT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# CSV options that round-trip embedded quotes, line breaks and edge spaces.
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "compression": "gzip", "zlib.compress.level": "BEST_SPEED",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A task keeps a file open for every scope and split, so its row groups have to be small.
PARQUET_WRITE = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("formats", T.ArrayType(T.StringType())),
    T.StructField("committed_ms", T.LongType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """Let tasks write up to ``files`` partitions of a table side by side.

    Otherwise Spark sorts whole rows by partition first, and long texts spill to disk.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, files)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


class SplitStore:
    """Versioned, atomically published split tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- manifests -------------------------------------------------------
    def latest(self) -> dict | None:
        """The newest committed manifest, or None when nothing was committed."""
        try:
            rows = (self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest/*")
                    .orderBy(F.desc("committed_ms"), F.desc("attempt")).limit(1).collect())
        except AnalysisException:
            return None
        return rows[0].asDict() if rows else None

    def _publish(self, key: str, attempt: str, formats: list[str], counts: dict[str, int]) -> None:
        now = int(time.time() * 1000)
        row = [(key, attempt, formats, now, counts)]
        (self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write
         .mode("errorifexists").json(f"{self.root}/_manifest/{now:015d}-{attempt}"))

    # -- writing ---------------------------------------------------------
    def write(self, df: DataFrame, key: str, formats: tuple[str, ...] = ("parquet", "csv"),
              force: bool = False, counts: dict[str, int] | None = None) -> dict:
        """Write ``df`` (with scope and split columns) unless ``key`` is committed.

        ``counts``, figures about the rows, are published with them.
        Returns the manifest in effect afterwards.
        """
        current = self.latest()
        if current and current["key"] == key and not force and set(formats) <= set(current["formats"]):
            return current
        attempt = uuid.uuid4().hex
        base = f"{self.root}/attempts/{attempt}"
        unknown = set(formats) - {"parquet", "csv"}
        if unknown:
            raise ValueError(f"unsupported format {sorted(unknown)}")
        source = df
        if "parquet" in formats:
            with unsorted_writes(self.spark):
                (df.write.mode("errorifexists").partitionBy("scope", "split")
                 .options(**PARQUET_WRITE).parquet(f"{base}/parquet"))
            # Further copies read the stored rows instead of recomputing the plan.
            source = self.spark.read.schema(df.schema).parquet(f"{base}/parquet").select(*df.columns)
        if "csv" in formats:
            with unsorted_writes(self.spark):
                (source.write.mode("errorifexists").partitionBy("scope", "split")
                 .options(**CSV_WRITE).csv(f"{base}/csv"))
        self._publish(key, attempt, list(formats), counts or {})
        return self.latest()

    # -- reading ---------------------------------------------------------
    def read(self, scope: str | None = None, split: str | None = None,
             columns: list[str] | None = None, prefer: tuple[str, ...] = ("parquet", "csv")) -> DataFrame:
        """Read committed rows, preferring Parquet and falling back to CSV.

        Filters on scope and split prune partitions.  Strings read from CSV
        come back with nulls as empty strings, since CSV cannot tell them apart.
        """
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"no committed splits below {self.root}")
        base = f"{self.root}/attempts/{manifest['attempt']}"
        df = None
        for fmt in prefer:
            if fmt not in manifest["formats"]:
                continue
            try:
                if fmt == "parquet":
                    df = self.spark.read.schema(SPLIT_SCHEMA).parquet(f"{base}/parquet")
                else:
                    df = self.spark.read.schema(SPLIT_SCHEMA).options(**CSV_READ).csv(f"{base}/csv")
                    present = [c for c in STRING_COLUMNS if c not in ("scope", "split")]
                    df = df.fillna("", subset=present)
                break
            except AnalysisException:
                df = None
        if df is None:
            raise FileNotFoundError(f"committed splits below {self.root} are missing")
        if scope is not None:
            df = df.where(F.col("scope") == scope)
        if split is not None:
            df = df.where(F.col("split") == split)
        return df.select(*columns) if columns else df
