"""Structured Streaming ingest of arriving articles.

The jobs read the article table as a file stream, so new files dropped into
the source folder are picked up by later runs, and keep their progress in
a checkpoint folder: a restarted run continues after the last committed
micro-batch, and a re-executed batch rewrites exactly the output it wrote
before, so nothing is lost or counted twice.

* :func:`dedup_stream` keeps the first copy (lowest article id) of every
  (title, text) pair.  The first copy of each content key lives in Spark's
  state store; each batch writes the keys whose first copy is new or changed to
  a folder named by the batch id.  Rows whose date does not parse go to a
  quarantine folder, also per batch, by a stream of their own.
* :func:`monthly_count_stream` is a streaming aggregation without a watermark:
  the per-month counts live in Spark's state store, so late articles for old
  months still update their month, and each batch writes the full result
  table as a new version.
* :func:`scoring_stream` scores every article with a stored linear model.  Scores
  depend on the article alone; each batch writes its articles to a folder named by
  the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from newsframe.functions import text as TX
from newsframe.functions.dates import parse_date
from newsframe.operators.common import first_by
from newsframe.operators.fingerprint import row_digest
from newsframe.operators.vectorize import term_tokens
from newsframe.sources.tables import NEWS_ARTICLES

CONTENT_KEYS = ["title", "text"]


def article_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Articles arriving as Parquet files in the folder ``source``, which may also be a single file."""
    reader = spark.readStream.schema(NEWS_ARTICLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def dedup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Run the streaming dedup until the available input is consumed; returns the query."""
    parsed = article_stream(spark, source, files_per_batch).withColumn("parsed_date", parse_date(F.col("date")))

    def start(rows: DataFrame, name: str, mode: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{output}/{name}/batch={batch_id}")

        writer = rows.writeStream.outputMode(mode).foreachBatch(write).option(
            "checkpointLocation", f"{checkpoint}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    undated = start(parsed.where(F.col("parsed_date").isNull()).drop("parsed_date"), "quarantine", "append")
    dated = parsed.where(F.col("parsed_date").isNotNull()).withColumn(
        "content_key", row_digest(*[F.col(c) for c in CONTENT_KEYS], F.col("title").isNull(), F.col("text").isNull()))
    first = dated.groupBy("content_key").agg(F.min(F.struct("article_id", "label", "parsed_date")).alias("first"))
    kept = start(first.select("content_key", "first.*"), "kept", "update")
    if available_now:
        undated.awaitTermination()
    return kept


def dedup_result(spark: SparkSession, output: str) -> DataFrame:
    """The kept articles: one row per content key with the lowest article id seen."""
    try:
        kept = spark.read.parquet(f"{output}/kept").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], "article_id bigint, label int, parsed_date date")
    return first_by(kept, ["content_key"], ["article_id"], ["label", "parsed_date"]).select(
        "article_id", "label", "parsed_date")


def monthly_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Run the streaming monthly counts until the available input is consumed; returns the query."""
    stream = article_stream(spark, source, files_per_batch)
    dated = stream.withColumn("parsed_date", parse_date(F.col("date"))).where(F.col("parsed_date").isNotNull())
    counts = dated.groupBy(F.date_format("parsed_date", "yyyy-MM").alias("month")).agg(
        F.count_if(F.col("label") == 0).alias("n_real"),
        F.count_if(F.col("label") == 1).alias("n_fake"),
        F.count(F.lit(1)).alias("n_total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/version={batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_count_result(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete version of the monthly counts table."""
    schema = "month string, n_real bigint, n_fake bigint, n_total bigint"
    try:
        versions = spark.read.parquet(output).select("version").distinct().collect()
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if not versions:
        return spark.createDataFrame([], schema)
    latest = max(int(v["version"]) for v in versions)
    return spark.read.parquet(f"{output}/version={latest:012d}").select("month", "n_real", "n_fake", "n_total")


def scoring_stream(spark: SparkSession, source: str, output: str, checkpoint: str, weights: DataFrame,
                   intercept: float, stopwords: list[str], files_per_batch: int | None = None,
                   available_now: bool = True):
    """Score arriving articles by their cleaned bodies; returns the query.

    ``weights``: ``term, weight`` of a model whose vocabulary has a size limit, so that
    it can be broadcast.  An article without known terms gets the intercept as margin.
    """
    cleaned = TX.drop_stopwords(TX.clean_text(F.col("text")), stopwords)
    terms = article_stream(spark, source, files_per_batch).select(
        "article_id", F.explode_outer(term_tokens(cleaned)).alias("term"))

    def write(batch: DataFrame, batch_id: int) -> None:
        margin = F.lit(intercept) + F.coalesce(F.sum("weight"), F.lit(0.0))
        scored = batch.join(F.broadcast(weights), "term", "left").groupBy("article_id").agg(margin.alias("margin"))
        scored.select("article_id", "margin", (F.col("margin") > 0).cast("int").alias("prediction"),
                      (1 / (1 + F.exp(-F.col("margin")))).alias("score")).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}")

    writer = terms.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def scoring_result(spark: SparkSession, output: str) -> DataFrame:
    """All articles scored so far."""
    schema = "article_id bigint, margin double, prediction int, score double"
    try:
        return spark.read.schema(schema).parquet(f"{output}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
