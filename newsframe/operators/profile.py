"""Corpus profiling: sizes, missing values, duplicates, lengths, words, n-grams.

All profiles are aggregates with map-side partial aggregation; top-k lists use
``row_number() <= k`` so Spark limits each group per partition before the
shuffle.  Every per-class report joins the aggregates onto the fixed class list
so both classes always appear.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.functions import text as TX
from newsframe.operators.common import safe_div
from newsframe.operators.fingerprint import content_key

LABELS = (0, 1)
WORD_RUN = f"{TX.WORD}+"
# Whole words made only of 3+ ASCII letters (applied to lower-cased text).
ASCII_WORD_3 = rf"(?<!{TX.WORD})[a-z]{{3,}}(?!{TX.WORD})"
URL_PREFIXES = ("http://", "https://", "www.")


def label_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k,) for k in LABELS], "label int")


def _on_const(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def has_url(col: Column) -> Column:
    """Case-sensitive link prefix test; null counts as absent."""
    cond = None
    for p in URL_PREFIXES:
        c = F.coalesce(F.instr(col, p) > 0, F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def contains(col: Column, s: str) -> Column:
    return F.coalesce(F.instr(col, s) > 0, F.lit(False))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and null count per column."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot(["_rows"], cols, "column_name", "nulls").select(
        "column_name", F.col("_rows").alias("rows"), F.col("nulls").cast("long").alias("nulls"))


def surplus(df: DataFrame, keys: list[str], group_cols: list[str] = ()) -> DataFrame:
    """Rows minus distinct key tuples (nulls equal), per group."""
    g = list(group_cols)
    per_key = df.select(*g, content_key(*keys).alias("_key")).groupBy(*g, "_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*g).agg(
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("surplus"))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Rows, and surplus copies by whole row and by content, from one pass over the texts."""
    keys = df.select(content_key("title", "text").alias("content"), "subject", "date", "label")
    per_row = keys.groupBy("content", "subject", "date", "label").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_row.groupBy("content").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
    out = per_content.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in {
        "rows": F.sum("n"), "different": F.sum("different"), "contents": F.count(F.lit(1))}.items()])
    return out.select("rows", (F.col("rows") - F.col("different")).alias("surplus_rows"),
                      (F.col("rows") - F.col("contents")).alias("surplus_content"))


def corpus_profile(df: DataFrame) -> DataFrame:
    """Per class: size, nulls, surplus copies, punctuation and link prevalence, mean words."""
    spark = df.sparkSession
    text = F.col("text")
    base = df.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("title", "text", "subject", "date")],
        F.avg(contains(text, "!").cast("double")).alias("_exc"),
        F.avg(contains(text, "?").cast("double")).alias("_que"),
        F.avg(has_url(text).cast("double")).alias("_url"),
        F.avg(TX.word_count(text).cast("double")).alias("_words"),
    )
    rows_sur = surplus(df, ["title", "text", "subject", "date"], ["label"]).withColumnRenamed("surplus", "surplus_rows")
    cont_sur = surplus(df, ["title", "text"], ["label"]).withColumnRenamed("surplus", "surplus_content")
    out = label_frame(spark).join(base, "label", "left").join(rows_sur, "label", "left").join(cont_sur, "label", "left")
    metrics = {
        "rows": F.col("rows"),
        "null_title": F.col("null_title"), "null_text": F.col("null_text"),
        "null_subject": F.col("null_subject"), "null_date": F.col("null_date"),
        "surplus_rows": F.col("surplus_rows"), "surplus_content": F.col("surplus_content"),
        "pct_exclamation": F.bround(F.col("_exc") * 100, 2),
        "pct_question": F.bround(F.col("_que") * 100, 2),
        "pct_url": F.bround(F.col("_url") * 100, 2),
        "mean_words": F.bround(F.col("_words"), 2),
    }
    wide = out.select("label", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in metrics.items()])
    return wide.unpivot(["label"], list(metrics), "metric", "value").select("metric", "label", "value")


def class_distribution(prepared: DataFrame, scopes: tuple[str, ...], splits: tuple[str, ...]) -> DataFrame:
    """Counts and percentages per scope, split and label; all cells present."""
    spark = prepared.sparkSession
    grid = spark.createDataFrame(
        [(s, t, k) for s in scopes for t in splits for k in LABELS], "scope string, split string, label int")
    counts = prepared.groupBy("scope", "split", "label").agg(F.count(F.lit(1)).alias("n"))
    cells = grid.join(counts, ["scope", "split", "label"], "left").fillna(0, subset=["n"])
    totals = Window.partitionBy("scope", "split")
    cells = cells.withColumn("split_total", F.sum("n").over(totals))
    pct = F.coalesce(F.bround(safe_div(F.col("n") * 100, F.col("split_total"), None), 2), F.lit(0.0))
    return cells.select("scope", "split", "label", F.col("n").cast("long").alias("n"), pct.alias("pct"),
                        F.col("split_total").cast("long").alias("split_total"))


def date_range(dated: DataFrame) -> DataFrame:
    spark = dated.sparkSession
    agg = dated.groupBy("label").agg(F.min("parsed_date").alias("first_date"), F.max("parsed_date").alias("last_date"))
    return label_frame(spark).join(agg, "label", "left").select("label", "first_date", "last_date")


def monthly_counts(dated: DataFrame) -> DataFrame:
    month = F.date_format("parsed_date", "yyyy-MM")
    return dated.groupBy(month.alias("month")).agg(
        F.count_if(F.col("label") == 0).alias("n_real"),
        F.count_if(F.col("label") == 1).alias("n_fake"),
        F.count(F.lit(1)).alias("n_total"),
    )


def length_stats(df: DataFrame) -> DataFrame:
    """Word counts of title, body and full text per class: mean, median, sample deviation.

    The exact median keeps one counter per distinct word count, so its state is
    bounded by the longest document, not by the number of rows.
    """
    fields = TX.text_fields(F.col("title"), F.col("text"))
    counts = df.select("label", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), TX.word_count(fields[col]).alias("words"))
        for name, col in (("title", "title_text"), ("body", "body_text"), ("full", "full_text"))])))
    agg = counts.groupBy("label", "field").agg(
        F.avg("words").alias("mean"), F.median("words").alias("median"), F.stddev_samp("words").alias("std"))
    return agg.select("label", "field", *[F.bround(F.col(c).cast("double"), 2).alias(c) for c in ("mean", "median", "std")])


def length_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Body word-count histogram with shared equal bins and per-class density."""
    spark = df.sparkSession
    words = df.select("label", TX.word_count(F.col("text")).cast("double").alias("x"))
    bounds = words.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor(bins * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int"), F.lit(bins - 1))
    binned = _on_const(words).join(F.broadcast(_on_const(bounds)), "_one").withColumn("bin", b)
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("count"))
    per_label = words.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    grid = per_label.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    grid = _on_const(grid).join(F.broadcast(_on_const(bounds)), "_one")
    out = grid.join(counts, ["label", "bin"], "left").fillna(0, subset=["count"])
    return out.select(
        "label", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("_n") * F.col("w"))).alias("density"))


def subject_crosstab(df: DataFrame, margin: str = "All") -> DataFrame:
    """Subject by class with a margin row first, then subjects by total."""
    rows = df.where(F.col("subject").isNotNull())
    aggs = [F.count_if(F.col("label") == 0).alias("real"), F.count_if(F.col("label") == 1).alias("fake")]
    per_subject = rows.groupBy("subject").agg(*aggs).withColumn("_m", F.lit(0))
    total = rows.agg(*aggs).select(F.lit(margin).alias("subject"), "real", "fake", F.lit(1).alias("_m"))
    both = per_subject.unionByName(total).withColumn("total", F.col("real") + F.col("fake"))
    order = Window.orderBy(F.desc("_m"), F.desc("total"), F.asc("subject"))
    return both.select(
        "subject", "real", "fake", "total",
        F.coalesce(F.bround(safe_div(F.col("fake") * 100, F.col("total"), None), 1), F.lit(0.0)).alias("pct_fake"),
        F.row_number().over(order).alias("place"))


def split_balance(prepared: DataFrame, low: float = 0.35, high: float = 0.65) -> DataFrame:
    agg = prepared.groupBy("scope", "split").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("pos_share"))
    return agg.withColumn("balanced", F.col("pos_share").between(low, high))


def pattern_prevalence(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Percent of each class's rows containing ``!``, ``?`` or a link prefix."""
    t = F.col(text_col)
    agg = df.groupBy("label").agg(
        (F.avg(contains(t, "!").cast("double")) * 100).alias("!"),
        (F.avg(contains(t, "?").cast("double")) * 100).alias("?"),
        (F.avg(has_url(t).cast("double")) * 100).alias("URL"))
    return agg.unpivot(["label"], ["!", "?", "URL"], "pattern", "pct")


def top_k(counts: DataFrame, group_col: str, item_col: str, k: int) -> DataFrame:
    """Top ``k`` items per group by count descending, ties by item ascending."""
    w = Window.partitionBy(group_col).orderBy(F.desc("count"), F.asc(item_col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ascii_words(col: Column) -> Column:
    """Whole words of 3+ ASCII letters from lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(ASCII_WORD_3), 0)


def word_tokens(col: Column) -> Column:
    """Maximal runs of word characters, lower-cased."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(WORD_RUN), 0)


def adjacent_pairs(tokens: Column) -> Column:
    """Bigrams of adjacent tokens joined by one space (empty for < 2 tokens).

    ``tokens`` should be a column reference: the pairs read it twice, and an
    inlined tokenizer would run twice per document.
    """
    rest = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, rest), F.slice(tokens, 2, rest), lambda a, b: F.concat(a, F.lit(" "), b))


def top_words(df: DataFrame, text_col: str = "full_text", k: int = 20) -> DataFrame:
    words = df.select("label", F.explode(ascii_words(F.col(text_col))).alias("word"))
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "label", "word", k).select("label", F.col("rank").cast("int"), "word", "count")


def top_ngrams(df: DataFrame, text_col: str, k: int = 20) -> DataFrame:
    toks = df.select("label", word_tokens(F.col(text_col)).alias("_tokens"))
    grams = toks.select("label", F.explode(adjacent_pairs(F.col("_tokens"))).alias("bigram"))
    counts = grams.groupBy("label", "bigram").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "label", "bigram", k).select("label", F.col("rank").cast("int"), "bigram", "count")


def approx_distinct_terms(df: DataFrame, text_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct space-separated tokens per class."""
    tokens = df.select("label", F.explode(F.split(F.col(text_col), " ")).alias("t")).where(F.col("t") != "")
    return tokens.groupBy("label").agg(F.approx_count_distinct("t", rsd).alias("distinct_terms"))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_length_quantiles(df: DataFrame, probs: tuple[float, ...] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch of body word counts per class."""
    words = df.select("label", TX.word_count(F.col("text")).alias("x"))
    agg = words.groupBy("label").agg(F.percentile_approx("x", list(probs), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select("label", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))).select(
        "label", "q", F.col("value").cast("long").alias("value"))


_MG_SCHEMA = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])


def _misra_gries(counters: int, slice_words: int = 500_000):
    """Summarise a task's words, of which it holds about ``slice_words`` at once."""
    def cut(counts: pd.Series) -> pd.Series:
        if len(counts) <= counters:
            return counts
        least = counts.nlargest(counters + 1).iloc[-1]
        return counts[counts > least] - least

    def reduce_partition(batches):
        held: dict[int, pd.Series] = {}

        def add(frames: list[pd.DataFrame]) -> None:
            for label, part in pd.concat(frames, ignore_index=True).groupby("label"):
                counts = part["word"].value_counts()
                held[label] = cut(held[label].add(counts, fill_value=0) if label in held else counts)

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= slice_words:
                add(waiting)
                waiting = []
        if waiting:
            add(waiting)
        for label, counts in held.items():
            yield pd.DataFrame({"label": label, "word": counts.index.astype(str),
                                "count": counts.values.astype("int64")})
    return reduce_partition


def approx_top_words(df: DataFrame, text_col: str = "full_text", support: float = 0.01,
                     counters: int = 2000) -> DataFrame:
    """Frequent words per class with mergeable Misra-Gries summaries.

    Each partition reads its words in slices and keeps ``counters`` counters per class (an
    undercount of at most ``W / (counters + 1)`` for ``W`` word occurrences); partition summaries
    are merged by summing and cutting at the ``counters + 1``-th largest count
    again, which keeps the total undercount within ``W / (counters + 1)``.
    Words whose estimate reaches ``(support - 1 / (counters + 1)) * W`` are
    reported: that includes every word at ``support`` and, with the default
    2,000 counters, excludes every word below ``0.9 * support``.
    """
    words = df.select("label", F.explode(ascii_words(F.col(text_col))).alias("word"))
    totals = words.groupBy("label").agg(F.count(F.lit(1)).alias("_w"))
    local = words.mapInPandas(_misra_gries(counters), _MG_SCHEMA)
    merged = local.groupBy("label", "word").agg(F.sum("count").alias("count"))
    nth = Window.partitionBy("label").orderBy(F.desc("count"), F.asc("word"))
    ranked = merged.withColumn("_r", F.row_number().over(nth))
    cut = ranked.where(F.col("_r") == counters + 1).select("label", F.col("count").alias("_cut"))
    kept = ranked.where(F.col("_r") <= counters).join(cut, "label", "left").withColumn(
        "count", F.col("count") - F.coalesce(F.col("_cut"), F.lit(0)))
    threshold = F.col("_w") * F.lit(support - 1.0 / (counters + 1))
    return kept.join(totals, "label").where(F.col("count") >= threshold).select("label", "word", "count")
