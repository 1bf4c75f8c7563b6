"""Sparse text features as long tables: (run keys..., article_id, term, value).

A long table is the representation every sparse operator shares: one row per
document and term it contains.  It keeps documents spread across tasks (the
caller partitions documents by ``article_id`` once, and every per-document
aggregate below then runs without another shuffle), it lets one job carry
many model configurations side by side through extra key columns, and SQL can
check it directly.  Vocabulary-sized tables are the only things broadcast;
their size is bounded by the ``max_features`` parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions import text as TX

# Runs of two or more word characters: the sparse models' token rule.
TERM_PATTERN = f"{TX.WORD}{{2,}}"


def term_tokens(col: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TERM_PATTERN), 0)


def with_bigrams(tokens: Column) -> Column:
    """The tokens followed by every pair of adjacent tokens joined by a space."""
    n = F.size(tokens)
    rest = F.greatest(n - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, 1, rest), F.slice(tokens, 2, rest),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, pairs)


def ngram_terms(tokens: Column, ngram_max: Column | int) -> Column:
    """Unigrams, plus bigrams when ``ngram_max`` is 2."""
    if isinstance(ngram_max, int):
        return with_bigrams(tokens) if ngram_max >= 2 else tokens
    return F.when(ngram_max >= 2, with_bigrams(tokens)).otherwise(tokens)


def spread_by_document(df: DataFrame, id_col: str = "article_id") -> DataFrame:
    """Hash-partition documents by id once.

    Every later per-document aggregate (term counts, norms, margins) groups by
    keys that include the id, which this partitioning already satisfies, so it
    runs without a further exchange.  It also spreads a narrow scan (a few
    large files) over all tasks before the text work starts.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, id_col)


def term_counts(docs: DataFrame, keys: list[str], terms_col: str,
                id_cols: list[str] = ("article_id", "split", "label")) -> DataFrame:
    """Long table of term counts: (keys..., ids..., term, count)."""
    exploded = docs.select(*keys, *id_cols, F.explode(terms_col).alias("term"))
    return exploded.groupBy(*keys, *id_cols, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(train_counts: DataFrame, train_docs: DataFrame, keys: list[str],
               max_features: int, min_df: int = 2) -> DataFrame:
    """Ranked training vocabulary per key combination.

    ``train_counts`` is a long table of training rows, of one document each or of as
    many as its column ``docs`` says; ``train_docs`` holds one
    row per training document (with the key columns) so documents without any
    term still count in ``N``.  Terms in at least ``min_df`` documents are
    ranked by total count descending, ties by term; the first
    ``max_features`` are kept.  Columns: keys..., term, term_rank (1-based),
    total_count, doc_freq, idf with ``idf = ln((1 + N) / (1 + doc_freq)) + 1``.
    """
    holders = F.sum("docs") if "docs" in train_counts.columns else F.count(F.lit(1))
    stats = train_counts.groupBy(*keys, "term").agg(
        F.sum("count").cast("long").alias("total_count"),
        holders.alias("doc_freq"),
    ).where(F.col("doc_freq") >= min_df)
    ranked = top_by_count(stats, keys, "total_count", "term", max_features, "term_rank")
    n_docs = train_docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_docs"))
    idf = F.log((F.lit(1.0) + F.col("_n_docs")) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return ranked.join(F.broadcast(n_docs), keys, "inner").select(
        *keys, "term", "term_rank", "total_count", "doc_freq", idf.alias("idf"))


def top_by_count(df: DataFrame, keys: list[str], count_col: str, item_col: str, k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The ``k`` items with the largest counts per key, ties by item, with a 1-based rank.

    Ranking every distinct item of a group in one window would put the whole
    group (for example every bigram of a corpus) into one task.  Instead a
    histogram of count values per group (far fewer rows than items) gives the
    smallest count that still reaches the top ``k``; only items at or above it
    are ranked, so the window sees about ``k`` rows per group plus the items
    tied at that count.
    """
    hist = df.groupBy(*keys, count_col).agg(F.count(F.lit(1)).alias("_items"))
    larger = Window.partitionBy(*keys).orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_above", F.coalesce(F.sum("_items").over(larger), F.lit(0)))
    cut = hist.where(F.col("_above") < k).groupBy(*keys).agg(F.min(count_col).alias("_cut"))
    candidates = df.join(cut, keys, "inner").where(F.col(count_col) >= F.col("_cut")).drop("_cut")
    order = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc(item_col))
    return candidates.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)


def cut_vocabulary(vocab: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """Expand a ranked vocabulary to one vocabulary per size in ``sizes``.

    Adds ``max_features`` and ``term_idx``, the 0-based position of the term
    in ascending term order within each vocabulary.
    """
    cut = vocab.withColumn("max_features", F.explode(
        F.filter(F.array(*[F.lit(int(s)) for s in sizes]), lambda m: m >= F.col("term_rank"))))
    g = [*keys, "max_features"]
    by_term = Window.partitionBy(*g).orderBy("term")
    return cut.withColumn("term_idx", (F.row_number().over(by_term) - 1).cast("int"))


def weighted_terms(counts: DataFrame, vocab: DataFrame, keys: list[str],
                   weightings: tuple[str, ...] = ("bow",),
                   id_cols: list[str] = ("article_id", "split", "label")) -> DataFrame:
    """Feature values per vocabulary: bag-of-words counts and/or unit TF-IDF.

    ``vocab`` carries keys, max_features, term, term_rank, term_idx and idf.  Terms outside
    the vocabulary are dropped.  ``counts`` names terms by ``term``, or by ``term_rank`` where it
    brings the lengths of TF-IDF vectors along (``norms``, by max_features).  Output: keys...,
    max_features, vectorizer, ids..., term, term_idx, value.
    """
    g = [*keys, "max_features"]
    encoded = "norms" in counts.columns
    names = ["term_rank", "term"] if encoded else ["term"]
    # The vocabulary holds at most max_features terms per configuration, a
    # bound set by parameters, so it is broadcast without counting it first.
    known = counts.join(F.broadcast(vocab.select(*g, *names, "term_idx", "idf")), on=[*keys, names[0]], how="inner")
    outs = []
    if "bow" in weightings:
        outs.append(known.select(*g, F.lit("bow").alias("vectorizer"), *id_cols, "term", "term_idx",
                                 F.col("count").cast("double").alias("value")))
    if "tfidf" in weightings:
        raw = F.col("count") * F.col("idf")
        per_doc = Window.partitionBy(*g, *id_cols)
        norm = F.col("norms")[F.col("max_features")] if encoded else F.sqrt(F.sum(raw * raw).over(per_doc))
        outs.append(known.select(*g, F.lit("tfidf").alias("vectorizer"), *id_cols, "term", "term_idx",
                                 (raw / norm).alias("value")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def sparse_rows(features: DataFrame, group_cols: list[str],
                id_cols: list[str] = ("article_id", "split", "label")) -> DataFrame:
    """One row per document: parallel ``indices`` and ``values`` arrays, index ascending."""
    packed = features.groupBy(*group_cols, *id_cols).agg(
        F.array_sort(F.collect_list(F.struct("term_idx", "value"))).alias("_tv"))
    return packed.select(*group_cols, *id_cols,
                         F.col("_tv.term_idx").alias("indices"), F.col("_tv.value").alias("values")).drop("_tv")
