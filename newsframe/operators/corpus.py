"""Corpus preparation: dates, deduplication, topic scopes, temporal splits, samples.

The preparation order matters for leakage control: content duplicates are
removed before anything is split, so one article cannot appear in both train
and test, and each scope is split on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions import dates as D
from newsframe.functions import text as T
from newsframe.operators.common import first_by, positions
from newsframe.operators.fingerprint import content_key
from newsframe.session import checkpoint_root

CONTENT_KEYS = ["title", "text"]
SCOPE_FULL = "full_dataset"
SCOPE_POLITICS = "politics"
SPLITS = ("train", "val", "test")

# Topic subset: real politicsNews and fake politics, optionally two more fake subjects.
POLITICS_REAL_SUBJECTS = ("politicsNews",)
POLITICS_FAKE_SUBJECTS = ("politics",)
POLITICS_FAKE_OPTIONAL = ("Government News", "left-news")

CLEAN_FIELDS = {"title": "title_text", "body": "body_text", "full": "full_text"}


def with_parsed_date(df: DataFrame, date_col: str = "date", out: str = "parsed_date") -> DataFrame:
    return df.withColumn(out, D.parse_date(F.col(date_col)))


def dated(df: DataFrame) -> DataFrame:
    """Rows whose date parses, with ``parsed_date`` added."""
    return with_parsed_date(df).where(F.col("parsed_date").isNotNull())


def with_text_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(T.text_fields(F.col("title"), F.col("text")))


def with_clean_variants(df: DataFrame, stopwords: list[str]) -> DataFrame:
    """Add the six cleaned columns ``clean_{title,body,full}_{with,without}``."""
    fields = T.text_fields(F.col("title"), F.col("text"))
    staged = df.withColumns({f"_clean_{k}": T.clean_text(fields[v]) for k, v in CLEAN_FIELDS.items()})
    cols = {}
    for k in CLEAN_FIELDS:
        cols[f"clean_{k}_with"] = F.col(f"_clean_{k}")
        cols[f"clean_{k}_without"] = T.drop_stopwords(F.col(f"_clean_{k}"), stopwords)
    return staged.withColumns(cols).drop(*[f"_clean_{k}" for k in CLEAN_FIELDS])


def keyed(df: DataFrame, keys: list[str] = CONTENT_KEYS) -> DataFrame:
    """Replace the columns ``keys`` by ``content_key``, unless ``df`` already has it."""
    if "content_key" in df.columns:
        return df
    return df.withColumn("content_key", content_key(*keys)).drop(*keys)


def dedup_first(df: DataFrame, keys: list[str] = CONTENT_KEYS,
                payload: list[str] = ("label", "parsed_date")) -> DataFrame:
    """``content_key``, id and ``payload`` of each content's first loaded copy (lowest ``article_id``)."""
    return first_by(keyed(df, keys), ["content_key"], ["article_id"], list(payload))


def dedup_earliest(df: DataFrame, keys: list[str] = CONTENT_KEYS,
                   payload: list[str] = ("label",)) -> DataFrame:
    """``content_key``, date, id and ``payload`` of each content's earliest copy, ties by load order."""
    return first_by(keyed(df, keys), ["content_key"], ["parsed_date", "article_id"], list(payload))


def dedup_stats(dated_df: DataFrame, keys: list[str] = CONTENT_KEYS) -> DataFrame:
    """Rows before and after content dedup, and groups carrying both labels."""
    groups = keyed(dated_df, keys).groupBy("content_key").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("label") != F.max("label")).alias("conflict"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("conflict")).alias("label_conflicts"),
    ).select("rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("removed"), "label_conflicts")


def politics_condition(include_optional: bool = False):
    fake = list(POLITICS_FAKE_SUBJECTS) + (list(POLITICS_FAKE_OPTIONAL) if include_optional else [])
    real_ok = (F.col("label") == 0) & F.col("subject").isin(*POLITICS_REAL_SUBJECTS)
    fake_ok = (F.col("label") == 1) & F.col("subject").isin(*fake)
    return F.coalesce(real_ok | fake_ok, F.lit(False))


def topic_subset(df: DataFrame, include_optional: bool = False) -> DataFrame:
    return df.where(politics_condition(include_optional))


def with_scopes(df: DataFrame) -> DataFrame:
    """One row per scope an article belongs to: always full, politics if it qualifies."""
    scopes = F.array(F.lit(SCOPE_FULL), F.when(politics_condition(), F.lit(SCOPE_POLITICS)))
    return (df.withColumn("scope", F.explode(scopes)).where(F.col("scope").isNotNull()))


def temporal_split(df: DataFrame, group_cols: list[str] = (), date_col: str = "parsed_date",
                   id_col: str = "article_id", train_frac: float = 0.70,
                   val_frac: float = 0.15) -> DataFrame:
    """Add ``split``: order by (date, id) within each group and cut by row count.

    With ``n`` rows in a group, positions below ``floor(train_frac * n)`` are
    train, below ``floor((train_frac + val_frac) * n)`` val, the rest test
    (double arithmetic).  Only two cut keys per group are broadcast back; the
    rows themselves are never moved.  A per-date count table (bounded by the
    calendar) locates the cuts; only the at most two dates that straddle a cut
    are ranked, and that ranking is range-partitioned so a hot date is split
    across tasks.
    """
    group_cols = list(group_cols)
    if not group_cols:
        return temporal_split(df.withColumn("_all", F.lit(0)), ["_all"], date_col, id_col,
                              train_frac, val_frac).drop("_all")
    per_date = df.groupBy(*group_cols, date_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_min_id"))
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    per_date = (
        per_date.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(by_group))
        .withColumn("_cuts", F.array(
            F.struct(F.lit(1).alias("k"), F.floor(F.col("_total").cast("double") * F.lit(float(train_frac))).cast("long").alias("at")),
            F.struct(F.lit(2).alias("k"), F.floor(F.col("_total").cast("double") * F.lit(float(train_frac + val_frac))).cast("long").alias("at"))))
    )
    cuts = (per_date.select(*group_cols, date_col, "_n", "_min_id", "_start", F.explode("_cuts").alias("c"))
            .select(*group_cols, date_col, "_n", "_min_id", "_start", F.col("c.k").alias("_k"), F.col("c.at").alias("_at"))
            .where((F.col("_start") <= F.col("_at")) & (F.col("_at") < F.col("_start") + F.col("_n"))))
    # A cut on a date boundary is the first row of that date.
    on_boundary = cuts.where(F.col("_at") == F.col("_start")).select(
        *group_cols, "_k", F.col(date_col).alias("_kdate"), F.col("_min_id").alias("_kid"))
    inside = cuts.where(F.col("_at") > F.col("_start"))
    straddle_rows = df.select(*group_cols, date_col, id_col).join(
        F.broadcast(inside.select(*group_cols, date_col).distinct()), [*group_cols, date_col])
    ranked = positions(straddle_rows, [*group_cols, date_col], [id_col], name="_p")
    in_date = ranked.join(F.broadcast(inside), [*group_cols, date_col]).where(
        F.col("_start") + F.col("_p") == F.col("_at")).select(
        *group_cols, "_k", F.col(date_col).alias("_kdate"), F.col(id_col).alias("_kid"))
    keys = on_boundary.unionByName(in_date)
    wide = keys.groupBy(*group_cols).agg(
        F.max(F.when(F.col("_k") == 1, F.struct("_kdate", "_kid"))).alias("_k1"),
        F.max(F.when(F.col("_k") == 2, F.struct("_kdate", "_kid"))).alias("_k2"))
    joined = df.join(F.broadcast(wide), group_cols, "left")
    d, i = F.col(date_col), F.col(id_col)

    def before_key(key: str):
        kd, ki = F.col(f"{key}._kdate"), F.col(f"{key}._kid")
        return (d < kd) | ((d == kd) & (i < ki))

    split = (F.when(before_key("_k1"), F.lit("train"))
             .when(before_key("_k2"), F.lit("val"))
             .otherwise(F.lit("test")))
    return joined.withColumn("split", split).drop("_k1", "_k2")


def seeded_rank_key(id_col: str, seed: int):
    """Order key for seeded sampling: depends only on the seed and the id."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(id_col).cast("string")))


def sample_fraction(df: DataFrame, group_cols: list[str], fraction: float = 0.1,
                    seed: int = 42, id_col: str = "article_id") -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows per group, chosen by a seeded hash.

    Rows are counted by the first hexadecimal digits of their hash.  Of the bucket that
    holds a group's cut, a 65,536th of its rows, the first by hash are taken; rows of
    earlier buckets are taken without being ordered.
    """
    groups = list(group_cols)
    keyed = df.withColumn("_h", seeded_rank_key(id_col, seed)).withColumn("_bucket", F.substring("_h", 1, 4))
    by_group = Window.partitionBy(*groups)
    upto = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = (keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_upto", F.sum("_n").over(upto))
              .withColumn("_take", F.bround(F.sum("_n").over(by_group).cast("double") * F.lit(float(fraction)), 0)))
    cut = counts.where((F.col("_take") > F.col("_upto") - F.col("_n")) & (F.col("_take") <= F.col("_upto"))).select(
        *groups, F.col("_bucket").alias("_cut"), (F.col("_take") - F.col("_upto") + F.col("_n")).alias("_left"))
    near = keyed.join(F.broadcast(cut), groups).where(F.col("_bucket") <= F.col("_cut"))
    place = F.row_number().over(by_group.orderBy("_h", id_col))
    last = near.where(F.col("_bucket") == F.col("_cut")).withColumn("_p", place).where(
        F.col("_p") <= F.col("_left")).drop("_p")
    return near.where(F.col("_bucket") < F.col("_cut")).unionByName(last).drop("_h", "_bucket", "_cut", "_left")


def sample_per_class(df: DataFrame, per_class: int = 3000, seed: int = 42,
                     class_col: str = "label", id_col: str = "article_id",
                     classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """At most ``per_class`` rows per class, chosen by a seeded hash.

    Each class is a sorted limit, which Spark runs as a per-partition top-k
    followed by a merge of at most ``per_class`` rows per partition, so no
    task ever holds a whole class.
    """
    key = seeded_rank_key(id_col, seed)
    parts = [df.where(F.col(class_col) == k).orderBy(key, F.col(id_col)).limit(per_class) for k in classes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def place_articles(index: DataFrame) -> DataFrame:
    """Where every kept article belongs: ``row, parsed_date`` and ``places``, its scopes and splits.

    ``index`` has a short row for each dated article: ``row`` tells where its texts are,
    ``content_key`` which articles are copies of one another.  The earliest copy is kept.
    """
    checkpoint_root(index.sparkSession)
    kept = dedup_earliest(index, payload=["label", "subject", "row"]).checkpoint()
    split = temporal_split(with_scopes(kept), ["scope"])
    return split.groupBy("row", "parsed_date").agg(F.collect_list(F.struct("scope", "split")).alias("places"))
