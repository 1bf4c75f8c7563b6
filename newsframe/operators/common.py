"""Shared building blocks: size-checked broadcast joins and exact global ranks.

Global order is the awkward part of porting row-position logic to Spark: a
window without a partition key funnels every row through one task.  The
:func:`positions` helper ranks rows exactly while keeping the work spread out:
it range-partitions the (narrow) rows on the ordering keys, sorts each range
locally, reads each row's index within its range from the partition-local row
counter, and adds the number of rows in earlier ranges, which comes from a
table with one row per range.  Hot keys cannot overload a task because the
order keys are unique, so range boundaries can fall inside a hot date or group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.session import checkpoint_root

# Lookup tables larger than this are joined with a shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Keys that a split join takes out of the shuffle; each may bring a row of the dictionary along.
FREQUENT_KEYS = 5_000

# Size of the batches in which tables with long texts are sent to Python.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def widen(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow scan over the cluster before per-row text work.

    A table stored as a few large files scans into a few partitions, and the
    regular expressions that follow would then run in a few tasks.  Only when
    the scan has fewer partitions than the cluster's parallelism are rows
    redistributed; a wide scan (the normal case at scale) is left alone, so
    no shuffle is added there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def limit_batches(spark: SparkSession) -> None:
    """Set a session that sends batches of more than ``BATCH_BYTES`` to Python to that size.

    A task holds a batch several times over.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (counted, not guessed)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only after checking its size.

    Beyond ``max_rows`` the join falls back to a shuffle join, where adaptive
    execution can still split skewed partitions of ``big``.
    """
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on=on, how=how)


def join_words(big: DataFrame, dictionary: DataFrame, on: str, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Look up each row's word ``on`` in ``dictionary``, which holds a word at most once.

    A dictionary of up to ``max_rows`` rows is broadcast.  For a larger one the join is
    split, since a few words make up most of any text: entries of the most frequent
    words are broadcast, and a shuffle looks up the rare ones.  Rows with a frequent
    word or none travel through that shuffle too, but spread evenly, so the texts are
    read only once more, to find the frequent words.  ``how``: ``left`` or ``inner``.
    """
    if fits_broadcast(dictionary, max_rows):
        return big.join(F.broadcast(dictionary), on, how)
    values = [c for c in dictionary.columns if c != on]
    entries = dictionary.select(on, F.struct(*values).alias("_entry"))
    top = big.agg(F.expr(f"approx_top_k(`{on}`, {FREQUENT_KEYS}, {20 * FREQUENT_KEYS})")).first()[0]
    frequent = big.sparkSession.createDataFrame(
        [(r["item"],) for r in top if r["item"] is not None], big.select(on).schema)
    known = entries.join(F.broadcast(frequent), on, "left_semi")
    frequent = frequent.join(F.broadcast(known), on, "left").select(
        on, F.col("_entry").alias("_frequent"), F.lit(True).alias("_is_frequent"))
    spread = F.when(F.col("_is_frequent") | F.col(on).isNull(), F.xxhash64(*big.columns)).otherwise(F.lit(0))
    found = (big.join(F.broadcast(frequent), on, "left").withColumn("_spread", spread)
             .join(entries.withColumn("_spread", F.lit(0).cast("long")), [on, "_spread"], "left")
             .withColumn("_found", F.coalesce("_frequent", "_entry")))
    found = found.where(F.col("_found").isNotNull()) if how == "inner" else found
    rest = [c for c in big.columns if c != on]
    return found.select(on, *rest, *[F.col("_found")[c].alias(c) for c in values])


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition on ``cols`` where nulls compare equal."""
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
              name: str = "pos", num_ranges: int | None = None) -> DataFrame:
    """Add the exact 0-based position of each row within its group.

    Rows are ordered by ``order_cols`` inside each combination of
    ``group_cols``; the order keys must be unique within a group and the group
    columns non-null.  The ranged rows are stored once, since their boundaries come
    from a random sample and the counts must refer to the same ranges.  Pass only the columns needed downstream: every column
    travels through one range shuffle.  The per-range table that is broadcast
    has at most ``num_ranges + number of groups`` rows.
    """
    n = num_ranges or shuffle_partitions(df)
    keys = [*group_cols, *order_cols]
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint()
    )
    spans = ranged.groupBy("_range", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    out = ranged.join(F.broadcast(spans.drop("_cnt")), on=["_range", *group_cols], how="inner")
    return out.withColumn(name, F.col("_before") + F.col("_local") - F.col("_first")).drop(
        "_mid", "_range", "_local", "_first", "_before")


def first_by(df: DataFrame, key_cols: list[str], order_cols: list[str],
             payload_cols: list[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order_cols``.

    Implemented as a hash aggregate of ``min(struct(order..., payload...))``, so
    repeated keys are collapsed map-side before the shuffle; a key holding a
    large share of all rows costs no more than any other.  Null keys form their
    own group, as nulls compare equal in grouping.
    """
    fields = [*order_cols, *[c for c in payload_cols if c not in order_cols]]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    grouped = df.groupBy(*key_cols).agg(best)
    return grouped.select(*key_cols, *[F.col("_best")[c].alias(c) for c in fields])


def bround_half_even(col: Column, places: int) -> Column:
    """Round half to even, as pandas and NumPy do."""
    return F.bround(col, places)


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` that yields ``default`` for a zero or null denominator."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))
