"""Order-free content fingerprints used as cache and store keys.

Each row is hashed with SHA-256; four 60-bit slices of every digest are summed
as exact decimals, and the sums, the row count and the caller's parameters are
hashed once more.  Addition is commutative, so the result does not depend on
row order or partitioning, and the whole computation is a single global
aggregate with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 4
_HEX_PER_SLICE = 15  # 60 bits; sums of 10^12 rows stay far below decimal(38, 0)


def row_digest(*cols: Column) -> Column:
    """SHA-256 of the columns joined by an unambiguous separator (nulls as empty)."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    lengths = [F.length(p).cast("string") for p in parts]
    framed = [F.concat(n, F.lit(":"), p) for n, p in zip(lengths, parts)]
    return F.sha2(F.concat_ws("|", *framed), 256)


def content_key(*names: str) -> Column:
    """32 bytes that are equal exactly where the named columns are; nulls equal nulls only.

    Grouping by it moves the key, not the texts.
    """
    return F.unhex(row_digest(*[F.col(n) for n in names], *[F.col(n).isNull() for n in names]))


def fingerprint(df: DataFrame, cols: list[str], params: list[str] = (), tell_nulls: bool = False,
                group_cols: list[str] = ()) -> DataFrame:
    """One row ``(n, fingerprint)`` over the rows of ``df`` and ``params``, or one for each group.

    Null and empty text count as equal unless ``tell_nulls`` is set.
    """
    flags = [F.col(c).isNull() for c in cols] if tell_nulls else []
    digest = row_digest(*[F.col(c) for c in cols], *flags)
    slices = [
        F.conv(F.substring(digest, 1 + i * _HEX_PER_SLICE, _HEX_PER_SLICE), 16, 10).cast("decimal(38,0)")
        for i in range(_SLICES)
    ]
    staged = df.select(*group_cols, *[s.alias(f"_s{i}") for i, s in enumerate(slices)])
    sums = staged.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(f"_s{i}"), F.lit(0).cast("decimal(38,0)")).alias(f"_t{i}") for i in range(_SLICES)],
    )
    pieces = [F.col("n").cast("string"), *[F.col(f"_t{i}").cast("string") for i in range(_SLICES)],
              *[F.lit(str(p)) for p in params]]
    return sums.select(*group_cols, "n", F.sha2(F.concat_ws("|", *pieces), 256).alias("fingerprint"))


def corpus_fingerprint(df: DataFrame, id_col: str = "article_id", text_col: str = "text",
                       tag: str = "glove", width: int = 100) -> DataFrame:
    """Fingerprint of all ``(id, text)`` pairs (null text as empty), a tag and a width."""
    return fingerprint(df, [id_col, text_col], params=[f"tag={tag}", f"width={width}"])


def fingerprint_value(df: DataFrame, cols: list[str], params: list[str] = ()) -> str:
    """The fingerprint as a string (one small aggregate row is collected)."""
    return fingerprint(df, cols, params, tell_nulls=True).collect()[0]["fingerprint"]
