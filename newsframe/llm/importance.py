"""Importance resampling towards a target distribution of word n-grams.

Texts are compared by how often runs of one to three words fall into hashed
buckets.  A bucket's gain is the log ratio of its smoothed share of the target
texts to its share of the documents; a document's weight is the sum of the gains of
its n-grams.  Adding Gumbel noise, fixed by a seed and the document's id, to the
weights turns "take the highest scores" into sampling without replacement in
proportion to the importance weights.

Words are split with Arrow's kernels and numbered by a dictionary.  An n-gram is a
pair of numbers, that of its beginning and that of its last word, so every distinct
n-gram of a slice of texts is hashed once; its CRC-32 follows from those of its parts.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
Defined results: a null or empty text has no words, no n-grams and the weight 0;
repeated rows are scored and drawn separately; new columns replace existing ones of
the same name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import map_batches, scan_texts, shared, stored, without
from newsframe.llm.textarrays import SLICE_BYTES, Texts, slices
from newsframe.operators.common import positions, widen

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000


def crc_shifts() -> np.ndarray:
    """Tables ``[p, k, v]``: what value ``v`` of a CRC-32's byte ``k`` becomes after 2**p zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = np.where(bits & 1, (bits >> 1) ^ np.uint32(0xEDB88320), bits >> 1).astype(np.uint32)
    tables = []
    for _ in range(31):
        table = np.zeros((4, 256), np.uint32)
        for byte in range(4):
            for bit in range(8):
                table[byte, np.arange(256) >> bit & 1 == 1] ^= bits[8 * byte + bit]
        tables.append(table)
        bits = _shifted(table, bits)
    return np.stack(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def crc_after(crc: np.ndarray, tail_crc: np.ndarray, tail_bytes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings put together, from those of their first and second parts."""
    crc = crc.copy()
    for power in range(int(tail_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero(tail_bytes >> power & 1)
        crc[at] = _shifted(tables[power], crc[at])
    return crc ^ tail_crc


def ngram_buckets(texts: Texts, tables: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text each belongs to, and every text's number of words."""
    column = pa.LargeStringArray.from_buffers(
        texts.count, pa.py_buffer(np.ascontiguousarray(texts.offsets, np.int64)), pa.py_buffer(texts.data))
    split = pc.split_pattern_regex(pc.ascii_lower(column), pattern=GAPS)
    parts, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(parts, "")  # texts may begin or end with a gap
    coded, owner = parts.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]
    word = coded.indices.to_numpy().astype(np.int64)
    crc = np.fromiter(map(zlib.crc32, spelled), np.uint32, len(spelled))
    tail_crc = np.fromiter((zlib.crc32(b" " + w) for w in spelled), np.uint32, len(spelled))
    tail_bytes = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1
    found, owners, begun = [crc[word] % buckets], [owner], word
    for length in range(2, LONGEST_RUN + 1):
        last = word[length - 1 :]
        pairs = pa.array(begun[: len(last)] * len(spelled) + last).dictionary_encode()
        first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(spelled), 1))
        crc = crc_after(crc[first], tail_crc[second], tail_bytes[second], tables)
        begun = pairs.indices.to_numpy().astype(np.int64)
        whole = owner[: len(last)] == owner[length - 1 :]
        found.append((crc % buckets)[begun[whole]])
        owners.append(owner[length - 1 :][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=texts.count)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; every task sends its sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts = crc_shifts(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, texts in slices(batch.column(0), SLICE_BYTES):
                counts += np.bincount(ngram_buckets(texts, tables, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    parts = map_batches(widen(docs.select(F.col(text_col).alias("_text"))), run, "bucket long, n long")
    summed = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    source, target, size = source.astype(float), target.astype(float), len(source)
    ratio = (target + 1) * (source.sum() + size) / ((source + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``n_features`` (the number of n-grams) and ``weight`` (the sum of their gains)."""
    get = shared(docs.sparkSession, lambda g: (crc_shifts(), g), gains)

    def compute():
        tables, gain = get()

        def each(texts: Texts) -> list:
            found, owner, n_words = ngram_buckets(texts, tables, len(gain))
            # Sums of whole numbers below 2**53 are exact in doubles.
            weight = np.bincount(owner, weights=gain[found], minlength=texts.count)
            return [n_words, np.bincount(owner, minlength=texts.count), weight.astype(np.int64)]

        return each

    return scan_texts(docs, compute, "n_words long, n_features long, weight long", text_col, keep_text)


def resample(weighed: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id") -> DataFrame:
    """Add ``score``, the weight with its noise, and ``rank``: 1, 2, 3 ... for the rows drawn, else null.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn,
    those with the highest scores, ties to the smaller id.  ``weighed`` is read several
    times and shuffled once, so it should be a stored table without texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    kept = without(weighed, ["score", "rank"])
    rows = weighed.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), (F.col("n_words") >= min_words).alias("usable"),
        (-score).alias("below"), F.col(id_col).alias("id"))
    taken = rows.where("usable").count() * percent // 100
    drawn = F.when(F.col("usable") & (F.col("place") < taken), F.col("place") + 1)
    return positions(rows, ["usable"], ["below", "id"], name="place").select(
        "row.*", (-F.col("below")).alias("score"), drawn.cast("long").alias("rank"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh ``docs`` by their likeness to the texts of ``target`` and draw a share of them.

    The texts are read twice, to count their n-grams and to weigh them, and are not returned.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = stored(weigh(docs, gains, text_col, keep_text=False), "weighed")
    return resample(weighed, percent, min_words, seed, id_col)
