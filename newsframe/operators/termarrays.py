"""Counting terms and encoding documents where they lie, many documents at a time.

A long table with a row for each document and term is far larger than the texts.  Here a
batch of documents is counted with array operations, so what is shuffled or stored is one
row for each term, or one row for each document with the ranks of its known terms.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.operators.common import limit_batches
from newsframe.operators.gridfit import packed

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need numpy and pyarrow only

# Terms that are counted at once, unless a single document has more.
SLICE_TERMS = 1_000_000


def by_key(batch: pa.RecordBatch, keys: int) -> Iterator[tuple[tuple, pa.RecordBatch, pa.Array, np.ndarray]]:
    """Rows of each combination of the first ``keys`` columns, with their terms and each term's row.

    Terms are the last column.
    """
    rows: dict[tuple, list[int]] = {}
    for row, key in enumerate(zip(*[batch.column(k).to_pylist() for k in range(keys)])):
        rows.setdefault(key, []).append(row)
    sizes = pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    for key, own in rows.items():
        slices = np.cumsum(sizes[own], dtype=np.int64) // SLICE_TERMS
        for part in np.split(np.array(own), np.flatnonzero(np.diff(slices)) + 1):
            taken = batch.take(pa.array(part))
            yield key, taken, taken.column(batch.num_columns - 1).flatten(), np.repeat(np.arange(len(part)), sizes[part])


def term_totals(docs: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """Count terms: ``keys..., term, count, docs``, where ``docs`` is the number of documents with the term.

    A term has one row for each batch of documents that holds it.
    """
    source = docs.select(*keys, terms_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, _, terms, owner in by_key(batch, len(keys)):
                found = terms.dictionary_encode()
                n, codes = len(found.dictionary), found.indices.to_numpy()
                holders = np.unique(owner * n + codes) % n if n else codes
                yield pa.RecordBatch.from_arrays(
                    [*[pa.repeat(pa.scalar(v, batch.schema.types[k]), n) for k, v in enumerate(key)], found.dictionary,
                     pa.array(np.bincount(codes, minlength=n), pa.int64()),
                     pa.array(np.bincount(holders, minlength=n), pa.int64())], names=[*keys, "term", "count", "docs"])

    schema = docs.select(*keys).schema.add("term", "string").add("count", "long").add("docs", "long")
    limit_batches(docs.sparkSession)
    return source.mapInArrow(run, schema)


# Terms without an entry in the vocabulary, as held by :func:`sent_vocabulary`.
NO_TERMS = (pa.array([], pa.string()), np.zeros(0))


def sent_vocabulary(vocab: DataFrame, keys: list[str]) -> Broadcast:
    """Terms in the order of their ranks and their inverse document frequencies, for each key."""
    held: dict[tuple, list] = {}
    table = vocab.select(*keys, "term", "term_rank", "idf").orderBy(*keys, "term_rank").toArrow().combine_chunks()
    firsts = [k for k, key in enumerate(zip(*[table[c].to_pylist() for c in keys])) if held.setdefault(key, [k])[0] == k]
    for key, first, end in zip(list(held), firsts, [*firsts[1:], len(table)]):
        part = table.slice(first, end - first)
        held[key] = [pa.array(part["term"].to_pylist(), pa.string()), part["idf"].to_numpy()]
    return vocab.sparkSession.sparkContext.broadcast(held)


def counted(n_docs: int, terms: pa.Array, owner: np.ndarray, known: pa.Array, idf: np.ndarray,
            sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Known terms of each document: where its entries start, their places, counts and weights, and the norms."""
    place = pc.fill_null(pc.index_in(terms, value_set=known.cast(terms.type)), -1).to_numpy()
    n = max(len(known), 1)
    pairs, counts = np.unique((owner * n + place)[place >= 0], return_counts=True)
    doc, rank = pairs // n, pairs % n
    ends = np.append(0, np.cumsum(np.bincount(doc, minlength=n_docs)))
    weights = counts * idf[rank] if len(known) else np.zeros(0)
    norms = np.sqrt([np.bincount(doc, weights ** 2 * (rank < s), n_docs) for s in sizes]).T
    return ends, rank, counts, weights, norms


def encode_terms(docs: DataFrame, vocab: DataFrame, keys: list[str], id_cols: list[str], sizes: tuple[int, ...],
                 terms_col: str = "terms") -> DataFrame:
    """Documents as ranks and counts of their known terms: ``keys..., ids..., ranks, counts, norms``.

    ``vocab`` has ``keys..., term, term_rank, idf``, with ranks from 1 without gaps.  It is bounded by
    its largest size and sent to every task.  ``norms`` holds the length of the document's
    TF-IDF vector within each of the vocabulary ``sizes``.
    """
    sent = sent_vocabulary(vocab, keys)
    names = [*keys, *id_cols, "ranks", "counts", "norms"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, rows, terms, owner in by_key(batch, len(keys)):
                ends, rank, counts, _, norms = counted(len(rows), terms, owner, *sent.value.get(key, NO_TERMS), sizes)
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(rank + 1, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(sizes), pa.int32()),
                                              pa.array(norms.ravel(), pa.float64()))], names=names)

    schema = docs.select(*keys, *id_cols).schema
    for name, kind in (("ranks", T.IntegerType()), ("counts", T.IntegerType()), ("norms", T.DoubleType())):
        schema = schema.add(name, T.ArrayType(kind))
    limit_batches(docs.sparkSession)
    return docs.select(*keys, *id_cols, terms_col).mapInArrow(run, schema)


def term_blocks(docs: DataFrame, vocab: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Documents (``grp, split, article_id, label, terms``) as the blocks of :mod:`newsframe.operators.gridfit`.

    ``vocab`` is that of :func:`encode_terms` for each ``grp``.  A block also has its number of ``docs``, of
    those with label 1 (``fakes``), and the length of its ``longest`` count vector with an intercept.
    """
    sent = sent_vocabulary(vocab, ["grp"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (grp, split), rows, terms, owner in by_key(batch, 2):
                ends, rank, counts, weights, norms = counted(
                    len(rows), terms, owner, *sent.value.get((grp,), NO_TERMS), sizes)
                ids, labels = rows["article_id"].to_numpy(), rows["label"].to_numpy()
                squares = np.bincount(np.repeat(np.arange(len(rows)), np.diff(ends)), counts ** 2, len(rows))
                yield pa.RecordBatch.from_pylist([{
                    "grp": grp, "split": split, "entries": len(rank), "docs": len(rows), "fakes": int((labels == 1).sum()),
                    "longest": float(np.sqrt(squares.max() + 1)),
                    "parts": packed(ids, labels, ends, rank, counts, weights, norms)}], schema)

    schema = pa.schema([("grp", pa.string()), ("split", pa.string()), ("entries", pa.int64()), ("docs", pa.int64()),
                        ("fakes", pa.int64()), ("longest", pa.float64()), ("parts", pa.list_(pa.binary()))])
    limit_batches(docs.sparkSession)
    return docs.select("grp", "split", "article_id", "label", "terms").mapInArrow(
        run, "grp string, split string, entries long, docs long, fakes long, longest double, parts array<binary>")


def known_terms(encoded: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """A row for each document and known term: ``term_rank``, ``count`` and ``norms``, a map by vocabulary size."""
    rest = [c for c in encoded.columns if c not in ("ranks", "counts", "norms")]
    norms = F.map_from_arrays(F.array(*[F.lit(int(s)) for s in sizes]), "norms")
    pairs = F.explode(F.arrays_zip("ranks", "counts"))
    return encoded.select(*rest, norms.alias("norms"), pairs.alias("_pair")).select(
        *rest, "norms", F.col("_pair.ranks").alias("term_rank"), F.col("_pair.counts").cast("long").alias("count"))
