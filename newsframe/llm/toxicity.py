"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents count as examples; all others are unlabelled text
that may hold toxic documents too.  The risk of calling unlabelled text toxic is
corrected by what the toxic share of it (the class prior) contributes, and is kept
from falling below zero, so a flexible model doesn't overfit to the examples.

Features are words and the beginnings of words, each counted once a document.
Spark counts in how many sampled documents each occurs and keeps the most telling
ones; a linear model over these is fitted with numpy.

Defined results: a null or empty text holds no features and gets the model's lowest
base score; with no confirmed examples every document gets the class prior or 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.labelled import held_out, sample_ids
from newsframe.llm.tables import scan_texts, shared
from newsframe.llm.textarrays import Texts, mix, slices

PREFIX_BYTES = (4, 5, 6)
# A feature is used if its rates differ by more than so many standard deviations.
DEVIATIONS = 4.0
_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the number of the text each is in."""
    data = texts.data
    letter = _LETTER[data]
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    firsts = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    start[firsts] = letter[firsts]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    found = [texts.word_hashes(starts, lower=True, gap=~_LETTER)]
    packed, going = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    ends = texts.offsets[owner + 1]
    owners = [owner]
    for k in range(max(PREFIX_BYTES)):
        at = np.minimum(starts + k, len(data) - 1)
        going &= (starts + k < ends) & letter[at]
        packed = (packed << np.uint64(8)) | _LOWER[data[at]]
        if k + 1 in PREFIX_BYTES:
            found.append(mix(packed[going] + np.uint64(k + 1 << 56)))
            owners.append(owner[going])
    return np.concatenate(found), np.concatenate(owners)


def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once a text."""
    _, first = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return hashes[first], owner[first]


def telling_features(sample: DataFrame, keep: int) -> np.ndarray:
    """Hashes of the features whose rates differ most between examples and unlabelled text."""
    def run(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, _, texts in slices(batch.column(0)):
                hashes, owner = distinct(*features(texts))
                unique, place = np.unique(hashes, return_inverse=True)
                examples = np.bincount(place, toxic[first + owner], len(unique)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unique.view(np.int64)), pa.array(examples),
                     pa.array(np.bincount(place, minlength=len(unique)).astype(np.int64) - examples)],
                    names=["feature", "examples", "others"])

    counted = sample.select("text", "target").mapInArrow(run, "feature long, examples long, others long")
    summed = counted.groupBy("feature").agg(F.sum("examples").alias("p"), F.sum("others").alias("u"))
    sizes = sample.agg(F.sum("target"), F.count(F.lit(1))).first()
    n_p, n_u = max(sizes[0] or 0, 1), max((sizes[1] or 0) - (sizes[0] or 0), 1)
    share = (F.col("p") + F.col("u")) / (n_p + n_u)
    chance = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / n_p + 1 / n_u))
    telling = F.abs(F.col("p") / n_p - F.col("u") / n_u) / chance
    top = summed.withColumn("telling", telling).where(F.col("telling") >= DEVIATIONS).orderBy(
        F.desc("telling"), "feature").limit(keep).toArrow()
    return np.sort(top["feature"].to_numpy().view(np.uint64))


def present(texts: Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known features in each text, ordered by text, and their offsets."""
    hashes, owner = features(texts)
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    keys = np.unique(owner[hit] * len(known) + place[hit])
    offsets = np.searchsorted(keys, np.arange(texts.count + 1) * len(known))
    return keys % max(len(known), 1), offsets


def fit_weights(columns: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, prior: float, size: int,
                steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights of the features and, last, the intercept.

    ``toxic`` marks the confirmed examples; all other rows are unlabelled text.
    """
    weights, n = np.zeros(size + 1), len(toxic)
    weights[-1] = -2.0
    row = np.repeat(np.arange(n), np.diff(offsets))
    momentum, scale = np.zeros(size + 1), np.zeros(size + 1)
    to_p = toxic / max(toxic.sum(), 1)
    to_u = ~toxic / max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(row, weights[columns], n)
        p = 1 / (1 + np.exp(-margin))
        as_clean = np.logaddexp(0, margin)
        clean_risk = to_u @ as_clean - prior * (to_p @ as_clean)
        clean = (to_u - prior * to_p) * p
        # Below zero the corrected risk is driven back up instead of down.
        slope = prior * to_p * (p - 1) + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(columns, slope[row], size), slope.sum())
        gradient[:-1] += ridge * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient ** 2
        weights -= rate * momentum / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None,
        examples: int = 6_000, unlabelled: int = 14_000, keep: int = 4_096) -> tuple[np.ndarray, np.ndarray]:
    """Learn from at most so many confirmed examples and unlabelled documents.

    Returns the hashes of the features and their weights.  ``prior`` is the share of
    toxic documents; by default that among labelled ones.
    """
    confirmed = sample_ids(labels, label, examples, F.col("target") == 1)
    if prior is None:
        usable = labels.where(~held_out("doc_id"))
        prior = float(usable.agg(F.avg((F.col(label) == 1).cast("int"))).first()[0] or 0)
    pool = sample_ids(docs.select("doc_id", F.lit(0).alias("target")), "target", unlabelled)
    # A confirmed document may be drawn as unlabelled text as well.
    chosen = confirmed.unionByName(pool)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "target")
    known = telling_features(sample, keep)

    def each(texts: Texts) -> list:
        columns, offsets = present(texts, known)
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(columns.astype(np.int32)))]

    rows = scan_texts(sample, lambda: each, "x array<int>", keep_text=False, spread=False).select("x", "target").toArrow()
    toxic = rows["target"].to_numpy().astype(bool)
    lists = rows["x"].combine_chunks()
    columns = lists.flatten().to_numpy() if len(rows) else np.zeros(0, np.int32)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    if not toxic.any():
        known, columns, offsets = known[:0], columns[:0], np.zeros(len(toxic) + 1, np.int64)
    return known, fit_weights(columns, offsets, toxic, prior, len(known))


def score(docs: DataFrame, known: np.ndarray, weights: np.ndarray, least: float = 0.5,
          keep_text: bool = True) -> DataFrame:
    """Add ``score``, higher for likelier toxic texts, and ``predicted``, 1 from ``least`` on."""
    get = shared(docs.sparkSession, lambda *parts: parts, known, weights)

    def compute():
        hashes, w = get()

        def each(texts: Texts) -> list:
            columns, offsets = present(texts, hashes)
            total = np.concatenate([[0], np.cumsum(w[columns])])
            return [1 / (1 + np.exp(-(w[-1] + total[offsets[1:]] - total[offsets[:-1]])))]

        return each

    scored = scan_texts(docs, compute, "score double", keep_text=keep_text)
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def score_all(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = score(docs.select("doc_id", "text"), *fit(docs, labels), keep_text=False)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
