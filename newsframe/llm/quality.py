"""Document quality: histogram gradient-boosted trees over statistics of the text.

The statistics are shares and rates of words, lines and characters, computed for
whole texts.  The trees are fitted with numpy on a bounded sample of labelled
documents: feature values are binned once, and every level of a tree is grown from
histograms of gradients.  A fitted tree is three arrays in heap order, so a batch
of documents moves down all its levels with array look-ups.

Defined results: a null text counts as empty and is scored like any other; with no
labels of both kinds every document gets the share of label 1, or 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.labelled import held_out, sample_ids
from newsframe.llm.perplexity import base_counts
from newsframe.llm.tables import scan_texts, shared
from newsframe.llm.textarrays import Texts, per_text

KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".", "comma": b",",
    "bang": b"!?", "bar": b"|", "symbol": b"#*$%&<>", "bracket": b"()[]{}", "link": b"/:@=_",
}


def statistics(texts: Texts) -> np.ndarray:
    """One row of features for each text."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat = (
        x.astype(float) for x in base_counts(texts))
    starts, words = texts.word_spans()
    hashes = texts.word_hashes(starts, lower=True)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    one = np.maximum(n_words, 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    n_lines = 1 + per_text(texts.offsets, texts.data == 10)
    columns = [np.log1p(n_words), n_chars / one, n_symbols / one, n_dup_lines / n_lines, n_repeat / one,
               per_text(words, same) / one, one / n_lines]
    for kind in KINDS.values():
        member = np.isin(np.arange(256), list(kind))
        columns.append(per_text(texts.offsets, member[texts.data]) / size)
    return np.stack(columns, 1)


@dataclass
class Trees:
    """Complete trees in heap order: split features, thresholds and leaf values."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit trees to 0/1 targets with the logistic loss."""
    inner = 2 ** depth - 1
    rate_of_one = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    model = Trees(float(np.log(rate_of_one / (1 - rate_of_one))), np.zeros((0, inner), np.int64),
                  np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not len(y) or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])], 1)
    total, fitted = np.full(len(y), model.start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * x.shape[1] + np.arange(x.shape[1])) * bins + binned
            shape = (width, x.shape[1], bins)
            g, h = (np.bincount(cell.ravel(), np.repeat(v, x.shape[1]), width * x.shape[1] * bins)
                    .reshape(shape).cumsum(2) for v in (gradient, weight))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain[..., :-1].reshape(width, -1).argmax(1)
            split, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(width), split, cut] > 1e-6
            feature[first : first + width] = split
            threshold[first : first + width] = np.where(useful, edges[cut, split], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += value[leaf]
        fitted.append((feature, threshold, value))
    model.features, model.thresholds, model.leaves = (np.stack(part) for part in zip(*fitted))
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> Trees:
    """Learn from at most ``rows`` labelled documents outside the held-out fifth."""
    chosen = sample_ids(labels, label, rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = scan_texts(sample, lambda: lambda texts: [_lists(statistics(texts))], "x array<double>",
                       keep_text=False, spread=False).select("x", "target").toArrow()
    x = np.array(found["x"].to_pylist()).reshape(len(found), -1 if len(found) else 1)
    return boost(x, found["target"].to_numpy().astype(float))


def _lists(x: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))


def score(docs: DataFrame, model: Trees, least: float = 0.3, keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 from ``least`` on."""
    get = shared(docs.sparkSession, Trees, model.start, model.features, model.thresholds, model.leaves)

    def compute():
        trees = get()
        return lambda texts: [trees.score(statistics(texts))]

    scored = scan_texts(docs, compute, "score double", keep_text=keep_text)
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def score_all(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = score(docs.select("doc_id", "text"), fit(docs, labels), keep_text=False)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
