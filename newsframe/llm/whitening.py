"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid of whole numbers, so their sums are exact.  One pass sums
them, a second sums the products of centred vectors; both send one set of sums a task.
The covariance matrix is then as large as the square of the vectors' length, whatever
the number of vectors, and its leading eigenvectors are found on the driver:
Householder reflections make it tridiagonal, Sturm counts bisect the eigenvalues, and
inverse iteration gives the vectors, made orthogonal to one another within clusters of
near-equal eigenvalues.  The components are broadcast and every vector is projected.

Defined results: vectors that are null, hold a null or non-finite component or have
another length than most are left out; repeated rows count as often as they occur;
directions without variance give no component, so identical vectors have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from newsframe.llm.tables import map_batches, shared, stored, without

GRID = 64
OFFSET = 1_000_000
# Eigenvalues below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12
BATCH_ROWS = 4_096
COMPONENT_COLUMNS = [("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                     ("explained", "double"), ("identity_error", "double")]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and Householder vectors of a symmetric matrix."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1 :, k + 1 :]
        p = 2 * rest @ v
        p -= (p @ v) * v
        rest -= np.outer(v, p) + np.outer(p, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    smallest = np.finfo(float).eps * max(np.abs([low[0], high[0]]).max(), np.finfo(float).tiny)
    for _ in range(100):
        middle = (low + high) / 2
        above, pivot = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.append(0, side)):
            pivot = d - middle - e * e / pivot
            pivot[np.abs(pivot) < smallest] = -smallest
            above += pivot > 0
        high_half = above > np.arange(count)
        low, high = np.where(high_half, middle, low), np.where(high_half, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as rows, by inverse iteration."""
    size, rng = len(diagonal), np.random.default_rng(3)
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = np.abs(values).max()
    found = np.zeros((len(values), size))
    for k, value in enumerate(values):
        cluster = found[:k][values[:k] - value < 1e-3 * scale]
        # Equal eigenvalues are shifted apart, and none is met exactly.
        shifted = matrix - (value - (len(cluster) + 1) * 4 * np.finfo(float).eps * scale) * np.eye(size)
        v = rng.normal(size=size)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v -= cluster.T @ (cluster @ v)
        found[k] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit vectors as rows."""
    if not len(covariance) or not covariance.any():
        return np.zeros(0), np.zeros((0, len(covariance)))
    scale = np.abs(covariance).max()
    diagonal, side, reflections = tridiagonal(covariance / scale)
    values = leading_eigenvalues(diagonal, side, min(count, len(diagonal)))
    values = values[values > NO_VARIANCE * values[0]]
    vectors = eigenvectors(diagonal, side, values)
    for k, v in reversed(list(enumerate(reflections))):
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ v, v)
    return values * scale, vectors


@dataclass
class Whitening:
    """Fitted components: ``n`` vectors with the sums ``sums`` and their leading eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distances to the mean times ``n`` squared, exact; null beyond 64 bits."""
        apart = self.n * x - self.sums
        fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        return pa.array((apart ** 2).sum(1), mask=~fits)


def on_grid(column: pa.Array) -> np.ndarray:
    """Equal-length lists of numbers as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(GRID * flat).astype(np.int64) + OFFSET).reshape(len(column), -1)


def summed(vectors: DataFrame, size: int, each: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``each(rows on the grid)``, an array of ``size`` numbers, over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "long" else float)
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                total += each(on_grid(batch.column(0).slice(first, BATCH_ROWS)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["entry", "total"])

    parts = vectors.select("_v").mapInArrow(run, f"entry long, total {kind}")
    table = parts.groupBy("entry").agg(F.sum("total").alias("total")).orderBy("entry").toArrow()
    return table["total"].to_numpy() if len(table) else np.zeros(size)


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector takes part, stored once; the vector is the column ``_v``."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = stored(without(vectors.where(finite).withColumn("_v", v), [vector_col]), "vectors")
    length = kept.groupBy(F.size("_v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.where(F.size("_v") == (length["size"] if length else 0))


def fit(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Components of :func:`usable` vectors; None if there are no vectors."""
    first = vectors.select(F.size("_v")).first()
    if first is None or not first[0]:
        return None
    n, size = vectors.count(), first[0]
    model = Whitening(n, summed(vectors, size, lambda x: x.sum(0), "long"), *[np.zeros(0)] * 3)

    def products(x: np.ndarray) -> np.ndarray:
        apart = model.centred(x)
        return (apart.T @ apart).ravel()

    covariance = summed(vectors, size * size, products, "double").reshape(size, size) / n
    model.values, model.components = leading_components((covariance + covariance.T) / 2, count)
    model.explained = model.values / np.trace(covariance) if len(model.values) else model.values
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(model.values)
    means = summed(vectors, size, lambda x: model.project(x).sum(0), "double") / model.n

    def products(x: np.ndarray) -> np.ndarray:
        apart = model.project(x) - means
        return (apart.T @ apart).ravel()

    covariance = summed(vectors, size * size, products, "double").reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace the vectors by ``deviation`` and ``whitened``, one number for each component."""
    get = shared(vectors.sparkSession, lambda m: m, model)
    source = without(vectors, ["deviation", "whitened"])
    schema = source.drop("_v").schema.add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
    at = source.columns.index("_v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = get()
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                x = on_grid(part.column(at))
                made = fitted.project(x)
                offsets = np.arange(len(part) + 1, dtype=np.int32) * made.shape[1]
                kept = [c for k, c in enumerate(part.columns) if k != at]
                yield pa.RecordBatch.from_arrays(
                    [*kept, fitted.deviations(x), pa.ListArray.from_arrays(pa.array(offsets), pa.array(made.ravel()))],
                    names=schema.names)

    return map_batches(source, run, schema)


def whitened_components(vectors: DataFrame, count: int = 32, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, with the share of variance and the identity error."""
    kept = usable(vectors.select(id_col, vector_col), vector_col)
    model = fit(kept, count)
    if model is None or not len(model.values):
        return kept.limit(0).select(id_col, *[F.lit(None).cast(kind).alias(name) for name, kind in COMPONENT_COLUMNS])
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    each = whiten(kept, model).select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    made = {"component": F.col("at") + 1, "n": F.lit(model.n), "deviation": F.col("deviation"),
            "whitened": F.col("whitened"), "explained": F.get(shares, F.col("at")),
            "identity_error": F.lit(identity_error(kept, model))}
    return each.select(id_col, *[made[name].cast(kind).alias(name) for name, kind in COMPONENT_COLUMNS])
