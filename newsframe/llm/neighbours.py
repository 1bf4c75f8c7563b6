"""Nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors get one more component that makes their norms equal, so the largest inner
product is the smallest distance.  They are dealt to lists around centroids that
are fitted on a bounded sample; every vector is indexed.  A query probes the lists
that can hold a nearer vector than the ``k`` best of the sample, the closest lists
first and no more than ``most_probed`` of them.  Its ``k`` best of the sample stay candidates,
so every query gets ``k`` neighbours.

Within a list, vectors are rotated at random and compared a block of columns at a
time.  A partial distance estimates the whole one; candidates for which a
hypothesis test rules out a place among the ``k`` best are abandoned there.
Survivors are ranked by the inner product of the original vectors in double
precision.

Lists are split into blocks of rows and of queries, so a list that holds a large
share of all vectors is scanned by many tasks.

Defined results: vectors that are null, zero, of another length than most, or that
hold null or non-finite components take no part, nor do rows without an id; an id
that occurs several times stands for its least vector; ties go to the smaller id; a
query with fewer candidates than ``k`` gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.llm.tables import shared, stored

LIST_ROWS = 1_000
MOST_LISTS = 1_024
BLOCK_ROWS = 4_096
BLOCK_QUERIES = 4_096
COLUMNS = 32
# Standard deviations of the test: larger values abandon fewer candidates by mistake.
CAUTION = 2.5


def expected_share(columns: int, size: int) -> float:
    """Upper bound for the share of a squared distance that so many rotated columns hold.

    The share follows a beta distribution; the bound is its mean plus ``CAUTION`` deviations.
    """
    if columns >= size:
        return 1.0
    deviation = np.sqrt(2 * columns * (size - columns) / (size ** 2 * (size + 2)))
    return min(1.0, columns / size + CAUTION * deviation)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equal-length lists of floats as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class Index:
    """Centroids, a random rotation and the sample, all in the space of equal norms."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, norm: float, n_lists: int, k: int):
        rng = np.random.default_rng(5)
        self.norm, self.k, self.ids, self.raw = norm, k, ids, sample
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        self.sample = self.place(sample)
        self.centroids = self.sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
        for _ in range(8):
            nearest = self.squared(self.sample, self.centroids).argmin(1)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, self.sample)
            sizes = np.bincount(nearest, minlength=len(sums))
            self.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with their extra component, rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.norm ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    @staticmethod
    def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)

    def best_of_sample(self, ids: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``k`` nearest of the sample: query number, id and inner product."""
        far = self.squared(self.place(raw, query=True), self.sample)
        far[ids[:, None] == self.ids] = np.inf
        k = min(self.k, len(self.ids))
        at = np.argpartition(far, k - 1, axis=1)[:, :k]
        i, j = np.repeat(np.arange(len(ids)), k), at.ravel()
        i, j = i[found := np.isfinite(far[i, j])], j[found]
        return i, self.ids[j], (raw[i] * self.raw[j]).sum(1)

    def limits(self, ids: np.ndarray, placed: np.ndarray) -> np.ndarray:
        """Squared distance to each query's k-th nearest of the sample, its own row left out."""
        if len(self.sample) <= self.k:
            return np.full(len(ids), np.inf)
        far = self.squared(placed, self.sample)
        far[ids[:, None] == self.ids] = np.inf
        return np.partition(far, self.k - 1, axis=1)[:, self.k - 1]


def scan_list(rows: pa.Table, index: Index) -> pa.Table:
    """The ``k`` best rows of one block for each of its queries."""
    asked = rows["query"].to_numpy(zero_copy_only=False)
    ids, raw, limit = rows["id"].to_numpy(), matrix(rows["v"]), rows["limit"].to_numpy(zero_copy_only=False)[asked]
    q_ids, q_raw, x_ids, x_raw = ids[asked], raw[asked], ids[~asked], raw[~asked]
    q, x = index.place(q_raw, query=True), index.place(x_raw)
    limit = limit * (1 + 1e-9) + 1e-9
    size = q.shape[1]
    found = []
    for first in range(0, len(q), 256):
        part = slice(first, first + 256)
        near = index.squared(q[part, :COLUMNS], x[:, :COLUMNS])
        i, j = np.nonzero(near <= limit[part, None] * expected_share(COLUMNS, size))
        near, i = near[i, j], i + first
        for start in range(COLUMNS, size, COLUMNS):
            end = min(start + COLUMNS, size)
            near = near + ((q[i, start:end] - x[j, start:end]) ** 2).sum(1)
            alive = near <= limit[i] * expected_share(end, size)
            near, i, j = near[alive], i[alive], j[alive]
        alive = q_ids[i] != x_ids[j]
        i, j = i[alive], j[alive]
        score = (q_raw[i] * x_raw[j]).sum(1)
        order = np.lexsort((x_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        best = rank < index.k
        found.append((q_ids[i[best]], x_ids[j[best]], score[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)] if found else [[], [], []],
                    schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` of the vectors that take part."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    sound = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0))
    single = sound.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("v"))
    kept = stored(single, "vectors")
    length = kept.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("v") == (length["size"] if length else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, most_probed: float = 0.8,
            sample_rows: int = 10_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query.

    ``is_query`` is a condition on ``id``.  The index is fitted on ``sample_rows`` vectors.
    """
    known = usable(vectors, id_col, vector_col)
    norm = F.sqrt(F.aggregate(F.col("v").cast("array<double>"), F.lit(0.0), lambda a, x: a + x * x))
    n, longest = known.agg(F.count(F.lit(1)), F.max(norm)).first()
    spark = vectors.sparkSession
    empty = spark.range(0).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"),
                                  F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    if not n:
        return empty
    sample = known.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    n_lists = min(MOST_LISTS, -(-n // LIST_ROWS))
    get = shared(spark, Index, sample["id"].to_numpy(), matrix(sample["v"]), longest, n_lists, k)

    def assign(batches):
        index = get()
        for batch in batches:
            far = index.squared(index.place(matrix(batch.column(1))), index.centroids)
            nearest_list = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest_list), pa.array(np.sqrt(far.min(1)))],
                names=["id", "v", "list", "far"])

    kind = dict(known.dtypes)["v"]
    listed = stored(known.select("id", "v").mapInArrow(assign, f"id long, v {kind}, list long, far double"), "lists")
    lists = listed.groupBy("list").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    radius = {r["list"]: r["radius"] for r in lists}

    def probe(batches):
        index = get()
        reach = np.array([radius.get(i, -np.inf) for i in range(len(index.centroids))])
        most = max(1, int(np.ceil(most_probed * len(radius))))
        for batch in batches:
            ids, q = batch.column(0).to_numpy(), index.place(matrix(batch.column(1)), query=True)
            limit = index.limits(ids, q)
            far = np.sqrt(index.squared(q, index.centroids))
            far[:, np.isinf(reach)] = np.inf
            place = far.argsort(1).argsort(1)
            i, j = np.nonzero((far - reach <= np.sqrt(limit)[:, None] + 1e-9) & (place < most) & np.isfinite(far))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[i]), batch.column(1).take(pa.array(i)), pa.array(j), pa.array(limit[i])],
                names=["id", "v", "list", "limit"])

    queries = known.where(is_query).select("id", "v").mapInArrow(probe, f"id long, v {kind}, list long, limit double")
    queries = stored(queries, "probes")
    blocks = queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks")).join(
        listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks")), "list")
    rows = listed.join(blocks, "list").select(
        "list", "id", "v", F.lit(False).alias("query"), F.lit(0.0).alias("limit"),
        F.expr("pmod(xxhash64(id), row_blocks)").alias("row_block"),
        F.explode(F.expr("sequence(0L, query_blocks - 1)")).alias("query_block"))
    asked = queries.join(blocks, "list").select(
        "list", "id", "v", F.lit(True).alias("query"), "limit",
        F.explode(F.expr("sequence(0L, row_blocks - 1)")).alias("row_block"),
        F.expr("pmod(xxhash64(id), query_blocks)").alias("query_block"))
    found = rows.unionByName(asked).groupBy("list", "row_block", "query_block").applyInArrow(
        lambda table: scan_list(table, get()), "query_id long, vec_id long, score double")

    def sampled(batches):
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = part.column(0).to_numpy()
                i, near, score = get().best_of_sample(ids, matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(near), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    known_best = known.where(is_query).select("id", "v").mapInArrow(sampled, "query_id long, vec_id long, score double")
    found = found.unionByName(known_best).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
