"""Importance resampling, whitening and sharding against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from newsframe.llm import importance, queries, sharding, whitening

# Made up for the test: odd spacing, cases, characters and lengths.
TEXTS = [None, "", "  ", "One", "one TWO\tthree, four; FIVE!", "Ünï ÇA ça été 漢字 漢字 2x", "-a--b-", "a\x00b\x7fc",
         "w" * 70_000 + " end", " ".join(f"word{k % 97}" for k in range(30_000)), "Ends in a gap. ", ".starts in one"]


def plain_ngrams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_weights_and_draw_match_a_plain_version(spark):
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(50)] + ["Ää", "B"]
    texts = TEXTS + [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)]
    target = ["w1 w2 w3 b b", None, "", "Ää w7"]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, place string, `a.b` int").repartition(5)
    found = importance.resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def counts(all_texts):
        return Counter(zlib.crc32(g.encode()) % 10_000 for t in all_texts for g in plain_ngrams(t)[1])

    source, wanted = counts(texts), counts(target)
    s_all, t_all = sum(source.values()), sum(wanted.values())
    expected, usable = {}, []
    for i, text in enumerate(texts):
        own_words, ngrams = plain_ngrams(text)
        weight = 0
        for bucket in (zlib.crc32(g.encode()) % 10_000 for g in ngrams):
            ratio = (wanted[bucket] + 1) * (s_all + 10_000) / ((source[bucket] + 1) * (t_all + 10_000))
            weight += math.floor(1000 * math.log(ratio))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (len(ngrams), weight, score)
        if len(own_words) >= 20:
            usable.append((-score, i))
    ranks = {i: k for k, (_, i) in enumerate(sorted(usable)[: len(usable) * 5 // 100], 1)}
    assert len(ranks) > 5
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == ranks
    assert all(r.place == "own" and r["a.b"] == 1 for r in found)


def test_resampling_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample_documents(none, none).count() == 0


def test_whitened_components(spark, data_root):
    found = queries.whitened_embeddings(spark, f"{data_root}/odd").toPandas()
    raw = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    kept = [r for r in raw if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.floor(64 * np.array([r.embedding for r in kept], float)).astype(np.int64) + 1_000_000
    n, apart = len(x), x - x.mean(0)
    values = np.sort(np.linalg.eigvalsh(apart.T @ apart / n))[::-1]
    assert len(found) == 32 * n and (found.n == n).all() and found.identity_error.max() < 1e-8
    deviations = Counter(zip([r.vec_id for r in kept], ((n * x - x.sum(0)) ** 2).sum(1).tolist()))
    assert Counter(zip(found.vec_id[found.component == 1], found.deviation[found.component == 1])) == deviations
    shares = found.groupby("component").explained.first().to_numpy()
    np.testing.assert_allclose(shares, values[:32] / values.sum(), rtol=1e-9)


def test_eigenvectors_of_clustered_and_poor_matrices():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    for values in ([5.0] * 6 + [3.0, 3.0 - 1e-13] + [1e-3] * 16, [7.0] * 24, [4.0, 2.0] + [0.0] * 22, [1e9] + [1e-2] * 23):
        matrix = basis @ np.diag(values) @ basis.T
        found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 10)
        keep = [v for v in values[:10] if v > 0]
        np.testing.assert_allclose(found[: len(keep)], keep, rtol=1e-12, atol=1e-14 * values[0])
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-11)
        assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-11 * values[0]
    assert len(whitening.leading_components(np.diag([3.0, 0, 2.0]), 5)[0]) == 2


def test_vectors_without_components(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [1.0]), (5, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for vectors in (table, table.limit(0), table.where("vec_id > 2")):
        assert whitening.whitened_components(vectors).count() == 0
    moved = spark.createDataFrame([*rows, (6, [3.0, 2.0])], "vec_id long, embedding array<double>")
    one = {r.vec_id: abs(r.whitened) for r in whitening.whitened_components(moved).collect()}
    np.testing.assert_allclose([one[1], one[2], one[6]], [0.5 ** 0.5, 0.5 ** 0.5, 2 ** 0.5])


def check_shards(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    assert all(sorted(slots[s]) == list(range(len(slots[s]))) for s in range(shards))


def test_shards_are_even_and_keep_links(spark):
    rng = np.random.default_rng(6)
    texts = ["hot"] * 900 + [f"copied {k}" for k in range(300) for _ in range(rng.integers(2, 6))]
    texts += [f"single {k}" for k in range(700)] + [None] * 5
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, SLOT int")
    found = sharding.balanced_shards(docs.repartition(3), ["text"]).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    check_shards(found, 16)
    homes = defaultdict(Counter)
    for r in found:
        homes[texts[r.doc_id]][r.shard] += 1
    cut = sum(len(homes[f"copied {k}"]) > 1 for k in range(300))
    assert cut <= 30
    quota = len(texts) // 16
    assert sum(n for _, n in homes["hot"].most_common(900 // quota + 1)) >= 0.85 * 900


def test_documents_linked_through_several_columns(spark):
    rows = [(k, f"t{k // 2}", f"s{(k + 1) // 2 if k % 10 else k // 2}") for k in range(200)]  # chains of ten
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sharding.balanced_shards(docs, ["text", "source"], shards=4).collect()
    check_shards(found, 4)
    shard = {r.doc_id: r.shard for r in found}
    cut = sum(shard[k] != shard[k + 1] for k in range(199) if (k + 1) % 10)
    assert cut < 80  # 135 if dealt by chance


def test_few_documents_for_many_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    found = sharding.balanced_shards(docs, ["text"], shards=5).collect()
    check_shards(found, 5)
    assert sharding.balanced_shards(docs.limit(0), ["text"]).count() == 0
