"""Near-duplicate groups, held against a comparison of all pairs."""

import random

from newsframe.llm import neardup
from newsframe.llm.components import components


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {}
    for (doc_id, _), p in zip(rows, part):
        if doc_id is not None:
            least[p] = min(doc_id, least.get(p, doc_id))
    return sorted((i, len(s), least.get(p)) for (i, _), s, p in zip(rows, sets, part) if i is not None)


def made_up_rows():
    """Invented texts: exact copies, chains of edits, borderline copies, short and empty texts."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 60, 150]))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += ["", None, " \n", "one", "ONE", "one two", "one  two", "two one", "y" * 100_000]
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(3, rows[3]), (3, rows[3]), (None, "one"), (None, "alone here now then")]


def test_components_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 85), (5, 80)):
        found = neardup.near_duplicates(docs, words, percent).collect()
        assert len(found) == len(rows)
        assert sorted(tuple(r)[:3] for r in found if r.doc_id is not None) == brute_force(rows, words, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_blocks_give_the_same_components(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 700)
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted(tuple(r)[:3] for r in found if r.doc_id is not None) == brute_force(rows, 3, 85)


def test_keep_one_keeps_other_columns_and_unrelated_rows_with_one_id(spark):
    text = " ".join(f"v{k}" for k in range(80))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (7, "p q r s t u", "c"),
            (7, "other words in this one", "d"), (None, None, "e"), (None, "no id at all", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = neardup.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r.kept for r in left.collect() if r.kept not in "ab") == ["c", "d", "e", "f"]
    assert left.count() == 5
    assert neardup.keep_one(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rng = random.Random(2)
    nodes = [rng.getrandbits(62) for _ in range(300)]
    edges = spark.createDataFrame([*zip(nodes[:200], nodes[1:200]), *zip(nodes[200:], nodes[201:])], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert len(found) == 300
    assert len({found[n] for n in nodes[:200]}) == len({found[n] for n in nodes[200:]}) == 1
    assert found[nodes[0]] != found[nodes[-1]]


def test_growing_tables_are_not_broadcast(spark):
    chain = spark.range(200).selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
    grouped = components(chain)
    assert grouped.select("component").distinct().count() == 1
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    for found in (grouped, neardup.near_duplicates(docs), neardup.keep_one(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
