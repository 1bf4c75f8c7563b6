"""Nearest neighbours, URL rules and licence notices against plain versions."""

import re

import numpy as np
from pyspark.sql import functions as F

from newsframe.llm import licences, neighbours, urls


def test_nearest_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 24, "x"), (5040, [float("nan")] * 24, "x"), (5060, [1.0, None] * 12, "x"),
           (5080, [1.0], "x"), (None, [9.0] * 24, "x"), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, k=10).toPandas()
    exact, hits = vectors.astype(float), 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        score = exact @ exact[query]
        np.testing.assert_allclose(own.score, score[own.vec_id], rtol=1e-12)
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), -score))[:10]))
    assert found.query_id.nunique() == 150 and hits / 1500 >= 0.95


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(9)
    for n in (500, 3000):  # scattered vectors, of which one is far shorter than the others
        vectors = rng.normal(size=(n, 16))
        vectors[20] /= 1000
        vectors[40] *= 50
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        for sample_rows in (10_000, 300):
            found = neighbours.nearest(table, F.col("id") % 20 == 0, k=20, sample_rows=sample_rows, most_probed=0.3)
            counts = {r.query_id: (r["count"], r.different) for r in found.groupBy("query_id").agg(
                F.count("*").alias("count"), F.countDistinct("vec_id").alias("different")).collect()}
            assert counts == {q: (20, 20) for q in range(0, n, 20)}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (20, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 20, 1.0), (0, 1, 0.5), (20, 1, 1.5), (20, 0, 1.0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rules |= {f"site{k}.example.org/p{k % 7}": "block" for k in range(300)}
    addresses = [None, "", "no scheme", "http://", "http://a.NET", "HTTP://A.Example.Net/en/x?q#f", "x://net/?a", "x://org/fr/",
                 "x://xnet/", "x://.net/", "x://a.example.com/de?/", "x://b.example.com/de/#", "x://É.net/\n/y"]
    addresses += [f"https://{s}site{k}.example.org/p{k % 5}/{k}" for k in range(400) for s in ("", "www.")]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").withColumn("HOST", F.lit(1))
    for row in urls.judge_urls(pages, urls.rule_table(spark, rules)).collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if path.startswith("/" + r.partition("/")[2])
                   and ("." + host).endswith("." + r.partition("/")[0])]
        rule = max(fitting, key=lambda r: (len(r), r.index("/")), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, rules.get(rule, "allow"))
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, rules)).count() == 0


def test_licence_notices(spark):
    texts = [None, "", "Some words.\nLicensed under the APACHE license,  version 2.0\r\nMore.", "released under the mit license",
             "the mit licensed " * 20_000, "Licensed under CC BY 4.0.\nLicensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("licences", F.lit(0))
    found = {r.doc_id: [(m.line, m.licence) for m in r.licences] for r in licences.scan_licences(docs).collect()}
    assert found == {0: [], 1: [], 2: [(2, "Apache-2.0")], 3: [(1, "MIT")], 4: [], 5: [(1, "CC-BY-4.0"), (2, "CC-BY-4.0")]}


def test_licences_inside_paragraphs_and_full_texts(spark):
    full = {name: text for name, text in licences.known_templates() if len(text) > 900}
    assert {"MIT", "BSD-3-Clause", "GPL-3.0"} <= full.keys()
    texts = ["This software is released under the MIT License.",
             "Some words before it and then this: licensed under the\nApache License, Version 2.0. And more words after it.",
             *(f"A made-up file.\n\n{full[name]}\nprint(1)" for name in ("MIT", "BSD-3-Clause", "GPL-3.0"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {m.licence for m in r.licences} for r in licences.scan_licences(docs).collect()}
    assert found == {0: {"MIT"}, 1: {"Apache-2.0"}, 2: {"MIT"}, 3: {"BSD-3-Clause"}, 4: {"GPL-3.0"}}


def test_whole_text_against_own_templates(spark):
    docs = spark.createDataFrame([(1, "a b c\nd e"), (2, "a b\nx y z")], "doc_id long, text string")
    found = licences.scan_licences(docs, {"own": "a b c d e f"}, 0.8, separator="$^").orderBy("doc_id").collect()
    assert [[round(m.dice, 3) for m in r.licences] for r in found] == [[round(8 / 9, 3)], []]


def test_common_ways_to_name_a_licence(spark):
    said = {"This project is licensed under the MIT License - see the LICENSE file.": "MIT",
            "Licensed under the Apache License 2.0.": "Apache-2.0", "Licensed under the GPL v3.": "GPL-3.0",
            "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
            "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
            "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License, too.": "CC-BY-SA-4.0",
            "Some of it is licensed under the GNU Lesser General Public License v3.0 or later.": "LGPL-3.0",
            "The driver's license was issued under the old law, version 2.": None}
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r.text: [m.licence for m in r.licences] for r in licences.scan_licences(docs).collect()}
    assert found == {text: [name] if name else [] for text, name in said.items()}


def test_matches_equal_a_comparison_of_all_windows(spark):
    rng = np.random.default_rng(5)
    templates = {"x": "a b c d e f a b", "y": "c d e a", "z": "f e d c b a f a c e"}
    texts = [" ".join(rng.choice(list("abcdef"), rng.integers(0, 40))) for _ in range(150)]
    for k in range(60):  # templates with one word changed, among other words
        words = list(templates.values())[k % 3].split()
        words[rng.integers(len(words))] = "g"
        texts.append(f"{texts[k]} {' '.join(words)} {texts[k + 1]}")

    def pairs(words):
        return list(zip(words, words[1:]))

    expected = {}
    for i, text in enumerate(texts):
        own, every = pairs(text.split()), []
        for name, template in templates.items():
            wanted = pairs(template.split())
            for at in range(len(own)):
                window = set(own[at : at + len(wanted)])
                dice = 2 * len(window & set(wanted)) / (len(window) + len(set(wanted)))
                if dice >= 0.8:
                    every.append((dice, name, -at, len(wanted) + 1))
        kept = []
        for m in sorted(every, reverse=True):
            if all(-m[2] >= -o[2] + o[3] or -o[2] >= -m[2] + m[3] for o in kept):
                kept.append(m)
        expected[i] = [(round(d, 9), name) for d, name, at, _ in sorted(kept, key=lambda m: -m[2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan_licences(docs, templates)
    assert {r.doc_id: [(round(m.dice, 9), m.licence) for m in r.licences] for r in found.collect()} == expected
    assert sum(map(len, expected.values())) > 10
