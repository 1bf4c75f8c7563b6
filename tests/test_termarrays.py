"""Terms counted and encoded in batches, and what the sparse models store of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsframe.operators import termarrays as TA
from newsframe.operators import vectorize as V
from newsframe.plans import sparse as S
from tests.conftest import rows

KEYS = ["cfg"]


def test_encoded_documents_equal_the_long_table(spark, monkeypatch):
    monkeypatch.setattr(TA, "SLICE_TERMS", 4)
    texts = ["aa aa bb", "aa bb cc", "", "bb dd dd dd", None, "zz"]
    docs = spark.createDataFrame([(k, i, t) for k in ("x", "y") for i, t in enumerate(texts) if k == "x" or i != 1],
                                 "cfg string, article_id long, text string").withColumn("terms", V.term_tokens(F.col("text")))
    long = V.term_counts(docs, KEYS, "terms", ["article_id"])
    vocab = V.vocabulary(long, docs, KEYS, 3)
    assert rows(V.vocabulary(TA.term_totals(docs, KEYS), docs, KEYS, 3)) == rows(vocab)

    sizes = (1, 3)
    encoded = TA.encode_terms(docs, vocab, KEYS, ["article_id"], sizes)
    assert encoded.count() == docs.count()
    cut = V.cut_vocabulary(vocab, KEYS, list(sizes))

    def values(counts):
        weighted = V.weighted_terms(counts, cut, KEYS, ("bow", "tfidf"), ["article_id"])
        return rows(weighted.withColumn("value", F.round("value", 12)))
    assert values(TA.known_terms(encoded, sizes)) == values(long)


def test_stored_tables_have_no_row_for_each_term_of_a_document(spark, sf0001, monkeypatch):
    stored, materialize = [], S.materialize
    monkeypatch.setattr(S, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    S.naive_bayes_grid_wide(spark, sf0001)
    assert stored and not any("article_id" in df.columns for df in stored)
    stored.clear()
    articles = S.default_features(spark, sf0001).docs.count()
    assert [df.count() for df in stored if "article_id" in df.columns] == [articles]
