"""Subword encoding and the subword sequence classifier."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from newsframe.operators import sequence as SQ
from newsframe.plans import studies

MAX_LEN = 12


def _docs(spark, rows):
    return spark.createDataFrame(rows, "article_id long, label int, split string, text string")


def test_vocabulary_is_bounded_and_starts_with_specials(spark):
    docs = _docs(spark, [(1, 1, "train", "aa bb aa cc"), (2, 0, "train", "dd ee"), (3, 0, "train", None)])
    vocab = SQ.wordpiece_vocabulary(docs, "text", size=12)
    assert vocab[:5] == SQ.SPECIAL_TOKENS
    assert len(vocab) <= 12
    assert len(vocab) == len(set(vocab))


def test_encode_pads_truncates_and_carries(spark):
    long_text = " ".join(["aa"] * 40)
    docs = _docs(spark, [(1, 1, "train", "aa bb"), (2, 0, "test", long_text), (3, 0, None, None), (4, 1, "val", "")])
    vocab = SQ.wordpiece_vocabulary(docs, "text", size=40)
    got = {r["article_id"]: r for r in SQ.encode(docs, "text", vocab, MAX_LEN, carry=("split",)).collect()}
    cls, sep, pad = vocab.index("[CLS]"), vocab.index("[SEP]"), vocab.index("[PAD]")
    for r in got.values():
        assert len(r["input_ids"]) == MAX_LEN and len(r["attention_mask"]) == MAX_LEN
        assert r["input_ids"][0] == cls
        n = sum(r["attention_mask"])
        assert r["input_ids"][n - 1] == sep
        assert all(i == pad for i in r["input_ids"][n:])
    assert sum(got[2]["attention_mask"]) == MAX_LEN
    assert got[1]["input_ids"][1:3] == [vocab.index("aa"), vocab.index("bb")]
    assert sum(got[3]["attention_mask"]) == 2 and sum(got[4]["attention_mask"]) == 2
    assert got[3]["split"] is None and got[2]["split"] == "test"


def test_classifier_held_out_accuracy(spark):
    # Made-up texts: fake rows use one word family, real rows another, with shared filler words.
    fake = ["shock claim exposed", "shock hoax exposed today", "hoax claim shock", "exposed hoax"]
    real = ["minister said on tuesday", "officials said the report", "report said minister", "tuesday officials"]
    rows = []
    for i in range(60):
        split = "train" if i < 40 else "test"
        rows.append((2 * i, 1, split, fake[i % 4] + " the news"))
        rows.append((2 * i + 1, 0, split, real[i % 4] + " the news"))
    # Odd rows: repeated text, empty and missing text.
    rows += [(1000, 1, "train", fake[0]), (1001, 1, "train", fake[0]), (1002, 0, "train", ""), (1003, 0, "test", None)]
    docs = _docs(spark, rows)
    vocab = SQ.wordpiece_vocabulary(docs, "text", size=200)
    encoded = SQ.encode(docs, "text", vocab, MAX_LEN, carry=("split",)).persist()
    model = SQ.fit_subword_classifier(encoded.where(F.col("split") == "train"))
    scored = SQ.score_with_classifier(encoded, model, keep=("split",)).collect()
    assert len(scored) == len(rows)
    held_out = [r for r in scored if r["split"] == "test" and r["article_id"] < 1000]
    assert all(r["prediction"] == r["label"] for r in held_out)
    for r in scored:
        assert r["prediction"] == int(r["logit_1"] > r["logit_0"])
        assert math.isclose(r["p_fake"], 1.0 / (1.0 + math.exp(r["logit_0"] - r["logit_1"])), rel_tol=1e-9)
    encoded.unpersist()


def test_classifier_tells_texts_apart_by_word_order_alone(spark):
    # Made-up texts: both classes use the same words equally often.
    names = ["anna", "ben", "carla", "dev", "emil", "fay"]
    rows, pairs = [], [(a, b) for a in names for b in names if a != b]
    for i, (a, b) in enumerate(pairs):
        split = "test" if i % 4 == 0 else "train"
        rows.append((2 * i, 1, split, f"{a} said nothing but {b} lied"))
        rows.append((2 * i + 1, 0, split, f"{a} lied but {b} said nothing"))
    docs = _docs(spark, rows)
    encoded = SQ.encode(docs, "text", SQ.wordpiece_vocabulary(docs, "text", size=200), MAX_LEN, carry=("split",))
    model = SQ.fit_subword_classifier(encoded.where(F.col("split") == "train"))
    held_out = SQ.score_with_classifier(encoded, model, keep=("split",)).where("split = 'test'").collect()
    assert len(held_out) == 16 and all(r["prediction"] == r["label"] for r in held_out)


def test_transformer_scoring_scores_every_article_once(spark, data_root):
    out = studies.transformer_scoring(spark, os.path.join(data_root, "odd"), max_length=64, vocab_size=2000)
    got = out.collect()
    ids = spark.read.parquet(os.path.join(data_root, "odd", "news_articles.parquet")).select("article_id")
    assert sorted(r["article_id"] for r in got) == sorted(r[0] for r in ids.collect())
    assert {r["split"] for r in got} <= {"train", "val", "test", None}
    assert all(0.0 <= r["p_fake"] <= 1.0 for r in got)
    test_rows = [r for r in got if r["split"] == "test"]
    assert test_rows and sum(r["prediction"] == r["label"] for r in test_rows) / len(test_rows) > 0.6


def test_a_fit_that_does_not_converge_raises(spark):
    train = spark.createDataFrame([([5, 6, 7 + k % 3], k % 2) for k in range(20)], "input_ids array<int>, label int")
    with pytest.raises(RuntimeError, match="did not converge"):
        SQ.fit_subword_classifier(train, max_iter=1)
