"""Column builders for cleaning, masking, dates and capped classifier text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newsframe.functions import dates as D
from newsframe.functions import text as T


def one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(fn(F.col("s")).alias("o")).collect()[0]["o"]


def test_clean_text_example(spark):
    assert one(spark, "Read THIS!! www.a.org/x 12% of café_bar (AP) why?", T.clean_text) == \
        "read this!! URL of café_bar ap why?"
    assert one(spark, "12.5", T.clean_text) == ""
    assert one(spark, None, T.clean_text) == ""
    # Unicode digits and numbers: superscript two is a number but not a decimal digit.
    assert one(spark, "x² ½ ٣", T.clean_text) == "x² ½"


def test_clean_text_is_not_idempotent(spark):
    once = one(spark, "see http://x.y", T.clean_text)
    assert once == "see URL"
    assert one(spark, once, T.clean_text) == "see url"


def test_mask_sources_examples(spark):
    assert one(spark, "Thomson Reuters map AFP", T.mask_sources) == "[SOURCE] map [SOURCE]"
    assert one(spark, "NORVALE (Reuters) - x", T.mask_sources) == "NORVALE ([SOURCE]) - x"
    assert one(spark, "APtly", T.mask_sources) == "APtly"
    assert one(spark, "by agence   france-presse now", T.mask_sources) == "by agence france-presse now"
    assert one(spark, "Agence France-Presse", T.mask_sources) == "[SOURCE]"


def test_text_fields_full_text(spark):
    df = spark.createDataFrame([(" a ", "\tb \n"), (None, None)], "title string, text string")
    out = df.select(*[c.alias(k) for k, c in T.text_fields(F.col("title"), F.col("text")).items()]).collect()
    assert out[0]["title_text"] == " a " and out[0]["full_text"] == "a b"
    assert out[1]["full_text"] == "" and out[1]["body_text"] == ""


def test_parse_dates_examples(spark):
    cases = {
        "May 31, 2017": dt.date(2017, 5, 31), "19-Feb-18": dt.date(2018, 2, 19),
        "Dec 31, 2017": dt.date(2017, 12, 31), "1-Feb-70": dt.date(1970, 2, 1),
        "  December 5, 2016 ": dt.date(2016, 12, 5), "2017-01-02": dt.date(2017, 1, 2),
        "February 30, 2017": None, "unknown": None, "": None, None: None,
        "https://x.org/2017": None,
    }
    for raw, want in cases.items():
        assert one(spark, raw, D.parse_date) == want, raw


def test_transformer_text_caps_and_keeps_lead(spark):
    body = "first paragraph " * 10 + "\n\n" + "x" * 5000
    df = spark.createDataFrame([("T", body), (None, "short")], "title string, text string")
    out = df.select(T.transformer_text(F.col("title"), F.col("text")).alias("o")).collect()
    assert out[0]["o"] == ("T " + ("first paragraph " * 10)).strip()
    assert out[1]["o"] == "short"


def test_drop_stopwords_matches_token_filter(spark):
    stop = ["the", "a", "what", "don", "i"]
    cases = ["the a the x a", "what? the", "x the", "the", "", "a b a c the", "theme athe the-x i", "i i i"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r["o"] for r in df.select(T.drop_stopwords(F.col("s"), stop).alias("o")).collect()]
    want = [" ".join(t for t in c.split(" ") if t not in stop) for c in cases]
    assert got == want
