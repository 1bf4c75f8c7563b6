"""Inputs and batch inference for subword sequence classifiers.

Encoding runs the ``tokenizers`` WordPiece encoder inside Arrow-batched
``mapInPandas`` tasks; every row is truncated and padded to the same fixed
length, so the output does not depend on how rows are batched.  The
WordPiece vocabulary can be supplied, or derived with Spark from word counts
of a corpus (frequent whole words plus every character, alone and as a
continuation piece), so only the model-sized vocabulary reaches the driver.
Scoring wraps a caller-supplied batch predictor with ``predict_batch_udf``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.operators.vectorize import with_bigrams

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
# Pre-tokenisation used for the vocabulary: letter runs, digit runs, single symbols.
PIECE_PATTERN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]"

# Documents that a task encodes at a time.
ENCODED_AT_ONCE = 500


def wordpiece_vocabulary(docs: DataFrame, text_col: str, size: int = 30_000) -> list[str]:
    """A WordPiece vocabulary of at most ``size`` entries built from corpus word counts.

    Special tokens come first, then every character seen (alone and with the
    ``##`` continuation prefix), then the most frequent whole words (ties by
    word).  Characters are kept even beyond ``size`` only up to the
    character budget, so the result is always bounded by ``size``.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                                       F.lit(PIECE_PATTERN), 0)).alias("w"))
    counts = words.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    chars = (counts.select(F.explode(F.split(F.col("w"), "")).alias("c"), "n").where(F.col("c") != "")
             .groupBy("c").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.asc("c"))
             .limit(max(0, (size - len(SPECIAL_TOKENS)) // 2)).collect())
    char_list = [r["c"] for r in chars]
    budget = size - len(SPECIAL_TOKENS) - 2 * len(char_list)
    vocab = SPECIAL_TOKENS + char_list + ["##" + c for c in char_list]
    seen = set(vocab)
    if budget > 0:
        top = (counts.where(F.length("w") > 1).orderBy(F.desc("n"), F.asc("w")).limit(budget).collect())
        vocab += [r["w"] for r in top if r["w"] not in seen]
    return vocab


ENCODED_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
    T.StructField("label", T.IntegerType()),
])


def encode(docs: DataFrame, text_col: str, vocab: list[str], max_length: int = 256,
           carry: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-length subword ids and attention masks per document (with its label).

    String columns named in ``carry`` are passed through unchanged.  The
    tokenizer is built inside the task function so the function ships to
    executors whole, without importing this package there.
    """
    schema = T.StructType([*ENCODED_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in carry]])

    def tokenizer():
        from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

        tok = Tokenizer(models.WordPiece({t: i for i, t in enumerate(vocab)}, unk_token="[UNK]"))
        tok.normalizer = normalizers.BertNormalizer(lowercase=True, strip_accents=False)
        tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        cls, sep = vocab.index("[CLS]"), vocab.index("[SEP]")
        tok.post_processor = processors.TemplateProcessing(single="[CLS] $A [SEP]",
                                                           special_tokens=[("[CLS]", cls), ("[SEP]", sep)])
        tok.enable_truncation(max_length=max_length)
        tok.enable_padding(length=max_length, pad_id=vocab.index("[PAD]"), pad_token="[PAD]")
        return tok

    def run(batches):
        tok = tokenizer()
        # An encoding takes far more memory than its ids, so few are held at once.
        for pdf in (batch.iloc[first : first + ENCODED_AT_ONCE] for batch in batches
                    for first in range(0, len(batch), ENCODED_AT_ONCE)):
            texts = pdf[text_col].fillna("").astype(str).tolist()
            enc = tok.encode_batch(texts)
            yield pd.DataFrame({
                "article_id": pdf["article_id"].astype("int64"),
                "input_ids": [np.array(e.ids, np.int32) for e in enc],
                "attention_mask": [np.array(e.attention_mask, np.int32) for e in enc],
                "label": pdf["label"].astype("int32"),
                **{c: pdf[c] for c in carry},
            }, index=pdf.index)
    return docs.select("article_id", text_col, "label", *carry).mapInPandas(run, schema)


def score_sequences(encoded: DataFrame, make_predict, max_length: int = 256, batch_size: int = 64) -> DataFrame:
    """Logits, predicted class and probability of class 1 from a batch predictor.

    ``make_predict`` is called once per task and returns a function mapping an
    ``(n, max_length)`` array of ids (and masks) to an ``(n, 2)`` array of
    logits, for example an ONNX session loaded from a shared model file.
    """
    def loader():
        predict = make_predict()

        def run(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return np.asarray(predict(ids.reshape(-1, max_length), mask.reshape(-1, max_length)), dtype=np.float64)
        return run

    udf = predict_batch_udf(loader, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[max_length], [max_length]])
    scored = encoded.withColumn("logits", udf(F.col("input_ids"), F.col("attention_mask")))
    l0, l1 = F.col("logits")[0], F.col("logits")[1]
    return scored.select("article_id", "label", l0.alias("logit_0"), l1.alias("logit_1"),
                         (l1 > l0).cast("int").alias("prediction"),
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))).alias("p_fake"))


def subword_pieces(ids: F.Column, pad_id: int = 0) -> F.Column:
    """The non-padding subword ids of an encoded row as string tokens."""
    return F.transform(F.filter(ids, lambda i: i != F.lit(pad_id)), lambda i: i.cast("string"))


def _ordered_pieces(encoded: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` and the array ``pieces``: every subword, and every subword with the one after it."""
    return encoded.select(*keep, subword_pieces(F.col("input_ids")).alias("_single")).withColumn(
        "pieces", with_bigrams(F.col("_single"))).drop("_single")


def fit_subword_classifier(train: DataFrame, reg: float = 1e-3, max_iter: int = 200, tol: float = 1e-6,
                           buckets: int = 1 << 18):
    """A two-class softmax classifier over subwords and their order, fitted with MLlib.

    ``train`` holds ``input_ids`` and an integer ``label``.  Features are counts of single
    subwords and of neighbouring pairs, start and end marks included, so texts with the
    same words in another order differ.  They are hashed to ``buckets`` weights a class,
    which bounds the model whatever the corpus holds.  Each iteration is one pass over the
    rows, whose gradients are summed by partition and then averaged.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF

    rows = _ordered_pieces(train, F.col("label").cast("double").alias("y"))
    stages = [HashingTF(inputCol="pieces", outputCol="features", numFeatures=buckets),
              LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                                 regParam=reg, elasticNetParam=0.0, maxIter=max_iter, tol=tol)]
    model = Pipeline(stages=stages).fit(rows)
    if model.stages[-1].hasSummary and model.stages[-1].summary.totalIterations >= max_iter:
        raise RuntimeError(f"subword classifier did not converge in {max_iter} iterations")
    return model


def score_with_classifier(encoded: DataFrame, model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Logits, predicted class and probability of class 1 from a fitted subword classifier."""
    from pyspark.ml.functions import vector_to_array

    rows = _ordered_pieces(encoded, *map(F.col, ("article_id", *keep, "label")))
    scored = model.transform(rows).select("article_id", *keep, "label",
                                          vector_to_array("rawPrediction").alias("logits"))
    l0, l1 = F.col("logits")[0], F.col("logits")[1]
    return scored.select("article_id", *keep, "label", l0.alias("logit_0"), l1.alias("logit_1"),
                         (l1 > l0).cast("int").alias("prediction"),
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))).alias("p_fake"))
