"""End-to-end studies: sparse model search per scope, model explanation, model store, encoding."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.functions import text as TX
from newsframe.operators import evaluate as EV
from newsframe.operators import results as R
from newsframe.operators import sequence as SQ
from newsframe.operators.corpus import SCOPE_FULL, SCOPE_POLITICS
from newsframe.operators.fingerprint import fingerprint_value
from newsframe.operators.vectorize import spread_by_document
from newsframe.plans import linguistics as LP
from newsframe.plans.baseline import baseline_study, masked_val_f2
from newsframe.plans.corpus import corpus_key, prepared_articles
from newsframe.plans.embeddings import trained_vector_study
from newsframe.plans import sparse as S
from newsframe.session import fresh_workspace, workspace
from newsframe.sources import tables
from newsframe.sources.models import ModelStore
from newsframe.sources.records import write_decision, write_table

CONFIG_COLUMNS = ["text_field", "stopwords", "ngram_max", "max_features", "vectorizer"]


def sparse_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best configurations of each scope: the ten highest validation rows, and the one test row.

    All three model families and 72 configurations of :func:`baseline.baseline_study` compete.
    """
    rows = baseline_study(spark, data_dir)
    order = Window.partitionBy("dataset_scope", "split").orderBy(F.desc("f2"), "model", *CONFIG_COLUMNS)
    return rows.withColumn("place", F.row_number().over(order)).where("place <= 10")


def model_explanation(spark: SparkSession, data_dir: str, n_terms: int = 15) -> DataFrame:
    """Top terms per model and direction, their overlaps, top bigrams and adjective valence, in one table.

    Columns: section, model, direction, rank, term, value.
    """
    weights = S.linear_model_weights(spark, data_dir)
    tops = None
    for name, w in weights.items():
        t = S.directional_top(w.where(F.col("term").isNotNull()), n_terms).select(
            F.lit(name).alias("model"), "direction", "rank", "term", F.col("coefficient").alias("value"))
        tops = t if tops is None else tops.unionByName(t)
    tops = S.materialize(tops)
    overlap = S.term_overlap_table(tops.select("model", "direction", "term")).select(
        F.concat_ws("~", "model_a", "model_b").alias("model"), "direction", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"), F.col("jaccard").alias("value"))
    bigrams = S.top_bigram_weights(spark, data_dir).select(
        F.lit("multinomial_nb").alias("model"), "direction", "rank", "term", F.col("coefficient").alias("value"))
    adjectives = LP.adjective_valence(spark, data_dir).select(
        F.lit(None).cast("string").alias("model"),
        F.when(F.col("label") == 1, F.lit("fake")).otherwise(F.lit("real")).alias("direction"),
        F.lit(None).cast("int").alias("rank"), F.col("adjective").alias("term"), F.col("valence").alias("value"))
    parts = [("top_terms", tops), ("term_overlap", overlap), ("top_bigrams", bigrams), ("adjective_valence", adjectives)]
    out = None
    for section, df in parts:
        df = df.select(F.lit(section).alias("section"), "model", "direction", F.col("rank").cast("int"), "term",
                       F.col("value").cast("double"))
        out = df if out is None else out.unionByName(df)
    return out


# -- all models compared ----------------------------------------------------------------

MASKING_DROP = 0.03
COMPARED = ["result_source", "dataset_scope", "model", "representation"]


def masking_decision(spark: SparkSession, data_dir: str, baseline: DataFrame) -> bool:
    """Whether the politics winner leans on agency names: masking them lowers its validation F2.

    The decision is recorded with both values.
    """
    rows = baseline.where(F.col("dataset_scope") == SCOPE_POLITICS)
    winner = rows.where("split = 'test'").first()
    if winner is None:
        return False
    same = [F.col(c) == winner[c] for c in ("model", *CONFIG_COLUMNS)]
    original = rows.where("split = 'val'").where(reduce(and_, same)).first()["f2"]
    masked = masked_val_f2(spark, data_dir, SCOPE_POLITICS, winner.asDict())
    use = original - masked >= MASKING_DROP
    record = {"f2_original_val": original, "f2_normalized_val": masked, "threshold": MASKING_DROP,
              "use_source_normalization": use} | {c: winner[c] for c in ("model", *CONFIG_COLUMNS, "best_param")}
    key = corpus_key(spark, data_dir)[:24]
    write_decision(spark, workspace(spark, "decisions", "study", key), record)
    return use


def study_results(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole study from raw articles: the test results of all kinds of models in one table.

    The winners of :func:`baseline_study` in both scopes, the best style model and the
    word-vector models, each chosen on validation.  If masking agency names costs the
    politics winner much, style and word-vector models never see them.  The result is
    written as a table and a CSV file.
    """
    baseline = baseline_study(spark, data_dir)
    mask = masking_decision(spark, data_dir, baseline)
    fits = LP.fit_style_models(spark, data_dir, LP.COEFFICIENT_C_GRID, mask)
    style = fits[LP.best_style_field(fits)].predictions("test")
    style = EV.classification_metrics(style, ["split"]).join(EV.roc_auc(style, ["split"]), "split", "left")
    vectors = trained_vector_study(spark, data_dir, mask=mask)

    def named(rows: DataFrame, **names: str | None) -> DataFrame:
        return rows.withColumns({k: F.lit(v).cast("string") for k, v in names.items()}).select(
            *COMPARED, *EV.METRIC_COLUMNS, "roc_auc")

    rows = named(baseline.where("split = 'test'"), result_source="baseline", representation=None).unionByName(
        named(style, result_source="linguistic", dataset_scope=SCOPE_POLITICS, model="linguistic_features_lr",
              representation=None)).unionByName(
        named(vectors, result_source="embedding", dataset_scope=SCOPE_POLITICS))
    order = Window.orderBy(F.col("dataset_scope") != SCOPE_POLITICS, F.desc("f2"), "result_source", "model", "representation")
    result = rows.select(F.row_number().over(order).alias("place"), *COMPARED,
                         F.lit(mask).alias("use_source_normalization"), *EV.METRIC_COLUMNS, "roc_auc")
    path = output or fresh_workspace(spark, "results", "study")
    write_table(result, path)
    return spark.read.schema(result.schema).parquet(f"{path}/parquet")


# -- model store ----------------------------------------------------------------------

MODEL_NAME = "sparse_chosen"


def _config_from_runs(runs: DataFrame) -> dict:
    """The best logged sparse validation configuration of the politics scope (one row collected)."""
    best = R.best_config(runs).where(F.col("dataset_scope") == SCOPE_POLITICS).select("run_id").collect()
    if not best:
        raise ValueError("no logged sparse validation run for the politics scope")
    row = R.distinct_runs(runs).where(F.col("run_id") == best[0]["run_id"]).limit(1).collect()[0].asDict()
    ngram = 2 if (row.get("ngram_range") or "").replace(" ", "") == "(1,2)" else 1
    param = row.get("best_param")
    return {
        "model": row["model"], "text_field": row.get("text_field") or "body",
        "stopwords": row.get("stopwords") or "without", "ngram_max": ngram,
        "max_features": int(row.get("max_features") or S.DEFAULT_SIZE),
        "vectorizer": row.get("vectorizer") or "bow",
        "best_param": float(param) if param is not None and param == param else 1.0,
        "masked": bool(row.get("use_source_normalization") or False),
    }


def fit_config(spark: SparkSession, data_dir: str, cfg: dict) -> tuple[DataFrame, DataFrame]:
    """Refit a logged configuration on politics train: (term, weight) and (intercept)."""
    text = S.TextConfig(cfg["text_field"], cfg["stopwords"], int(cfg["ngram_max"]), bool(cfg.get("masked", False)))
    size, weighting, param = int(cfg["max_features"]), cfg["vectorizer"], float(cfg["best_param"])
    sf = S.sparse_features(spark, data_dir, [text], (size,), (weighting,))
    if cfg["model"] == "multinomial_nb":
        nb = S.fit_naive_bayes(sf, (size,), (weighting,), (param,))
        return nb.weights.select("term", "weight"), nb.intercepts.select("intercept")
    terms = S._vocab_terms(sf)
    train = sf.features.where(F.col("split") == "train")
    from newsframe.operators import models as M
    from newsframe.operators import vectorize as V
    packed = V.sparse_rows(train, [], S.DOC_IDS)
    docs = sf.docs.where(F.col("split") == "train").select(*S.DOC_IDS)
    rows = docs.join(packed, S.DOC_IDS, "left").select(
        "label", F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values")).persist()
    if cfg["model"] == "linear_svm":
        w, b = M.fit_squared_hinge(rows, len(terms), C=param)
    else:
        w, b = M.fit_logistic_sparse(rows, len(terms), C=param)
    rows.unpersist()
    weights = spark.createDataFrame([(t, float(w[i])) for i, t in enumerate(terms)], "term string, weight double")
    return weights, spark.createDataFrame([(float(b),)], "intercept double")


def model_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the chosen sparse model, refitting and saving the best logged configuration when it is missing.

    A stored model whose configuration differs from the current choice (for
    example another masking flag) or whose articles or stopwords differ is refitted too.  Returns the
    weights with the intercept as the row whose term is null, and the configuration.
    """
    store = ModelStore(spark, root or workspace(spark, "models"))
    articles, stop = tables.news_articles(spark, data_dir), tables.stop_terms(spark, data_dir)
    cfg = _config_from_runs(tables.experiment_runs(spark, data_dir)) | {
        "data": fingerprint_value(articles, articles.columns, [fingerprint_value(stop, ["word"])])}
    loaded = store.load(MODEL_NAME)
    if loaded is None or loaded[2] != cfg:
        weights, intercept = fit_config(spark, data_dir, cfg)
        store.save(MODEL_NAME, weights, intercept, cfg)
        loaded = store.load(MODEL_NAME)
    weights, intercept, cfg = loaded
    rows = weights.unionByName(intercept.select(F.lit(None).cast("string").alias("term"),
                                                F.col("intercept").alias("weight")))
    return rows.select(F.lit(cfg["model"]).alias("model"), F.lit(cfg["vectorizer"]).alias("vectorizer"),
                       F.lit(cfg["text_field"]).alias("text_field"), "term", "weight")


# -- sequence classifier inputs ---------------------------------------------------------

def encode_tokens(spark: SparkSession, data_dir: str, max_length: int = 256, vocab_size: int = 30_000) -> DataFrame:
    """Fixed-length subword ids, attention masks and labels of every article's capped text.

    The WordPiece vocabulary is derived from the corpus word counts with Spark.
    """
    raw = spread_by_document(tables.news_articles(spark, data_dir))
    docs = raw.select("article_id", "label", TX.transformer_text(F.col("title"), F.col("text")).alias("model_text"))
    vocab = SQ.wordpiece_vocabulary(docs, "model_text", vocab_size)
    return SQ.encode(docs, "model_text", vocab, max_length)


def transformer_scoring(spark: SparkSession, data_dir: str, max_length: int = 256, vocab_size: int = 30_000,
                        reg: float = 1e-3) -> DataFrame:
    """Score every article with a subword sequence classifier trained on the prepared train split.

    Texts are capped and encoded exactly as for :func:`encode_tokens`.  The
    classifier is a two-class softmax over subwords and neighbouring pairs, so word
    order counts; MLlib fits it on the train split of the full prepared corpus; its raw margins are
    the logits.  A pretrained sequence model can be scored over the same
    encoded rows with ``score_sequences`` instead.  Rows: article_id, split
    (null for articles the prepared corpus dropped), label, logit_0, logit_1,
    prediction and p_fake.
    """
    raw = tables.news_articles(spark, data_dir).select("article_id", "label", "title", "text")
    splits = (prepared_articles(spark, data_dir, scope=SCOPE_FULL, columns=["article_id", "split"])
              .groupBy("article_id").agg(F.min("split").alias("split")))
    docs = spread_by_document(raw.join(splits, "article_id", "left")).select(
        "article_id", "label", "split", TX.transformer_text(F.col("title"), F.col("text")).alias("model_text"))
    vocab = SQ.wordpiece_vocabulary(docs, "model_text", vocab_size)
    encoded = S.materialize(SQ.encode(docs, "model_text", vocab, max_length, carry=("split",)))
    train = encoded.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = SQ.fit_subword_classifier(train, reg=reg)
    return SQ.score_with_classifier(encoded, model, keep=("split",))
