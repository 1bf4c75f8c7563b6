"""Sparse bag-of-words and TF-IDF models over the prepared politics splits.

A configuration is a text field, a stopword option, an n-gram range and a
masking flag (the *text keys*), plus a vocabulary size and a weighting.  Every
job below builds the features of all requested configurations in one plan:
documents are expanded to one row per text configuration and encoded as the
ranks and counts of their known terms; vocabularies, weights and
scores are then grouped by configuration.  A grid of 72 configurations and two
smoothing values is therefore a handful of grouped Spark jobs, not 144 fits.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.functions import text as TX
from newsframe.operators import evaluate as EV
from newsframe.operators import gridfit as G
from newsframe.operators import models as M
from newsframe.operators import termarrays as TA
from newsframe.operators import vectorize as V
from newsframe.operators.common import positions
from newsframe.operators.corpus import SCOPE_POLITICS
from newsframe.plans.corpus import corpus_key, decision_path, prepared_articles
from newsframe.session import checkpoint_root, workspace

TEXT_KEYS = ["text_field", "stopwords", "ngram_max", "masked"]
RUN_KEYS = [*TEXT_KEYS, "max_features", "vectorizer"]
DOC_IDS = ["article_id", "split", "label"]

FIELDS = ("title", "body", "full")
STOPWORD_OPTIONS = ("with", "without")
NGRAM_OPTIONS = (1, 2)
VOCAB_SIZES = (10_000, 30_000, 50_000)
WEIGHTINGS = ("bow", "tfidf")
NB_ALPHAS = (0.1, 1.0)


@dataclass(frozen=True)
class TextConfig:
    text_field: str = "body"
    stopwords: str = "without"
    ngram_max: int = 1
    masked: bool = False


DEFAULT_TEXT = TextConfig()
DEFAULT_SIZE = 10_000


def grid_text_configs(masked: bool = False) -> list[TextConfig]:
    """The 12 text configurations in grid order (field, stopwords, n-grams)."""
    return [TextConfig(f, s, n, masked) for f in FIELDS for s in STOPWORD_OPTIONS for n in NGRAM_OPTIONS]


@dataclass
class SparseFeatures:
    docs: DataFrame       # text keys..., article_id, split, label (one row per document and text config)
    counts: DataFrame     # text keys..., ids..., norms, term_rank, count (known terms)
    vocab: DataFrame      # text keys..., max_features, term, term_idx, term_rank, total_count, doc_freq, idf
    features: DataFrame   # run keys..., ids..., term, term_idx, value
    encoded: DataFrame    # text keys..., ids..., ranks, counts, norms (one row per document and text config)


def config_documents(spark: SparkSession, data_dir: str, configs: list[TextConfig],
                     scope: str = SCOPE_POLITICS) -> DataFrame:
    """Prepared documents of one scope, one row per text configuration, with term arrays."""
    fields = [f"clean_{f}_{s}" for f in FIELDS for s in STOPWORD_OPTIONS]
    rows = prepared_articles(spark, data_dir, scope=scope, columns=[*DOC_IDS, *fields])

    def text_of(c: TextConfig):
        col = F.col(f"clean_{c.text_field}_{c.stopwords}")
        return TX.mask_sources(col) if c.masked else col

    per_config = F.array(*[F.struct(
        F.lit(c.text_field).alias("text_field"), F.lit(c.stopwords).alias("stopwords"),
        F.lit(int(c.ngram_max)).alias("ngram_max"), F.lit(bool(c.masked)).alias("masked"),
        F.lit(place).alias("_place")) for place, c in enumerate(configs)])
    out = rows.select(*DOC_IDS, *fields, F.inline(per_config))
    # Chosen after the rows are repeated, so that counting documents doesn't clean their texts.
    text = F.coalesce(*[F.when(F.col("_place") == place, text_of(c)) for place, c in enumerate(configs)])
    out = out.select(*DOC_IDS, *TEXT_KEYS, text.alias("text"))
    # Tokens are staged as a column so the bigram builder reads them instead of re-running the tokenizer.
    staged = out.withColumn("_tokens", V.term_tokens(F.col("text")))
    return staged.withColumn("terms", V.ngram_terms(F.col("_tokens"), F.col("ngram_max"))).drop("_tokens")


def sparse_features(spark: SparkSession, data_dir: str, configs: list[TextConfig],
                    sizes: tuple[int, ...] = (DEFAULT_SIZE,), weightings: tuple[str, ...] = ("bow",),
                    scope: str = SCOPE_POLITICS) -> SparseFeatures:
    """Features of every configuration, vocabularies fitted on the train split only."""
    docs = config_documents(spark, data_dir, configs, scope)
    ranked = train_vocabulary(docs, max(sizes))
    vocab = V.cut_vocabulary(ranked, TEXT_KEYS, list(sizes))
    encoded = materialize(TA.encode_terms(docs, ranked, TEXT_KEYS, DOC_IDS, sizes))
    counts = TA.known_terms(encoded, sizes)
    features = V.weighted_terms(counts, vocab, TEXT_KEYS, weightings, DOC_IDS)
    return SparseFeatures(docs.select(*TEXT_KEYS, *DOC_IDS), counts, vocab, features, encoded)


def train_vocabulary(docs: DataFrame, size: int, keys: list[str] = TEXT_KEYS) -> DataFrame:
    """The stored vocabulary of each configuration's train split, with at most ``size`` terms."""
    train = docs.where(F.col("split") == "train")
    return materialize(V.vocabulary(TA.term_totals(train, keys), train.select(*keys, "article_id"), keys, size))


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate table once to the shared checkpoint folder.

    The encoded documents feed the features, the fit and the
    scoring; without this each of them would re-read and re-tokenize the
    documents.  The checkpoint also cuts the lineage, so a lost executor
    costs a re-read of the stored table rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_documents(docs: DataFrame, sizes: tuple[int, ...], weightings: tuple[str, ...]) -> DataFrame:
    """Documents repeated for every vocabulary size and weighting."""
    return (docs.withColumn("max_features", F.explode(F.array(*[F.lit(int(s)) for s in sizes])))
            .withColumn("vectorizer", F.explode(F.array(*[F.lit(w) for w in weightings]))))


@dataclass
class NaiveBayesRuns:
    sf: SparseFeatures
    log_probs: DataFrame
    priors: DataFrame
    weights: DataFrame
    intercepts: DataFrame
    docs: DataFrame


def fit_naive_bayes(sf: SparseFeatures, sizes: tuple[int, ...], weightings: tuple[str, ...],
                    alphas: tuple[float, ...]) -> NaiveBayesRuns:
    train = sf.features.where(F.col("split") == "train")
    docs = run_documents(sf.docs, sizes, weightings)
    vocab = sf.vocab.withColumn("vectorizer", F.explode(F.array(*[F.lit(w) for w in weightings])))
    log_probs, priors = M.naive_bayes(train, vocab, docs.where(F.col("split") == "train"), RUN_KEYS, alphas)
    weights, intercepts = M.naive_bayes_linear(log_probs, priors, RUN_KEYS)
    return NaiveBayesRuns(sf, log_probs, priors, weights, intercepts, docs)


def score_naive_bayes(nb: NaiveBayesRuns, splits: tuple[str, ...], alphas: tuple[float, ...]) -> DataFrame:
    """Margins, predictions and scores of every run for documents of ``splits``."""
    feats = nb.sf.features.where(F.col("split").isin(*splits))
    docs = nb.docs.where(F.col("split").isin(*splits)).withColumn(
        "alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    return M.linear_scores(feats, docs, nb.weights, nb.intercepts, RUN_KEYS, DOC_IDS)


# -- default configuration ------------------------------------------------------

def default_features(spark: SparkSession, data_dir: str, ngram_max: int = 1) -> SparseFeatures:
    cfg = TextConfig(DEFAULT_TEXT.text_field, DEFAULT_TEXT.stopwords, ngram_max, False)
    return sparse_features(spark, data_dir, [cfg], (DEFAULT_SIZE,), ("bow",))


def default_model(spark: SparkSession, data_dir: str, ngram_max: int = 1) -> NaiveBayesRuns:
    return fit_naive_bayes(default_features(spark, data_dir, ngram_max), (DEFAULT_SIZE,), ("bow",), (1.0,))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary of the default configuration (body, no stopwords, unigrams, 10,000 terms)."""
    sf = default_features(spark, data_dir)
    return sf.vocab.select("term", "term_idx", "total_count", "doc_freq", "idf")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts of every politics article."""
    sf = default_features(spark, data_dir)
    return sf.features.select("article_id", "split", "term", F.col("value").cast("long").alias("count"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every politics article."""
    cfg = TextConfig()
    sf = sparse_features(spark, data_dir, [cfg], (DEFAULT_SIZE,), ("tfidf",))
    return sf.features.select("article_id", "split", "term", F.col("value").alias("weight"))


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and term log-probabilities of the default Naive Bayes model."""
    nb = default_model(spark, data_dir)
    return nb.log_probs.join(nb.priors, [*RUN_KEYS, "label"]).select("label", "term", "log_prob", "log_prior")


def fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default Naive Bayes fitted on train, scoring every politics article."""
    nb = default_model(spark, data_dir)
    scored = score_naive_bayes(nb, ("train", "val", "test"), (1.0,))
    return scored.select("article_id", "split", "label", "margin", "prediction", "score")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall, F1, F2 per split of the default model."""
    return EV.classification_metrics(fit_and_score(spark, data_dir), ["split"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per split of the default model."""
    return EV.roc_auc(fit_and_score(spark, data_dir), ["split"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per split of the default model."""
    return EV.roc_curve(fit_and_score(spark, data_dir), ["split"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction counts by true and predicted label per split."""
    return EV.confusion_matrix(fit_and_score(spark, data_dir), ["split"]).select("split", "label", "prediction", "n")


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins scaled to [0, 1] within each split."""
    return EV.minmax_scores(fit_and_score(spark, data_dir), ["split"]).select("article_id", "split", "score")


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives and negatives of the default model on the test split."""
    return EV.error_summary(fit_and_score(spark, data_dir).where(F.col("split") == "test"))


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint class log-likelihoods, predicted class, probability of fake and confidence."""
    nb = default_model(spark, data_dir)
    joint = M.naive_bayes_joint(nb.sf.features, nb.docs, nb.log_probs, nb.priors, RUN_KEYS, DOC_IDS)
    pred = (F.col("l1") > F.col("l0")).cast("int")
    p_fake = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("l0") - F.col("l1")))
    return joint.select("article_id", "l0", "l1", pred.alias("prediction"), p_fake.alias("p_fake")).withColumn(
        "confidence", EV.confidence(F.col("prediction"), F.col("p_fake")))


def _ranked_weights(w: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc("abs_weight"), F.asc("term"))
    return w.withColumn("abs_weight", F.abs("weight")).withColumn("rank", F.row_number().over(order))


def nb_weights(spark: SparkSession, data_dir: str, ngram_max: int = 1, sf: SparseFeatures | None = None) -> DataFrame:
    nb = fit_naive_bayes(sf or default_features(spark, data_dir, ngram_max), (DEFAULT_SIZE,), ("bow",), (1.0,))
    return nb.weights.select("term", "weight")


def feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per term of the default Naive Bayes model, ranked by absolute size."""
    return _ranked_weights(nb_weights(spark, data_dir)).select("term", "weight", "abs_weight", "rank")


def directional_top(weights: DataFrame, n: int, group_cols: list[str] = ()) -> DataFrame:
    """The ``n`` largest weights (direction fake) and ``n`` smallest (real), ties by term."""
    g = list(group_cols)
    fake = Window.partitionBy(*g).orderBy(F.desc("weight"), F.asc("term")) if g else \
        Window.orderBy(F.desc("weight"), F.asc("term"))
    real = Window.partitionBy(*g).orderBy(F.asc("weight"), F.asc("term")) if g else \
        Window.orderBy(F.asc("weight"), F.asc("term"))
    top = weights.withColumn("_rf", F.row_number().over(fake)).withColumn("_rr", F.row_number().over(real))
    a = top.where(F.col("_rf") <= n).select(*g, F.lit("fake").alias("direction"), F.col("_rf").alias("rank"),
                                            "term", F.col("weight").alias("coefficient"))
    b = top.where(F.col("_rr") <= n).select(*g, F.lit("real").alias("direction"), F.col("_rr").alias("rank"),
                                            "term", F.col("weight").alias("coefficient"))
    return a.unionByName(b)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most fake-leaning and 30 most real-leaning terms of the default model."""
    top = directional_top(nb_weights(spark, data_dir), 30)
    return top.select(F.lit("multinomial_nb").alias("model"), "direction", F.col("rank").cast("int"),
                      "term", "coefficient")


def top_bigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most fake- and real-leaning two-word terms of a unigram+bigram refit."""
    w = nb_weights(spark, data_dir, ngram_max=2).where(F.col("term").contains(" "))
    return directional_top(w, 20).select("direction", F.col("rank").cast("int"), "term", "coefficient")


# -- grid search ------------------------------------------------------------------

def _grid_order() -> F.Column:
    """Position of a configuration in grid order (field, stopwords, n-grams, size, weighting)."""
    def pos(col, values):
        expr = F.lit(len(values))
        for i, v in reversed(list(enumerate(values))):
            expr = F.when(F.col(col) == F.lit(v), F.lit(i)).otherwise(expr)
        return expr
    parts = [("text_field", FIELDS), ("stopwords", STOPWORD_OPTIONS), ("ngram_max", NGRAM_OPTIONS),
             ("max_features", VOCAB_SIZES), ("vectorizer", WEIGHTINGS)]
    order = F.lit(0)
    for col, values in parts:
        order = order * F.lit(len(values) + 1) + pos(col, values)
    return order


def naive_bayes_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 72 text and vectorizer configurations with Naive Bayes, alpha chosen on validation F2."""
    rows = naive_bayes_grid_wide(spark, data_dir)
    return rows.select("text_field", "stopwords", "ngram_max", "max_features", "vectorizer", "best_param",
                       *EV.METRIC_COLUMNS)


def best_of_grid(rows: DataFrame) -> dict:
    """The row with the highest validation F2, ties by grid order (one row collected)."""
    best = rows.withColumn("_o", _grid_order()).orderBy(F.desc("f2"), F.asc("_o")).limit(1).collect()
    if not best:
        raise ValueError("the grid produced no validation rows")
    return best[0].asDict()


def evaluate_config(spark: SparkSession, data_dir: str, cfg: dict, split: str = "test",
                    scope: str = SCOPE_POLITICS) -> tuple[DataFrame, NaiveBayesRuns]:
    """Refit one configuration on train and evaluate it once on ``split``."""
    text = TextConfig(cfg["text_field"], cfg["stopwords"], int(cfg["ngram_max"]), bool(cfg.get("masked", False)))
    sizes, weights, alphas = (int(cfg["max_features"]),), (cfg["vectorizer"],), (float(cfg["best_param"]),)
    sf = sparse_features(spark, data_dir, [text], sizes, weights, scope)
    nb = fit_naive_bayes(sf, sizes, weights, alphas)
    scored = score_naive_bayes(nb, (split,), alphas)
    metrics = EV.classification_metrics(scored, ["split"]).join(EV.roc_auc(scored, ["split"]), "split", "left")
    return metrics, nb


def evaluate_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best validation configuration on train and evaluate it once on test.

    The refitted model (weights, intercept and configuration) is stored in the
    model store so later jobs can load it instead of refitting.
    """
    cfg = best_of_grid(naive_bayes_grid_wide(spark, data_dir))
    metrics, nb = evaluate_config(spark, data_dir, cfg)
    from newsframe.sources.models import ModelStore
    store = ModelStore(spark, workspace(spark, "models"))
    store.save_if_absent("sparse_best", nb.weights.select("term", "weight"), nb.intercepts.select("intercept"),
                         {k: cfg[k] for k in ("text_field", "stopwords", "ngram_max", "max_features", "vectorizer", "best_param")}
                         | {"model": "multinomial_nb", "data": corpus_key(spark, data_dir)})
    lit = {k: F.lit(cfg[k]) for k in ("text_field", "stopwords", "ngram_max", "max_features", "vectorizer")}
    return metrics.select(
        lit["text_field"].alias("text_field"), lit["stopwords"].alias("stopwords"),
        lit["ngram_max"].cast("int").alias("ngram_max"), lit["max_features"].cast("int").alias("max_features"),
        lit["vectorizer"].alias("vectorizer"), F.lit(float(cfg["best_param"])).alias("best_param"),
        *EV.METRIC_COLUMNS, "roc_auc")


# -- source ablation -----------------------------------------------------------------

ABLATION_THRESHOLD = 0.03


def ablation_rows(spark: SparkSession, data_dir: str, text: TextConfig = DEFAULT_TEXT,
                  size: int = DEFAULT_SIZE, weighting: str = "bow", alpha: float = 1.0) -> DataFrame:
    """Metrics of one configuration refitted on original and on source-masked text."""
    configs = [TextConfig(text.text_field, text.stopwords, text.ngram_max, m) for m in (False, True)]
    sf = sparse_features(spark, data_dir, configs, (size,), (weighting,))
    nb = fit_naive_bayes(sf, (size,), (weighting,), (alpha,))
    scored = score_naive_bayes(nb, ("val", "test"), (alpha,))
    m = EV.classification_metrics(scored, ["masked", "split"])
    cond = F.when(F.col("masked"), F.lit("normalized")).otherwise(F.lit("original"))
    return m.select(cond.alias("source_condition"), "split", *EV.METRIC_COLUMNS)


def decision_from_rows(rows: DataFrame, threshold: float = ABLATION_THRESHOLD) -> DataFrame:
    """One-row decision: F2 of each condition and split, the validation drop and the flag."""
    def f2(cond, split):
        return F.max(F.when((F.col("source_condition") == cond) & (F.col("split") == split), F.col("f2")))
    d = rows.agg(f2("original", "val").alias("f2_original_val"), f2("normalized", "val").alias("f2_normalized_val"),
                 f2("original", "test").alias("f2_original_test"), f2("normalized", "test").alias("f2_normalized_test"))
    drop = F.col("f2_original_val") - F.col("f2_normalized_val")
    return d.select("*", drop.alias("f2_drop"), F.lit(float(threshold)).alias("threshold")).withColumn(
        "use_source_normalization", F.coalesce(F.col("f2_drop") >= F.col("threshold"), F.lit(False)))


def source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with and without masked agency names; four metric rows and the decision flag.

    The decision record (both F2 values, the drop, the threshold and the
    configuration) is written to the decision store.
    """
    from newsframe.sources.records import write_decision
    rows = materialize(ablation_rows(spark, data_dir))
    decision = decision_from_rows(rows)
    record = decision.collect()[0].asDict()
    record["config"] = json.dumps({"text_field": DEFAULT_TEXT.text_field, "stopwords": DEFAULT_TEXT.stopwords,
                                   "ngram_max": DEFAULT_TEXT.ngram_max, "max_features": DEFAULT_SIZE,
                                   "vectorizer": "bow", "model": "multinomial_nb", "best_param": 1.0})
    write_decision(spark, decision_path(spark, data_dir), record)
    return rows.withColumn("decide", F.lit(bool(record["use_source_normalization"])))


def ablation_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masking decision from the source ablation's validation F2 drop."""
    from newsframe.sources.records import write_decision
    decision = decision_from_rows(ablation_rows(spark, data_dir))
    record = decision.collect()[0].asDict()
    write_decision(spark, decision_path(spark, data_dir), record)
    return decision


# -- error review export ----------------------------------------------------------------

def error_rows(spark: SparkSession, data_dir: str, fragment_len: int = 300) -> DataFrame:
    """Misclassified politics test articles of the default model with fragments and confidence."""
    conf = prediction_confidence(spark, data_dir)
    rows = prepared_articles(spark, data_dir, SCOPE_POLITICS, "test", ["article_id", "label", "title", "text"])
    joined = rows.join(conf, "article_id", "inner").where(F.col("label") != F.col("prediction"))
    etype = F.when(F.col("label") == 0, F.lit("FP")).otherwise(F.lit("FN"))
    out = joined.select(
        F.col("article_id").alias("news_id"), etype.alias("error_type"), "title",
        F.substring(F.coalesce(F.col("text"), F.lit("")), 1, fragment_len).alias("text_fragment"),
        F.col("label").alias("true_label"), "prediction", "confidence",
        F.lit("").alias("category"), F.lit("").alias("comment"),
    ).withColumn("_neg_conf", -F.col("confidence"))
    ranked = positions(out, [], ["_neg_conf", "news_id"], name="_pos")
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_neg_conf", "_pos")


def error_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of the default model, exported once as a blank annotation template.

    The numbers of false positives and negatives, and whether they are too few to study,
    are stored beside the template.
    """
    from newsframe.sources.records import write_template
    rows = error_rows(spark, data_dir)
    corpus = corpus_key(spark, data_dir)[:24]
    summary = EV.error_summary(rows.withColumnRenamed("true_label", "label"))
    write_template(rows, workspace(spark, "review", "multinomial_nb_template", corpus), "rank", summary)
    return rows


# -- logistic regression and linear SVM on the default features ------------------------

def _vocab_terms(sf: SparseFeatures) -> list[str]:
    """The default vocabulary in term-index order (model-sized, bounded by max_features)."""
    rows = sf.vocab.select("term", "term_idx").orderBy("term_idx").collect()
    return [r["term"] for r in rows]


def fitted_weights(sf: SparseFeatures, families: list[str], C: float = 1.0) -> dict[str, DataFrame]:
    """Term weights and intercept (term null) of linear models fitted side by side on the default train counts."""
    # Model-sized, bounded by max_features.
    terms = [r["term"] for r in sf.vocab.select("term", "term_rank").orderBy("term_rank").collect()]
    rows = sf.encoded.where(F.col("split") == "train").select(
        "label", F.transform("ranks", lambda r: r - 1).alias("indices"), F.col("counts").cast("array<double>").alias("values"))
    fitted = M.fit_sparse_models(rows, len(terms), [(family, C) for family in families])
    return {family: rows.sparkSession.createDataFrame([*zip(terms, w.tolist()), (None, b)], "term string, weight double")
            for family, (w, b) in zip(families, fitted)}


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on default bag-of-words train features."""
    return fitted_weights(default_features(spark, data_dir), [G.LOGISTIC])[G.LOGISTIC]


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-hinge linear SVM (C = 1, penalised intercept) on default train features."""
    return fitted_weights(default_features(spark, data_dir), [G.SQUARED_HINGE])[G.SQUARED_HINGE]


OVERLAP_MODELS = ("logistic_regression", "multinomial_nb", "linear_svm")


def term_overlap_table(tops: DataFrame, models: tuple[str, ...] = OVERLAP_MODELS) -> DataFrame:
    """Intersection size and Jaccard index of top-term sets per model pair and direction."""
    spark = tops.sparkSession
    pairs = spark.createDataFrame(
        [(d, a, b) for d in ("fake", "real") for i, a in enumerate(models) for b in models[i:]],
        "direction string, model_a string, model_b string")
    sizes = tops.groupBy("model", "direction").agg(F.count(F.lit(1)).alias("n"))
    a = tops.select(F.col("model").alias("model_a"), "direction", "term")
    b = tops.select(F.col("model").alias("model_b"), "direction", "term")
    inter = a.join(b, ["direction", "term"]).groupBy("direction", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("overlap"))
    sa = sizes.select(F.col("model").alias("model_a"), "direction", F.col("n").alias("na"))
    sb = sizes.select(F.col("model").alias("model_b"), "direction", F.col("n").alias("nb"))
    out = (pairs.join(inter, ["direction", "model_a", "model_b"], "left")
           .join(sa, ["direction", "model_a"], "left").join(sb, ["direction", "model_b"], "left")
           .fillna(0, subset=["overlap", "na", "nb"]))
    union = F.col("na") + F.col("nb") - F.col("overlap")
    return out.select("direction", "model_a", "model_b", F.col("overlap").cast("long").alias("overlap"),
                      F.when(union > 0, F.col("overlap") / union).otherwise(F.lit(0.0)).alias("jaccard"))


def linear_model_weights(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Term weights of the three linear models, fitted on the same features."""
    sf = default_features(spark, data_dir)
    return fitted_weights(sf, [G.LOGISTIC, G.SQUARED_HINGE]) | {G.NAIVE_BAYES: nb_weights(spark, data_dir, sf=sf)}


def term_overlap(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Agreement of logistic regression, Naive Bayes and SVM on their top-15 terms."""
    weights = linear_model_weights(spark, data_dir)
    tops = None
    for name, w in weights.items():
        t = directional_top(w.where(F.col("term").isNotNull()), n).select(
            F.lit(name).alias("model"), "direction", "term")
        tops = t if tops is None else tops.unionByName(t)
    return term_overlap_table(tops)


def naive_bayes_grid_wide(spark: SparkSession, data_dir: str, scope: str = SCOPE_POLITICS, masked: bool = False,
                          sizes: tuple[int, ...] = VOCAB_SIZES, weightings: tuple[str, ...] = WEIGHTINGS,
                          alphas: tuple[float, ...] = NB_ALPHAS) -> DataFrame:
    """Validation metrics of every grid configuration, smoothing chosen on validation F2.

    The vocabulary sizes and weightings of one text configuration share a
    single row per (document, term): each variant is a value column (null
    outside its vocabulary), so training sums and
    validation margins of all variants come from one aggregation each instead
    of one row per variant.  These rows are never stored or shuffled: each split is
    encoded when it is summed.  Output: run keys, best_param and the metrics.
    """
    variants = [(s, w) for s in sizes for w in weightings]
    docs = config_documents(spark, data_dir, grid_text_configs(masked), scope)
    train_docs = docs.where(F.col("split") == "train").select(*TEXT_KEYS, "article_id", "label")
    vocab = train_vocabulary(docs, max(sizes)).select(*TEXT_KEYS, "term", "term_rank", "idf")
    inside = {s: F.col("term_rank") <= s for s in sizes}

    def valued(split: str) -> DataFrame:
        encoded = TA.encode_terms(docs.where(F.col("split") == split), vocab, TEXT_KEYS, ["article_id", "label"], sizes)
        # Bounded by max(sizes) terms per text configuration: broadcast.
        known = TA.known_terms(encoded, sizes).join(F.broadcast(vocab.drop("term")), [*TEXT_KEYS, "term_rank"])
        values = []
        for i, (s, w) in enumerate(variants):
            v = F.col("count").cast("double") if w == "bow" else F.col("count") * F.col("idf") / F.col("norms")[s]
            values.append(F.when(inside[s], v).alias(f"_v{i}"))
        return known.select(*TEXT_KEYS, "article_id", "label", "term_rank", *values)

    # Naive Bayes sums per class and term for every variant in one aggregation.
    sums = valued("train").groupBy(*TEXT_KEYS, "term_rank").agg(*[
        F.sum(F.when(F.col("label") == k, F.col(f"_v{i}"))).alias(f"_x{k}_{i}")
        for i in range(len(variants)) for k in (0, 1)])
    cells = vocab.join(sums, [*TEXT_KEYS, "term_rank"], "left").fillna(0.0)
    totals = cells.groupBy(*TEXT_KEYS).agg(
        *[F.sum(F.when(inside[s], F.col(f"_x{k}_{i}"))).alias(f"_t{k}_{i}")
          for i, (s, _) in enumerate(variants) for k in (0, 1)],
        *[F.count_if(inside[s]).alias(f"_n{s}") for s in sizes])
    cells = cells.join(F.broadcast(totals), TEXT_KEYS, "inner")
    weight_cols = {}
    for i, (s, _) in enumerate(variants):
        for j, a in enumerate(alphas):
            def lp(k):
                return F.log((F.col(f"_x{k}_{i}") + a) / (F.col(f"_t{k}_{i}") + a * F.col(f"_n{s}")))
            weight_cols[f"_w{i}_{j}"] = F.when(inside[s], lp(1) - lp(0))
    weights = cells.select(*TEXT_KEYS, "term_rank", *[c.alias(k) for k, c in weight_cols.items()])
    docs_per_class = train_docs.groupBy(*TEXT_KEYS).agg(
        F.count_if(F.col("label") == 1).alias("_n1"), F.count_if(F.col("label") == 0).alias("_n0"))
    intercept = F.log(F.col("_n1").cast("double")) - F.log(F.col("_n0").cast("double"))

    # Validation margins of every variant and smoothing value.
    val = valued("val").join(F.broadcast(weights), [*TEXT_KEYS, "term_rank"], "inner")
    contrib = val.groupBy(*TEXT_KEYS, "article_id").agg(*[
        F.sum(F.col(f"_v{i}") * F.col(f"_w{i}_{j}")).alias(f"_s{i}_{j}")
        for i in range(len(variants)) for j in range(len(alphas))])
    val_docs = docs.where(F.col("split") == "val").select(*TEXT_KEYS, "article_id", "label")
    scored = (val_docs.join(contrib, [*TEXT_KEYS, "article_id"], "left")
              .join(F.broadcast(docs_per_class.select(*TEXT_KEYS, intercept.alias("_b"))), TEXT_KEYS, "inner"))
    runs = F.array(*[F.struct(F.lit(int(s)).alias("max_features"), F.lit(w).alias("vectorizer"),
                              F.lit(float(a)).alias("alpha"),
                              (F.col("_b") + F.coalesce(F.col(f"_s{i}_{j}"), F.lit(0.0))).alias("margin"))
                     for i, (s, w) in enumerate(variants) for j, a in enumerate(alphas)])
    pred = scored.select(*TEXT_KEYS, "label", F.inline(runs)).withColumn(
        "prediction", (F.col("margin") > 0).cast("int"))
    metrics = EV.classification_metrics(pred, [*RUN_KEYS, "alpha"])
    best = Window.partitionBy(*RUN_KEYS).orderBy(F.desc("f2"), F.asc("alpha"))
    chosen = metrics.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return chosen.select(*RUN_KEYS, F.col("alpha").alias("best_param"), *EV.METRIC_COLUMNS)
