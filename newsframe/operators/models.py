"""Linear text classifiers on long feature tables, and one shared scorer.

Every classifier ends as a weight table ``(group..., term, weight)`` plus an
intercept table ``(group..., intercept)``; :func:`linear_scores` turns any of
them into per-document margins with one broadcast join and one per-document
sum.  Group columns let one job fit and score many configurations at once.

* Multinomial Naive Bayes is closed-form: a grouped sum of feature values per
  class and term.
* Logistic regression and the linear SVM, which minimises the squared hinge with a
  penalised intercept, are fitted side by side by :mod:`newsframe.operators.gridfit`: in one
  task, or by passes spread over the cluster where the articles hold too many terms for one.
* :func:`logistic_regression` fits MLlib's model on vectors, with the regularisation
  rescaled to the ``C``-weighted objective.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.operators import gridfit as G
from newsframe.session import checkpoint_root

LABELS = (0, 1)


# -- Naive Bayes -------------------------------------------------------------

def naive_bayes(features: DataFrame, vocab: DataFrame, train_docs: DataFrame, group_cols: list[str],
                alphas: tuple[float, ...] = (1.0,)) -> tuple[DataFrame, DataFrame]:
    """Fit multinomial Naive Bayes per group and alpha on training rows.

    ``features``: long table (group..., article_id, label, term, value) of
    training rows.  ``vocab``: (group..., term) of every vocabulary term.
    ``train_docs``: one row per training document (group..., label), so
    priors count documents without features too.

    Returns ``(log_probs, priors)``: log_probs has group..., alpha, label,
    term, log_prob with ``ln((x_ct + alpha) / (x_c + alpha * V))``; priors has
    group..., label, log_prior with ``ln(n_c / n)``.
    """
    g = list(group_cols)
    x_ct = features.groupBy(*g, "label", "term").agg(F.sum("value").alias("x_ct"))
    grid = vocab.select(*g, "term").withColumn("label", F.explode(F.array(*[F.lit(k) for k in LABELS])))
    cells = grid.join(x_ct, [*g, "label", "term"], "left").fillna(0.0, subset=["x_ct"])
    per_class = cells.groupBy(*g, "label").agg(F.sum("x_ct").alias("x_c"), F.count(F.lit(1)).alias("v"))
    a = F.col("alpha")
    log_prob = F.log((F.col("x_ct") + a) / (F.col("x_c") + a * F.col("v")))
    alpha_arr = F.array(*[F.lit(float(x)) for x in alphas])
    log_probs = (cells.join(F.broadcast(per_class), [*g, "label"])
                 .withColumn("alpha", F.explode(alpha_arr))
                 .select(*g, "alpha", "label", "term", log_prob.alias("log_prob")))
    n_c = train_docs.groupBy(*g, "label").agg(F.count(F.lit(1)).alias("n_c"))
    n_c = n_c.withColumn("n", F.sum("n_c").over(_window(g)))
    priors = n_c.select(*g, "label", F.log(F.col("n_c") / F.col("n")).alias("log_prior"))
    return log_probs, priors


def join_small(big: DataFrame, small: DataFrame, g: list[str]) -> DataFrame:
    """Attach a per-group table with one row per group (model-sized, broadcast)."""
    if g:
        return big.join(F.broadcast(small), g, "inner")
    one = F.lit(1).alias("_one")
    return big.select("*", one).join(F.broadcast(small.select("*", one)), "_one").drop("_one")


def _window(g: list[str]):
    from pyspark.sql import Window
    return Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))


def naive_bayes_linear(log_probs: DataFrame, priors: DataFrame, group_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes as a linear model: class-1 minus class-0 log-probabilities."""
    g = list(group_cols)
    w = log_probs.groupBy(*g, "alpha", "term").agg(
        (F.sum(F.when(F.col("label") == 1, F.col("log_prob")))
         - F.sum(F.when(F.col("label") == 0, F.col("log_prob")))).alias("weight"))
    b = priors.groupBy(*g).agg(
        (F.sum(F.when(F.col("label") == 1, F.col("log_prior")))
         - F.sum(F.when(F.col("label") == 0, F.col("log_prior")))).alias("intercept"))
    return w, b


def naive_bayes_joint(features: DataFrame, docs: DataFrame, log_probs: DataFrame, priors: DataFrame,
                      group_cols: list[str], id_cols: list[str]) -> DataFrame:
    """Joint log-likelihoods ``l0`` and ``l1`` per document (prior plus term evidence)."""
    g = list(group_cols)
    lp = log_probs.groupBy(*g, "term").agg(
        F.sum(F.when(F.col("label") == 0, F.col("log_prob"))).alias("lp0"),
        F.sum(F.when(F.col("label") == 1, F.col("log_prob"))).alias("lp1"))
    # Vocabulary-sized (bounded by max_features per configuration): broadcast.
    known = features.join(F.broadcast(lp), on=[*g, "term"], how="inner")
    ev = known.groupBy(*g, *id_cols).agg(
        F.sum(F.col("value") * F.col("lp0")).alias("_e0"), F.sum(F.col("value") * F.col("lp1")).alias("_e1"))
    pr = priors.groupBy(*g).agg(
        F.sum(F.when(F.col("label") == 0, F.col("log_prior"))).alias("_p0"),
        F.sum(F.when(F.col("label") == 1, F.col("log_prior"))).alias("_p1"))
    out = join_small(docs.join(ev, [*g, *id_cols], "left"), pr, g)
    return out.select(*docs.columns,
                      (F.col("_p0") + F.coalesce("_e0", F.lit(0.0))).alias("l0"),
                      (F.col("_p1") + F.coalesce("_e1", F.lit(0.0))).alias("l1"))


# -- Scoring -----------------------------------------------------------------

def linear_scores(features: DataFrame, docs: DataFrame, weights: DataFrame, intercepts: DataFrame,
                  group_cols: list[str], id_cols: list[str]) -> DataFrame:
    """Margins for every document and model: intercept plus sum of value * weight.

    ``docs`` has one row per document and group (group..., ids...), so a
    document without any known term still gets a row holding the intercept.
    Adds ``margin``, ``prediction`` (1 when the margin is positive) and
    ``score``, the logistic transform of the margin.
    """
    g = list(group_cols)
    wg = [c for c in weights.columns if c not in ("term", "weight")]
    # Weights are vocabulary-sized per model (bounded by max_features): broadcast.
    known = features.join(F.broadcast(weights), on=[c for c in wg if c in features.columns] + ["term"], how="inner")
    sums = known.groupBy(*wg, *id_cols).agg(F.sum(F.col("value") * F.col("weight")).alias("_s"))
    scored = join_small(docs, intercepts, g).join(sums, [*wg, *id_cols], "left")
    margin = F.col("intercept") + F.coalesce(F.col("_s"), F.lit(0.0))
    cols = [c for c in scored.columns if c not in ("_s", "intercept")]
    return scored.select(*cols, margin.alias("margin")).withColumns({
        "prediction": (F.col("margin") > 0).cast("int"),
        "score": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))),
    })


# -- MLlib logistic regression ------------------------------------------------

def count_vectors(docs: DataFrame, terms_col: str, vocabulary: list[str], out: str = "features") -> DataFrame:
    """Sparse count vectors in the JVM from a term array and a fixed vocabulary."""
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms_col, outputCol=out)
    return model.transform(docs)


def logistic_regression(train: DataFrame, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-10,
                        features_col: str = "features", label_col: str = "label"):
    """L2 logistic regression minimising ``0.5 |w|^2 + C * sum(log-loss)``.

    MLlib minimises ``mean(log-loss) + regParam / 2 * |w|^2``; multiplying by
    ``C * n`` shows the two agree when ``regParam = 1 / (C * n)``.  Features
    are not standardised and the intercept is not penalised.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=1.0 / (C * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(train.withColumn(label_col, F.col(label_col).cast("double")))
    if model.hasSummary and model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} iterations")
    return model


def fit_newton(rows: DataFrame, dim: int, models: list[tuple[str, float]], tol: float = 1e-12,
               max_passes: int = 200) -> list[np.ndarray]:
    """Minimise ``0.5 |w|^2 + C * sum(loss)`` for few dense features by Newton's method.

    ``rows``: ``label`` and the array ``features`` of length ``dim``.  ``models`` lists
    the pairs of loss and C to fit side by side: ``logistic``, with a free intercept, or
    ``squared_hinge``, whose intercept is penalised like a weight.  Models of one loss are
    fitted by growing C, each from the one before, since a large C needs many more steps
    from zero where the classes can be separated.  A pass over the rows serves one model of
    each loss; it sums their losses, gradients and Hessians per partition and then by
    entry, so the driver gets about ``dim ** 2`` numbers a model.  Returns each model's weights with the intercept last.  If one class
    is absent, the logistic weights are 0 and the intercept is infinite.
    """
    size = dim + 1
    width = 1 + size + size * size
    classes = {r["label"] for r in rows.select("label").distinct().collect()}
    penalties = [np.append(np.ones(dim), 0.0 if loss == "logistic" else 1.0) for loss, _ in models]

    def sums(points: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        def run(batches):
            total = np.zeros((len(points), width))
            for pdf in batches:
                if not len(pdf):
                    continue
                a = np.column_stack([np.stack(pdf["features"]), np.ones(len(pdf))])
                y = np.where(pdf["label"] == 1, 1.0, -1.0)
                for out, (k, x) in zip(total, points.items()):
                    z = y * (a @ x)
                    if models[k][0] == "logistic":
                        p = np.exp(-np.logaddexp(0.0, z))
                        value, slope, curve = np.logaddexp(0.0, -z), -p, p * (1 - p)
                    else:
                        slack = np.maximum(0.0, 1.0 - z)
                        value, slope, curve = slack * slack, -2.0 * slack, 2.0 * (slack > 0)
                    out += np.concatenate([[value.sum()], (y * slope) @ a, ((curve[:, None] * a).T @ a).ravel()])
            yield pd.DataFrame({"j": np.arange(total.size, dtype="int32"), "g": total.ravel()})

        parts = rows.select("label", "features").mapInPandas(run, _GRAD_SCHEMA)
        summed = parts.groupBy("j").agg(F.sum("g").alias("g")).toArrow()
        total = np.zeros(len(points) * width)
        total[summed["j"].to_numpy()] = summed["g"].to_numpy()
        found = {}
        for (k, x), t in zip(points.items(), total.reshape(-1, width)):
            t = models[k][1] * t
            found[k] = (t[0] + 0.5 * x @ (penalties[k] * x), t[1 : size + 1] + penalties[k] * x,
                        t[size + 1 :].reshape(size, size) + np.diag(penalties[k]))
        return found

    fitted: dict[int, np.ndarray] = {}
    if len(classes) < 2:
        one_sided = np.append(np.zeros(dim), np.inf if 1 in classes else -np.inf)
        fitted = {k: one_sided for k, (loss, _) in enumerate(models) if loss == "logistic"}
    waiting = sorted((k for k in range(len(models)) if k not in fitted), key=lambda k: models[k][1])
    at, step = {}, {}
    bound = dict.fromkeys(waiting, np.inf)  # the loss a step must reach to be taken
    slope = dict.fromkeys(waiting, 0.0)

    def start(loss: str, point: np.ndarray) -> None:
        k = next((k for k in waiting if models[k][0] == loss), None)
        if k is not None:
            waiting.remove(k)
            at[k], step[k] = point, np.zeros(size)

    for loss in {loss for loss, _ in models}:
        start(loss, np.zeros(size))
    for _ in range(max_passes):
        if not at:
            return [fitted[k] for k in range(len(models))]
        for k, (value, gradient, hessian) in sums({k: at[k] + step[k] for k in at}).items():
            if value > bound[k] + 1e-4 * slope[k] + 1e-14 * abs(value):
                step[k], slope[k] = step[k] / 2, slope[k] / 2
                continue
            at[k] = at[k] + step[k]
            try:
                step[k] = -np.linalg.solve(hessian, gradient)
            except np.linalg.LinAlgError:  # a free intercept whose rows are all decided
                step[k] = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            bound[k], slope[k] = value, gradient @ step[k]
            if -slope[k] <= tol * max(1.0, value):
                fitted[k] = at.pop(k) + step[k]
                start(models[k][0], fitted[k])
    raise RuntimeError(f"{len(at) + len(waiting)} models did not converge in {max_passes} passes")


# -- Models on sparse rows -----------------------------------------------------

# How far a document's margin may be from the exact minimum's.
MARGIN_ERROR = 1e-6

_GRAD_SCHEMA = T.StructType([T.StructField("j", T.IntegerType()), T.StructField("g", T.DoubleType())])


# Training rows per partition when a fit sizes its own partitions.
ROWS_PER_PARTITION = 20_000


def fit_partitions(n_rows: int) -> int:
    """Tasks for an iterative fit: about ``ROWS_PER_PARTITION`` rows each."""
    return max(1, -(-n_rows // ROWS_PER_PARTITION))


def training_rows(df: DataFrame) -> DataFrame:
    """Rows of an iterative fit, spread to :func:`fit_partitions` tasks and stored once.

    A solver passes over its rows once per iteration, so tiny partitions make
    every pass pay task overhead many times over, and a lazily cached input
    would recompute the features on first use and after a lost executor.  The
    rows are written once to the shared checkpoint folder instead.
    """
    checkpoint_root(df.sparkSession)
    return df.repartition(fit_partitions(df.count())).checkpoint(eager=True)


def dense_margin(col: str, weights, intercept: float):
    """``intercept + weights . col`` for an array column, with the weights as literals."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    products = F.zip_with(F.col(col), w, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(float(intercept)), lambda acc, x: acc + x)


def fit_sparse_models(rows: DataFrame, dim: int, models: list[tuple[str, float]]) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept of each model, a loss and its C: they minimise ``0.5 |w|^2 + C * sum(loss(y (w.x + b)))``.

    ``rows`` has one row per training document with ``label`` and the sparse
    ``indices``/``values`` arrays.  The models are fitted side by side on one stored copy.  Without
    rows all weights are 0.  If one class is absent, those of logistic models are 0 and the
    intercept is infinite.
    """
    entries = F.zip_with("indices", "values", lambda i, v: F.struct(i.alias("idx"), v.alias("count"), v.alias("weight")))
    docs = rows.select(F.lit("all").alias("grp"), F.lit("train").alias("split"),
                       F.monotonically_increasing_id().alias("article_id"), "label", entries.alias("terms"),
                       F.array(F.lit(1.0)).alias("norms"))
    blocks = G.sparse_blocks(docs)
    length = F.sqrt(F.aggregate("values", F.lit(1.0), lambda total, v: total + v * v))
    held, longest, fakes, reals = rows.agg(F.sum(F.size("indices")), F.max(length), F.count_if(F.col("label") == 1),
                                           F.count_if(F.col("label") != 1)).first()
    found = {}
    if fakes + reals and not (fakes and reals):
        one_sided = np.append(np.zeros(dim), np.inf if fakes else -np.inf)
        found = {k: one_sided for k, (family, _) in enumerate(models) if family == G.LOGISTIC}
    left = [k for k in range(len(models)) if k not in found]
    if left:
        group = {"all": G.Group(dim, held or 0, longest or 1.0)}
        fitted = G.fit_models(blocks, group, {"all": [G.Model(*models[k], dim, "bow") for k in left]}, (dim,),
                              margin_error=MARGIN_ERROR).collect()
        found |= {left[r["model"]]: np.array(r["weights"]) for r in fitted}
    weights = [found.get(k, np.zeros(dim + 1)) for k in range(len(models))]
    return [(w[:-1], float(w[-1])) for w in weights]


def fit_sparse(rows: DataFrame, dim: int, family: str, C: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a single model of :func:`fit_sparse_models`."""
    return fit_sparse_models(rows, dim, [(family, C)])[0]


def fit_squared_hinge(rows: DataFrame, dim: int, C: float = 1.0) -> tuple[np.ndarray, float]:
    """Linear SVM: squared hinge loss with the intercept penalised like a weight."""
    return fit_sparse(rows, dim, G.SQUARED_HINGE, C)


def fit_logistic_sparse(rows: DataFrame, dim: int, C: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression with an unpenalised intercept on any sparse feature values."""
    return fit_sparse(rows, dim, G.LOGISTIC, C)
