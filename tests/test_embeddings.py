"""Word-vector parsing, mean embeddings and scaling."""

from __future__ import annotations

import numpy as np
from newsframe.operators import models as M


def test_each_dense_model_is_the_same_fitted_alone_or_with_others(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4))
    y = (x[:, 0] + 0.1 * x[:, 1] > 0).astype(int)
    rows = spark.createDataFrame([(int(b), a.tolist()) for a, b in zip(x, y)], "label int, features array<double>")
    wanted = [("squared_hinge", 10.0), ("logistic", 1.0), ("squared_hinge", 0.1), ("logistic", 0.01)]
    together = M.fit_newton(rows, 4, wanted)
    for model, weights in zip(wanted, together):
        assert np.allclose(weights, M.fit_newton(rows, 4, [model])[0], atol=1e-5)
