"""Unpenalised logistic regression with standard errors, from sums over the rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 40


def fit_logit(rows: DataFrame, features: list[str], label: str, tolerance: float = 1e-8) -> list[tuple]:
    """(feature, coefficient, standard error, z, two-sided p) for each of ``features`` and ``const``.

    Newton's method: each step is one sum of gradient and Hessian over all rows.  Features are standardised while fitting, which
    doesn't move the maximum.  All values are None if the features are dependent, or if they tell the labels apart so well that the
    likelihood grows for ever: then the steps never get small.
    """
    names, k = [*features, "const"], len(features) + 1
    nothing = [(name, None, None, None, None) for name in names]
    moments = rows.agg(F.count(F.lit(1)), F.avg(label), *[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    mean, spread = np.array(moments[2::2], float), np.array(moments[3::2], float)
    if moments[0] == 0 or moments[1] in (0, 1) or not np.all(spread > 1e-12 * np.maximum(np.abs(mean), 1)):
        return nothing

    def sums(weights):
        def run(batches):
            total = np.zeros(k * k + k + 1)
            for pdf in batches:
                x = np.column_stack([(pdf[features].to_numpy(float) - mean) / spread, np.ones(len(pdf))])
                y, score = pdf[label].to_numpy(float), x @ weights
                chance = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
                total += np.r_[(x.T @ (x * (chance * (1 - chance))[:, None])).ravel(), x.T @ (y - chance), (y * score - np.logaddexp(0, score)).sum()]
            yield pd.DataFrame({"part": [total]})
        s = rows.select(*features, label).mapInPandas(run, "part array<double>").agg(Summarizer.sum(array_to_vector("part"))).first()[0].toArray()
        return s[:k * k].reshape(k, k), s[k * k:-1], s[-1]

    weights = np.append(np.zeros(k - 1), math.log(moments[1] / (1 - moments[1])))
    hessian, gradient, height = sums(weights)
    if np.linalg.matrix_rank(hessian, tol=1e-9 * np.trace(hessian), hermitian=True) < k:
        return nothing
    for _ in range(MOST_STEPS):
        try:
            step = np.linalg.solve(hessian, gradient)
        except np.linalg.LinAlgError:
            return nothing
        if np.max(np.abs(step)) < tolerance * max(1, np.max(np.abs(weights))):
            break
        found = sums(weights + step)
        while found[2] < height - 1e-9 * abs(height):  # too far
            step = step / 2
            found = sums(weights + step)
        weights, (hessian, gradient, height) = weights + step, found
    else:
        return nothing
    back = np.eye(k)  # coefficients of the features as they were
    back[range(k - 1), range(k - 1)] = 1 / spread
    back[-1, :-1] = -mean / spread
    values, errors = back @ weights, np.sqrt(np.diag(back @ np.linalg.inv(hessian) @ back.T))
    return [(name, float(v), float(e), float(v / e), math.erfc(abs(v / e) / math.sqrt(2))) for name, v, e in zip(names, values, errors)]
