"""Linear models from sufficient statistics.

A least-squares or ridge fit needs only X'X, X'y, y'y and n.  Those are sums of
per-row outer products, computed JVM-side by MLlib's vector ``Summarizer`` (a
partial aggregate combined map-side), so the driver receives k x k numbers for k
features and solves the small system with NumPy.  Grouping by a split column
gives the statistics of every split in the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outer_flat(v: Column) -> Column:
    """The flattened outer product v v' of an array column."""
    return F.flatten(F.transform(v, lambda a: F.transform(v, lambda b: a * b)))


@dataclass
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: int


def gram_by(df: DataFrame, features: Column, label: Column, group: Column | None = None) -> dict:
    """X'X, X'y, y'y and n of ``features`` (array<double>) and ``label``, per group value."""
    x = features.cast("array<double>")
    y = label.cast("double")
    stats = F.concat(outer_flat(x), F.transform(x, lambda a: a * y), F.array(y * y))
    staged = df.select((group if group is not None else F.lit(0)).alias("_g"),
                       array_to_vector(stats).alias("_s"), F.size(x).alias("_k"))
    rows = staged.groupBy("_g").agg(Summarizer.sum(F.col("_s")).alias("_sum"), F.count(F.lit(1)).alias("_n"),
                                    F.max("_k").alias("_k")).collect()
    out = {}
    for r in rows:
        k = int(r["_k"])
        s = r["_sum"].toArray()
        out[r["_g"]] = Gram(s[:k * k].reshape(k, k), s[k * k:k * k + k], float(s[-1]), int(r["_n"]))
    return out


def ridge_solve(g: Gram, alpha: float = 0.0, free: tuple[int, ...] = ()) -> np.ndarray:
    """argmin ||y - Xw||^2 + alpha ||w||^2, leaving the coordinates in ``free`` unpenalised.

    With alpha 0 this is least squares; a singular system gets the minimum-norm solution.
    """
    pen = np.full(len(g.xty), alpha)
    for i in free:
        pen[i] = 0.0
    a = g.xtx + np.diag(pen)
    scale = np.sqrt(np.where(np.diag(a) > 0, np.diag(a), 1.0))
    if np.linalg.matrix_rank(a / np.outer(scale, scale), tol=1e-10, hermitian=True) == len(a):
        return np.linalg.solve(a, g.xty)
    return np.linalg.lstsq(a, g.xty, rcond=1e-12)[0]


def sse(g: Gram, w: np.ndarray) -> float:
    """Sum of squared errors of weights ``w`` from the statistics alone."""
    return float(g.yty - 2 * w @ g.xty + w @ g.xtx @ w)


def predict(features: Column, w: np.ndarray) -> Column:
    """Column dot product of an array column with fixed weights."""
    coef = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(features.cast("array<double>"), coef, lambda a, b: a * b),
                       F.lit(0.0), lambda acc, v: acc + v)
