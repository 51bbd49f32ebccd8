"""Nystrom approximation of the RBF kernel (Williams and Seeger 2001).

``m`` landmark rows (a bounded sample, chosen by a seeded hash so it is the same
on every run) define features phi(x) = K(x, L) K(L, L)^(-1/2), whose inner
products approximate the kernel.  Only the m landmarks and an m x m matrix reach
the driver; the features are computed in Arrow batches on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.exp(-gamma * np.clip(d, 0, None))


def nystrom_map(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """K(L, L)^(-1/2) with tiny eigenvalues dropped."""
    vals, vecs = np.linalg.eigh(rbf(landmarks, landmarks, gamma))
    keep = vals > vals.max() * 1e-10
    return vecs[:, keep] / np.sqrt(vals[keep])


def nystrom_features(df: DataFrame, vec: str, key: str, m: int = 300, gamma: float = 0.1,
                     seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """(df with ``phi`` array<double>, landmarks): Nystrom RBF features of an array column."""
    sample = df.select(vec).orderBy(F.xxhash64(F.lit(seed), F.col(key))).limit(m).collect()
    landmarks = np.array([r[vec] for r in sample], dtype=float)
    proj = nystrom_map(landmarks, gamma)
    spark = df.sparkSession
    bl, bp = spark.sparkContext.broadcast(landmarks), spark.sparkContext.broadcast(proj)
    out_schema = T.StructType(df.schema.fields + [T.StructField("phi", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                pdf["phi"] = pd.Series([], dtype=object)
                yield pdf
                continue
            x = np.vstack(pdf[vec].to_numpy()).astype(float)
            pdf["phi"] = list(rbf(x, bl.value, gamma) @ bp.value)
            yield pdf

    return df.mapInPandas(run, out_schema), landmarks
