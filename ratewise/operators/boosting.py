"""Boosted regression trees in which chosen features can only raise the prediction.

Features are cut into bins once.  A level of a tree needs the sums of residuals per node, feature and bin: one pass over the
rows and one small table, whatever their number.  A split on a rising feature must have the greater value on its right, and
everything below it stays on its side of the middle, so no path through the trees can break the order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import with_global_position
from ratewise.tables import written

BINS = 32


@dataclass
class Tree:
    """A full tree: feature (-1: none) and last bin on the left of each inner node, value of each node.

    Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``.
    """

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)

    def __post_init__(self):
        size = 2 ** (self.depth + 1) - 1
        self.feature, self.cut, self.value = np.full(size, -1), np.zeros(size, int), np.zeros(size)

    def nodes(self, bins: np.ndarray, levels: int | None = None) -> np.ndarray:
        """The node that each row reaches after ``levels`` levels; rows stay where nothing is split."""
        at = np.zeros(len(bins), int)
        for _ in range(self.depth if levels is None else levels):
            split = self.feature[at] >= 0
            right = bins[np.arange(len(bins)), np.maximum(self.feature[at], 0)] > self.cut[at]
            at = np.where(split, 2 * at + 1 + right, at)
        return at


@dataclass
class MonotoneBoosting:
    features: list[str]
    edges: list[np.ndarray]
    start: float
    rate: float
    trees: list[Tree]

    def bins(self, pdf: pd.DataFrame) -> np.ndarray:
        """Bin of every feature; null and NaN are in the first one."""
        return np.column_stack([np.searchsorted(edges, np.nan_to_num(pdf[name].to_numpy(float), nan=-np.inf)) for name, edges in zip(self.features, self.edges)])

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.start + self.rate * sum((tree.value[tree.nodes(bins)] for tree in self.trees), np.zeros(len(bins)))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``."""
        def run(batches):
            for pdf in batches:
                yield pdf.assign(prediction=self.predict(self.bins(pdf)))

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", prediction double"
        return rows.mapInPandas(run, schema)


def _best_split(sums: np.ndarray, counts: np.ndarray, rising: np.ndarray, low: float, high: float, least: int, penalty: float):
    """Feature, last left bin, and values of both sides of the split that lowers the squared error most, or None."""
    left, n_left = np.cumsum(sums, axis=1)[:, :-1], np.cumsum(counts, axis=1)[:, :-1]
    right, n_right = sums.sum(axis=1, keepdims=True) - left, counts.sum(axis=1, keepdims=True) - n_left
    value = lambda total, n: np.clip(total / (n + penalty), low, high)
    gain = lambda total, n, v: 2 * v * total - (n + penalty) * v * v
    a, b, whole = value(left, n_left), value(right, n_right), value(sums[0].sum(), counts[0].sum())
    gains = gain(left, n_left, a) + gain(right, n_right, b) - gain(sums[0].sum(), counts[0].sum(), whole)
    allowed = (n_left >= least) & (n_right >= least) & (~rising[:, None] | (a <= b))
    gains = np.where(allowed, gains, -np.inf)
    feature, cut = np.unravel_index(np.argmax(gains), gains.shape)
    return (feature, cut, a[feature, cut], b[feature, cut]) if gains[feature, cut] > 1e-9 else None


def fit_monotone_boosting(rows: DataFrame, features: list[str], rising: list[str], label: str, trees: int = 20, depth: int = 3,
                          rate: float = 0.2, least_share: float = 0.005, penalty: float = 1.0) -> MonotoneBoosting:
    """Fit trees to the residuals of those before; raising a feature named in ``rising`` never lowers the prediction.

    Each side of a split holds ``least_share`` of all rows.  ``rows`` is read once for every level, so pass a written table.
    """
    quantiles = [k / BINS for k in range(1, BINS)]
    first = rows.agg(F.count(F.lit(1)), F.avg(label), *[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), quantiles, 10_000) for c in features]).first()
    model = MonotoneBoosting(features, [np.unique(e or [0.0]) for e in first[2:]], first[1] or 0.0, rate, [])
    least, up = max(1, int(first[0] * least_share)), np.array([c in rising for c in features])
    data = rows.select(*features, F.col(label).cast("double").alias("_label"))

    def histogram(tree: Tree, level: int) -> np.ndarray:
        shape = (2, 2 ** level, len(features), BINS + 1)

        def run(batches):
            total = np.zeros(shape)
            for pdf in batches:
                bins = model.bins(pdf)
                left, node = pdf["_label"].to_numpy() - model.predict(bins), tree.nodes(bins, level) - (2 ** level - 1)
                inside = node >= 0  # others ended in a leaf above
                for k in range(len(features)):
                    np.add.at(total[0], (node[inside], k, bins[inside, k]), left[inside])
                    np.add.at(total[1], (node[inside], k, bins[inside, k]), 1)
            yield pd.DataFrame({"part": [total.ravel()]})
        return data.mapInPandas(run, "part array<double>").agg(Summarizer.sum(array_to_vector("part"))).first()[0].toArray().reshape(shape)

    for _ in range(trees if first[0] else 0):
        tree, bounds = Tree(depth), {0: (-np.inf, np.inf)}
        for level in range(depth):
            sums, counts = histogram(tree, level)
            for node in [n for n in bounds if 2 ** level - 1 <= n < 2 ** (level + 1) - 1]:
                low, high = bounds[node]
                own = node - (2 ** level - 1)
                if found := _best_split(sums[own], counts[own], up, low, high, least, penalty):
                    tree.feature[node], tree.cut[node], a, b = found
                    tree.value[2 * node + 1], tree.value[2 * node + 2] = a, b
                    middle = (a + b) / 2 if up[tree.feature[node]] else None
                    bounds[2 * node + 1] = (low, high if middle is None else middle)
                    bounds[2 * node + 2] = (low if middle is None else middle, high)
        if tree.feature[0] < 0:
            break
        model.trees.append(tree)
    return model


def permutation_importance(model: MonotoneBoosting, rows: DataFrame, key: list[str], label: str, repeats: int = 5, seed: int = 42) -> list[tuple[str, float, float]]:
    """How much the mean squared error grows when one feature's values change places: (feature, mean, deviation) over ``repeats`` shuffles.

    A shuffle pairs the rows in the order of ``key`` with the same rows in the order of a hash; one pass gives the errors
    of all features.
    """
    names = model.features
    own = written(with_global_position(rows.select(*key, *names, F.col(label).cast("double").alias("_label")), key, "_at"), "importance-rows")

    def errors(batches):
        total = np.zeros(len(names) + 2)
        for pdf in batches:
            bins, y = model.bins(pdf), pdf["_label"].to_numpy()
            other = model.bins(pdf[[f"_{c}" for c in names]].rename(columns=lambda c: c[1:]))
            total[:2] += len(pdf), ((model.predict(bins) - y) ** 2).sum()
            for k in range(len(names)):
                changed = bins.copy()
                changed[:, k] = other[:, k]
                total[k + 2] += ((model.predict(changed) - y) ** 2).sum()
        yield pd.DataFrame({"part": [total]})

    grown = []
    for turn in range(repeats):
        hashed = own.select(*key, F.xxhash64(F.lit(seed), F.lit(turn), *key).alias("_h"), *[F.col(c).alias(f"_{c}") for c in names])
        donors = with_global_position(hashed, ["_h", *key], "_at").drop("_h", *key)
        sums = own.join(donors, "_at").mapInPandas(errors, "part array<double>").agg(Summarizer.sum(array_to_vector("part"))).first()[0].toArray()
        grown.append((sums[2:] - sums[1]) / max(sums[0], 1))
    return [(name, float(m), float(d)) for name, m, d in zip(names, np.mean(grown, axis=0), np.std(grown, axis=0))]
