"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its terms: words, and their beginnings, which inflected forms share.
Each kept term has a weight and a short vector, and the products of the vectors score pairs of terms.
Kept are the terms that lean towards toxic texts on their own, and those that settle, one way or the other, what the
first leave in doubt: a common word that makes an ambiguous one toxic, or an insult harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.labels import id_fold, labelled_texts
from ratewise.llm.tables import materialize
from ratewise.llm.words import NOT_TERM, slices, span_hashes, words
from ratewise.tables import read_table

TERM_BITS = 21
BEGINNINGS = (4, 5, 6)
# Deviations from chance that keep a term: among all texts, and beside terms that are kept already.
LEAST_DEVIATIONS = 5.0
LEAST_DEVIATIONS_BESIDE = 2.0
# Sums over texts are of whole numbers of this part, so they do not depend on the order of the texts.
PART = 2.0 ** -30
FACTORS = 4
# At most about so many labelled documents are learned from.
MOST_LABELLED = 20_000


class FactorizationMachine(NamedTuple):
    """``place`` maps a hashed term to its row of ``weights`` and ``factors``, or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def text_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed terms of each text."""
    for piece in slices(column):
        found = words(piece, NOT_TERM)
        texts = np.repeat(np.arange(len(piece.offsets) - 1), np.diff(found.by_text))
        hashes, owners = [found.hashes], [texts]
        for size in BEGINNINGS:
            longer = found.ends - found.starts > size
            starts = found.starts[longer]
            hashes.append(span_hashes(piece.data, starts, starts + size) + np.uint64(size))
            owners.append(texts[longer])
        keys = np.concatenate(owners) << TERM_BITS | (np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        keys = np.unique(keys)
        bounds = np.searchsorted(keys, np.arange(len(piece.offsets)) << TERM_BITS)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield keys[a:b] & (1 << TERM_BITS) - 1


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(1), pa.array(list(text_terms(batch.column(0))), pa.list_(pa.int32()))], ["label", "terms"])


def _labels_and_terms(batch: pa.RecordBatch) -> Iterator[tuple[bool, np.ndarray]]:
    values, bounds = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
    for label, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
        yield label > 0, values[a:b]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label with a term, for the terms of positive texts."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int32)
    for batch in batches:
        for positive, terms in _labels_and_terms(batch):
            counts[int(positive), terms] += 1
    there = np.flatnonzero(counts[1])
    yield pa.record_batch([pa.array(there), pa.array(counts[1, there].astype(np.int64)), pa.array(counts[0, there].astype(np.int64))], ["term", "positive", "negative"])


def _known_terms(place: np.ndarray):
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [place[terms] for _, terms in _labels_and_terms(batch)]
            yield pa.record_batch([batch.column(0), pa.array([x[x >= 0] for x in found], pa.list_(pa.int32()))], ["label", "terms"])
    return known


def _unexplained(model: FactorizationMachine):
    """For the other terms of texts with a known one: labels less scores, the variance of the scores, and the texts."""
    def unexplained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 << TERM_BITS), np.int64)
        for batch in batches:
            for positive, terms in _labels_and_terms(batch):
                if (model.place[terms] >= 0).any():
                    score = 1 / (1 + np.exp(-np.clip(margin(model, terms), -30, 30)))
                    sums[:, terms] += np.array([[round((positive - score) / PART)], [round(score * (1 - score) / PART)], [1]])
        there = np.flatnonzero((sums[2] > 0) & (model.place < 0))
        yield pa.record_batch([pa.array(there), *map(pa.array, sums[:, there])], ["term", "excess", "variance", "texts"])
    return unexplained


class TermSets:
    """A 0/1 matrix given by the places of its ones, in order of rows."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.shape = rows, columns, shape
        self.starts = np.flatnonzero(np.diff(rows, prepend=-1))

    @cached_property
    def T(self) -> TermSets:
        order = np.argsort(self.columns, kind="stable")
        return TermSets(self.columns[order], self.rows[order], self.shape[::-1])

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros((self.shape[0], *values.shape[1:]), values.dtype)
        if len(self.starts):
            out[self.rows[self.starts]] = np.add.reduceat(values[self.columns], self.starts, axis=0)
        return out


def fit_machine(present: np.ndarray | TermSets, labels: np.ndarray, steps: int = 250, rate: float = 0.05, decay: float = 2e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that minimise log loss over a 0/1 matrix of texts by terms (Adam steps)."""
    n, k = present.shape
    state = np.random.default_rng(1).normal(0, 0.05, (k + 1, FACTORS + 1)).astype(np.float32)
    state[:, 0] = 0
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    state[k, 0] = np.log(share / (1 - share))
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        sums = present @ state[:k]
        odds = state[k, 0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - present @ (state[:k, 1:] ** 2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / n).astype(np.float32)
        slope = np.zeros_like(state)
        slope[:k] = present.T @ (error[:, None] * np.concatenate([np.ones((n, 1), np.float32), sums[:, 1:]], 1))
        slope[:k, 1:] -= state[:k, 1:] * slope[:k, :1]
        slope[k, 0] = error.sum()
        slope[:k] += decay * state[:k]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        state -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return float(state[k, 0]), state[:k, 0].copy(), state[:k, 1:].copy()


def _fit_terms(labelled: DataFrame, kept: np.ndarray) -> FactorizationMachine:
    """Fit the machine to the kept terms of all labelled texts."""
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    rows = labelled.mapInArrow(_known_terms(place), "label int, terms array<int>").toPandas()
    if not len(rows):
        return FactorizationMachine(place, -10.0, np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    texts = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    present = TermSets(texts, np.concatenate(rows["terms"].to_list()).astype(np.int64), (len(rows), len(kept)))
    return FactorizationMachine(place, *fit_machine(present, (rows["label"].to_numpy() > 0).astype(np.float32)))


def learn_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Learn from a bounded sample of ``text`` and ``label``; without positives every text scores near 0."""
    labelled = materialize(labelled.select("text", "label").mapInArrow(_terms, "label int, terms array<int>"), "labelled")
    totals = labelled.agg(F.count("*"), F.sum((F.col("label") > 0).cast("long"))).first()
    positives, negatives = totals[1] or 0, totals[0] - (totals[1] or 0)
    a, b = F.col("positive") / max(1, positives), F.col("negative") / max(1, negatives)
    # Difference of the shares of texts with a term, in standard deviations of chance.
    telling = (a - b) / F.sqrt((F.col("positive") + F.col("negative")) / F.lit(float(max(1, totals[0]) * max(1, positives))))
    kept = (labelled.mapInArrow(_count, "term long, positive long, negative long").groupBy("term")
            .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative")).where("positive > 2").where(telling > LEAST_DEVIATIONS)
            .select("term").toPandas()["term"].to_numpy(np.int64))
    model = _fit_terms(labelled, np.sort(kept))
    # One text of even odds is added to the variance: few texts with sure scores are no evidence.
    chance = F.sqrt(F.col("variance") * PART + 0.25)
    beside = (labelled.mapInArrow(_unexplained(model), "term long, excess long, variance long, texts long").groupBy("term")
              .agg(F.sum("excess").alias("excess"), F.sum("variance").alias("variance"), F.sum("texts").alias("texts"))
              .where("texts > 2").where(F.abs("excess") * PART > LEAST_DEVIATIONS_BESIDE * chance)
              .select("term").toPandas()["term"].to_numpy(np.int64))
    return _fit_terms(labelled, np.sort(np.concatenate([kept, beside]))) if len(beside) else model


def margin(model: FactorizationMachine, terms: np.ndarray) -> float:
    """Log odds that a text with these terms is toxic."""
    own = model.place[terms]
    own = own[own >= 0]
    if not len(own):
        return model.bias
    vectors = model.factors[own]
    return model.bias + float(model.weights[own].sum()) + 0.5 * float((vectors.sum(0) ** 2).sum() - (vectors ** 2).sum())


def _score(model: FactorizationMachine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([margin(model, terms) for terms in text_terms(batch.column(1))], float)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))], ["id", "score"])
    return score


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts from 0 to 1; null, empty and blank ones get the score of a text without telling terms.

    Returns the id and ``score``, one row per input row.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model), f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_toxicity(labelled_texts(docs, labels.where(id_fold("doc_id", 5) != 0), "toxic", MOST_LABELLED))
    return score_toxicity(docs, model).select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
