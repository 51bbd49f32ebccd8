"""Quality scores learned from trusted texts and unlabelled ones, without examples of bad text.

Unlabelled text is a mixture of good and bad in an unknown proportion, the class prior.  The
prior is estimated first; the classifier then minimises the non-negative unbiased risk, which
takes the share of good text out of the loss on unlabelled text and never lets it fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.labels import about, id_fold, labelled_texts
from ratewise.llm.words import shingles, slices, span_hashes, words
from ratewise.tables import read_table

# At most about so many trusted and unlabelled documents are learned from; the prior is counted over all unlabelled ones.
MOST_TRUSTED, MOST_UNLABELLED = 10_000, 15_000
LEVELS = 16

UPPER, DIGIT, SYMBOL, BREAK = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = DIGIT[48:58] = BREAK[10] = True
SYMBOL[33:127] = [not chr(i).isalnum() and chr(i) not in ".,'-" for i in range(33, 127)]

FEATURES = ("upper", "digits", "symbols", "word_length", "words_per_line", "distinct_words", "distinct_shingles", "same_as_before", "distinct_lines")


class QualityModel(NamedTuple):
    """Upper edges of each feature's levels and a weight for every level, and the estimated prior."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct share of each text's hashes; 1 without any."""
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0 for a, b in zip(bounds[:-1], bounds[1:])])


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null counts as empty."""
    out = []
    for piece in slices(column):
        size = np.maximum(np.diff(piece.offsets), 1)
        count = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[piece.data])])[piece.offsets])
        found = words(piece)
        number = np.diff(found.by_text)
        some = np.maximum(number, 1)
        same = np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]])[:len(found.hashes)]
        widths = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
        breaks = np.zeros(len(piece.data) + 1, bool)
        breaks[piece.offsets] = True
        breaks[1:] |= BREAK[piece.data]
        starts = np.flatnonzero(breaks[:-1])
        lines = span_hashes(piece.data, starts, np.append(starts[1:], len(piece.data))[:len(starts)])
        out.append(np.stack([
            count(UPPER) / size, count(DIGIT) / size, count(SYMBOL) / size, np.diff(widths[found.by_text]) / some,
            number / (count(BREAK) + 1), _distinct(found.hashes, found.by_text), _distinct(*shingles(found, 3)),
            np.diff(np.concatenate([[0], np.cumsum(same)])[found.by_text]) / some, _distinct(lines, np.searchsorted(starts, piece.offsets)),
        ], 1))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(1), pa.array(list(text_features(batch.column(0))), pa.list_(pa.float64()))], ["label", "features"])


def _levels(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Place of every feature's level in the flat table of weights."""
    return np.stack([np.searchsorted(edges[k], features[:, k], "left") + k * (LEVELS + 1) for k in range(len(FEATURES))], 1)


def _one_hot(levels: np.ndarray) -> np.ndarray:
    out = np.zeros((len(levels), len(FEATURES) * (LEVELS + 1)), np.float32)
    np.put_along_axis(out, levels, 1, 1)
    return out


def minimise_risk(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400, rate: float = 0.05,
                  decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic score; without a prior, simply trusted against unlabelled.

    When the estimated loss on bad text falls below zero, the step goes back up that part alone.
    """
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    state = np.zeros(trusted.shape[1] + 1)
    first, second = np.zeros_like(state), np.zeros_like(state)
    slope_of = lambda rows, error: np.append(error @ rows, error.sum()) / max(1, len(rows))
    for step in range(1, steps + 1):
        good, mixed = trusted @ state[:-1] + state[-1], unlabelled @ state[:-1] + state[-1]
        as_good, as_bad = slope_of(trusted, sigmoid(good) - 1), slope_of(unlabelled, sigmoid(mixed))
        if prior is None:
            slope = as_good + as_bad
        else:
            bad_risk = np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
            bad_slope = as_bad - prior * slope_of(trusted, sigmoid(good))
            slope = prior * as_good + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += decay * state[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        state -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return state[:-1], float(state[-1])


def prior_cuts(trusted: np.ndarray) -> np.ndarray:
    """Scores above which enough trusted text lies to compare shares."""
    return np.quantile(trusted, np.linspace(0.005, 0.3, 40))


def prior_above(trusted: np.ndarray, cuts: np.ndarray, above: np.ndarray) -> float:
    """Share of good text, from the shares of unlabelled text at or above each cut.

    Above any score, unlabelled text has at least the prior times the share of trusted text there.
    The least ratio of the two shares, where enough trusted text lies above, is the estimate.
    """
    return float(np.clip((above / np.maximum(share_above(trusted, cuts), 1e-9)).min(), 0.05, 0.99))


def share_above(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return (scores[None, :] >= cuts[:, None]).mean(1)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among unlabelled scores."""
    cuts = prior_cuts(trusted)
    return prior_above(trusted, cuts, share_above(unlabelled, cuts))


def _count_above(edges: np.ndarray, halves: list[np.ndarray], cuts: np.ndarray):
    """Texts at or above each cut, by the weights of either half, and all scores."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            levels = _levels(text_features(batch.column(0)), edges)
            for weights in halves:
                scores = np.sort(weights[levels].sum(1))
                counts += np.append(len(scores) - np.searchsorted(scores, cuts, "left"), len(scores))
        yield pa.record_batch([pa.array(np.arange(len(counts))), pa.array(counts)], ["cut", "n"])
    return count


def learn_quality(trusted: DataFrame, unlabelled: DataFrame, everything: DataFrame | None = None) -> QualityModel:
    """Learn from bounded samples with a ``text`` column.  Without trusted or unlabelled text every score is the same.

    The prior is that of ``everything``, the unlabelled texts of which ``unlabelled`` is a sample, if given.
    """
    samples = trusted.select("text", F.lit(1).alias("label")).union(unlabelled.select("text", F.lit(0)))
    rows = samples.mapInArrow(_features, "label int, features array<double>").toPandas()
    width = len(FEATURES) * (LEVELS + 1)
    if rows["label"].nunique() < 2:
        return QualityModel(np.zeros((len(FEATURES), LEVELS)), np.zeros(width), 1.0, 0.5)
    features, good = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy() == 1
    edges = np.quantile(features, np.linspace(0.01, 0.99, LEVELS), axis=0).T
    table = _one_hot(_levels(features, edges))
    # Scores of texts that were learned from would flatter the trusted ones, so each half is scored by the other.
    halves = []
    scores, half = np.zeros(len(table)), np.random.default_rng(0).random(len(table)) < 0.5
    for part in (half, ~half):
        if (good & part).any() and (~good & part).any():
            halves.append(minimise_risk(table[good & part], table[~good & part], None, decay=1e-2)[0])
            scores[~part] = table[~part] @ halves[-1]
    if everything is None or len(halves) < 2:
        prior = estimate_prior(scores[good], scores[~good])
    else:
        # Equal scores may differ in the last digit, as they are summed in another order there.
        cuts = prior_cuts(scores[good]) - 1e-9
        counts = (everything.select("text").mapInArrow(_count_above(edges, halves, cuts), "cut long, n long")
                  .groupBy("cut").agg(F.sum("n").alias("n")).orderBy("cut").toPandas()["n"].to_numpy(float))
        prior = prior_above(scores[good], cuts, counts[:-1] / max(1, counts[-1]))
    return QualityModel(edges, *minimise_risk(table[good], table[~good], prior), prior)


def _score(model: QualityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.weights[_levels(text_features(batch.column(1)), model.edges)].sum(1) + model.bias
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))], ["id", "score"])
    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts from 0 to 1; null and empty texts are scored by their features, which are those of no words.

    Returns the id and ``score``, one row per input row.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model), f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from trusted documents of three of four folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = id_fold("doc_id", 4) != 2
    trusted = labelled_texts(docs, labels.where(learned & (F.col("quality") == 1)), "quality", MOST_TRUSTED)
    unlabelled = docs.where(learned)
    model = learn_quality(trusted, about(unlabelled, MOST_UNLABELLED, "doc_id"), unlabelled)
    return score_quality(docs, model).select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
