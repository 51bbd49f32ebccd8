"""Languages of mixed text: per-word scores, and a path through them that rarely switches.

The scripts of a word's letters narrow the languages it can belong to.  Each is scored by the
word's byte trigrams; a Viterbi pass with a cost for every switch then labels spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.labels import about, id_fold
from ratewise.llm.words import LOWER_ASCII, NOT_TERM, Slice, slices
from ratewise.tables import read_table

BUCKET_BITS = 16
SWITCH_COST = 12.0
OUT_OF_SCRIPT = -30.0
# At most about so many labelled documents are learned from, chosen by a hash of the id.
MOST_LABELLED = 20_000
SLICE_BYTES = 1 << 22
SCORED_BYTES = 1 << 18
UNKNOWN = "und"

# First bytes of UTF-8 letters by script: Latin, Greek, Cyrillic, Hebrew, Arabic, scripts of
# South and Southeast Asia, Georgian to Khmer, kana and Han, Hangul.
SCRIPT_RANGES = ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)), ((0xCD, 0xCF),), ((0xD0, 0xD4),), ((0xD6, 0xD7),), ((0xD8, 0xDD),), ((0xE0, 0xE0),), ((0xE1, 0xE1),), ((0xE3, 0xE9),), ((0xEA, 0xED),)
SCRIPTS = np.zeros(256, np.uint16)
for _bit, _ranges in enumerate(SCRIPT_RANGES):
    for _first, _last in _ranges:
        SCRIPTS[_first:_last + 1] = 1 << _bit


class LanguageModel(NamedTuple):
    """Learned languages, trigram log-probabilities (bucket, language) and each language's scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _spans(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a slice: runs of ASCII letters and digits and of all other bytes."""
    inside = np.zeros(len(piece.data) + 2, bool)
    inside[1:-1] = ~NOT_TERM[piece.data]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def _trigrams(piece: Slice) -> np.ndarray:
    """Bucket of the trigram around each byte, with everything outside words as a blank."""
    codes = np.zeros(len(piece.data) + 2, np.uint32)
    codes[1:-1] = np.where(NOT_TERM[piece.data], 32, LOWER_ASCII[piece.data])
    joined = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(0x9E3779B1)
    return joined >> np.uint32(32 - BUCKET_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language; a bucket beyond the last counts words by script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column(1).to_pylist(), object)
        for piece in slices(batch.column(0)):
            starts, ends = _spans(piece)
            grams, inside = _trigrams(piece), ~NOT_TERM[piece.data]
            for row in range(piece.first, piece.last):
                a, b = piece.offsets[row - piece.first:row - piece.first + 2]
                own = totals.setdefault(labels[row], np.zeros((1 << BUCKET_BITS) + len(SCRIPT_RANGES), np.int64))
                own[:1 << BUCKET_BITS] += np.bincount(grams[a:b][inside[a:b]], minlength=1 << BUCKET_BITS)
                bits = SCRIPTS[piece.data[a:b]]
                own[1 << BUCKET_BITS:] += [int(np.count_nonzero(bits & (1 << k))) for k in range(len(SCRIPT_RANGES))]
    for language, own in totals.items():
        there = np.flatnonzero(own)
        yield pa.record_batch([pa.array([language] * len(there), pa.string()), pa.array(there), pa.array(own[there])], ["language", "bucket", "n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn from labelled rows, at most about ``MOST_LABELLED`` of them; null languages are left out."""
    counts = (about(labelled.where(F.col(language_col).isNotNull()), MOST_LABELLED, id_col)
              .select(F.col(text_col), F.col(language_col)).mapInArrow(_count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique()) or [UNKNOWN]
    table = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_RANGES), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] = counts["n"]
    grams, by_script = table[:1 << BUCKET_BITS] + 0.5, table[1 << BUCKET_BITS:]
    often = by_script >= 0.05 * np.maximum(by_script.sum(0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), (often.T @ (1 << np.arange(len(SCRIPT_RANGES)))).astype(np.uint16))


def best_paths(scores: np.ndarray, by_text: np.ndarray, cost: float) -> np.ndarray:
    """Label of every word on each text's best path, where a change of label costs ``cost``.

    All texts advance together, word by word; the longest come first, so those still
    running are always the first rows.
    """
    lengths = np.diff(by_text)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = by_text[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1 if len(lengths) else 1), "right")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    best = np.zeros(len(scores), np.int16)
    jumps = np.zeros(scores.shape, bool)
    for t, n in enumerate(running):
        at, now = begins[:n] + t, value[:n]
        if t:
            top = now.argmax(1)
            switched = (now[np.arange(n), top] - cost)[:, None]
            best[at], jumps[at] = top, now < switched
            np.maximum(now, switched, out=now)
        now += scores[at]
    label, state = np.zeros(len(scores), np.int16), value.argmax(1).astype(np.int16)
    for t in range(len(running) - 1, -1, -1):
        at, now = begins[:running[t]] + t, state[:running[t]]
        label[at] = now
        state[:running[t]] = np.where(jumps[at, now], best[at], now)
    return label


def _counted(chosen: np.ndarray) -> np.ndarray:
    """How many of the bytes before each place are chosen."""
    total = np.zeros(len(chosen) + 1, np.int32)  # a text has less than 2**31 bytes
    np.cumsum(chosen, out=total[1:])
    return total


def _with_letters(piece: Slice) -> np.ndarray:
    """Which texts hold a letter of any script; only those without a-z are decoded."""
    found = np.diff(_counted((SCRIPTS[piece.data] > 0) & (piece.data < 128))[piece.offsets]) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in piece.data[piece.offsets[k]:piece.offsets[k + 1]].tobytes().decode())
    return found


def _label(model: LanguageModel, cost: float):
    spans_type = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1), SLICE_BYTES):
                found = _label_slice(piece, model, cost)
                yield pa.record_batch([batch.column(0).slice(piece.first, piece.last - piece.first), pa.array(found[0], pa.string()),
                                       pa.array(found[1], pa.float64()), pa.ListArray.from_arrays(
                                           pa.array(found[2], pa.int32()), pa.StructArray.from_arrays(found[3], fields=list(spans_type)))],
                                      ["id", "language", "score", "spans"])
    return label


def _word_scores(piece: Slice, starts: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Sum of each word's trigram scores by language, some words at a time, so that memory doesn't follow the slice."""
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    edges = np.flatnonzero(np.diff(starts // SCORED_BYTES, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        first, last = max(starts[a] - 1, 0), ends[b - 1] + 1  # a trigram reaches to both neighbours of its byte
        grams = _trigrams(piece._replace(data=piece.data[first:last]))
        for k in range(len(model.languages)):
            sums = np.concatenate([[0], np.cumsum(model.scores[grams, k], dtype=np.float64)])
            scores[a:b, k] = sums[ends[a:b] - first] - sums[starts[a:b] - first]
    return scores


def _label_slice(piece: Slice, model: LanguageModel, cost: float):
    """Language, share of the text in it, and the spans (text offsets into flat columns)."""
    starts, ends = _spans(piece)
    scripts = np.bitwise_or.reduceat(SCRIPTS[piece.data], starts) if len(starts) else np.zeros(0, np.uint16)
    # Words without a known script count only where a text has no others, and none where it has no letter.
    text_of, n_texts = np.searchsorted(piece.offsets, starts, "right") - 1, len(piece.offsets) - 1
    known = np.bincount(text_of[scripts > 0], minlength=n_texts) > 0
    kept = _with_letters(piece)[text_of] & ((scripts > 0) | ~known[text_of])
    starts, ends, scripts = starts[kept], ends[kept], scripts[kept]
    by_text, scores = np.searchsorted(starts, piece.offsets), _word_scores(piece, starts, ends, model)
    possible = scripts[:, None] & model.scripts[None, :] > 0
    scores += np.where(possible | ~possible.any(1, keepdims=True), np.float32(0), np.float32(OUT_OF_SCRIPT))
    labels, width = best_paths(scores, by_text, cost), ends - starts
    texts = np.repeat(np.arange(len(piece.offsets) - 1), np.diff(by_text))
    shares = np.zeros((len(piece.offsets) - 1, len(model.languages)))
    np.add.at(shares, (texts, labels), width)
    total, top = shares.sum(1), shares.argmax(1)
    names = [model.languages[t] if n else UNKNOWN for t, n in zip(top, total)]
    values = shares[np.arange(n_texts), top] / np.maximum(total, 1)
    first = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (texts[1:] != texts[:-1])])) if len(labels) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(labels))[:len(first)] - 1
    points = _counted((piece.data & 0xC0) != 0x80)
    base = points[piece.offsets[texts[first]]]
    return names, values, np.searchsorted(texts[first], np.arange(len(piece.offsets))), [
        pa.array(np.array(model.languages, object)[labels[first]], pa.string()), *(pa.array(points[at] - base, pa.int64()) for at in (starts[first], ends[last]))]


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", cost: float = SWITCH_COST) -> DataFrame:
    """Label every whole text: its main language, that language's share, and the spans of each language.

    Returns one row per input row: the id, ``language``, ``score`` (0 to 1) and ``spans`` with start and end in code points.
    Null texts and those without a letter are ``und`` with score 0 and no spans.  Letters of a script that no learned
    language uses get the most likely learned one.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_label(model, cost), f"id {kind}, language string, score double, spans array<struct<lang: string, start: long, end: long>>"
                           ).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three of four folds."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(id_fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"),
                                                  F.col("language").alias("lang_pred"), "score", "spans")
