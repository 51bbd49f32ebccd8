"""Stretches of text that repeat with a fixed period, found in suffix arrays of words.

Generated or badly extracted pages often say the same few words over and over.  A run is such a
stretch that cannot be made longer.  Many texts share one suffix array: words of different
texts count as different, so no repeat reaches across texts.  The boundaries between neighbouring
suffixes form a tree of intervals of equal prefixes.  A square (a passage said twice in a row)
that cannot be shifted right has its two starts in the two halves of one interval, as far apart as
the prefix is long, so testing the suffixes of each smaller half finds all of them.  Shifting squares left
as far as they go gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
BLOCK_BYTES = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Suffixes(NamedTuple):
    """Suffixes in order, and for each k the ranks of positions by their first 2**k words; the last are all distinct."""

    order: np.ndarray
    ranks: list[np.ndarray]


def sort_suffixes(codes: np.ndarray) -> Suffixes:
    """Suffix array of word codes by doubling; only suffixes that still tie are sorted again."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    heads = np.ones(n, bool)
    heads[1:] = codes[order[1:]] != codes[order[:-1]]
    rank = np.zeros(n, np.int32)
    slots, found = np.arange(n), order
    ranks, width = [], 1
    while True:
        rank[found] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0))]
        ranks.append(rank.copy())
        tied = ~(heads & np.append(heads[1:], True))
        slots = slots[tied]
        if not len(slots):
            return Suffixes(order, ranks)
        found = order[slots]
        after = np.where(found + width < n, rank[np.minimum(found + width, n - 1)] + 1, 0)
        keys = rank[found].astype(np.int64) * (n + 1) + after
        by_key = np.argsort(keys, kind="stable")
        found, keys = found[by_key], keys[by_key]
        order[slots] = found
        heads = np.ones(len(keys), bool)
        heads[1:] = keys[1:] != keys[:-1]
        width *= 2


def _agreement(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from places a and b on, or before them; a is the smaller where looking back."""
    n, shared = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = 1 << k
        x, y = (a + shared, b + shared) if forward else (a - shared - step, b - shared - step)
        inside = np.maximum(x, y) < n if forward else x >= 0
        same = inside & (ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)])
        shared[same] += step
    return shared


def shared_prefixes(suffixes: Suffixes) -> np.ndarray:
    """For each suffix in order, the words it shares with the one before it."""
    order, first = suffixes.order, suffixes.ranks[0]
    lengths = np.zeros(len(order), np.int64)
    alike = np.flatnonzero(first[order[1:]] == first[order[:-1]]) + 1
    lengths[alike] = _agreement(suffixes.ranks, order[alike - 1], order[alike], True)
    return lengths


def _intervals(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Boundaries with a shared prefix, and where the interval of each begins and ends."""
    values = lengths.tolist()
    starts, ends, waiting = [0] * len(values), [len(values)] * len(values), []
    zero = 0
    for at, length in enumerate(values):
        while waiting and values[waiting[-1]] > length:
            ends[waiting.pop()] = at
        if length:
            starts[at] = waiting[-1] if waiting else zero
            waiting.append(at)
        else:
            waiting.clear()
            zero = at
    inner = np.flatnonzero(lengths)
    return inner, np.array(starts)[inner], np.array(ends)[inner]


def _squares(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that cannot be shifted right."""
    lengths = shared_prefixes(suffixes)
    cut, start, end = _intervals(lengths)
    left = cut - start <= end - cut
    first, count = np.where(left, start, cut), np.where(left, cut - start, end - cut)
    other, stop = np.where(left, cut, start), np.where(left, end, cut)
    node = np.repeat(np.arange(len(cut)), count)
    slot = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count) + first[node]
    place, period = suffixes.order[slot], lengths[cut][node]
    rank, n = suffixes.ranks[-1], len(lengths)
    starts, periods = [], []
    for shift in (0, -1):  # the suffix is the first half of the square, or the second
        begin, partner = place + shift * period, place + (2 * shift + 1) * period
        inside = (partner >= 0) & (partner < n)
        there = rank[np.where(inside, partner, 0)]
        hit = inside & (there >= other[node]) & (there < stop[node])
        starts.append(begin[hit]), periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` words and two periods, by start, then period."""
    if len(codes) < 2:
        return (np.zeros(0, np.int64),) * 3
    suffixes = sort_suffixes(codes)
    start, period = _squares(suffixes)
    end = start + 2 * period
    start = start - _agreement(suffixes.ranks, start, start + period, False)
    by_place = np.lexsort([period, end, start])
    start, end, period = start[by_place], end[by_place], period[by_place]
    kept = end - start >= least
    kept[1:] &= (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[kept], end[kept], period[kept]
    by_period = np.lexsort([period, start])
    return start[by_period], (end - start)[by_period], period[by_period]


def _blocks(texts: pa.Array, limit: int) -> Iterator[list[list[bytes]]]:
    """Words of each text, for as many texts at once as hold ``limit`` bytes; a longer one stands alone."""
    block, held = [], 0
    for text in texts:
        data = text.as_py() or b""
        if block and held + len(data) > limit:
            yield block
            block, held = [], 0
        block.append(data.split())
        held += len(data)
    if block:
        yield block


def _describe(least: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column(1).cast(pa.binary()), BLOCK_BYTES):
                bounds = np.concatenate([[0], np.cumsum([len(words) for words in texts])])
                words = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
                own = np.repeat(np.arange(len(texts)), np.diff(bounds))
                start, length, period = find_runs(own * (len(words.dictionary) + 1) + words.indices.to_numpy(), least)
                covered = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(covered, start + period, 1), np.add.at(covered, start + length, -1)
                kept = np.cumsum(covered) == 0
                text_of = own[start]
                runs = pa.StructArray.from_arrays([pa.array(start - bounds[text_of]), pa.array(length), pa.array(period)], fields=list(RUN))
                repeating = set(text_of.tolist())
                collapsed = [b" ".join([w for w, stays in zip(x, kept[bounds[i]:].tolist()) if stays] if i in repeating else x) for i, x in enumerate(texts)]
                offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, runs),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])
                done += len(texts)
    return describe


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Every run of each text, and the text with each run cut down to its first period.

    A run is a longest stretch of words in which words ``period`` apart are the same, with the smallest
    such period, at least two periods and ``least`` words long.  Words are separated by spaces, tabs and line breaks.
    Returns one row per input row: the id, ``n_words``, ``runs`` (array of start, length and period in words, by
    start, then period) and ``collapsed``, the kept words joined by single spaces.

    Null and blank texts have no words, no runs and an empty ``collapsed``.  Rows that repeat an id or a text are
    described each; a null id stays null.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(_describe(least), schema).withColumnRenamed("id", id_col)
