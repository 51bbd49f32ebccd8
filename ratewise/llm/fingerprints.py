"""Fingerprints of texts that show how much of one is contained in another.

A gear hash over the last 32 bytes places chunk borders, so an edit moves only the borders
near it.  Borders are normalised: rare before the usual chunk size, frequent after it.  A fingerprint
is the set of chunk digests with their lengths; equal texts have equal fingerprints.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.words import BYTE_CODES, Slice, slices, span_hashes

LEAST, USUAL, MOST = 32, 64, 256
EARLY_BITS, LATE_BITS = np.uint32(0xFE000000), np.uint32(0xF0000000)  # seven bits, then four
GEAR = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNK = np.dtype([("digest", ">u4"), ("length", ">u2")])


def _borders(piece: Slice) -> tuple[list[int], list[int]]:
    """Chunk starts of all texts, and for each text the place of its first chunk."""
    hashes = GEAR[piece.data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << np.uint32(shift)
    early = (np.flatnonzero(hashes & EARLY_BITS == 0) + 1).tolist()
    late = (np.flatnonzero(hashes & LATE_BITS == 0) + 1).tolist()
    starts, by_text, i, j = [], [0], 0, 0
    for at, end in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist()):
        while at < end:
            starts.append(at)
            i = bisect_left(early, at + LEAST, i)
            if i < len(early) and early[i] < at + USUAL:
                at = early[i]
            else:
                j = bisect_left(late, at + USUAL, j)
                at = min(late[j], at + MOST) if j < len(late) else at + MOST
        by_text.append(len(starts))
    return starts, by_text


def text_fingerprints(column: pa.Array) -> Iterator[str]:
    """Hexadecimal fingerprint of each text: digest and length of its distinct chunks, in order of digest."""
    for piece in slices(column):
        found, by_text = _borders(piece)
        starts = np.array(found, np.int64)
        stops = np.append(starts[1:], len(piece.data))[:len(starts)]
        chunks = np.zeros(len(starts), CHUNK)
        hashes = span_hashes(piece.data, starts, stops, BYTE_CODES) >> np.uint64(32)
        owners = np.repeat(np.arange(len(by_text) - 1, dtype=np.uint64), np.diff(by_text))
        order = np.argsort(owners << np.uint64(32) | hashes)
        chunks["digest"], chunks["length"] = hashes[order], (stops - starts)[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[1:] != owners[:-1])
        data, places = chunks[fresh].tobytes().hex(), np.concatenate([[0], np.cumsum(fresh)])[by_text] * 2 * CHUNK.itemsize
        for a, b in zip(places[:-1].tolist(), places[1:].tolist()):
            yield data[a:b]


def containment(one: str, other: str) -> float:
    """Share of the smaller text's distinct chunks, by length, that the other text has too; two empty texts are alike."""
    a, b = (np.frombuffer(bytes.fromhex(x), CHUNK) for x in (one, other))
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = a["length"][np.isin(a["digest"], b["digest"], assume_unique=True)].sum()
    return min(1.0, float(shared) / min(int(a["length"].sum()), int(b["length"].sum())))


def _fingerprint(texts: list[str], pairs: list[tuple[str, str]]):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: list(text_fingerprints(batch.column(name))) for name in texts}
            likeness = [pa.array([containment(a, b) for a, b in zip(found[one], found[other])], pa.float64()) for one, other in pairs]
            kept = [name for name in batch.schema.names if name not in texts]
            yield pa.record_batch([*(batch.column(name) for name in kept), *(pa.array(x, pa.string()) for x in found.values()), *likeness],
                                  [*kept, *texts, *(f"{a}_{b}" for a, b in pairs)])
    return fingerprint


def fingerprint_columns(rows: DataFrame, texts: list[str], pairs: list[tuple[str, str]] = ()) -> DataFrame:
    """Replace the named text columns by their fingerprints, after the other columns.

    ``pairs`` of these columns are compared: each adds a column ``one_other`` with their containment, 0 to 1.
    Null counts as empty, whose fingerprint is the empty string.
    """
    others = [f for f in rows.schema.fields if f.name not in texts]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"`{name}` string" for name in texts),
                        *(f"`{a}_{b}` double" for a, b in pairs)])
    return rows.mapInArrow(_fingerprint(list(texts), list(pairs)), schema)
