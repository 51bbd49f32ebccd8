"""Word and shingle hashes of many texts at once, over Arrow string columns.

A batch is walked in slices of about a megabyte, and a longer text in blocks, so that beside the
hashes themselves memory follows neither the batch nor the text.  Words are hashed by differences
of one running polynomial sum, so the cost per byte is a few vector operations whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters and digits separates terms; other bytes belong to letters.
NOT_TERM = np.zeros(256, bool)
NOT_TERM[:128] = [not chr(i).isalnum() for i in range(128)]

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES[LOWER_ASCII]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


# The power of place p is that of its block times that of its place in the block.
BLOCK_BITS, MOST_BLOCKS = 16, 1 << 15  # a text has less than 2**31 bytes
BLOCK = 1 << BLOCK_BITS
UP, UP_BLOCKS = _powers(BASE, BLOCK), _powers(np.uint64(pow(int(BASE), BLOCK, 1 << 64)), MOST_BLOCKS)
DOWN, DOWN_BLOCKS = _powers(BASE_INVERSE, BLOCK), _powers(np.uint64(pow(int(BASE_INVERSE), BLOCK, 1 << 64)), MOST_BLOCKS)


class Slice(NamedTuple):
    """Consecutive texts: rows ``first`` to ``last`` of the batch and their UTF-8 bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: hash, byte span, and for each text the place of its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    by_text: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """Hash of each byte span, equal for equal bytes wherever they stand; by default A-Z equal a-z.

    Starts ascend, and so do ends; spans may overlap.
    """
    total, before, sums = np.zeros(len(starts), np.uint64), np.zeros(1, np.uint64), np.zeros(BLOCK + 1, np.uint64)
    for number, at in enumerate(range(0, len(data), BLOCK)):
        part = data[at:at + BLOCK]
        np.cumsum(codes[part] * UP[:len(part)], out=sums[1:len(part) + 1])
        a, b = np.searchsorted(ends, [at, at + len(part)], "right")
        total[a:b] += sums[ends[a:b] - at] * UP_BLOCKS[number] + before
        a, b = np.searchsorted(starts, [at, at + len(part)], "right")
        total[a:b] -= sums[starts[a:b] - at] * UP_BLOCKS[number] + before
        before += sums[len(part):len(part) + 1] * UP_BLOCKS[number]
    for a in range(0, len(starts), SLICE_BYTES):
        own = slice(a, a + SLICE_BYTES)
        down = DOWN_BLOCKS[starts[own] >> BLOCK_BITS] * DOWN[starts[own] & BLOCK - 1]
        total[own] = mix(total[own] * down + (ends[own] - starts[own]).astype(np.uint64))
    return total


def _word_spans(piece: Slice, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; texts end words too."""
    n, starts, ends = len(piece.data), [], []
    for at in range(0, n + 1, 2 * SLICE_BYTES):
        stop = min(at + 2 * SLICE_BYTES, n + 1)
        inside = np.zeros(stop - at + 1, bool)  # the bytes before each place, and the last place's own
        first = max(at - 1, 0)
        own = ~separators[piece.data[first:stop]]
        inside[first - at + 1:first - at + 1 + len(own)] = own
        edge = np.zeros(stop - at, bool)
        edge[piece.offsets[slice(*np.searchsorted(piece.offsets, [at, stop]))] - at] = True
        starts.append(np.flatnonzero(inside[1:] & (~inside[:-1] | edge)) + at)
        ends.append(np.flatnonzero(inside[:-1] & (~inside[1:] | edge)) + at)
    return np.concatenate(starts), np.concatenate(ends)


def words(piece: Slice, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Every maximal run of bytes that are not separators, with A-Z lower-cased."""
    starts, ends = _word_spans(piece, separators)
    return Words(span_hashes(piece.data, starts, ends), starts, ends, np.searchsorted(starts, piece.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs begin.

    A text with fewer words has one shingle, its whole word sequence; one without
    words has none.
    """
    out = []
    for a in range(0, len(found.hashes), SLICE_BYTES):
        place = np.arange(a, min(a + SLICE_BYTES, len(found.hashes)))
        text = np.searchsorted(found.by_text, place, "right")
        begin, stop = found.by_text[text - 1], found.by_text[text]
        total, weight = np.zeros(len(place), np.uint64), 1
        for k in range(size):
            weight = weight * int(BASE) % (1 << 64)
            there = place + k < stop
            total[there] += found.hashes[place[there] + k] * np.uint64(weight)
        out.append(mix(total[(place + size <= stop) | (place == begin)]))
    counts = np.diff(found.by_text)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(per_text)])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, text by text."""
    for piece in slices(column):
        hashes, bounds = shingles(words(piece), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = np.sort(hashes[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if b - a > 1 else own
