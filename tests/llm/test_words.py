"""Word hashes do not depend on where a word stands, nor their memory on powers of the longest text."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ratewise.llm import words as W


def test_words_of_a_text_of_many_blocks():
    rng = random.Random(4)
    own = ["".join(rng.choices("abcDEé", k=rng.choice([1, 4, 9]))) for _ in range(200_000)] + ["x" * 3 * W.BLOCK, "End"]
    piece, = W.slices(pa.array([" ".join(own)]))
    found = W.words(piece)
    distinct = sorted(set(own))
    alone = dict(zip(distinct, np.concatenate([W.words(p).hashes for p in W.slices(pa.array(distinct))]).tolist()))
    assert found.hashes.tolist() == [alone[word] for word in own]
    lowered = {word.replace("D", "d").replace("E", "e") for word in own}
    assert len(set(alone.values())) == len(lowered)


def test_memory_of_a_long_text():
    column = pa.array(["lorem ipsum dolor " * 600_000])
    tracemalloc.start()
    try:
        sizes = [len(own) for own in W.shingle_sets(column, 5)]
        left, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [3]
    assert peak < 12 * column.nbytes and left < 1 << 20
