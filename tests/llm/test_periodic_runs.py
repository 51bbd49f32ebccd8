"""Periodic runs against a plain scan of every period."""

import random

import numpy as np

from ratewise.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_match_a_plain_scan():
    draw = random.Random(1)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 50))]
        if words and draw.random() < 0.5:
            a, p = draw.randrange(len(words)), draw.randint(1, len(words))
            words = [w if i < a + p else words[a + (i - a) % p] for i, w in enumerate(words)]
        for least in (2, 12):
            start, length, period = find_runs(np.array(words, np.int64), least)
            assert list(zip(start.tolist(), period.tolist(), length.tolist())) == plain_runs(words, least)


def test_texts_are_described_one_by_one(spark):
    row = "id long, text string, runs int, collapsed int"
    odd = [(1, "x y " * 10 + "end"), (1, "x y " * 10 + "end"), (2, None), (3, " \t"), (None, "a b c"), (4, "q\u00a0r " * 30000),
           (5, "x " * 11), (6, "x\x0b" * 12), (7, "a " + "b c d " * 4 + "b e")]
    found = periodic_runs(spark.createDataFrame([(*r, 1, 1) for r in odd], row), "id").collect()
    found = sorted(found, key=lambda r: (r.id or 0, r.n_words))
    assert [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (None, 3, [], "a b c"), (1, 21, [(0, 20, 2)], "x y end"), (1, 21, [(0, 20, 2)], "x y end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 30000, [(0, 30000, 1)], "q\u00a0r"), (5, 11, [], " ".join("x" * 11)), (6, 12, [(0, 12, 1)], "x"), (7, 15, [(1, 13, 3)], "a b c d e")]


def test_empty_table(spark, no_documents):
    assert periodic_runs(no_documents).count() == 0
