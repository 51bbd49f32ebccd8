"""Mixing: targets against the repeated sharing they stand for, balance and repeatability."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import mixing as M


def shared_again(sizes):
    """Share by weight, stop full sources, share what is left again, until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: M.WEIGHTS[i % 3] for i, s in enumerate(names)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: full.get(s, left * weight[s] / rest if rest else 0) for s in names}
        above = {s: 3.0 * sizes[s] for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 9, None: 70}, {"a": 0, "b": 5}, {"x": 3}, {"a": 0, None: 0},
                                   {f"s{i:02}": i * i + 1 for i in range(20)}])
def test_targets(spark, sizes):
    got = {r.source: r.target for r in M.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    want = shared_again(sizes)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(3)
    size = rng.integers(1, 5000, 2000)
    chance = np.full(2000, 0.37)
    end = M.fly(chance, size, iter(rng.random(2000)))
    assert ((end > 1e-9) & (end < 1 - 1e-9)).sum() <= 2
    assert abs(end.sum() - chance.sum()) < 1e-6 and abs(end @ size - chance @ size) < 1e-2


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_ROWS", 100)
    rows = spark.range(4000).select("id", F.expr("case when id % 3 = 0 then 'hot' when id % 3 = 1 then concat('s', id % 4) end").alias("source"),
                                    (F.xxhash64("id") % 40 + 40).alias("size"))
    found = M.balanced_copies(rows).collect()
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 80 for s in target), (taken, target)
    assert {(r.id, r.copies) for r in found} == {(r.id, r.copies) for r in M.balanced_copies(rows.repartition(5)).collect()}


def test_odd_rows(spark, odd_documents, no_documents):
    assert len(M.balanced_copies(M.document_sizes(odd_documents)).collect()) == odd_documents.count()
    assert M.balanced_copies(M.document_sizes(no_documents)).collect() == []
