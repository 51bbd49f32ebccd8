"""Similarity through shared keys: blocks hold lists of keys, never a row per pair."""

import numpy as np
import pyarrow as pa
import pytest

from ratewise.operators import neighbors as nb
from ratewise.operators import similarity as sim


def test_a_long_list_travels_once_to_a_block(spark):
    rows = spark.range(600).selectExpr("'one' AS user_id", "concat('i', id) AS item_id")  # 360,000 pairs of items
    links = nb.item_links(rows)
    assert sim._dealt(links, None, None).count() <= links.blocks
    near = sim.nearest(links, sim.jaccard, 3)
    assert near.count() == 1800 and near.where("sim <> 1").count() == 0


@pytest.mark.parametrize("places", [0, 1, 50])
def test_pairs_counted_piece_by_piece_are_complete(monkeypatch, places):
    monkeypatch.setattr(sim, "PLACES_PER_PAIR", places)  # sorted, mixed, and added up in an array
    rng = np.random.default_rng(3)
    has, value = rng.random((9, 7)) < 0.6, rng.normal(size=(9, 7))
    has[:, 0] = True  # an entity of every key spans several pieces
    lists = [np.flatnonzero(row) for row in has]
    columns = {"key": [str(k) for k in range(9)]}
    for side in ("own", "all"):
        columns |= {f"{side}_code": lists, f"{side}_value": [value[k, c] for k, c in enumerate(lists)], f"{side}_weight": [c * 1.0 for c in lists]}
    columns["own_asked"] = [np.zeros(len(c), bool) for c in lists]
    monkeypatch.setattr(sim, "PAIRS_AT_ONCE", 10)
    found = {(a, b): (n, dot, wa, wb) for p in sim._Block(pa.table(columns)).common(7) for a, b, n, dot, wa, wb in zip(p.a, p.b, p.n, p.dot, p.weight_a, p.weight_b)}
    x = np.where(has, value, 0)
    both, dots = has.T.astype(int) @ has.astype(int), x.T @ x
    assert found.keys() == {(a, b) for a in range(7) for b in range(7) if both[a, b]}
    for (a, b), (n, dot, wa, wb) in found.items():
        assert (n, wa, wb) == (both[a, b], a, b) and np.isclose(dot, dots[a, b])


@pytest.mark.parametrize("last", [False, True])
def test_leaders_are_the_first_of_a_sort(last):
    score = np.random.default_rng(1).integers(0, 9, 200) / 8
    for k in (1, 5, 60, 300):
        order = np.lexsort((np.arange(200) * (-1 if last else 1), -score))[:k]
        assert sorted(sim._leaders(score, k, last)) == sorted(order)


def test_few_blocks_whatever_the_number_of_partitions(spark):
    """A key's list is copied to every block that needs it."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 500)
    try:
        links = nb.item_links(spark.createDataFrame([("u", "a"), ("u", "b")], "user_id string, item_id string"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert links.blocks <= 4 * spark.sparkContext.defaultParallelism


def test_lists_of_many_keys_travel_together(spark):
    rows = spark.range(4000).selectExpr("concat('u', id % 2000) AS user_id", "concat('i', id % 7) AS item_id").distinct()
    links = nb.item_links(rows)
    assert sim._dealt(links, None, None).count() <= links.blocks * links.parts < 2000
    assert "all_weight" not in sim._dealt(links, None, None).columns


def test_leaders_of_many_scores_are_the_first_of_a_sort():
    score = np.random.default_rng(2).integers(0, 4000, 20_000) / 4000
    for last in (False, True):
        order = np.lexsort((np.arange(20_000) * (-1 if last else 1), -score))[:20]
        assert sorted(sim._leaders(score, 20, last)) == sorted(order)
