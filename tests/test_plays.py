"""Queries of the play log and neighbour models, against DuckDB or plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from oracle import assert_same, run_sql
from ratewise.operators.logit import fit_logit
from ratewise.plans import plays as P
from ratewise.plans import shared_sql as S

CASES = [(P.recommend_items_job, P.RECOMMEND_ITEMS_SQL), (P.residual_knn, P.RESIDUAL_KNN_SQL), (P.sampled_ranking_metrics, P.SAMPLED_RANKING_METRICS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, query, sql):
    for folder in (sf001, odd_dir):
        assert_same(query(spark, folder), run_sql(folder, sql))


def test_pearson_baseline_knn_matches_plain_numpy(spark, sf001):
    rows = run_sql(sf001, "WITH" + S.SPLIT + " SELECT user_id, item_id, rating, split FROM split_log")
    train = rows[rows.split == "train"]
    mu = train.rating.mean()
    shrunk = lambda key: (lambda g: (g.mean() - mu) * g.size() / (g.size() + 5))(train.groupby(key).rating)
    bu, bi = shrunk("user_id").to_dict(), shrunk("item_id").to_dict()
    base = lambda u, i: mu + bu.get(u, 0) + bi.get(i, 0)
    by_user, by_item = defaultdict(dict), defaultdict(dict)
    for u, i, r in train[["user_id", "item_id", "rating"]].itertuples(index=False):
        by_user[u][i] = by_item[i][u] = r - base(u, i)

    def near(a, b):
        both = by_item[a].keys() & by_item[b].keys()
        x, y = (np.array([by_item[z][u] for u in sorted(both)]) for z in (a, b))
        n, size = len(both), math.sqrt((x @ x) * (y @ y)) if both else 0
        return (n - 1) / (n - 1 + 100) * (x @ y) / size if size else 0

    found = {(r.user_id, r.item_id): r.prediction for r in P.pearson_baseline_knn(spark, sf001).collect()}
    valid = rows[rows.split == "valid"]
    assert len(found) == len(valid)
    for u, i in valid[["user_id", "item_id"]].itertuples(index=False):
        sims = sorted(((-round(s, 9), j, s) for j in by_user[u] if j != i and (s := near(i, j)) > 0))[:40]
        move = sum(s * by_user[u][j] for _, j, s in sims) / sum(s for *_, s in sims) if sims else 0
        assert found[u, i] == pytest.approx(min(max(base(u, i) + move, 0), 5), abs=1e-6)


def test_content_affinity_matches_plain_counting(spark, sf001):
    notes = run_sql(sf001, f"SELECT user_id, item_id, arg_max({{'n': note}}, (played_at, play_id)).n AS note, {P._PLAY_SPLIT} FROM play_log GROUP BY 1, 2")
    words = lambda text: "".join(c for c in text.lower() if c not in '!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~').split() if isinstance(text, str) else []
    users, items, total = defaultdict(Counter), defaultdict(Counter), Counter()
    for u, i, note, split in notes.itertuples(index=False):
        if split == "train":
            for side in (users[u], items[i], total):
                side.update(words(note))
    vocab = sorted(total, key=lambda t: (total[t], t.encode()), reverse=True)[:500]
    idf = {t: math.log((1 + len(items)) / (1 + sum(t in c for c in items.values()))) + 1 for t in vocab}
    weights = lambda counts: np.array([counts[t] * idf[t] for t in vocab])
    found = {(r.user_id, r.item_id): r.affinity for r in P.content_affinity(spark, sf001).collect()}
    valid = notes[notes.split == "valid"]
    assert len(found) == len(valid)
    for u, i in valid[["user_id", "item_id"]].itertuples(index=False):
        a, b = weights(users[u]), weights(items[i])
        size = np.linalg.norm(a) * np.linalg.norm(b)
        assert found[u, i] == pytest.approx(10 * a @ b / size if size else 0, abs=1e-6)


def logit_rows(spark, x, y):
    return spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")


def test_logit_is_the_maximum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(50, 10, 400), rng.integers(0, 3, 400)])
    y = rng.random(400) < 1 / (1 + np.exp(-(0.1 * (x[:, 0] - 50) - x[:, 1] + 0.5)))
    found = fit_logit(logit_rows(spark, x, y), ["a", "b"], "y")
    full, w = np.column_stack([x, np.ones(400)]), np.array([r[1] for r in found])
    p = 1 / (1 + np.exp(-full @ w))
    assert [r[0] for r in found] == ["a", "b", "const"] and np.abs(full.T @ (y - p)).max() < 1e-5
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ (full * (p * (1 - p))[:, None]))))
    assert [r[2] for r in found] == pytest.approx(errors)
    assert all(r[3] == pytest.approx(r[1] / r[2]) and 0 <= r[4] <= 1 for r in found)


def test_logit_without_a_single_maximum(spark):
    x = np.column_stack([np.arange(20), np.arange(20) % 3])
    apart, dependent = np.arange(20) > 9, np.column_stack([np.arange(20), 2 * np.arange(20)])
    for own, y in ((x, apart), (dependent, np.arange(20) % 2), (x, np.ones(20)), (x[:0], [])):
        assert all(v is None for r in fit_logit(logit_rows(spark, own, y), ["a", "b"], "y") for v in r[1:])


def test_logit_summary(spark, sf001):
    found = {r.feature: r for r in P.logit_summary(spark, sf001).collect()}
    assert set(found) == {*P.HABITS, "const"}
    assert found["user_read_rate"].coefficient > 0 and found["book_read_rate"].p_value < 0.05


def test_words_of_pairs_are_compared_as_numbers():
    """Made-up profiles: half alike, equal, and one that is missing."""
    rows = pa.record_batch({"user_id": ["a", "b", "c"], "item_id": ["x", "y", "z"], "own_ids": pa.array([[0, 2], [1], None], pa.list_(pa.int32())), "own_weights": [[0.6, 0.8], [1.0], None],
                            "about_ids": pa.array([[2, 3], [1], [4]], pa.list_(pa.int32())), "about_weights": [[0.6, 0.8], [1.0], [1.0]]})
    assert pa.Table.from_batches(P._affinity([rows]))["affinity"].to_pylist() == pytest.approx([4.8, 10.0, 0.0])
