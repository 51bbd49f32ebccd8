"""Neighbourhood models, evaluation reports, bias fits and factor models."""

import numpy as np
import pytest

from oracle import run_sql
from ratewise.plans import scoring as SC
from ratewise.plans import shared_sql as S


def _popularity_truth(scored):
    pdf = scored.toPandas()
    return pdf["truth"].to_numpy(), pdf["score"].to_numpy(), pdf


def test_popularity_metrics_against_brute_force(spark, sf001):
    scored = SC.popularity_scored(spark, sf001)
    y, s, pdf = _popularity_truth(scored)
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    got = SC.roc_auc(spark, sf001).first()
    assert got["auc"] == pytest.approx(auc) and got["n_pos"] == len(pos) and got["n_neg"] == len(neg)
    cut = np.quantile(s, 0.5)
    pred = (s > cut).astype(int)
    bm = SC.binary_metrics(spark, sf001).first()
    assert bm["tp"] == int(((pred == 1) & (y == 1)).sum()) and bm["fp"] == int(((pred == 1) & (y == 0)).sum())
    order = pdf.sort_values(["score", "user_id", "item_id"], ascending=[False, True, True])["truth"].to_numpy()
    pk = {r["k"]: r["precision"] for r in SC.precision_at_k(spark, sf001).collect()}
    for k in (1, 100, 1000, 10000):
        m = min(k, len(order))
        assert pk[k] == pytest.approx(order[:m].mean())


def test_sampled_negatives_are_unseen_and_distinct(spark, sf001):
    from ratewise.plans.splits import sample_unseen_negatives
    pdf = sample_unseen_negatives(spark, sf001).toPandas()
    pos = set(map(tuple, pdf[pdf.label == 1][["user_id", "item_id"]].to_numpy()))
    neg = list(map(tuple, pdf[pdf.label == 0][["user_id", "item_id"]].to_numpy()))
    assert not pos & set(neg) and len(neg) == len(set(neg))


def _dense_split(folder):
    train = run_sql(folder, "WITH" + S.SPLIT + " SELECT user_id, item_id, rating FROM train")
    valid = run_sql(folder, "WITH" + S.SPLIT + " SELECT user_id, item_id, rating FROM valid")
    return train, valid


def test_nystrom_features_reproduce_the_kernel_on_landmarks(spark):
    from ratewise.operators.kernels import nystrom_features, rbf
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(40, 3))
    df = spark.createDataFrame([(i, pts[i].tolist()) for i in range(40)], "id long, v array<double>")
    feats, landmarks = nystrom_features(df, "v", "id", m=40, gamma=0.5)
    phi = np.array([r["phi"] for r in feats.orderBy("id").collect()])
    assert np.allclose(phi @ phi.T, rbf(pts, pts, 0.5), atol=1e-6)
