"""Ablation, cross-validation, parameter search and learned blends."""

import duckdb
import pytest

from ratewise.plans import ratings as R
from ratewise.plans import scoring as SC
from ratewise.plans import selection as SE


def test_cross_validation_scores_every_row_once(spark, sf001):
    n = R.rating_log(spark, sf001).count()
    got = {r["model"]: r for r in SE.cross_validate(spark, sf001).collect()}
    assert set(got) == {"global", "by_user", "shrunk"} and all(r["n"] == n for r in got.values())


def test_grid_point_equals_the_shrunk_report(spark, sf001):
    grid = {(r["k_user"], r["k_item"]): r["mse"]
            for r in SE.param_search(spark, sf001).collect()}
    none = [r for r in SC.regression_metrics(spark, sf001).collect() if r["clip"] == "none"][0]
    assert grid[(5.0, 5.0)] == pytest.approx(none["mse"])


def test_blend_weights_are_non_negative_and_optimal(spark, sf001):
    import numpy as np
    got = {r["model"]: r["weight"] for r in SE.learn_blend(spark, sf001).collect()}
    w = np.array([got[m] for m in SC.BLEND_MODELS])
    assert (w >= 0).all()
    pdf = SC._valid_predictors(spark, sf001).toPandas()
    x, y = pdf[SC.BLEND_MODELS].to_numpy(float), pdf["truth"].to_numpy(float)

    def obj(v):
        return ((y - x @ v) ** 2).sum() + (v ** 2).sum()

    rng = np.random.default_rng(1)
    for _ in range(50):
        v = np.clip(w + rng.normal(scale=0.01, size=len(w)), 0, None)
        assert obj(w) <= obj(v) + 1e-6


def test_residual_hybrid_adds_a_ridge_correction(spark, sf001):
    import numpy as np
    got = SE.residual_hybrid(spark, sf001).toPandas()
    assert len(got) == R.mean_baseline_query(spark, sf001).count()
    assert np.allclose(got.base + got.correction, got.prediction)
