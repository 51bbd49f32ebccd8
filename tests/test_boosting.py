"""Monotone boosting: never falls with a rising feature, and learns."""

import numpy as np
import pandas as pd

from ratewise.operators.boosting import fit_monotone_boosting, permutation_importance


def test_predictions_never_fall_with_rising_features(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 3))
    y = np.sin(2 * x[:, 0]) + x[:, 0] + np.where(x[:, 1] > 0, 1, -1) * x[:, 2] + 0.1 * rng.normal(size=1500)  # falls here and there
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    model = fit_monotone_boosting(df, ["a", "b", "c"], ["a", "c"], "y", trees=12)
    grid = np.linspace(-4, 4, 60)
    for name in ("a", "c"):
        for _ in range(40):
            rows = pd.DataFrame({k: np.full(60, v) for k, v in zip("abc", rng.normal(size=3))}).assign(**{name: grid})
            assert (np.diff(model.predict(model.bins(rows))) >= -1e-12).all()
    found = np.array([(r.prediction, r.y) for r in model.transform(df).collect()])
    assert ((found[:, 0] - found[:, 1]) ** 2).mean() < 0.6 * y.var()


def test_no_rows_and_constant_features(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (1.0, float("nan"), 5.0)], "a double, b double, y double")
    assert {r.prediction for r in fit_monotone_boosting(df, ["a", "b"], ["a"], "y").transform(df).collect()} == {4.0}
    assert fit_monotone_boosting(df.limit(0), ["a", "b"], ["a"], "y").transform(df.limit(0)).count() == 0


def test_importance_follows_what_a_feature_does(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1200, 3))
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(1200), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": 3 * x[:, 0] + x[:, 1]}))
    model = fit_monotone_boosting(df, ["a", "b", "c"], [], "y")
    found = {name: mean for name, mean, _ in permutation_importance(model, df, ["id"], "y", 3)}
    assert 12 < found["a"] < 24 and 0.5 < found["b"] < 4 and abs(found["c"]) < 0.1  # twice the variance that each explains
