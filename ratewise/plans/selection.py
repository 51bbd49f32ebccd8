"""Model selection and ensembles: feature-group ablation, k-fold out-of-fold scoring,
parameter search and learned blend weights.

Linear fits work from per-split sufficient statistics, so dropping a feature group
or scoring a grid point re-solves a small system without another pass over rows.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import linear as lin
from ratewise.operators import sampling as sp
from ratewise.operators.baselines import fit_shrunk_bias, mean_baseline
from ratewise.operators.metrics import error_columns
from ratewise.operators.ranking import with_global_position
from ratewise.plans import tastings as TS
from ratewise.plans.ratings import load_rating_log, load_split
from ratewise.plans.scoring import _valid_predictors, BLEND_MODELS
from ratewise.tables import read_table


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test MSE of the tasting quality regression with all features and without each
    feature group (length, weekday, month, style, aspects)."""
    tastings = read_table(spark, folder, "tastings")
    f = TS.with_tasting_features(tastings)
    used = ["overall", "review_text", "time_unix", "style", *TS.ASPECTS]
    f = f.where(F.greatest(*[F.col(c).isNull() for c in used]) == F.lit(False))
    n = f.count()
    pos = with_global_position(f, ["tasting_id"], "_pos")
    split = F.when(F.col("_pos") < n // 2, "train").when(F.col("_pos") < (3 * n) // 4, "valid").otherwise("test")
    styles = [r["style_idx"] for r in TS.frequent_styles(tastings).orderBy("style_idx").collect()]
    names, x = TS.quality_design(pos, styles)
    grams = lin.gram_by(pos, x, F.col("overall"), split)
    groups = {"length": ["log_len"], "weekday": [c for c in names if c.startswith("weekday_")],
              "month": [c for c in names if c.startswith("month_")],
              "style": [c for c in names if c.startswith("style_")], "aspects": list(TS.ASPECTS)}
    rows = []
    for group, drop in [("none", [])] + list(groups.items()):
        keep = [i for i, c in enumerate(names) if c not in drop]

        def sub(g):
            return lin.Gram(g.xtx[np.ix_(keep, keep)], g.xty[keep], g.yty, g.n)

        w = lin.ridge_solve(sub(grams["train"]))
        test = grams.get("test")
        rows.append((group, len(keep), lin.sse(sub(test), w) / test.n if test and test.n else None))
    return spark.createDataFrame(rows, "dropped string, n_features int, test_mse double")


def cross_validate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Out-of-fold RMSE and MAE of the mean, per-user mean and shrunk-bias models: each
    fold is scored by models refitted on the other folds."""
    log = load_rating_log(spark, folder).select("user_id", "item_id", "rating")
    folds = log.join(sp.kfold_assign(log, k), ["user_id", "item_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for f in range(k):
        train, test = folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)
        pairs = test.select("user_id", "item_id", F.col("rating").alias("truth"))
        base = mean_baseline(train, pairs)
        shrunk = fit_shrunk_bias(train).transform(pairs).select("user_id", "item_id", "shrunk")
        parts.append(base.join(shrunk, ["user_id", "item_id"]).withColumn("fold", F.lit(f)))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    long = oof.select("truth", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in ("global", "by_user", "shrunk")
    ])).alias("m")).select("truth", "m.model", "m.score")
    agg = long.groupBy("model").agg(*error_columns("score", "truth"))
    return agg.select("model", "n", F.sqrt("mse").alias("rmse"), "mae")


def param_search(spark: SparkSession, folder: str,
                 grid: dict | None = None) -> DataFrame:
    """Validation MSE of the shrunk-bias model over a grid of user and item shrinkage;
    the first best point in grid order is flagged."""
    grid = grid or {"k_user": [0.0, 2.0, 5.0, 10.0, 20.0], "k_item": [0.0, 2.0, 5.0, 10.0, 20.0]}
    train, valid = load_split(spark, folder)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = valid.select("user_id", "item_id", F.col("rating").alias("truth")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for ku, ki in product(grid["k_user"], grid["k_item"]):
        scored = fit_shrunk_bias(train, ku, ki).transform(pairs)
        mse = scored.agg(F.avg((F.col("shrunk") - F.col("truth")) ** 2)).first()[0]
        rows.append((ku, ki, float(mse)))
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return spark.createDataFrame([(ku, ki, m, i == best) for i, (ku, ki, m) in enumerate(rows)],
                                 "k_user double, k_item double, mse double, best boolean")


def _nonnegative_ridge(g: lin.Gram, alpha: float) -> np.ndarray:
    """argmin ||y - Xw||^2 + alpha ||w||^2 with w >= 0, by projected coordinate descent
    on the normal equations (k is the number of models)."""
    a = g.xtx + alpha * np.eye(len(g.xty))
    w = np.zeros(len(g.xty))
    for _ in range(10000):
        prev = w.copy()
        for j in range(len(w)):
            r = g.xty[j] - a[j] @ w + a[j, j] * w[j]
            w[j] = max(0.0, r / a[j, j]) if a[j, j] > 0 else 0.0
        if np.max(np.abs(w - prev)) < 1e-12:
            break
    return w


def learn_blend(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Non-negative ridge weights (alpha 1) over five rating predictors on validation
    rows, with the in-sample MSE of the blend clipped to [0, 5]."""
    scored = _valid_predictors(spark, folder)
    x = F.array(*[F.col(m).cast("double") for m in BLEND_MODELS])
    g = lin.gram_by(scored, x, F.col("truth"))[0]
    w = _nonnegative_ridge(g, alpha)
    blend = F.least(F.greatest(lin.predict(x, w), F.lit(0.0)), F.lit(5.0))
    mse = scored.agg(F.avg((blend - F.col("truth")) ** 2)).first()[0]
    rows = [(m, float(v)) for m, v in zip(BLEND_MODELS, w)] + [("_mse_in_sample", float(mse))]
    return spark.createDataFrame(rows, "model string, weight double")


RESIDUAL_FEATURES = ["intercept", "log_len", "log_hours", "hours_missing", "years_since_2010"]


def _residual_design(rows: DataFrame) -> F.Column:
    from ratewise.functions.text import log_length
    hours = F.col("hours")
    return F.array(F.lit(1.0), log_length("review_text"),
                   F.coalesce(F.log2(hours + 1), F.lit(0.0)), hours.isNull().cast("double"),
                   (F.year("posted_at") - 2010).cast("double"))


def residual_hybrid(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Shrunk-bias prediction plus a ridge model (alpha 1, intercept free) of its training
    residuals on text length, play time and posting year, for every validation pair."""
    train, valid = load_split(spark, folder)
    model = fit_shrunk_bias(train)
    tr = model.transform(train).withColumn("_resid", F.col("rating") - F.col("shrunk"))
    g = lin.gram_by(tr, _residual_design(tr), F.col("_resid"))[0]
    w = lin.ridge_solve(g, alpha, free=(0,))
    va = model.transform(valid)
    corr = lin.predict(_residual_design(va), w)
    return va.select("user_id", "item_id", F.col("shrunk").alias("base"), corr.alias("correction"),
                     (F.col("shrunk") + corr).alias("prediction"))


def feature_importance(spark: SparkSession, folder: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean and spread, over ``repeats`` seeded shuffles, of the test-MSE increase of the
    tasting quality regression when one feature's values are permuted across test rows.

    With residual e and weight w_j, permuting column j gives
    MSE_j = mean((e + w_j (x_j - x_pi(j)))^2), so one join of each row to its shuffled
    partner and one aggregate give every feature's loss for a shuffle.  The shuffle
    pairs positions in tasting_id order with positions in a seeded hash order.
    """
    tastings = read_table(spark, folder, "tastings")
    f = TS.with_tasting_features(tastings)
    used = ["overall", "review_text", "time_unix", "style", *TS.ASPECTS]
    f = f.where(F.greatest(*[F.col(c).isNull() for c in used]) == F.lit(False))
    n = f.count()
    pos = with_global_position(f, ["tasting_id"], "_pos")
    split = F.when(F.col("_pos") < n // 2, "train").when(F.col("_pos") < (3 * n) // 4, "valid").otherwise("test")
    styles = [r["style_idx"] for r in TS.frequent_styles(tastings).orderBy("style_idx").collect()]
    names, x = TS.quality_design(pos, styles)
    pos = pos.withColumn("_split", split)
    w = lin.ridge_solve(lin.gram_by(pos, x, F.col("overall"), F.col("_split"))["train"])
    test = pos.where(F.col("_split") == "test").select(
        "tasting_id", x.alias("_x"), (F.col("overall") - lin.predict(x, w)).alias("_e")).persist()
    base = test.agg(F.avg(F.col("_e") ** 2)).first()[0]
    keys = test.select("tasting_id")
    by_id = with_global_position(keys, ["tasting_id"], "_p")
    results = {j: [] for j in range(1, len(names))}
    for r in range(repeats):
        shuffled = with_global_position(keys.withColumn("_h", F.xxhash64(F.lit(seed), F.lit(r), "tasting_id")),
                                        ["_h", "tasting_id"], "_p").select("_p", F.col("tasting_id").alias("_src"))
        partner = by_id.join(shuffled, "_p").select("tasting_id", "_src")
        donor = test.select(F.col("tasting_id").alias("_src"), F.col("_x").alias("_xs"))
        pairs = test.join(partner, "tasting_id").join(donor, "_src")
        aggs = [F.avg((F.col("_e") + F.lit(float(w[j])) * (F.col("_x")[j] - F.col("_xs")[j])) ** 2).alias(f"m{j}")
                for j in results]
        row = pairs.agg(*aggs).first()
        for j in results:
            results[j].append(row[f"m{j}"] - base)
    rows = [(names[j], float(np.mean(v)), float(np.std(v))) for j, v in results.items()]
    return spark.createDataFrame(rows, "feature string, mean_increase double, sd_increase double")
