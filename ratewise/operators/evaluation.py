"""Evaluation and blending aggregates over scored rows (truth, score columns).

Everything is a single aggregate pass or a bounded top-k; the only values that
reach the driver are small sums (a k x k Gram matrix for k models).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.metrics import error_columns, ratio
from ratewise.operators.ranking import exact_quantiles, running_sum, with_global_position


def regression_report(scored: DataFrame, score: str, truth: str, clip: tuple[float, float]) -> DataFrame:
    """n, mse, rmse and mae without clipping and with the score clipped to ``clip``."""
    s = F.col(score)
    clipped = F.least(F.greatest(s, F.lit(clip[0])), F.lit(clip[1]))
    long = scored.select(F.col(truth).alias("_t"), F.explode(F.array(
        F.struct(F.lit("none").alias("clip"), s.alias("_s")),
        F.struct(F.lit("clip").alias("clip"), clipped.alias("_s")))).alias("m")).select("_t", "m.clip", "m._s")
    agg = long.groupBy("clip").agg(*error_columns("_s", "_t"))
    return agg.select("clip", "n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def median_cut(scored: DataFrame, score: str) -> float:
    """The linearly interpolated median of ``score`` (exact, by a range shuffle)."""
    q = exact_quantiles(scored.select(score), [], score, [0.5]).first()
    return None if q is None else float(q["quantile"])


def precision_at_k(scored: DataFrame, score: str, truth: str, order_keys: list[str],
                   ks: tuple[int, ...] = (1, 100, 1000, 10000)) -> DataFrame:
    """Share of positives among the first min(k, n) rows by (score desc, keys).

    Only the top max(k) rows are sorted (a per-partition top-k and a merge); the
    running positive count over them is bounded by max(k).
    """
    top = scored.orderBy(F.desc(score), *order_keys).limit(max(ks))
    pos = with_global_position(top.select(F.col(score), *order_keys, F.col(truth).cast("long").alias("_y")),
                               [F.desc(score), *order_keys], "_p")
    cum = running_sum(pos, "_p", "_y", "_c")
    n = scored.count()
    rows = []
    for k in ks:
        m = min(k, n)
        if m == 0:
            rows.append((k, None))
            continue
        hit = cum.where(F.col("_p") == m - 1).select("_c").first()
        rows.append((k, float(hit["_c"]) / m))
    return scored.sparkSession.createDataFrame(rows, "k int, precision double")


def error_by_segment(scored: DataFrame, score: str, truth: str, segments: dict[str, Column]) -> DataFrame:
    """n, mse and mae for every (dimension, value) of the given segment columns, in one pass."""
    long = scored.select(F.col(score).alias("_s"), F.col(truth).alias("_t"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("value"))
        for name, col in segments.items()])).alias("d"))
    return long.groupBy("d.dimension", "d.value").agg(*error_columns("_s", "_t"))


def residual_summary(rows: DataFrame, resid: str, split: str) -> DataFrame:
    """Per split: mean, population sd, the 5/25/50/75/95th percentiles and rmse."""
    base = rows.groupBy(split).agg(F.avg(resid).alias("mean"), F.stddev_pop(resid).alias("sd"),
                                   F.sqrt(F.avg(F.col(resid) * F.col(resid))).alias("rmse"))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    qs = exact_quantiles(rows, [split], resid, probs)
    wide = qs.groupBy(split).pivot("p", probs).agg(F.first("quantile")).toDF(
        split, "p05", "p25", "p50", "p75", "p95")
    return base.join(wide, split)


def weight_sweep(scored: DataFrame, a: str, b: str, truth: str, steps: int = 20, floor: float = 0.0) -> DataFrame:
    """MSE of max(floor, w*a + (1-w)*b) for w = 0, 1/steps, ..., 1, with the best flagged
    (the first w on ties).  One aggregate pass over the exploded weights."""
    ws = [round(i / steps, 10) for i in range(steps + 1)]
    long = scored.select(F.col(a).alias("_a"), F.col(b).alias("_b"), F.col(truth).cast("double").alias("_t"),
                         F.explode(F.array(*[F.lit(w) for w in ws])).alias("w"))
    blend = F.greatest(F.lit(floor), F.col("w") * F.col("_a") + (1 - F.col("w")) * F.col("_b"))
    res = long.groupBy("w").agg(F.avg((blend - F.col("_t")) ** 2).alias("mse"))
    rows = sorted(res.collect(), key=lambda r: r["w"])
    best = min(range(len(rows)), key=lambda i: (rows[i]["mse"], i)) if rows else None
    return scored.sparkSession.createDataFrame(
        [(float(r["w"]), float(r["mse"]), i == best) for i, r in enumerate(rows)], "w double, mse double, best boolean")


def subset_blends(scored: DataFrame, models: list[str], truth: str) -> DataFrame:
    """MSE of the equal-weight mean of every non-empty subset of ``models``.

    The error of a subset mean is the mean of the members' errors, so every subset's
    MSE follows from one Gram matrix of the errors: one aggregate pass.
    """
    errs = {m: F.col(m) - F.col(truth).cast("double") for m in models}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(models):
        for b in models[i:]:
            aggs.append(F.sum(errs[a] * errs[b]).alias(f"{a}__{b}"))
    g = scored.agg(*aggs).first()
    n = g["_n"]

    def gram(a, b):
        i, j = sorted((models.index(a), models.index(b)))
        return g[f"{models[i]}__{models[j]}"]

    rows = []
    for size in range(1, len(models) + 1):
        for subset in combinations(models, size):
            total = sum(gram(a, b) for a in subset for b in subset)
            rows.append((sorted(subset), size, total / (size * size) / n if n else None))
    rows.sort(key=lambda r: (r[2], r[1], r[0]))
    spark: SparkSession = scored.sparkSession
    return spark.createDataFrame([(m, s, e, i + 1) for i, (m, s, e) in enumerate(rows)],
                                 "models array<string>, size int, mse double, rank int")


def confusion_at(scored: DataFrame, truth: str, predicted: Column) -> DataFrame:
    """tp, tn, fp, fn, accuracy, always_positive and ber of a 0/1 prediction column."""
    t, p = F.col(truth) == 1, predicted == 1
    counts = scored.agg(F.count_if(t & p).alias("tp"), F.count_if(~t & ~p).alias("tn"),
                        F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"))
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return counts.select(
        "tp", "tn", "fp", "fn", ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        ratio(F.col("tp") + F.col("fn"), n).alias("always_positive"),
        ((ratio(F.col("fp"), F.col("fp") + F.col("tn")) + ratio(F.col("fn"), F.col("fn") + F.col("tp"))) / 2)
        .alias("ber"))
