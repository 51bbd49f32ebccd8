"""Evaluation aggregates: regression error, confusion counts, ranking quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_columns(score: Column | str, truth: Column | str) -> list[Column]:
    """n, mse and mae of ``score`` against ``truth`` as aggregate expressions."""
    s = F.col(score) if isinstance(score, str) else score
    t = F.col(truth) if isinstance(truth, str) else truth
    err = s - t.cast("double")
    return [F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")]


def clipped(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def roc_auc(scored: DataFrame, truth: str, score: str) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half.

    Counts per distinct score and one prefix sum over the distinct scores replace
    the quadratic pair comparison; null when either class is empty.
    """
    from ratewise.operators.ranking import with_global_position
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(truth) == 1).alias("_pos"), F.count_if(F.col(truth) != 1).alias("_neg"))
    # negatives strictly below each score: running sum over the ordered distinct scores
    ordered = with_global_position(per_score, [score], "_ord")
    from ratewise.operators.ranking import running_sum
    ran = running_sum(ordered, "_ord", "_neg", "_neg_upto")
    contrib = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + F.col("_neg") / 2.0)
    agg = ran.agg(F.sum(contrib).alias("_u"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"))
